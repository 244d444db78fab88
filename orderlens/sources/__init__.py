"""Readers and writers for Parquet inputs, delivered files and job output tables."""
