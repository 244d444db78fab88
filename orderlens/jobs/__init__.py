"""Batch jobs. Each reads its state from storage and publishes its output in a single final step."""
