"""Invoice-line warehousing and repeat-purchase scoring on Spark."""

__version__ = "0.2.0"
