"""Workforce analytics on Apache Spark: pay history, leave, capacity and data quality."""

__version__ = "0.1.0"
