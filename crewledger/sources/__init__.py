"""Read source system tables and write results to any Hadoop-compatible file system."""
