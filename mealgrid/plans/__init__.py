"""Batch queries, grouped by domain. Each takes a SparkSession and the raw data directory and returns a DataFrame."""
