"""Predefined reports and jobs. Each takes a SparkSession and a folder of Parquet tables."""
