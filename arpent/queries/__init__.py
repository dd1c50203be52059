"""Predefined jobs and reports. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Where a job can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the
tests compare the two results.
"""
