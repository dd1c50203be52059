"""Readers and writers for Parquet tables, CSV, GeoJSON and GeoPackage files."""
