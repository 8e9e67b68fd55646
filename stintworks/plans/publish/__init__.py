"""Publish a store as all-string Parquet folders or catalog tables, or as a typed copy."""
