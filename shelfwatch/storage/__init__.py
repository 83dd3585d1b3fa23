"""Directories and Parquet tables on shared cluster storage."""
