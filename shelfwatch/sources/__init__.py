"""Readers for Parquet tables, workbooks, routing files and the item database."""
