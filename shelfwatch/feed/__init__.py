"""Vendor feed processing: workbook ingestion, validation and item change tracking."""
