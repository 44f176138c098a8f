"""Readers for stored tables, landing folders, workbooks and population CSV files."""
