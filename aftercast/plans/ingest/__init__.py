"""Ingestion of landed files into raw tables, and data quality checks on capture job output."""
