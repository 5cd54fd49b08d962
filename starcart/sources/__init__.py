"""Readers for order feeds, order files, CSV exports, databases and landed Parquet tables."""
