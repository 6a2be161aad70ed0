"""Ingestion jobs that extract source data, clean it and load it into individual tables."""
