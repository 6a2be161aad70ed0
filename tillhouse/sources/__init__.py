"""Readers and writers for landed Parquet tables, databases, web services, object stores and documents."""
