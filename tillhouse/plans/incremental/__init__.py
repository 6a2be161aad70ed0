"""Incremental jobs that apply data delivered after the export to stored tables, avoiding a full reload."""
