"""Retail star schema: cleaning rules, table and key definitions, and the storage layer."""
