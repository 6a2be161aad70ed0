"""Data quality reports that help source system owners find and fix issues."""
