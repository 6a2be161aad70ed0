"""Spark jobs that clean raw retail data, load it into a validated star schema and report on it."""

__version__ = "0.1.0"
