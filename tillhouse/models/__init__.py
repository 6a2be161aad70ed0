"""Machine learning jobs built on the star schema.

Each job trains on historical data only, is evaluated on held-out rows, and writes its metrics alongside a simple
baseline to `<name>_quality`.
"""
