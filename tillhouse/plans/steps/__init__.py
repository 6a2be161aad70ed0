"""Preview individual parsing and cleaning steps on full tables, to validate a rule before using it in a load."""
