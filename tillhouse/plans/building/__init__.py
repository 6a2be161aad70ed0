"""Star schema build jobs: final type casting, key validation, publishing and the end-to-end pipeline."""
