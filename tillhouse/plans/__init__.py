"""Batch jobs and reports.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The `.sql` file named after a job
holds the equivalent DuckDB query, and the tests compare the two results.
"""
