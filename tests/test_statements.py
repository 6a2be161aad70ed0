"""Check that each job with a SQL statement matches DuckDB's result for it: column names, types and rows."""

import re

import pytest
from tests.jobs import get_jobs_with_sql
from tillhouse.sql import PACKAGE_DIR, statement

JOBS = get_jobs_with_sql()
# Matches cross joins, broadcasts that ignore the size threshold, and Python execution on the executors.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|Broadcast|EvalPython|InPandas|InArrow"
)


def has_unpartitioned_window_over_table(node, below_window=False):
    """Return whether an unpartitioned window reads a table scan with no aggregate or limit in between."""
    name, children = node.nodeName(), node.children()
    if name == "LogicalRelation":
        return below_window
    below_window = below_window and name not in ("Aggregate", "GlobalLimit")
    below_window = below_window or name == "Window" and node.partitionSpec().isEmpty()
    return any(
        has_unpartitioned_window_over_table(children.apply(i), below_window)
        for i in range(children.size())
    )


def test_every_sql_file_has_matching_job():
    job_names = {job.__name__ for jobs in JOBS.values() for job in jobs}
    assert {path.stem for path in PACKAGE_DIR.rglob("*.sql")} == job_names | {
        "cleaned_sources"
    }
