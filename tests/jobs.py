"""Running checks over many jobs."""

from collections import defaultdict

from tillhouse.jobs import discover_jobs
from tillhouse.session import run_concurrently
from tillhouse.sql import statement


def get_jobs_with_sql():
    """The jobs that have a SQL statement beside them, by the name of their package."""
    found = defaultdict(list)
    for job in filter(statement, discover_jobs().values()):
        found[job.__module__.split(".")[-2]].append(job)
    return dict(found)


def check_jobs_concurrently(spark, jobs, check):
    """Check several jobs at once, since on small tables each mostly waits. A failure names its job."""

    def named_check(job):
        try:
            check(job)
        except Exception as failure:
            failure.add_note(f"in {job.__name__}")
            raise

    run_concurrently(spark, named_check, jobs)
