"""Command-line entry point. Run `python -m tillhouse`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from tillhouse.errors import TillhouseError
from tillhouse.jobs import Job, discover_jobs, get_job_summary
from tillhouse.plans.building.conform import migrate_products
from tillhouse.plans.building.publish import publish_tables
from tillhouse.plans.building.run import REPORTS, extract_source, run
from tillhouse.session import build_session
from tillhouse.settings import Settings
from tillhouse.streaming.runner import Pace
from tillhouse.warehouse.folder import overwrite_parquet_folder
from tillhouse.warehouse.store import Warehouse

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run the full pipeline, one stage or a single job. Return exit code 0 only if every stage succeeded."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        if command in STAGES:
            STAGES[command](**options)
        else:
            _run_job(jobs[command], options)
    except TillhouseError as exc:
        print(f"tillhouse: {exc}", file=sys.stderr)
        return 1
    return 0


def _run_everything(settings: Settings) -> None:
    """Extract all sources, publish the star schema and print the ten reports."""
    spark = build_session()
    run(spark, settings)
    warehouse = Warehouse(spark, settings.output_dir)
    for report in REPORTS:
        print(get_job_summary(report.compute))
        report_df = warehouse.read(f"report_{report.name}")
        report_df.orderBy("row_no").drop("row_no").show(
            report_df.count(), truncate=False
        )


def _extract(settings: Settings) -> None:
    """Extract the sources to their staging folders without running later stages."""
    warehouse = Warehouse(build_session(), settings.output_dir)
    for source in settings.origins:
        print(f"{source}: {extract_source(settings, source, warehouse).count()} rows")


def _publish(settings: Settings) -> None:
    """Publish the latest star schema to the target database without rebuilding it."""
    if not settings.target:
        raise TillhouseError("the settings have no [publish] section")
    publish_tables(Warehouse(build_session(), settings.output_dir), settings.target)


def _migrate(settings: Settings) -> None:
    """Migrate the product table from its legacy schema to the current one."""
    migrate_products(Warehouse(build_session(), settings.output_dir))


STAGES = {
    "run": _run_everything,
    "extract": _extract,
    "publish": _publish,
    "migrate": _migrate,
}


def _run_job(job: Job, options: dict) -> None:
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    output_dir = options.pop("output")
    result_df = job(build_session(), **options)
    if output_dir:
        print(
            f"{output_dir}/{job.__name__}: {overwrite_parquet_folder(result_df, output_dir, job.__name__).count()} rows"
        )
    else:
        result_df.show(PREVIEW_ROWS, truncate=40)
        print("This is a preview; --output writes the whole result.")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Build the retail warehouse and report on it."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, stage in STAGES.items():
        subparser = subparsers.add_parser(
            name, help=stage.__doc__, description=stage.__doc__
        )
        subparser.add_argument(
            "settings",
            type=_settings,
            help="a TOML file that names the sources and the output",
        )
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--output", help=f"write the whole result as Parquet to OUTPUT/{name}"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value.

    Callable parameters are skipped because they can only be passed from Python.
    """
    flag = "--" + name.replace("_", "-")
    if isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in at once"
        )
        parser.add_argument(
            "--every",
            help="keep running, and look for new files at this interval, e.g. '1 minute'",
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    elif not callable(default):
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _settings(path: str) -> Settings:
    try:
        settings = Settings.load(path)
    except (OSError, ValueError, TypeError, KeyError) as exc:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {exc!r}") from exc
    if not settings.output_dir:
        raise argparse.ArgumentTypeError(f"{path} must name an output_dir")
    return settings


if __name__ == "__main__":
    sys.exit(main())
