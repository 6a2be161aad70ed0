"""Tests for the CLI and the config file. Any secret used here is a dummy value."""

import re

import pytest
from tillhouse.__main__ import main
from tillhouse.jobs import discover_jobs, get_job_summary
from tillhouse.sources.landed import read_table
from tillhouse.sql import PACKAGE_DIR
from tillhouse.warehouse.store import Warehouse


def test_run_exits_nonzero_on_stage_failure(spark, tiny_dir, tmp_path, capsys):
    source_config = (
        '[sources.product_details]\nkind = "object"\nuri = "products.xlsx"\n'
    )
    (tmp_path / "run.toml").write_text(
        f'output_dir = "{tmp_path}/out"\ndata_dir = "{tiny_dir}"\n{source_config}'
    )
    assert main(["run", f"{tmp_path}/run.toml"]) == 1
    assert "no reader for products.xlsx" in capsys.readouterr().err


def test_job_accepts_parameters_as_cli_options(spark, tiny_dir, tmp_path, capsys):
    assert main(["country_store_type_sales", tiny_dir, "--country", "US"]) == 0
    assert "US|" in capsys.readouterr().out
    assert main(["load_users", tiny_dir, "--strict"]) == 1
    assert (
        main(
            [
                "stream_load_orders",
                tiny_dir,
                "--output-dir",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "streamed_orders" in Warehouse(spark, str(tmp_path))


def test_output_option_writes_full_result(spark, tiny_dir, tmp_path):
    assert main(["cleaned_orders", tiny_dir, "--output", str(tmp_path)]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/cleaned_orders")
    assert output_df.count() == read_table(spark, tiny_dir, "legacy_orders").count()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_docs_are_up_to_date():
    documented_jobs = re.findall(
        r"^- `(\w+)`: (.*)$",
        (PACKAGE_DIR.parent / "JOBS.md").read_text(encoding="utf-8"),
        re.M,
    )
    assert dict(documented_jobs) == {
        name: get_job_summary(job) for name, job in discover_jobs().items()
    }
