"""Tests that warehouse commits are atomic and never delete data files."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tillhouse.errors import SourceError, TillhouseError, WriteError
from tillhouse.session import materialize, get_shared_dir
from tillhouse.warehouse.folder import overwrite_parquet_folder
from tillhouse.warehouse.store import MAX_FOLDERS, Warehouse


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Warehouse(spark, str(tmp_path))


def test_replace_all_is_atomic(spark, reopen):
    reopen().replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException, match="disk full"):
        reopen().replace_all(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter(F.raise_error("disk full").isNull()),
            }
        )
    assert [reopen().read(name).count() for name in reopen().tables()] == [1, 1]


def test_replace_can_read_from_same_table_and_retains_old_files(spark, reopen):
    old_df = reopen().replace("a", spark.range(2))
    (old_folder,) = reopen().locations("a")
    assert collect_sorted_rows(
        reopen().replace("a", old_df.withColumn("id", F.col("id") + 1))
    ) == [(1,), (2,)]
    assert reopen().superseded("a") == [old_folder] and collect_sorted_rows(old_df) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(("size", "keeps_its_files"), [(200_000, True), (100, False)])
def test_compaction_limits_folder_count_without_rewriting_large_files(
    spark, reopen, size, keeps_its_files
):
    warehouse, expected = reopen(), dict.fromkeys(range(20), -1)
    warehouse.replace("a", spark.range(size).withColumn("batch", F.lit(-1)))
    (first_folder,) = warehouse.locations("a")
    for batch in range(25):
        upserts_df, deletes_df = (
            spark.range(key, key + 1, numPartitions=1)
            for key in (batch % 7, batch % 7 + 3)
        )
        changes = warehouse.stage_changes(
            "a", ["id"], upserts_df.withColumn("batch", F.lit(batch)), deletes_df
        )
        warehouse.commit(changes, warehouse.stage_append("log", upserts_df))
        expected = {
            key: value for key, value in expected.items() if key != batch % 7 + 3
        } | {batch % 7: batch}
        assert (
            len(warehouse.locations("a")) <= 1 + MAX_FOLDERS
            and len(warehouse.locations("log")) <= MAX_FOLDERS
        )
    assert (
        dict(reopen().read("a").filter("id < 20").collect()) == expected
        and reopen().read("log").count() == 25
    )
    assert (first_folder in warehouse.locations("a")) == keeps_its_files

    warehouse.compact("a")
    assert len(warehouse.locations("a")) == 1 and warehouse.read(
        "a"
    ).count() == size - 20 + len(expected)


def test_replacing_one_table_of_split_write_marks_its_folders_superseded(spark, reopen):
    warehouse = reopen()
    warehouse.commit(
        *warehouse.stage_split(spark.range(3), F.col("id") < 2, "low", "high")
    )
    assert (
        collect_sorted_rows(warehouse.read("high")) == [(2,)]
        and warehouse.superseded() == []
    )
    old_folders = warehouse.locations("low")
    warehouse.replace("low", spark.range(1))
    assert warehouse.superseded() == old_folders


def test_failed_overwrite_preserves_existing_parquet_folder(spark, reopen, tmp_path):
    for num_rows in (3, 2):
        overwrite_parquet_folder(spark.range(num_rows), str(tmp_path), "a")
    (old_folder,) = reopen().superseded()
    with pytest.raises(PySparkException, match="disk full"):
        overwrite_parquet_folder(
            spark.range(5).filter(F.raise_error("disk full").isNull()),
            str(tmp_path),
            "a",
        )
    assert [
        spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / "a", old_folder)
    ] == [2, 3]


def test_append_rejects_mismatched_columns(spark, reopen):
    reopen().replace("a", spark.range(1))
    with pytest.raises(WriteError, match="columns"):
        reopen().stage_append("a", spark.range(1).toDF("other"))


def test_concurrent_writers_conflict_only_on_same_table(spark, reopen):
    first_writer = reopen()
    second_writer = reopen()
    third_writer = reopen()
    first_writer.replace("a", spark.range(1))
    second_writer.replace("b", spark.range(2))
    with pytest.raises(WriteError, match="another job has changed a"):
        third_writer.replace("a", spark.range(3))
    assert [reopen().read(name).count() for name in reopen().tables()] == [1, 2]


def test_missing_table_error_includes_table_name(reopen):
    with pytest.raises(SourceError, match="no table absent"):
        reopen().read("absent")


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
