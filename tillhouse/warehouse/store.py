"""Parquet tables with atomic multi-table commits.

Spark always writes to a new folder, and a small versioned manifest, written last, lists the folders that make up
each table. A job that fails midway leaves no changes visible to readers::

    <root>/<table>/<write id>/*.parquet
    <root>/_manifests/00000007.json

Upserts and deletes are written to separate change folders and merged on read, so a small update does not rewrite
large files. Files are never deleted; `superseded` lists what a retention job may remove. For a standalone table
that is read by other tools, use `folder.overwrite_parquet_folder` instead.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import SourceError, WriteError
from tillhouse.operators.joins import prefilter_by_keys, sparse_join
from tillhouse.operators.rows import conform_to_schema, named, create_empty_df
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.operators.winners import last_per_key
from tillhouse.session import STAR_COMPRESSION_CODEC, new_scratch_path, run_concurrently
from tillhouse.warehouse.folder import BACKUP_DIR, HadoopFolder

MANIFEST_DIR = "_manifests"
# When a table has more than this many data folders, or change folders, the newest are merged.
MAX_FOLDERS = 8
# When change folders are due to be merged, compact the table if they have reached this fraction of the base data size.
COMPACTION_THRESHOLD = 0.25
VERSION, REMOVED = "_version", "_removed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: base data in `folders`, plus upserts and deletes in `changes`, applied by `key`."""

    name: str
    schema: StructType
    folders: tuple[str, ...] = ()
    changes: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


class Warehouse:
    """The tables under one root path. The `stage` methods write files, and `commit` makes them visible to readers.

    An instance sees the tables as of when it was opened or last committed. Each table supports one
    writer at a time. If no root is given, a new one is created in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = HadoopFolder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self._folder.uri
        versions = [
            int(name[:-5])
            for name in self._folder.children(MANIFEST_DIR)
            if name.endswith(".json")
        ]
        self._number = max(versions, default=0)
        self._tables = self._read_manifest(self._number)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return sorted(self._tables)

    def snapshot(self, name: str) -> Snapshot:
        """Return the committed snapshot of a table."""
        if name not in self._tables:
            raise SourceError(f"there is no table {name} in {self.root}")
        return self._tables[name]

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's current data and change folders."""
        return [
            f"{self.root}/{folder}" for folder in _get_all_folders(self.snapshot(name))
        ]

    def superseded(self, name: str | None = None) -> list[str]:
        """List unreferenced folders from earlier or incomplete writes, for one table or the whole warehouse."""
        referenced = {
            folder
            for table in self._tables.values()
            for folder in _get_all_folders(table)
        }

        def find_unreferenced(folder: str) -> list[str]:
            if any(path.startswith(f"{folder}/") for path in referenced):
                return sorted(
                    {
                        f"{folder}/{child}"
                        for child in self._folder.children(folder)
                        if "=" in child
                    }
                    - referenced
                )
            return [] if folder in referenced else [folder]

        table_names = (
            [name]
            if name
            else [
                child
                for child in self._folder.children("")
                if not child.startswith("_")
            ]
        )
        write_folders = [
            f"{parent}/{write_id}"
            for parent in (
                *table_names,
                *(f"{BACKUP_DIR}/{table}" for table in table_names),
            )
            for write_id in self._folder.children(parent)
            if re.fullmatch(r"[0-9a-f]{32}", write_id)
        ]
        return [
            f"{self.root}/{folder}"
            for write_folder in write_folders
            for folder in find_unreferenced(write_folder)
        ]

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a committed table. See `scan` for `among`."""
        return self.scan(self.snapshot(name), among)

    def read_like(
        self, name: str, template_df: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a committed table, or return an empty DataFrame with the schema of `template_df` if it is missing."""
        return self.scan(
            self._tables.get(name) or Snapshot(name, template_df.schema), among
        )

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name for `spark.sql`."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def scan(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read a staged or committed snapshot with its changes applied.

        `among` holds the join key values the caller will use. Rows that do not match them may be filtered out.
        """
        base_df = self._files(snapshot.schema, snapshot.folders, among)
        if not snapshot.changes:
            return base_df
        columns = [named(name) for name in snapshot.schema.names]
        changes_df = self._files(
            _build_change_schema(snapshot), snapshot.changes, among
        )
        latest_df = (
            last_per_key(changes_df, snapshot.key, [VERSION])
            if snapshot.changes[1:]
            else changes_df
        )
        unchanged_df = sparse_join(
            base_df, changes_df.select(*snapshot.key), snapshot.key, "left_anti"
        )
        return unchanged_df.select(columns).union(
            latest_df.filter(~F.col(REMOVED)).select(columns)
        )

    def stage(self, name: str, df: DataFrame) -> Snapshot:
        """Stage `df` as a full overwrite of a table."""
        return Snapshot(name, df.schema, (self._write(name, df),))

    def stage_all(self, dfs: Mapping[str, DataFrame]) -> list[Snapshot]:
        """Stage full overwrites of several tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.stage(name, dfs[name]), dfs
        )

    def stage_split(
        self, df: DataFrame, condition: Column, true_table: str, false_table: str
    ) -> list[Snapshot]:
        """Partition rows into two staged tables in a single pass. `condition` must never be null."""
        folder = self._write(true_table, df.withColumn("_half", condition), "_half")
        partitions = {
            true_table: f"{folder}/_half=true",
            false_table: f"{folder}/_half=false",
        }
        return [
            Snapshot(name, df.schema, (path,) * self._folder.exists(path))
            for name, path in partitions.items()
        ]

    def stage_append(self, name: str, df: DataFrame) -> Snapshot:
        """Stage `df` as an append to a table."""
        table = self._tables.get(name) or Snapshot(name, df.schema)
        if _get_column_types(df.schema) != _get_column_types(table.schema):
            raise WriteError(f"the new rows do not have the columns of table {name}")
        to_keep, to_merge = self._split_off_newest(
            (*table.folders, self._write(name, df))
        )
        merged_folders = (
            (self._write(name, self._files(table.schema, to_merge)),)
            if to_merge
            else ()
        )
        return replace(table, folders=to_keep + merged_folders)

    def stage_changes(
        self,
        name: str,
        key: Sequence[str],
        upserts_df: DataFrame,
        removed: DataFrame | None = None,
    ) -> Snapshot:
        """Stage an upsert of `upserts_df` and a delete of the keys in `removed`.

        Keys must be non-null and unique across both DataFrames. Table columns missing from `upserts_df` become null.
        """
        if name not in self._tables:
            return self.stage(name, upserts_df)
        table = replace(self._tables[name], key=tuple(key))
        schema = _build_change_schema(table)

        def tag_changes(df: DataFrame, is_removed: bool) -> DataFrame:
            return conform_to_schema(
                df.withColumns(
                    {VERSION: F.lit(self._number), REMOVED: F.lit(is_removed)}
                ),
                schema,
            )

        changes_df = (
            tag_changes(upserts_df, False)
            if removed is None
            else tag_changes(upserts_df, False).union(
                tag_changes(removed.select(*key), True)
            )
        )
        to_keep, to_merge = self._split_off_newest(
            (*table.changes, self._write(name, changes_df))
        )
        table = replace(table, changes=to_keep + to_merge)
        if not to_merge:
            return table
        if sum(self._sizes(table.changes)) >= COMPACTION_THRESHOLD * sum(
            self._sizes(table.folders)
        ):
            return self.stage(name, self.scan(table))
        merged_folder = self._write(
            name, last_per_key(self._files(schema, to_merge), key, [VERSION])
        )
        return replace(table, changes=(*to_keep, merged_folder))

    def stage_for_reading(self, snapshot: Snapshot) -> Snapshot:
        """Prepare a snapshot for repeated full scans by compacting it if its change keys are too large to broadcast."""
        if not snapshot.changes:
            return snapshot
        if fits_broadcast(
            self._files(_build_change_schema(snapshot), snapshot.changes).select(
                *snapshot.key
            )
        ):
            return snapshot
        return replace(
            self.stage(snapshot.name, self.scan(snapshot)), schema=snapshot.schema
        )

    def commit(self, *snapshots: Snapshot, drop: Collection[str] = ()) -> None:
        """Atomically commit the snapshots and remove the tables in `drop` from the manifest."""
        staged = {snapshot.name: snapshot for snapshot in snapshots}

        def build_next_tables() -> dict[str, Snapshot]:
            return {
                name: table for name, table in self._tables.items() if name not in drop
            } | staged

        while not self._write_manifest(self._number + 1, build_next_tables()):
            base_tables, newer_tables = self._tables, self._read_manifest(
                self._number + 1
            )
            if conflicts := [
                name
                for name in staged
                if _get_all_folders(newer_tables.get(name))
                != _get_all_folders(base_tables.get(name))
            ]:
                raise WriteError(
                    f"another job has changed {', '.join(conflicts)}; run this one again"
                )
            self._number, self._tables = self._number + 1, newer_tables
        self._number, self._tables = self._number + 1, build_next_tables()
        log.info("stored %s in %s", ", ".join(staged), self.root)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace one table, and return it as stored."""
        self.commit(self.stage(name, df))
        return self.read(name)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables atomically."""
        self.commit(*self.stage_all(dfs))

    def compact(self, name: str) -> None:
        """Rewrite a table as a single data folder without waiting for automatic compaction."""
        self.replace(name, self.read(name))

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.option("compression", STAR_COMPRESSION_CODEC).partitionBy(
            *partition_by
        ).parquet(f"{self.root}/{folder}")
        return folder

    def _files(
        self, schema: StructType, folders: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )
        return df if among is None else prefilter_by_keys(df, among, *among.columns)

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [self._folder.size(folder) for folder in folders]

    def _split_off_newest(
        self, folders: tuple[str, ...]
    ) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """Return the folders to keep and to merge. A large folder is merged only once newer ones total half its size."""
        if len(folders) <= MAX_FOLDERS:
            return folders, ()
        sizes = self._sizes(folders)
        split_index = len(folders) - 2
        while split_index and sizes[split_index - 1] <= 2 * sum(sizes[split_index:]):
            split_index -= 1
        return folders[:split_index], folders[split_index:]

    def _read_manifest(self, version: int) -> dict[str, Snapshot]:
        entries = (
            json.loads(self._folder.read_text(_get_manifest_path(version)))
            if version
            else {}
        )
        return {name: _parse_snapshot(name, **entry) for name, entry in entries.items()}

    def _write_manifest(self, version: int, tables: Mapping[str, Snapshot]) -> bool:
        entries = {
            name: dict(
                schema=table.schema.jsonValue(),
                folders=table.folders,
                changes=table.changes,
                key=table.key,
            )
            for name, table in tables.items()
        }
        manifest_path = _get_manifest_path(version)
        return not self._folder.exists(manifest_path) and self._folder.create_text(
            manifest_path, json.dumps(entries)
        )


def _get_manifest_path(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:08d}.json"


def _parse_snapshot(name: str, schema: dict, **list_fields: list[str]) -> Snapshot:
    return Snapshot(
        name,
        StructType.fromJson(schema),
        **{field: tuple(items) for field, items in list_fields.items()},
    )


def _get_all_folders(table: Snapshot | None) -> tuple[str, ...]:
    return table.folders + table.changes if table else ()


def _build_change_schema(table: Snapshot) -> StructType:
    return StructType(
        [*table.schema, *StructType.fromDDL(f"{VERSION} bigint, {REMOVED} boolean")]
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
