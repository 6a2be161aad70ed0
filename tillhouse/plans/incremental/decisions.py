"""Deduplicate delivered records by key, both within a batch and against earlier batches.

The winning record for each key is kept in a state table, with cancellations as tombstones. Duplicates and late
records that have already been superseded can therefore be detected and ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import all_not_null
from tillhouse.operators.winners import OrderColumns, first_per_key, last_per_key
from tillhouse.session import materialize
from tillhouse.warehouse.store import Snapshot, Warehouse

NEW, AMEND, CANCEL = "new", "amend", "cancel"
ARRIVAL_ORDER = ("received_at", "message_id")
ALL_COLUMNS = ("*",)


class MergeResult(NamedTuple):
    """The result of merging a batch of records into a state table.

    Attributes:
        made: the incoming records that are now current for their key.
        overruled: the previous state records that they supersede.
        snapshot: the staged state table, to be committed together with the resulting changes.
    """

    made: DataFrame
    overruled: DataFrame
    snapshot: Snapshot


@dataclass(frozen=True, eq=False)
class DedupRule:
    """A rule that keeps one record per `key`: the highest by `order`, or the lowest if `lowest` is set."""

    key: list[str]
    order: OrderColumns
    lowest: bool = False

    def winners(self, records: DataFrame) -> DataFrame:
        """Return the winning record for each non-null key."""
        deduplicate = first_per_key if self.lowest else last_per_key
        return deduplicate(
            records.filter(all_not_null(*self.key)), self.key, self.order
        )

    def decide(
        self,
        records: DataFrame,
        warehouse: Warehouse,
        state_table: str,
        remember: Sequence[str] = ALL_COLUMNS,
    ) -> MergeResult:
        """Merge records into `state_table`, which stores the columns listed in `remember`.

        Only records with a new key, or that supersede the stored record, are written.
        """
        updates = materialize(self.winners(records))
        existing = warehouse.read_like(
            state_table, updates.select(*remember), among=updates.select(self.key)
        )
        if state_table in warehouse:
            rank = F.struct(*self.order)
            existing_rank = F.col("_known")
            should_apply = existing_rank.isNull() | (
                rank < existing_rank if self.lowest else rank > existing_rank
            )
            candidates = updates.join(
                existing.select(*self.key, rank.alias("_known")), self.key, "left"
            )
            updates = materialize(candidates.filter(should_apply).to(updates.schema))
        snapshot = warehouse.stage_changes(
            state_table, self.key, updates.select(*remember)
        )
        return MergeResult(
            updates, existing.join(updates, self.key, "left_semi"), snapshot
        )


def stands() -> Column:
    """Return a predicate that is true for messages that do not cancel their order line."""
    return F.col("kind") != CANCEL


def decide(
    messages: DataFrame,
    warehouse: Warehouse,
    state_table: str,
    remember: Sequence[str] = ALL_COLUMNS,
) -> MergeResult:
    """Merge the latest new, amend or cancel message for each order line into `state_table`."""
    change_messages = messages.filter(F.col("kind").isin(NEW, AMEND, CANCEL))
    return DedupRule(["row_index"], ARRIVAL_ORDER).decide(
        change_messages, warehouse, state_table, remember
    )
