"""A keyed table for streaming upserts, with write cost proportional to the number of changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.operators.grouping import last_per_group
from stationmart.schemas import BOOLEAN, LONG, schema
from stationmart.sources.tables import Table

DELETED = "deleted"


class UpsertTable:
    """A merge-on-read table in which changes from recent deliveries take precedence over the `base` table.

    Every delivery has late reports for old dates, so rewriting the affected partitions each time would
    rewrite nearly the whole table. Changes are compacted into `base` only every `fold_every` deliveries.
    """

    def __init__(self, base: Table, key: Sequence[str], fold_every: int):
        self.base = base
        self.key = list(key)
        self.fold_every = fold_every
        change_schema = schema(base.schema, deleted=BOOLEAN, delivery=LONG)
        self.recent = Table(
            base.root,
            f"{base.name}_recent",
            change_schema,
            ("delivery", *base.partition_by),
            regroup=False,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._overlay(self.base.read(), self.recent.read())

    def read_before(self, delivery: int) -> DataFrame:
        """Return the snapshot from before the in-progress delivery, even on replay. Intended for the writer."""
        self.base.finish_merge()
        return self._overlay(self.base.read(), self._changes_before(delivery))

    def upsert(self, changes: DataFrame, delivery: int) -> None:
        """Upsert one row per key, deleting keys whose `deleted` column is true. Idempotent per delivery."""
        flagged_df = (
            changes
            if DELETED in changes.columns
            else changes.withColumn(DELETED, F.lit(False))
        )
        self.recent.partition(delivery).write(flagged_df)
        prior_deliveries = sorted(
            n for n in map(int, self.recent.partition_values()) if n < delivery
        )
        if len(prior_deliveries) >= self.fold_every:
            self.base.merge(self._changes_before(delivery), self._overlay)
            # Delete oldest first so that an interrupted cleanup cannot leave stale changes overriding the base.
            for compacted_delivery in prior_deliveries:
                self.recent.partition(compacted_delivery).clear()

    def _changes_before(self, delivery: int) -> DataFrame:
        return self.recent.read().filter(F.col("delivery") < delivery)

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*base_df.columns, DELETED) if name not in self.key
        ]
        latest_df = last_per_group(
            changes, self.key, ["delivery"], value_columns
        ).filter(~F.col(DELETED))
        unchanged_df = base_df.join(changes, self.key, "left_anti")
        return unchanged_df.unionByName(latest_df.drop(DELETED)).select(
            *base_df.columns
        )
