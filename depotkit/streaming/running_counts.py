"""Counts over a latest-state table, kept current by what each batch changes.

Every changed key takes one from the count it was in and adds one to the count
it is in now. A batch stores only these differences, under its own id, so a
replayed batch replaces its own and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.operators.latest import latest_by_key
from depotkit.streaming.batches import BatchAppendTable
from depotkit.streaming.upsert import LatestStateTable


class KeptCounts:
    """Number of keys of ``table`` per value of the column ``by``."""

    def __init__(self, table: LatestStateTable, root: str, by: str, name: str = "items"):
        self.table, self.by, self.name = table, by, name
        self.changes = BatchAppendTable(table.spark, root)

    def _count(self, rows: DataFrame, one: int = 1) -> DataFrame:
        return rows.select(self.by, F.lit(one).cast("long").alias(self.name))

    def _store(self, ones: DataFrame, number: int) -> None:
        self.changes.write(ones.groupBy(self.by).agg(F.sum(self.name).alias(self.name)).where(F.col(self.name) != 0), number)

    def seed(self) -> None:
        """Count the table's starting content, once."""
        if not self.changes.batches():
            self._store(self._count(self.table.before(0)), 0)

    def apply(self, batch_id: int) -> None:
        """Store what a batch changed. Of the table, only rows of the batch's
        keys are compared."""
        keys, order = self.table.keys, self.table.order
        new = self.table.delta(batch_id)
        old = self.table.before(batch_id).join(new.select(*keys), keys, "left_semi")
        before = latest_by_key(old, keys, order)
        after = latest_by_key(old.unionByName(new.select(*old.columns)), keys, order)
        self._store(self._count(before, -1).unionByName(self._count(after)), batch_id + 1)

    def read(self) -> DataFrame:
        """The counts as they stand; values that no key has any more are gone."""
        return (self.changes.read().groupBy(self.by).agg(F.sum(self.name).alias(self.name))
                    .where(F.col(self.name) > 0))
