"""A latest-state table kept current from a stream (upsert on plain Parquet).

Parquet has no in-place update, so each micro-batch appends one *delta*:
the batch reduced to one row per key. Reads collapse the newest *base*
version with the deltas written after it, taking per key the row with the
greatest order tuple. Compaction folds the deltas into a new base version
and switches readers to it. A batch costs its own size, never the table's,
and a replayed batch overwrites its own delta, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


from depotkit.operators.latest import latest_by_key
from depotkit.sources import storage
from depotkit.sources.tables import VersionedTable


class LatestStateTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 order: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.order, self.columns = list(keys), list(order), list(columns)
        self.base = VersionedTable(spark, f"{self.root}/base")
        self.delta_root = f"{self.root}/delta"

    def _cols(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.order, *self.columns]))

    def seed(self, df: DataFrame) -> None:
        """Starting content: base version 0 (includes no batch)."""
        self.base.write(latest_by_key(df.select(*self._cols()), self.keys, self.order), version=0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch as a delta of one row per key."""
        reduced = latest_by_key(batch.select(*self._cols()), self.keys, self.order)
        reduced.write.mode("overwrite").parquet(f"{self.delta_root}/batch={batch_id}")

    def _delta_ids(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in storage.list_children(self.spark, self.delta_root)
                      if n.startswith("batch=") and storage.exists(
                          self.spark, f"{self.delta_root}/{n}/_SUCCESS"))

    def _pending(self, upto: int | None = None) -> tuple[DataFrame | None, int]:
        # base version v holds every delta below v; a compaction for batch b
        # builds from a base that includes no delta past b, so replaying it
        # never reads the version it rewrites
        versions = [v for v in self.base.versions() if upto is None or v <= upto]
        if not versions:
            raise FileNotFoundError(f"no base version under {self.root}")
        v = versions[-1]
        rows = self.spark.read.parquet(self.base.path(v))
        ids = [i for i in self._delta_ids() if i >= v and (upto is None or i <= upto)]
        if ids:
            deltas = self.spark.read.parquet(*[f"{self.delta_root}/batch={i}" for i in ids])
            rows = rows.unionByName(deltas.select(*rows.columns))
        return rows, v

    def read(self) -> DataFrame:
        """The current table: base and later deltas collapsed per key."""
        rows, _ = self._pending()
        return latest_by_key(rows, self.keys, self.order)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of the table as it stood before a batch, not yet collapsed."""
        version = [v for v in self.base.versions() if v <= batch_id][-1]  # holds the deltas below it
        rows = self.spark.read.parquet(self.base.path(version))
        ids = [i for i in self._delta_ids() if version <= i < batch_id]
        return rows.unionByName(self.spark.read.parquet(*[f"{self.delta_root}/batch={i}" for i in ids])) if ids else rows

    def delta(self, batch_id: int) -> DataFrame:
        """What a batch brought: one row per key."""
        return self.spark.read.parquet(f"{self.delta_root}/batch={batch_id}")

    def compact(self, batch_id: int) -> None:
        """Fold deltas up to ``batch_id`` into base version ``batch_id + 1``."""
        rows, _ = self._pending(upto=batch_id)
        self.base.write(latest_by_key(rows, self.keys, self.order), version=batch_id + 1,
                        order_by=self.keys)


def stream_upsert_latest(stream: DataFrame, table: LatestStateTable, checkpoint: str,
                         compact_every: int = 20, available_now: bool = True,
                         every: str | None = None, after_batch: Callable[[int], None] | None = None):
    """Keep ``table`` current from ``stream``; compaction every
    ``compact_every`` batches. ``after_batch`` runs once a batch is in the
    table, again if the batch is replayed. Returns the started query."""
    from depotkit.streaming.batches import micro_batch_sink

    def step(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)
        if after_batch:
            after_batch(batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(batch_id)

    return micro_batch_sink(stream, step, checkpoint, every=every, available_now=available_now)
