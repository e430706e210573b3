"""Micro-batch plumbing: sources, triggers, checkpoints and idempotent sinks.

Every sink below is keyed by the micro-batch id: a batch replayed after a
failure (written, but not yet committed to the checkpoint) overwrites what
its first attempt wrote, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotkit.sources import storage
from depotkit.sources.tables import VersionedTable


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream; each micro-batch takes about
    ``max_bytes`` bytes of files, or else at most ``max_files`` files (the
    intake cap; Spark accepts one of the two). A single-file table is
    streamed from its folder, filtered to that file's name. Files are read
    whatever their age: by default Spark skips a file that is a week older
    than the newest one seen, however late it lands."""
    r = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes:
        r = r.option("maxBytesPerTrigger", str(max_bytes))
    elif max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if any(ch in path for ch in "*?[") or storage.is_dir(spark, path):
        return r.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return r.option("pathGlobFilter", name).parquet(folder)


DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # stores set megabytes of disk aside before they need them, which adds up over many partitions
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks and in
    the checkpoint, so it may outgrow memory."""
    before = {k: spark.conf.get(k, None) for k in DISK_STATE}
    for k, v in DISK_STATE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def checkpoint_location(root: str, app: str, source: str, version: int = 1) -> str:
    """Checkpoint folder named by application, source and version: bumping
    the version starts the query afresh instead of resuming."""
    return f"{root.rstrip('/')}/{app}/{source}/v{version}"


def micro_batch_sink(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                     every: str | None = None, available_now: bool = False,
                     output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` for every non-empty micro-batch.

    ``every`` sets a processing-time trigger (for example ``"5 seconds"``);
    ``available_now`` processes what is available, in capped batches, then
    stops. The checkpoint makes a restart resume where the last committed
    batch ended. The result of an aggregation (any mode but append) is kept
    while ``fn`` runs, so reading it twice doesn't run the aggregation twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if output_mode == "append":
            if not batch.isEmpty():
                fn(batch, batch_id)
            return
        batch.persist()
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    w = (stream.writeStream.foreachBatch(run).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    return w.start()


def run_until_done(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> None:
    """Process everything available now, then return."""
    q = micro_batch_sink(stream, fn, checkpoint, available_now=True, output_mode=output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


class BatchAppendTable:
    """An append-only table written one folder per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()) -> None:
        out = df.sortWithinPartitions(*order_by) if order_by else df
        out.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")

    def batches(self) -> list[str]:
        return sorted(n for n in storage.list_children(self.spark, self.root)
                      if n.startswith("batch=") and storage.exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def read(self, schema: StructType | None = None) -> DataFrame:
        names = self.batches()
        if not names:
            if schema is None:
                raise FileNotFoundError(f"no batches under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[f"{self.root}/{n}" for n in names])


def upsert_by_batch(table: VersionedTable, updates: DataFrame, keys: Sequence[str],
                    batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and add new ones,
    as version ``batch_id + 1`` built from the latest version up to
    ``batch_id``; a replayed batch rebuilds the same version."""
    before = [v for v in table.versions() if v <= batch_id]
    if before:
        prev = table.spark.read.parquet(table.path(before[-1]))
        kept = prev.join(updates.select(*keys), list(keys), "left_anti").select(*updates.columns)
        merged = kept.unionByName(updates)
    else:
        merged = updates
    table.write(merged, version=batch_id + 1)
