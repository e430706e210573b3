"""Streaming jobs over landing folders and logs: buffered ingest into a log
(few large appends), incremental views (apply a transform to new rows only)
and stream enrichment against a dimension re-read per batch."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotkit.operators.buffer import SOURCE_FILE
from depotkit.sources import storage
from depotkit.streaming.batches import BatchAppendTable, file_stream, micro_batch_sink

DEFAULT_FLUSH_BYTES = 128 * 1024 * 1024


def buffered_ingest(spark: SparkSession, landing: str, schema: StructType, log_root: str,
                    checkpoint: str, order_by: Sequence[str], every: str | None = None,
                    max_bytes: int = DEFAULT_FLUSH_BYTES, columns: Sequence[str] | None = None):
    """Flush landed files into the log in batches of about ``max_bytes``;
    with ``every`` the flush also runs on that time bound (a continuous
    query), otherwise everything available is flushed and the query stops.

    The log is created on the first flush; every flush is stored sorted by
    ``order_by`` under its batch id and keeps each row's landing file, so
    replays overwrite themselves and pending rows can be told apart.
    Returns the started query.
    """
    src = file_stream(spark, landing, schema, max_bytes=max_bytes)
    cols = list(columns) if columns else [f.name for f in schema.fields]
    src = src.select(*cols, F.col("_metadata.file_path").alias(SOURCE_FILE))
    log = BatchAppendTable(spark, log_root)
    return micro_batch_sink(src, lambda b, i: log.write(b, i, order_by=order_by), checkpoint,
                            every=every, available_now=every is None)


def incremental_view(spark: SparkSession, source: DataFrame, transform: Callable[[DataFrame], DataFrame],
                     target_root: str, checkpoint: str, created_at: _dt.datetime | None = None,
                     arrival: str | None = None, backfill: bool = False):
    """Apply ``transform`` to rows appended to ``source`` (a stream) and
    append its result to the target, batch by batch.

    Without ``backfill`` the view sees only rows that arrive after its
    creation: the creation point is recorded in the target folder once and
    rows whose ``arrival`` time is not later are never read. Returns the
    started query.
    """
    mark = f"{target_root.rstrip('/')}/_created"
    if not backfill:
        if storage.read_text(spark, mark) is None:
            at = created_at or _dt.datetime.now(_dt.timezone.utc)
            storage.write_text(spark, mark, at.strftime("%Y-%m-%d %H:%M:%S.%f"))
        since = _dt.datetime.fromisoformat(storage.read_text(spark, mark).strip()).replace(tzinfo=_dt.timezone.utc)
        source = source.where(F.col(arrival) > F.lit(since))
    target = BatchAppendTable(spark, f"{target_root.rstrip('/')}/rows")
    return micro_batch_sink(source, lambda b, i: target.write(transform(b), i), checkpoint,
                            available_now=True)


def stream_enrich(stream: DataFrame, parse: Callable[[DataFrame], DataFrame],
                  enrich: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                  table: BatchAppendTable, held: BatchAppendTable, checkpoint: str,
                  every: str | None = None):
    """For every non-empty micro-batch, ``enrich(parse(batch))`` gives the rows
    to append and the rows to hold back; both are written under the batch id.
    The parsed batch is kept for both writes, so no message is parsed twice.
    ``enrich`` is called per batch, so a dimension it reads is taken as it
    stands at that moment. Returns the started query."""
    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        try:
            rows, bad = enrich(parsed)
            table.write(rows, batch_id)
            held.write(bad, batch_id)
        finally:
            parsed.unpersist()

    return micro_batch_sink(stream, step, checkpoint, every=every, available_now=every is None)
