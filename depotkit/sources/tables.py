"""Table scans and table writes.

Tables are Parquet folders addressed by path (or catalog tables by name).
Appends keep duplicates, as an append-only log must; replacing writes go to a
new version folder so a reader never sees a half-written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotkit.sources import storage


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan a table folder, optionally projecting columns (pruned at the scan)."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def table_scan(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a catalog table such as ``layer.table``."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def insert_values(spark: SparkSession, rows: Sequence[Sequence], schema: StructType) -> DataFrame:
    """Literal rows given as text or Python values, cast by column to ``schema``.

    Text timestamps such as ``'2024-06-01 10:00:00'`` are read in the session
    time zone, as an ``INSERT ... VALUES`` into a typed table would.
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], as_text)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def log_append(df: DataFrame, path: str, order_by: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append rows to a log table, each file sorted by ``order_by``.

    Duplicates are kept. The folder is created on first append. Sorting
    within partitions (no global sort, no extra shuffle) gives each file
    tight min/max statistics on the key for data skipping.
    """
    w = df.sortWithinPartitions(*order_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_outcome(spark: SparkSession, root: str, value: str, schema: StructType) -> DataFrame:
    """The rows of one outcome in a table version stored with
    ``partition_by=["outcome"]`` (empty with ``schema`` if there are none).

    Jobs that accept some rows and set others aside store both in one pass
    and one commit this way, instead of computing the input twice."""
    path = f"{root}/outcome={value}"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[f.name for f in schema.fields])


def insert_select(df: DataFrame, path: str, target_columns: Sequence[str]) -> None:
    """Append a query result to a table, matching columns by position."""
    if len(df.columns) != len(target_columns):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(target_columns)}")
    df.toDF(*target_columns).write.mode("append").parquet(path)


class VersionedTable:
    """A table whose every rewrite goes to a new version folder.

    Readers take the highest committed version (one holding ``_SUCCESS``),
    so a failed or running rewrite never shows, and a rewrite may read the
    version it replaces.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in storage.list_children(self.spark, self.root):
            if name.startswith("v=") and storage.exists(
                    self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def write(self, df: DataFrame, version: int | None = None,
              order_by: Sequence[str] = (), sort_within: Sequence[str] = (),
              partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as a new version (default: latest + 1) and return it.
        ``order_by`` stores the table in that order across files (range
        partitioned); ``sort_within`` only sorts each file; ``partition_by``
        gives each value of these columns its own folder. Writing an
        existing version again replaces it, so a retried step with the same
        version number is idempotent."""
        if version is None:
            last = self.latest()
            version = 0 if last is None else last + 1
        out = df
        if order_by:
            out = out.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        elif sort_within:
            out = out.sortWithinPartitions(*sort_within)
        out.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(version))
        return version

    def read(self, schema: StructType | None = None) -> DataFrame:
        v = self.latest()
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(v))
