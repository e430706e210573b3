"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day and hour boundaries, adaptive
# re-planning (partition coalescing and skew splitting for joins).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "depotkit",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the session settings that change results (time zone) or plans."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and topics that jobs write.

    It is the folder named by ``spark.checkpoint.dir``. On a cluster that
    setting must name shared storage and is required. Only a local session
    without it gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write tables there")
        app = sc.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="depotkit-")
            _LOCAL_ROOTS[app] = root
            sc.setCheckpointDir(root + "/rdd-checkpoints")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one run of a job."""
    return f"{work_root(spark)}/depotkit/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, spare_disk: bool = False) -> DataFrame:
    """Write ``df`` once as a table under the work root and return a reader
    of it. The plan behind it ends there: a lost executor re-reads files
    instead of recomputing, and adaptive execution knows the table's size.

    ``spare_disk`` is for large texts: the table is packed more tightly, and
    the shuffle files behind it go as soon as it is written, not when the
    driver next collects its garbage."""
    path = fresh_path(df.sparkSession, name)
    if spare_disk:
        _write_sparing_disk(df, path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_sparing_disk(df: DataFrame, path: str) -> None:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``stored`` for tables that are needed only inside the block.
    They are deleted at its end, so nothing that is still to run may read them."""
    made = []

    def passing(df: DataFrame, name: str) -> DataFrame:
        made.append(fresh_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield passing
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder
    when no checkpoint directory is set yet."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
