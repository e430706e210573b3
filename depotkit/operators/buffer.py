"""Reading a table together with rows still waiting in its landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"


def read_through_buffer(flushed: DataFrame, landing: DataFrame) -> DataFrame:
    """Flushed rows and landed-but-not-yet-flushed rows, each exactly once.

    Flushed rows carry the landing file they came from (``_source_file``);
    pending rows are the landing rows whose file is not among them. The set
    of flushed file names has one row per landing file, not per row.
    """
    landed = landing.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    done = flushed.select(SOURCE_FILE).distinct()
    pending = landed.join(done, SOURCE_FILE, "left_anti")
    return flushed.unionByName(pending.select(*flushed.columns))
