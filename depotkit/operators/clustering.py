"""Lay out a table so that filters on either of two columns read few files."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, first: str, second: str, files: int, bits: int = 8) -> DataFrame:
    """``df`` in ``files`` partitions, along a curve through both columns.

    Each column is cut into up to 2^``bits`` steps of about equal numbers of
    rows. The steps' bits alternate in the sort key, so rows near in both
    columns lie together and each file covers a small part of either. Both
    columns are numbers or timestamps; rows with a NULL come first.
    """
    steps, key = 1 << bits, F.lit(0)
    ranked = df
    for k, column in enumerate((first, second)):
        value = f"_v{k}"
        ranked = ranked.withColumn(value, F.col(column).cast("double"))
        cuts = sorted(set(ranked.approxQuantile(value, [i / steps for i in range(1, steps)], 0.2 / steps)))
        ranked = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=value, outputCol=f"_s{k}",
                            handleInvalid="keep").transform(ranked)
        step = F.coalesce(F.when(F.col(value).isNotNull(), F.col(f"_s{k}")), F.lit(0)).cast("long")
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), 2 * bit + 1 - k)
    return (ranked.withColumn("_key", key).repartitionByRange(files, "_key").sortWithinPartitions("_key", first, second)
                  .select(*df.columns))
