"""Exact distinct counts that can be merged: one bitmap per period and column.

Every distinct value gets a number, and a period's values are bits. The union
of any periods is a bitwise OR, so a count over them reads no records again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotkit.sources.tables import VersionedTable

VALUE = ["column_name", "value"]


class DistinctStore:
    """Bitmaps of the distinct values of some columns per day, with the
    numbers of the values, as tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.numbers = VersionedTable(spark, f"{root.rstrip('/')}/numbers")
        self.bitmaps = VersionedTable(spark, f"{root.rstrip('/')}/bitmaps")

    def add(self, df: DataFrame, day: Column, columns: Sequence[str]) -> None:
        """Put the days of ``df`` into the store. A day that is there already
        keeps its values and gains those of ``df``, so the same rows can be
        added again. NULLs don't count; rows without a day are left out.

        Values known from earlier days keep their numbers. New ones are
        numbered without gaps within each task's share, so bitmaps stay dense."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in columns]))
        seen = (df.select(day.alias("day"), pairs.alias("pair")).select("day", "pair.*")
                  .where("day IS NOT NULL AND value IS NOT NULL").distinct())
        known = self.numbers.read("column_name string, value string, generation int, number long")
        generation = (self.numbers.latest() if self.numbers.latest() is not None else -1) + 1
        new = (seen.select(*VALUE).distinct().join(known, VALUE, "left_anti")
                   .select(*VALUE, F.lit(generation).alias("generation"), F.monotonically_increasing_id().alias("number")))
        self.numbers.write(known.unionByName(new))
        bits = (seen.join(self.numbers.read(), VALUE)
                    .groupBy("day", "column_name", "generation", F.bitmap_bucket_number("number").alias("bucket"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
        before = self.bitmaps.read("day date, column_name string, generation int, bucket long, bits binary")
        merged = before.unionByName(bits).groupBy("day", "column_name", "generation", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"))
        self.bitmaps.write(merged)

    def count_ranges(self, first: str, last: str, columns: Sequence[str]) -> DataFrame:
        """Distinct values of each column (``uniq_<column>``) for every range
        of days from ``first`` to ``last``, both ends included.

        Each start day collects the bits of one day after the other. A bucket's
        bitmaps are shuffled once, then serve all start days."""
        start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
        growing = Window.partitionBy("column_name", "generation", "bucket", "from_date").orderBy("day")
        held = (self.bitmaps.read().where(F.col("day").between(start, end))
                    .repartition("column_name", "generation", "bucket")
                    .withColumn("from_date", F.explode(F.sequence(start, F.col("day"))))
                    .select("column_name", "from_date", "day",
                            F.bitmap_count(F.bitmap_or_agg("bits").over(growing.rowsBetween(Window.unboundedPreceding, 0))).alias("n"),
                            F.coalesce(F.lead("day").over(growing), F.date_add(end, 1)).alias("until")))
        counts = (held.withColumn("to_date", F.explode(F.sequence("day", F.date_sub("until", 1))))
                      .groupBy("from_date", "to_date")
                      .agg(*[F.sum(F.when(F.col("column_name") == c, F.col("n"))).alias(f"uniq_{c}") for c in columns]))
        ranges = (self.bitmaps.spark.range(1).select(F.explode(F.sequence(start, end)).alias("from_date"))
                      .withColumn("to_date", F.explode(F.sequence("from_date", end))))
        return ranges.join(counts, ["from_date", "to_date"], "left").na.fill(0)
