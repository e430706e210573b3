"""Number rows in order without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotkit.session import stored


def numbered(df: DataFrame, order_by: Sequence[str], within: Sequence[str] = (), name: str = "position") -> DataFrame:
    """``df`` with each row's place from 1 on in the order of ``order_by``,
    among the rows that agree in ``within``.

    The rows are sorted over all partitions and stored. A row's number is its
    place in its own partition plus what earlier partitions hold of its group,
    so a group may span any number of them. Rows equal in all order columns are
    numbered in any order.
    """
    columns = list(dict.fromkeys([*within, *order_by]))
    rows = stored(df.repartitionByRange(*columns).sortWithinPartitions(*columns)
                    .withColumn("_part", F.spark_partition_id())
                    # the lower 33 bits count the rows of a partition
                    .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "numbered")
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*within, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
                 .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                 .select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_part").alias("_own"), "_before"))
    same = F.col("_part") == F.col("_own")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(parts, same).select(*df.columns, (F.col("_before") + F.col("_at")).alias(name))
