"""Dimension files loaded into tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotkit.sources.tables import VersionedTable


def load_dimension(spark: SparkSession, path: str, schema: StructType, table_root: str,
                   fmt: str = "csv", header: bool = True) -> DataFrame:
    """Read a dimension file with ``schema`` (nothing inferred, trimmed or
    deduplicated) and write it as the next version of the table at
    ``table_root``, replacing the earlier load for readers. Returns the
    table as loaded."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # values that do not parse under the schema are an error, not NULL
        df = reader.option("header", str(header).lower()).option("mode", "FAILFAST").csv(path)
    else:
        df = reader.format(fmt).load(path)
    table = VersionedTable(spark, table_root)
    table.write(df.select(*[f.name for f in schema.fields]))
    return table.read()
