"""External databases through Spark's JDBC source and sink.

Reads can be split over a numeric column so that many tasks read in
parallel. The sync writes the rows to a staging table in parallel and then
applies one ``MERGE`` in a single transaction on the database: the target
changes all at once or, on failure, not at all. No row passes through the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, query: str, properties: Mapping[str, str],
                split: tuple[str, int, int, int] | None = None) -> DataFrame:
    """The result of ``query`` as a DataFrame. ``split`` is
    ``(column, lower, upper, partitions)``: the read is cut into that many
    ranges of ``column``, each read by its own task."""
    r = spark.read.format("jdbc").option("url", url).options(**properties)
    r = r.option("dbtable", f"({query}) q")
    if split:
        col, lo, hi, n = split
        r = (r.option("partitionColumn", col).option("lowerBound", str(lo))
              .option("upperBound", str(hi)).option("numPartitions", str(n)))
    return r.load()


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
              column_types: str | None = None) -> None:
    """Append a batch to a table; ``column_types`` declares column types
    for a table the write creates (for example string keys as VARCHAR)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("append").save()


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """SQL ``MERGE`` of ``staging`` into ``target`` on ``keys``."""
    def q(c: str) -> str:
        return '"' + c.replace('"', '""') + '"'
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in keys)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_sync(df: DataFrame, url: str, target: str, keys: Sequence[str],
              properties: Mapping[str, str], staging: str | None = None,
              column_types: str | None = None) -> None:
    """Upsert ``df`` into ``target`` on ``keys`` in one transaction.

    The rows go to ``staging`` (replaced) by parallel JDBC writes; the
    ``MERGE`` then runs in one transaction opened from the driver, which
    only sends the statement. Values never appear in SQL text.
    """
    staging = staging or f"{target}_staging"
    w = (df.write.format("jdbc").option("url", url).option("dbtable", staging)
         .option("truncate", "true").options(**properties))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("overwrite").save()
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(merge_statement(target, staging, keys, df.columns))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
