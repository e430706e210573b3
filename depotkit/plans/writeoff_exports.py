"""Write-off records in other shapes: facts with dimensions, and an export in
which employees have pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotkit.plans.writeoffs import writeoffs
from depotkit.session import fresh_path
from depotkit.sources.tables import VersionedTable

# Pairs of id and name that describe one kind of thing
NAMED = {
    "employee": [("employee_id", "employee_name"), ("employee_id_writeoff", "employee_name_writeoff")],
    "place": [("place_cod", "place_name")],
    "warehouse": [("wh_id", "wh_name"), ("wh_id_writeoff", "wh_name_writeoff")],
}
NAMES = [name for pairs in NAMED.values() for _, name in pairs]


def writeoff_dimensions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The employees, places and warehouses of all write-offs, one name per id:
    the most frequent one, ties by binary order. The dimensions are stored by
    kind under ``root``, beside the records without names."""
    root = root or fresh_path(spark, "writeoff_dimensions")
    records = writeoffs(spark, data_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(i).alias("id"), F.trim(n).alias("name"))
                                for kind, own in NAMED.items() for i, n in own]))
    names = (records.select(pairs.alias("p")).select("p.*").where("id > 0")
                    .groupBy("kind", "id", "name").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("name") != "", F.struct(-F.col("n"), F.col("name").alias("name"))))
    dimensions = VersionedTable(spark, f"{root}/dimensions")
    dimensions.write(names.groupBy("kind", "id").agg(best["name"].alias("name"), F.sum("n").alias("uses")), partition_by=["kind"])
    VersionedTable(spark, f"{root}/facts").write(records.drop(*NAMES))
    return dimensions.read().select("kind", "id", "name", "uses")


WRITEOFF_DIMENSIONS_SQL = f"""
WITH p AS ({" UNION ALL ".join(f"SELECT '{kind}' AS kind, {i} AS id, trim({n}, ' ') AS name FROM shk_writeoffs"
                               for kind, own in NAMED.items() for i, n in own)}),
n AS (SELECT kind, id, name, count(*) AS n FROM p WHERE id > 0 GROUP BY ALL)
SELECT kind, id, first(name ORDER BY n DESC, encode(name)) FILTER (WHERE name <> '') AS name, sum(n) AS uses FROM n GROUP BY 1, 2
"""


def pseudonym(value: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text by its two padded keys."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def writeoff_share_export(spark: SparkSession, data_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """All write-off records with pseudonyms for the employees' ids and without
    their names, stored at ``root``.

    An id has the same pseudonym in every export with the same ``secret``, and
    only who holds the secret can tell which. Without one, a random secret is
    used once. The secret reaches the tasks as a row of data, so neither query
    plans nor logs show it."""
    key = (secret or secrets.token_hex(32)).encode()
    if len(key) > 64:
        raise ValueError("the secret must not be longer than 64 bytes")
    key = key.ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "_inner binary, _outer binary")
    records = writeoffs(spark, data_dir).crossJoin(F.broadcast(pads))  # one row
    for column in ("employee_id", "employee_id_writeoff"):
        new = column.replace("_id", "_key")
        records = records.withColumn(new, F.when(F.col(column) > 0, pseudonym(F.col(column), F.col("_inner"), F.col("_outer"))))
    table = VersionedTable(spark, root or fresh_path(spark, "writeoff_share"))
    table.write(records.select("dt_last", "shk_id", "wbsticker_id", "employee_key", "state_id", "place_cod", "wh_id", "tare_id",
                               "employee_key_writeoff", "wh_id_writeoff", "lostreason_id", "place_name", "wh_name", "wh_name_writeoff"))
    return table.read()
