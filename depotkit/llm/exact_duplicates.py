"""Exact duplicates, found by a stream that never forgets a text.

The stream keeps one state row per distinct text for good: its digest, the
identifier of the row that stays and the file that holds it. State lives on
the executors' disks (RocksDB) and in the checkpoint, so it outgrows memory
and survives a lost executor. A digest that several rows share only counts
after the bytes of each row are compared with those of the row that stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotkit.llm.text import ascii_lower
from depotkit.session import fresh_path, passing_tables, stored
from depotkit.sources.storage import exists
from depotkit.streaming.batches import file_stream, state_on_disk


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", store: str | None = None,
                     earlier: DataFrame | None = None, delivery: str | None = None, digest_bytes: int = 32) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    Texts are compared with A-Z lower-cased; NULL counts as empty. Exactly
    one row of each text is kept, also among repeated ids; a row without an
    id stays only if no row with one has its text. Other columns are ignored.

    ``store`` is a folder for the stream's state. Calling again with the same
    folder takes ``docs`` as further documents and compares them with all
    that came before, whose rows ``earlier`` must hold for the byte check.
    Give each such call the name of its ``delivery``: a job that is repeated
    with the same name then counts its documents once.
    ``digest_bytes`` of the SHA-256 digest key the state; texts that only
    share a digest are told apart by their bytes.
    """
    spark = docs.sparkSession
    store = store or fresh_path(spark, "exact-duplicates")
    rows = _rows(docs, id_col, text_col, digest_bytes)
    landed = f"{store}/landed/{delivery or uuid.uuid4().hex}"
    if not exists(spark, f"{landed}/_SUCCESS"):
        rows.drop("text").withColumn("row", F.monotonically_increasing_id()).write.mode("append").parquet(landed)
    new = spark.read.parquet(landed)
    groups = stored(_remember(spark, store, new.schema), "exact-groups")

    seen = rows if earlier is None else rows.unionByName(_rows(earlier, id_col, text_col, digest_bytes))
    shared = groups.where("size > 1").select("key", "keeper")
    with passing_tables(spark) as passing:
        hits = passing(seen.join(shared, "key").select(
            "key", "text", F.expr("id <=> keeper.id AND file = keeper.file").alias("stays")), "exact-hits")
        expected = passing(hits.where("stays").groupBy("key").agg(F.first("text").alias("expected")), "exact-expected")
        # stored before it is reduced: Spark splits a text with very many copies only if no grouping by key follows the join
        differing = stored(hits.join(expected, "key").where("text != expected").select("key"), "exact-differing")

    found = new.join(groups, "key").select(
        "key", "id", F.col("keeper.id").alias("keep_id"), F.col("size").alias("group_size"),
        F.expr("keeper <=> struct(id, file, row)").alias("kept"), "sha")
    if not differing.isEmpty():
        clashes = stored(differing.distinct(), "exact-clashes")
        found = found.join(clashes, "key", "left_anti").unionByName(_by_text(rows, seen, clashes))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest id."""
    found = stored(exact_duplicates(docs, id_col, text_col), "exact-found")
    # a repeated row shares id and text with the one that stays, so the join alone can't tell them apart
    kept = stored(found.groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
                       .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where("_kept"), "exact-kept")
    sha = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    joined = docs.withColumn("_text_sha", sha).join(
        kept, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_sha") == F.col("_sha")))
    once = joined.where("_rows = 1").select(*docs.columns)
    return once.unionByName(joined.where("_rows > 1").dropDuplicates(["_id", "_sha"]).select(*docs.columns))


def _rows(docs: DataFrame, id_col: str, text_col: str, digest_bytes: int) -> DataFrame:
    """Id, file, digest and compared text of every row."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return (docs.select(F.col(id_col).alias("id"), F.input_file_name().alias("file"), text.alias("text"))
                .withColumn("sha", F.unhex(F.sha2("text", 256)))
                .withColumn("key", F.substring("sha", 1, digest_bytes)))


def _remember(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Run the stream over the newly landed digests and return each text's
    latest state: ``keeper`` (id, file and row that stays) and ``size``."""
    with state_on_disk(spark):
        state = file_stream(spark, f"{store}/landed/*", schema).groupBy("key").agg(
            F.max(F.struct("id", "file", "row")).alias("keeper"), F.count("*").alias("size"))
        query = (state.writeStream.outputMode("update").option("checkpointLocation", f"{store}/state")
                      .foreachBatch(lambda batch, k: batch.write.mode("overwrite").parquet(f"{store}/groups/batch={k}"))
                      .trigger(availableNow=True).start())
    query.awaitTermination()
    changed = spark.read.parquet(f"{store}/groups")
    return changed.groupBy("key").agg(F.max_by(F.struct("keeper", "size"), "batch").alias("last")).select("key", "last.*")


def _by_text(rows: DataFrame, seen: DataFrame, clashes: DataFrame) -> DataFrame:
    """The same result for texts whose digests clash, grouped by the text itself."""
    own = stored(rows.join(clashes, "key").withColumn("row", F.monotonically_increasing_id()), "exact-clashing")
    group = seen.join(clashes, "key").groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    first = own.groupBy("text", "id").agg(F.max("row").alias("last_row"))
    return (own.join(stored(group, "exact-texts"), "text")
               .join(first.withColumnRenamed("id", "same_id"), ["text"])
               .where("id <=> same_id")
               .select("key", "id", "keep_id", "group_size",
                       F.expr("id <=> keep_id AND row = last_row").alias("kept"), "sha"))
