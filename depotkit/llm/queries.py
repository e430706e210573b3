"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns its operator's result for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotkit.llm.best_fit import pack_documents
from depotkit.llm.code_search import nearest_codes
from depotkit.llm.exact_duplicates import exact_duplicates
from depotkit.llm.fixed_windows import cut_into_windows
from depotkit.llm.language import identify_languages, learn_languages
from depotkit.llm.license_scan import scan_licenses
from depotkit.llm.mixing import mixing_schedule
from depotkit.llm.near_duplicates import near_duplicate_groups
from depotkit.llm.periodic_runs import collapse_runs
from depotkit.llm.repeated_passages import drop_repeated_passages
from depotkit.llm.repeated_strings import drop_repeated_strings
from depotkit.llm.url_filter import declared_aliases, judge_pages

# Host, start of the path and verdict of the rules for pages
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, by a
    hash of their id, is held out of the training sample, so accuracy can be
    measured on it."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).withColumn("held_out", held_out)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into matrices of whole sequences."""
    return pack_documents(documents(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal one that stays."""
    return exact_duplicates(documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: sets of four-word
    shingles that agree to 85 percent, directly or through others."""
    return near_duplicate_groups(documents(spark, data_dir), size=4, percent=85)


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences,
    with a checksum of each piece's ids in their place."""
    pieces = cut_into_windows(documents(spark, data_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule that evens out the sources as far as four passes over the
    smallest ones allow."""
    return mixing_schedule(documents(spark, data_dir), max_repeats=4.0)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by the bits of
    their signs."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_codes(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))


def repeating_runs(docs: DataFrame) -> DataFrame:
    """Number of repeating runs in every document, the longest one, and
    digests of all runs and of the text that keeps one round of each."""
    found = collapse_runs(docs)
    longest = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> CASE
        WHEN best IS NULL OR r.length > best.length THEN r
        WHEN r.length = best.length AND (r.start, r.period) < (best.start, best.period) THEN r ELSE best END)""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return (found.withColumn("longest", longest)
                 .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                         F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that
    stand elsewhere too, as sizes and a digest."""
    left = drop_repeated_strings(documents(spark, data_dir), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, cut: n + cut.end - cut.start)
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page; blocks reach the other
    addresses that pages declare."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_pages(pages, spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"), declared_aliases(pages))
