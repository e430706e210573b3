"""From raw documents to training sequences, in stages that each rest on a
stored table.

``run(spark, data_dir)`` takes ``documents`` through all stages. A stage is a
function of the session, the documents that the stage before it kept, and the
folder of the tables; all but the last return rows with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotkit.llm.exact_duplicates import drop_exact_duplicates
from depotkit.llm.fixed_windows import cut_into_windows
from depotkit.llm.language import keep_known_languages, learn_languages
from depotkit.llm.mixing import mix_documents
from depotkit.llm.near_duplicates import keep_one_of_each_group
from depotkit.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: without letters, or undecided."""
    return keep_known_languages(docs, learn_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each set of equal documents."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their
    five-word shingles."""
    return keep_one_of_each_group(docs, size=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to four times, so that large
    sources weigh less, and put all in mixed order. No document is lost."""
    return mix_documents(docs, max_repeats=4.0)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut all documents into training sequences."""
    return cut_into_windows(docs)


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
