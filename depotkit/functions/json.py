"""JSON payloads: strict decoding of message values, encoding of rows as
messages, and record arrays for hand-off.

Decoding goes bytes -> UTF-8 text (``try_validate_utf8``: invalid bytes give
NULL, never replacement characters) -> a VARIANT (``try_parse_json``: text
that is not one complete JSON document gives NULL). Field types are read
from the VARIANT itself, so the text ``"12"`` is not taken for the number
12 and ``"yes"`` is not a boolean, and one bad field leaves the others
usable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotkit.operators.numbering import numbered

# VARIANT type names that count as each JSON type
JSON_TYPES = {
    "integer": ("TINYINT", "SMALLINT", "INT", "BIGINT"),
    "boolean": ("BOOLEAN",),
    "string": ("STRING",),
}
SPARK_TYPES = {"integer": "bigint", "boolean": "boolean", "string": "string"}


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text; NULL for NULL or invalid UTF-8; '' for zero length."""
    return F.try_validate_utf8(value.cast("string"))


def decode_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload`` (decoded text) and ``is_empty`` (value is NULL)."""
    return df.withColumn("payload", decode_utf8(F.col(value))) \
             .withColumn("is_empty", F.col(value).isNull())


def with_document(df: DataFrame) -> DataFrame:
    """Add ``_first``: the VARIANT of ``_text`` if that is one complete JSON
    document, else NULL.

    The text is parsed inside an array that a digest of the text closes.
    Text that isn't one complete document can't contain its own digest, so it
    never ends the array early unnoticed.
    """
    staged = df.withColumn("_mark", F.md5(F.col("_text").cast("binary")))
    staged = staged.withColumn(
        "_wrapped", F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(', "'), F.col("_mark"), F.lit('"]'))))
    complete = ((F.try_variant_get("_wrapped", "$[1]", "string") == F.col("_mark"))
                & F.try_variant_get("_wrapped", "$[2]", "variant").isNull())
    return staged.withColumn("_first", F.when(complete, F.try_variant_get("_wrapped", "$[0]", "variant")))


def json_array(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``items``: the elements of a text that is one complete
    JSON array, as VARIANTs; NULL for any other text."""
    staged = with_document(df.select(*keep, F.col(text).alias("_text")))
    is_array = F.schema_of_variant("_first").startswith("ARRAY<")
    return staged.select(*keep, F.when(is_array, F.try_variant_get("_first", "$", "array<variant>")).alias("items"))


def json_value(item: Column, name: str, json_type: str) -> Column:
    """A VARIANT object's field when it holds ``json_type``, else NULL."""
    field = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field).isin(*JSON_TYPES[json_type]),
                  F.try_variant_get(item, f"$.{name}", SPARK_TYPES[json_type]))


def with_json_fields(df: DataFrame, value: str, fields: Mapping[str, str],
                     keep: Sequence[str]) -> DataFrame:
    """Decode and parse a binary JSON payload once, in stages, keeping
    ``keep`` and adding ``_text`` (decoded text), ``_obj`` (the object or
    NULL) and ``_t_<field>`` (each field's VARIANT type name).

    Each stage is its own projection referenced by column, so the
    optimizer keeps one parse per payload instead of repeating it in every
    expression that inspects the result.
    """
    staged = with_document(df.select(*keep, F.col(value).alias("_value"), decode_utf8(F.col(value)).alias("_text")))
    staged = staged.withColumn(
        "_obj", F.when(F.schema_of_variant("_first").startswith("OBJECT<"), F.col("_first")))
    staged = staged.select(*keep, "_value", "_text", "_obj")
    return staged.select("*", *[F.schema_of_variant(F.variant_get("_obj", f"$.{n}", "variant"))
                                .alias(f"_t_{n}") for n in fields])


def staged_field(name: str, json_type: str) -> Column:
    """A field's value from :func:`with_json_fields` output when it holds
    ``json_type``, else NULL."""
    ok = F.col(f"_t_{name}").isin(*JSON_TYPES[json_type])
    return F.when(ok, F.try_variant_get("_obj", f"$.{name}", SPARK_TYPES[json_type]))


def staged_mistyped(name: str, json_type: str) -> Column:
    """True when a field is present, not null and of another JSON type."""
    t = F.col(f"_t_{name}")
    return t.isNotNull() & (t != "VOID") & ~t.isin(*JSON_TYPES[json_type])


def parse_json(df: DataFrame, value: str, fields: Mapping[str, str],
               keep: Sequence[str] = ()) -> DataFrame:
    """Typed fields of a binary JSON payload; ``fields`` maps name -> JSON
    type ('integer', 'boolean', 'string'). Extra fields are ignored; bad or
    absent fields are NULL."""
    return with_json_fields(df, value, fields, keep).select(
        *keep, *[staged_field(n, t).alias(n) for n, t in fields.items()])


def encode_json(df: DataFrame, columns: Sequence[str], keep_nulls: bool = True) -> DataFrame:
    """One message per row: ``key`` NULL and ``value`` the UTF-8 JSON object
    of ``columns`` (JSON null for NULL values when ``keep_nulls``)."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in columns]), opts).cast("binary").alias("value"))


def json_records(df: DataFrame, chunk_by: str, sort_by: str,
                 timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> DataFrame:
    """Rows as JSON arrays of objects, one array per ``chunk_by`` value,
    sorted by ``sort_by`` in binary order; timestamps as text in
    ``timestamp_format``. Returns ``chunk_by``, ``n_records`` and ``records``.

    An array holds one chunk's rows; choose a chunk key whose groups stay
    small (here: the groups of one loss reason).
    """
    keyed = df.select(F.col(chunk_by).alias("_chunk"), F.col(sort_by).alias("_sort"), _record(df, timestamp_format).alias("_rec"))
    grouped = keyed.groupBy("_chunk").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sort_array(F.collect_list(F.struct("_sort", "_rec"))).alias("_recs"))
    return grouped.select(F.col("_chunk").alias(chunk_by), "n_records",
                          F.to_json(F.transform("_recs", lambda x: x["_rec"]),
                                    {"ignoreNullFields": "false"}).alias("records"))


def json_documents(df: DataFrame, size: int, order_by: Sequence[str], within: Sequence[str] = (),
                   timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> DataFrame:
    """Rows as JSON arrays of at most ``size`` objects, in the order of
    ``order_by`` within and across arrays, however many rows a value of
    ``within`` has. Returns ``within``, ``doc_no`` (from 1), ``n_records``,
    the ``first`` and ``last`` value of the first order column, and
    ``records``. ``order_by`` must tell the rows of a ``within`` value apart.
    """
    rows = numbered(df.select(*within, *[c for c in order_by if c not in within], _record(df, timestamp_format).alias("_rec")),
                    order_by, within)
    return (rows.withColumn("doc_no", F.expr(f"(position - 1) div {size} + 1")).groupBy(*within, "doc_no")
                .agg(F.count(F.lit(1)).alias("n_records"), F.min_by(order_by[0], "position").alias("first"),
                     F.max_by(order_by[0], "position").alias("last"),
                     F.sort_array(F.collect_list(F.struct("position", "_rec"))).alias("_recs"))
                .select(*within, "doc_no", "n_records", "first", "last",
                        F.to_json(F.col("_recs._rec"), {"ignoreNullFields": "false"}).alias("records")))


def _record(df: DataFrame, timestamp_format: str) -> Column:
    """All columns as one object; timestamps are written as UTC wall time,
    whatever the session time zone."""
    return F.struct(*[F.date_format(F.to_utc_timestamp(F.col(c), F.current_timezone()), timestamp_format).alias(c)
                      if df.schema[c].dataType.typeName() == "timestamp" else F.col(c) for c in df.columns])
