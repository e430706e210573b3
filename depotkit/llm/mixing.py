"""Mix sources to target weights by temperature.

A source with a share ``p`` of all tokens gets a weight in proportion to
``p`` to the power of an exponent: 1 keeps the corpus as it is, 0 gives every
source the same weight. The exponent is found by bisection, for a wanted
entropy of the mix or a limit on how often a source may be repeated. Each
source is then laid out as passes over its documents, every pass with its
blocks and their documents in a new order, up to the source's budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotkit.session import stored

BLOCK_TOKENS = 1 << 22
PARTS = 16  # parts an interval is cut into per step of the bisection


def mixing_schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    max_repeats: float = 4.0, entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """One row per use of a document: its id, ``source``, ``tokens`` (words of
    the text), ``pass_no``, ``place`` and its source's ``weight``.

    Reading rows by ``place`` (0 to 1) gives the mix; every stretch of it
    holds the sources at their weights. ``budget`` is the mix's size in
    tokens; without one it is the smallest that uses every document once at
    least. ``entropy`` (in nats) sets the exponent if given; otherwise it is
    the smallest, so the most even mix, at which no source is passed more
    than ``max_repeats`` times (1 at least).

    NULL is a source like any other. Rows with the same id and source, also
    those without an id, are used together. Texts without words cost nothing
    and come with every pass. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    units = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("tokens"))
                       .groupBy("id", "source").agg(F.sum("tokens").alias("tokens")), "mix-units")
    targets = stored(_targets(units, max_repeats, entropy, budget), "mix-targets")
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_TOKENS), F.lit(1))
    passes = F.greatest(F.ceil("repeats"), F.lit(1)).cast("int")
    used = (units.join(targets.withColumnRenamed("source", "_source"), F.expr("source <=> _source"))
                 .select("id", "source", "tokens", "total", "repeats", "weight",
                         F.pmod(F.xxhash64("id", "source"), blocks).alias("block"),
                         F.explode(F.sequence(F.lit(0), passes - 1)).alias("pass_no")))
    order = lambda *what: [F.xxhash64("pass_no", *what), *what]
    of_block = used.groupBy("source", "pass_no", "block").agg(F.sum("tokens").alias("size"))
    before = Window.partitionBy("source", "pass_no").orderBy(*order("block")).rowsBetween(Window.unboundedPreceding, -1)
    start = stored(of_block.select(F.col("source").alias("_source"), F.col("pass_no").alias("_pass"),
                                   F.col("block").alias("_block"),
                                   F.coalesce(F.sum("size").over(before), F.lit(0)).alias("block_start")), "mix-blocks")
    inside = Window.partitionBy("source", "pass_no", "block").orderBy(*order("id")).rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("pass_no") * F.col("total") + F.col("block_start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (used.join(start, F.expr("source <=> _source AND pass_no = _pass AND block = _block"))
                .withColumn("at", at)
                .where("pass_no < floor(repeats) OR at < repeats * total OR total = 0")
                .select(F.col("id").alias(id_col), "source", "tokens", "pass_no",
                        F.when(F.col("total") > 0, F.least(F.col("at") / (F.col("repeats") * F.col("total")), F.lit(1.0)))
                         .otherwise(0.0).alias("place"), "weight"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **options) -> DataFrame:
    """The rows of ``docs`` as often as the schedule uses them and in its
    order, which a table written from them keeps within each file.

    Texts are shuffled twice, to their schedule and, repeated, into its order.
    They are stored in between, once each with all their places, so that the
    files of both shuffles never lie on disk together."""
    places = (mixing_schedule(docs, id_col, text_col, source_col, **options)
              .groupBy(F.col(id_col).alias("_id"), F.col("source").alias("_source"))
              .agg(F.collect_list("place").alias("_places")))
    used = docs.join(places, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source")))
    return (stored(used.select(*docs.columns, "_places"), "mix-texts", spare_disk=True)
            .withColumn("_place", F.explode("_places")).orderBy("_place", id_col).select(*docs.columns))


def _targets(units: DataFrame, max_repeats: float, entropy: float | None, budget: float | None) -> DataFrame:
    """Per source its ``total`` tokens, ``weight`` in the mix and ``repeats``,
    the passes over it that its budget pays for."""
    if max_repeats < 1:
        raise ValueError("max_repeats must be 1 at least")
    totals = stored(units.groupBy("source").agg(F.sum("tokens").alias("total")), "mix-totals")
    every = totals.agg(F.sum("total")).first()[0] or 0
    if budget and budget > every * max_repeats and entropy is None:
        raise ValueError(f"{budget} tokens need more than {max_repeats} passes over {every}")
    shares = totals.where("total > 0").select((F.col("total") / F.lit(max(every, 1))).alias("p"))

    def sums(exponents: list[float]) -> list[dict]:
        """What the mix of each exponent would be like, from one pass over the sources' totals."""
        powers = [F.pow("p", F.lit(x)) for x in exponents]
        found = shares.agg(*[f.alias(f"{name}{k}") for k, w in enumerate(powers) for name, f in (
            ("sum", F.sum(w)), ("log", F.sum(w * F.log(w))), ("most", F.max(w / F.col("p"))), ("least", F.min(w / F.col("p"))))]).first()
        return [{name: found[f"{name}{k}"] for name in ("sum", "log", "most", "least")} for k in range(len(powers))]

    def repeats(of: dict) -> float:
        return of["most"] / of["least"] if budget is None else of["most"] / of["sum"] * budget / every

    exponent = 1.0
    if every:
        if entropy is None:
            exponent = _bisect(lambda x: [repeats(s) <= max_repeats for s in sums(x)], 0.0, 1.0)
        else:
            exponent = _bisect(lambda x: [math.log(s["sum"]) - s["log"] / s["sum"] <= entropy for s in sums(x)], 0.0, 16.0)
    mix = sums([exponent])[0] if every else {"sum": 1.0, "least": 1.0}
    p = F.col("total") / F.lit(max(every, 1))
    weight = F.when(F.col("total") > 0, F.pow(p, F.lit(exponent)) / F.lit(mix["sum"])).otherwise(0.0)
    ratio = F.pow(p, F.lit(exponent)) / p
    passes = ratio / F.lit(mix["least"]) if budget is None else ratio / F.lit(mix["sum"]) * F.lit(budget / max(every, 1))
    return totals.select("source", "total", weight.alias("weight"),
                         F.when(F.col("total") > 0, passes).otherwise(1.0).alias("repeats"))


def _bisect(holds: Callable[[list[float]], list[bool]], low: float, high: float) -> float:
    """The smallest value at which a condition holds that holds from some
    value on; ``high`` if there is none below it."""
    if holds([low])[0]:
        return low
    while high - low > 1e-6:
        inner = [low + (high - low) * k / PARTS for k in range(1, PARTS)]
        first = next((k for k, ok in enumerate(holds(inner)) if ok), len(inner))
        low, high = ([low, *inner, high][first], [*inner, high][first])
    return high
