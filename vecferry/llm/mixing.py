"""Mixing sources to target weights with a temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources equal) and 1 (as
they come) and normalised.  The exponent is found by bisection, as the largest change from the
natural mix that still meets the target: an entropy to reach or a limit on repetition.  The weights
are then realised as documents: each pass over a source deals its documents into blocks and permutes
blocks and documents, and a source contributes passes until its share of the token budget is used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vecferry.llm.tables import stored, table

STEPS = 5  # bisection steps answered by one pass over the source totals


def token_count(text: Column) -> Column:
    """White-space separated words, plus one for the end of the document; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def bisect_exponent(totals: DataFrame, entropy: float | None, repetition: float | None,
                    budget: float | None, tolerance: float = 1e-6) -> float:
    """Exponent for source ``totals`` (source, tokens) that meets the target.

    With ``entropy``, the largest exponent whose weights have at least that entropy (in nats); with
    ``repetition``, the smallest one at which no source is passed over more often than that, under
    a token ``budget`` or, without one, under the budget that passes over every source at least once.
    Both are monotone in the exponent.  If even the end of the range misses the target, that end is
    returned: 0 for an unreachable entropy, 1 for an unreachable repetition limit.
    """
    size = float(totals.agg(F.sum("tokens")).first()[0] or 1)
    low, high = 0.0, 1.0
    while high - low > tolerance:
        points = [low + (high - low) * i / 2**STEPS for i in range(2**STEPS + 1)]
        share = F.col("tokens") / size
        tried = (totals.select(share.alias("share"), F.explode(F.array(*map(F.lit, points))).alias("exponent"))
                 .withColumn("raised", F.pow("share", "exponent")).groupBy("exponent")
                 .agg(F.sum("raised").alias("z"), F.sum(F.col("raised") * F.log("raised")).alias("zlog"),
                      F.max(F.col("raised") / F.col("share")).alias("most"),
                      F.min(F.col("raised") / F.col("share")).alias("least")).orderBy("exponent").collect())
        if entropy is not None:
            met = [x.exponent for x in tried if log(x.z) - x.zlog / x.z >= entropy]
            low = max(met, default=0.0)
            high = min([p for p in points if p > low], default=low)
            if not met:
                return 0.0
        else:
            passes = [x.most / x.least if budget is None else x.most / x.z * budget / size for x in tried]
            met = [x.exponent for x, n in zip(tried, passes) if n <= repetition * (1 + 1e-12)]
            high = min(met, default=1.0)
            low = max([p for p in points if p < high], default=high)
            if not met:
                return 1.0
    return low if entropy is not None else high


def source_weights(totals: DataFrame, entropy: float | None = None, repetition: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """``totals`` (source, tokens) with ``weight``, normalised, and ``quota``, the tokens a source is to supply.

    Without ``budget``, the quotas are the smallest that pass over every source at least once.
    """
    exponent = bisect_exponent(totals, entropy, repetition, budget)
    raised = totals.withColumn("raised", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    sums = raised.agg(F.sum("raised").alias("z"), F.max(F.col("tokens") / F.col("raised")).alias("cover")).first()
    quota = F.col("raised") * F.lit(float(sums.cover or 1) if budget is None else budget / (sums.z or 1))
    return (raised.withColumn("weight", F.col("raised") / F.lit(sums.z or 1.0))
            .withColumn("quota", F.round(quota)).drop("raised"))


def mix(rows: DataFrame, entropy: float | None = None, repetition: float | None = None,
        budget: int | None = None, block_tokens: int = 100_000, seed: int = 11) -> DataFrame:
    """Realise the weights over ``rows`` (doc_id, source, tokens): one row for each time a document is used.

    Returns ``doc_id, source, tokens, weight, pass, position``.  ``position`` runs from 0 to 1 within
    every source; a corpus sorted by it holds the sources in their weights at every stretch.  A
    document is used whole if it begins within its source's quota, so a source exceeds its quota by
    less than one document.  Null is a source of its own.  Repeated rows are used like any others.

    A source of any size is spread over blocks of about ``block_tokens``, at most 65,536 of them;
    running totals are taken within blocks and over block totals, never over a whole source.
    """
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    totals = stored(totals.withColumn("source_no", F.monotonically_increasing_id()), "mix-totals")
    plan = source_weights(totals, entropy, repetition, budget).withColumnsRenamed({"source": "of", "tokens": "total"})
    passes = F.greatest(F.ceil(F.col("quota") / F.col("total")), F.lit(1)).cast("int")
    blocks = F.least(F.ceil(F.col("total") / block_tokens), F.lit(65_536))
    used = (rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
            .withColumn("draw", F.xxhash64(F.lit(seed), "pass", "doc_id", "tokens"))
            .withColumn("block", F.pmod("draw", blocks)))
    keys = ["source_no", "pass", "block"]
    order = Window.partitionBy("source_no", "pass").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    starts = (used.groupBy(*keys).agg(F.sum("tokens").alias("block_sum"))
              .select(*keys, (F.sum("block_sum").over(order) - F.col("block_sum")).alias("before_block")))
    within = Window.partitionBy(*keys).orderBy("draw", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    placed = used.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    start = F.col("pass") * F.col("total") + F.col("before_block") + F.col("before")
    return (placed.join(starts, keys).where(start < F.col("quota"))
            .select("doc_id", "source", "tokens", "weight", "pass", (start / F.col("quota")).alias("position")))


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that no source is passed over more than 1.5 times as often as another."""
    docs = table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", token_count(F.col("text")).alias("tokens"))
    return mix(stored(rows, "mix-rows"), repetition=1.5)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each row as often as the mix uses it: every document once, those of small sources more often."""
    rows = stored(docs.select("doc_id", "source", token_count(F.col("text")).alias("tokens")), "mix-rows")
    uses = mix(rows.distinct(), repetition=1.5).where("doc_id is not null and pass > 0").select("doc_id")
    return docs.unionAll(docs.join(uses, "doc_id").select(docs.columns))
