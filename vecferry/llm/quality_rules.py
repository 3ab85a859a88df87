"""Quality rules whose thresholds come from the corpus.

Each language and source has its own habits, so a fixed cutoff on, say, symbols per word is too
strict for one and too lax for another.  Quantile sketches of every measure are built per language
and source in one pass and merged per language and over all; a document is rejected when a measure lies
far beyond the outer quantiles of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.tables import stored, table

SPACE = r"\x20\x09-\x0D"
WINDOW = 8

# Measures, with a margin for rounding: a few symbols, lines or words in a short text.
MARGIN = {"symbols_per_word": 0.05, "dup_line_share": 0.05, "repeat_share": 0.05, "word_length": 0.25}


def repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once, given the hashes of all windows of a text."""
    at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Runs of equal hashes in sorted order: (last hash, its first place until reported, places found).
    empty = F.array().cast("array<int>")
    start = F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(-1).alias("i"))
    follows = F.zip_with(at, F.concat(F.array(start), at), lambda x, before: F.when(
        x["h"] == before["h"], F.array(before["i"], x["i"])).otherwise(empty))
    places = F.sort_array(F.array_distinct(F.flatten(follows)))
    begin = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(places, begin, lambda a, i: F.struct(
        (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last")), lambda a: a["words"])


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (..., text) with the counts the rules are made of in place of the text; null text has no words.

    ``n_words, word_chars, n_symbols, n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier
    line), ``n_repeat_words`` (in windows of eight words that occur again in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    split = docs.withColumns({
        "words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        "lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
    }).drop("text")
    n = F.size("words")
    counted = split.withColumns({
        "n_words": n.cast("bigint"),
        "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
        "windows": F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))),
    }).drop("words", "lines")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return counted.withColumn("n_repeat_words", F.when(repeats, repeated_words(F.col("windows")))
                              .otherwise(0).cast("bigint")).drop("windows")


def measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def adaptive_thresholds(counts: DataFrame, prior_rows: int = 100, outer: float = 0.05, spread: float = 2.0) -> DataFrame:
    """``lang, source`` with ``low_`` and ``high_`` bounds for every measure.

    A bound lies ``spread`` times as far from the median as the quantile that leaves ``outer`` of the
    texts beyond it, plus a margin for rounding.  The bounds of a language and source are averaged with
    those of its language, which count as much as ``prior_rows`` texts, and these with the bounds of the
    whole corpus; so the fewer texts a group has, the more it follows the others.
    """
    groups = counts.where("n_words > 0").select("lang", "source", *(x.alias(m) for m, x in measures().items()))
    sketches = stored(groups.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MARGIN)), "quality-sketches")

    def bounds() -> Column:
        found = [F.col("n").cast("double").alias("n")]
        for m, margin in MARGIN.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (outer, 0.5, 1 - outer))
            found += [(middle - spread * (middle - low) - margin).alias(f"low_{m}"),
                      (middle + spread * (high - middle) + margin).alias(f"high_{m}")]
        return F.struct(*found)

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MARGIN))

    by_lang = merged("lang").select(F.col("lang").alias("of"), bounds().alias("by_lang"))
    overall = merged().select(bounds().alias("overall"))
    own = sketches.select("lang", "source", bounds().alias("own"))
    levels = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).withColumn("overall", overall.scalar())

    def blend(name: str) -> Column:
        value = F.col(f"overall.{name}")
        for level in ("by_lang", "own"):
            n = F.col(f"{level}.n")
            value = (n * F.col(f"{level}.{name}") + prior_rows * value) / (n + prior_rows)
        return value.alias(name)

    return levels.select("lang", "source", *(blend(f"{side}_{m}") for m in MARGIN for side in ("low", "high")))


def apply_rules(counts: DataFrame, **settings) -> DataFrame:
    """``counts`` with ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules are a least length of 20 words and at most 30 % of the words in repeated windows.
    """
    bounds = adaptive_thresholds(counts, **settings).withColumnsRenamed({"lang": "b_lang", "source": "b_source"})
    same = F.col("lang").eqNullSafe(F.col("b_lang")) & F.col("source").eqNullSafe(F.col("b_source"))
    failed = F.array_compact(F.array(*(
        F.when(~x.between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(m)) for m, x in measures().items())))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counts.join(bounds, same, "left")
            .withColumns({"base_failed": base_failed, "failed_rules": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select(*counts.columns, "base_failed", "failed_rules", "kept"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return apply_rules(stored(text_counts(docs), "quality-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
