"""Secret scans: strings that look like keys or tokens, with false positives removed by a random forest.

Patterns find every string that could be a secret: long runs of key characters, and whatever is assigned
to a name like ``password``.  Most are not: hashes, numbers, parts of paths.
The forest is trained on labelled findings and judges a candidate by its length, by how its
characters follow each other, by how much of it is made of dictionary words, by the path it was found
under and by the words next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9_+/=.~-]{16,}"
# A name that announces a secret, up to the start of its value.
ASSIGNED = r"""(?i)(token|key|secret|passw(or)?d|pwd)s?["']? *[=:] *["']?$"""
NUMERIC = ["length", "class_changes", "digit_share", "pair_surprise", "word_cover", "slashes"]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, candidate, before, after`` for every string that could be a secret.

    These are the runs of 16 or more key characters with a digit or an inner capital, and every value of
    four or more characters that is assigned to a name like ``API_KEY`` or ``"password"``.  A name and its
    ``=`` or ``:`` never belong to the candidate.  ``before`` holds the three words in front of the one with
    the candidate and what precedes it there; ``after`` the next word.  Null texts have no candidates; a
    string found twice is listed twice.
    """
    # A sign between a name and its value becomes a word of its own.
    apart = F.regexp_replace(F.coalesce("text", F.lit("")), r"""(?<=[A-Za-z0-9_]["']?)([=:])(?=["']?[^\s=:/"'])""", " $1 ")
    words = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.split(apart, r"\s+").alias("words"))

    def before(i: Column) -> Column:
        return F.array_join(F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " ")

    def could_be(i: Column) -> Column:
        word = F.col("words")[i]
        assigned = (i > 0) & F.col("words")[F.greatest(i - 1, F.lit(0))].rlike("[=:]$") & before(i).rlike(ASSIGNED)
        return ((F.length(word) >= 16) & word.rlike(CANDIDATE)) | ((F.length(word) >= 4) & assigned)

    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), could_be)
    found = words.select("doc_id", "path", F.explode(F.transform(at, lambda i: F.struct(
        F.col("words")[i].alias("word"), before(i).alias("before"), F.get("words", i + 1).alias("after")))).alias("f"))
    value = F.regexp_extract("word", r"""^["']?([^\s"',;]{4,})""", 1)
    parts = found.select("doc_id", "path", "f.*").withColumn("assigned", F.col("before").rlike(ASSIGNED)).select("*", F.explode(
        F.when(F.col("assigned"), F.array(value)).otherwise(F.regexp_extract_all("word", F.lit(f"({CANDIDATE})")))).alias("candidate"))
    lead = F.call_function("substring_index", F.col("word"), F.col("candidate"), F.lit(1))
    return parts.where((F.col("assigned") & (F.col("candidate") != "")) | F.col("candidate").rlike("[0-9]|.[A-Z]")).select(
        "doc_id", "path", "candidate", F.concat_ws(" ", "before", lead).alias("before"), "after")


def pair_costs(words: DataFrame) -> dict[str, float]:
    """How surprising each pair of characters is in ordinary ``words`` (word), as negative log probability.

    At most 37 x 37 pairs: letters in lower case, digits, and one character for all others.
    """
    plain = F.regexp_replace(F.lower("word"), "[^a-z0-9]", "-")
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain) - 1, F.lit(1))),
                                               lambda i: F.substr(plain, i, F.lit(2)))).alias("pair"))
    counts = pairs.where(F.length("pair") == 2).groupBy("pair").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {r.pair: r.cost for r in counts.select("pair", (-F.log((F.col("n") + 1) / (total + 1369.0))).alias("cost")).collect()}


def with_features(findings: DataFrame, words: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``findings`` with the numeric features and ``context``, the words and path parts around a candidate."""
    text = F.col("candidate")
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]", "-")
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0"), "_+/=.~", "------")
    table = F.from_json(F.lit("{" + ",".join(f'"{k}":{v}' for k, v in sorted(costs.items())) + "}"), "map<string,double>")
    surprise = F.aggregate(F.sequence(F.lit(1), F.length(plain) - 1), F.lit(0.0), lambda total, i: total + F.coalesce(
        F.try_element_at(table, F.substr(plain, i, F.lit(2))), F.lit(12.0)))
    rows = findings.withColumns({
        "finding": F.xxhash64("candidate"),
        "length": F.length(text).cast("double"),
        "class_changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / F.length(text),
        "digit_share": F.regexp_count(text, F.lit("[0-9]")) / F.length(text),
        "pair_surprise": surprise / F.length(text),
        "slashes": F.regexp_count(text, F.lit("/")).cast("double"),
        "context": F.filter(F.split(F.lower(F.concat_ws(" ", "path", "before", "after")), r"[^\p{L}]+"), lambda w: w != ""),
    })
    pieces = rows.select("finding", "candidate").distinct().select("finding", "candidate", F.explode(
        F.regexp_extract_all("candidate", F.lit("([A-Z]?[a-z]{3,}|[A-Z]{4,})"))).alias("piece"))
    known = words.select(F.lower("word").alias("word")).distinct()
    cover = (pieces.join(known, F.lower("piece") == F.col("word")).groupBy("candidate")
             .agg(F.sum(F.length("piece")).alias("covered")))
    return (rows.join(cover, "candidate", "left")
            .withColumn("word_cover", F.coalesce("covered", F.lit(0)) / F.col("length")).drop("covered", "finding"))


def train_forest(labelled: DataFrame, trees: int = 30, depth: int = 8, context_buckets: int = 256, seed: int = 5) -> PipelineModel:
    """A random forest on findings with features and ``label`` (1 for a true secret, 0 for a false positive)."""
    return Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="context_counts", numFeatures=context_buckets, binary=True),
        VectorAssembler(inputCols=[*NUMERIC, "context_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(labelled)


def judge_candidates(candidates: DataFrame, labelled: DataFrame, words: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """``doc_id, candidate, before, after, probability, is_secret`` for every row of ``find_candidates``.

    ``labelled`` has ``path, candidate, before, after`` and ``label``.  Unless it holds both labels,
    nothing can be told apart: every candidate then counts as a secret, without a probability.
    ``words`` (word) is a dictionary of ordinary words.
    """
    if labelled.select("label").distinct().count() < 2:
        return candidates.select("doc_id", "candidate", "before", "after", F.lit(None).cast("double").alias("probability"),
                                 F.lit(True).alias("is_secret"))
    costs = pair_costs(words)
    model = train_forest(with_features(labelled, words, costs))
    judged = model.transform(with_features(candidates, words, costs))
    probability = vector_to_array("probability")[1]
    return judged.select("doc_id", "candidate", "before", "after", probability.alias("probability"),
                         (probability >= min_probability).alias("is_secret"))
