"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of the target text (labelled good and not toxic) and
one of raw text, give every document a log weight: the sum, over its distinct n-grams, of the log
ratio of their rates in the two.  The n-grams are counted in a fixed number of buckets, over all
documents.  Gumbel noise is added and the k highest documents are kept, which samples k documents
without replacement in proportion to their weights.

An n-gram here is a word, the beginning of a word, so that inflected forms share evidence, the marks
around a word, or a pair of neighbouring words.  One that makes up much of a text counts once more by how much, and so does
the share of pairs that repeat earlier ones, whichever they are.  A ratio counts only as far as it
exceeds both its own sampling error and a factor that ordinary text varies by; without that,
thousands of slightly uneven words outweigh a few telling ones in long documents.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.tables import stored, table

MARKS = string.punctuation + "\u00a1\u00bf\u00ab\u00bb\u2013\u2014\u2018\u2019\u201c\u201d\u201e\u2026"
PREFIXES = (4, 5, 6)
HALF = 1 << 21  # buckets for words and their beginnings, and as many again for pairs
BLOCK = 1 << 16  # buckets whose counts travel together
EVERY_TEXT = 2 * HALF  # bucket that counts the texts themselves
BUCKETS = EVERY_TEXT + BLOCK
HELD_CHARACTERS = 60_000_000  # of words that a task keeps the buckets of before it starts anew


class WordBuckets(dict):
    """Word to row of ``buckets``, which holds the buckets of the word, its beginnings and the marks around it.

    Case doesn't matter, and marks around a word count apart from it.
    """

    def __init__(self) -> None:
        self.characters = 0
        self.buckets = np.zeros((1 << 12, 2 + len(PREFIXES)), dtype=np.int64)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.buckets):
            self.buckets = np.concatenate([self.buckets, np.zeros_like(self.buckets)])
        inner = word.strip(MARKS)
        lower = (inner or word).lower()
        whole = zlib.crc32(lower.encode("utf-8", "replace")) % HALF
        starts = [zlib.crc32((lower[:n] + "-").encode("utf-8", "replace")) % HALF if len(lower) > n else whole for n in PREFIXES]
        marks = zlib.crc32((word.replace(inner, " ") if inner else word).encode("utf-8", "replace")) % HALF
        self.buckets[row] = (whole, *starts, marks)
        self.characters += len(word) + 50
        self[word] = row
        return row


def ngrams_in(text: str | None, known: WordBuckets) -> np.ndarray:
    """The buckets of a text's n-grams, some of them repeated; ``known`` keeps those of words met before.

    A word or pair that makes up a sixteenth of the text and stands there four times at least has one
    more bucket for the binary order of its share.  So has a text in which one in 2, 4, 8 or 16 pairs
    or more repeats an earlier one.
    """
    tokens = (text or "").split()
    if not tokens:
        return np.empty(0, dtype=np.int64)
    if known.characters > HELD_CHARACTERS:
        known.clear()
        known.__init__()
    rows = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
    of_words = known.buckets[rows]
    words = of_words[:, 0].copy()
    pairs = HALF + ((words[:-1] * 0x9E3779B1 ^ words[1:] * 0x85EBCA77) >> 13) % HALF
    found = [of_words.ravel(), pairs]
    for grams in (words, pairs):
        values, counts = np.unique(grams, return_counts=True)
        often = (counts >= 4) & (counts * 16 >= len(grams))
        if often.any():
            order = np.log2(counts[often] * 16 / len(grams)).astype(np.int64) + 1
            found.append((values[often] * 31 + order) * 0x9E3779B1 % HALF)
    again = [n * 0x85EBCA77 % HALF for n in (2, 4, 8, 16) if n * (len(pairs) - len(values)) >= len(pairs) > 0]
    return np.concatenate([*found, np.array(again, dtype=np.int64)])


def ngram_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many of ``texts`` (text, target) each bucket occurs, and in how many target texts.

    Every task counts into two arrays of fixed size and passes them on in compressed blocks, which are
    added up per block; so what is shuffled and returned does not grow with the vocabulary.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        known = WordBuckets()
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                ngrams = np.append(ngrams_in(text, known), EVERY_TEXT)
                counts[0][ngrams] += 1  # once for every bucket, however often it is listed
                if target:
                    counts[1][ngrams] += 1
        if counts.any():
            yield packed({b: counts[:, b * BLOCK:(b + 1) * BLOCK] for b in range(BUCKETS // BLOCK)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                sums[block] = sums.get(block, 0) + unpacked(counts)
        if sums:
            yield packed(sums)

    def packed(blocks: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"block": list(blocks), "counts": [zstandard.compress(x.tobytes(), 1) for x in blocks.values()]})

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), dtype=np.int64).reshape(2, BLOCK)

    schema = "block int, counts binary"
    total = np.zeros((2, BUCKETS), dtype=np.int64)
    for row in texts.select("text", "target").mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect():
        total[:, row.block * BLOCK:(row.block + 1) * BLOCK] = unpacked(row.counts)
    return total[0], total[1]


def fit_log_ratios(texts: DataFrame, min_factor: float = 1.65, errors: float = 2.0) -> pd.Series:
    """Log ratio of target to raw rate, by bucket, where the two clearly differ.

    ``texts`` (text, target) is all raw text with the target texts marked.  A ratio shrinks towards
    zero by ``errors`` standard errors or the log of ``min_factor``, whichever is more, and buckets
    with nothing left are dropped.  Without target texts, or with nothing else, no ratio is left.
    """
    n_all, n_target = ngram_counts(texts)
    size, targets = n_all[EVERY_TEXT], n_target[EVERY_TEXT]
    if not targets or targets == size:
        return pd.Series(dtype="float64")
    target, expected = n_target + 1.0, n_all * (targets / size) + 1.0
    ratio = np.log(target / expected)
    excess = np.abs(ratio) - np.maximum(errors * np.sqrt(1 / target + 1 / expected), np.log(min_factor))
    clear = np.flatnonzero(excess > 0)
    return pd.Series(np.sign(ratio[clear]) * excess[clear], index=clear)


def log_weight(text: Column, log_ratios: pd.Series) -> Column:
    """Log importance weight of a text: 0 for null, empty and ordinary text, lower the less it is like the target."""

    telling, ratios = log_ratios.index.to_numpy(dtype="int32"), log_ratios.to_numpy()

    @F.pandas_udf("double")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordBuckets()
        ratio_of = np.zeros(BUCKETS)
        ratio_of[telling] = ratios
        for batch in texts:
            weights = []
            for text in batch:
                ngrams = ngrams_in(text, known)
                weights.append(float(ratio_of[np.unique(ngrams[ratio_of[ngrams] != 0])].sum()))
            yield pd.Series(weights, dtype="float64")

    return weigh(text)


def gumbel(seed: int, *keys: str) -> Column:
    """Standard Gumbel noise fixed by the row's keys, so that a task run again draws the same."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(unit))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting in ever narrower ranges of 1024 buckets."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        bucket = F.least(F.floor((F.col(column) - low) / (high - low) * 1024), F.lit(1023))
        rows = (values.where(F.col(column).between(low, high)).groupBy(bucket.alias("b"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("b")).collect())
        for row in rows:
            if k <= row.n:
                break
            k -= row.n
        low, high = (row.low, row.low) if k == row.n else (row.low, row.high)
    return low


def target_documents(labels: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``doc_id`` of documents labelled as good and not toxic; at most about ``max_rows``, chosen by a hash of the id."""
    labels = labels.where("doc_id is not null and quality = 1 and toxic = 0").select("doc_id").distinct()
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))


def marked_texts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``text, target`` of all documents, equal texts once; target: one of them is listed in ``targets`` (doc_id)."""
    marks = F.broadcast(targets.select("doc_id", F.lit(True).alias("target")))
    return (docs.select("doc_id", "text").where("text is not null").join(marks, "doc_id", "left")
            .groupBy(F.xxhash64("text").alias("content"))
            .agg(F.first("text").alias("text"), F.coalesce(F.max("target"), F.lit(False)).alias("target"))
            .select("text", "target"))


def sampling_key(log_weight: Column, temperature: float = 0.05, seed: int = 7) -> Column:
    """Log weight plus Gumbel noise drawn for the row's ``doc_id``."""
    return log_weight + temperature * gumbel(seed, "doc_id")


def resample(docs: DataFrame, log_ratios: pd.Series, keep: int | None = None, targets: DataFrame | None = None,
             lost: float = 0.005, **noise) -> DataFrame:
    """``doc_id, log_weight, sample_key, kept`` for every row of ``docs``, by Gumbel top-k.

    ``keep`` is k.  By default it is the number of documents that look like target text: their log
    weight reaches the one that all but a share ``lost`` of the ``targets`` (doc_id) reach, or -2 if
    none are given or found.  ``noise`` may set ``temperature`` and ``seed``: at temperature 1 the
    sample is drawn in proportion to the weights, near 0 the heaviest are kept.  Rows with equal keys
    (repeated rows) are kept or rejected together.  An empty table gives an empty result.
    """
    scored = docs.select("doc_id", log_weight(F.col("text"), log_ratios).alias("log_weight"))
    scored = stored(scored.withColumn("sample_key", sampling_key(F.col("log_weight"), **noise)), "importance")
    if keep is None:
        least = None
        if targets is not None:
            least = scored.join(F.broadcast(targets), "doc_id").agg(F.percentile("log_weight", F.lit(lost))).first()[0]
        keep = scored.where(F.col("log_weight") >= F.lit(-2.0 if least is None else min(least, -2.0))).count()
    size = scored.count()
    cut = float("inf") if keep <= 0 else float("-inf") if keep >= size else kth_largest(scored, "sample_key", keep)
    return scored.withColumn("kept", F.col("sample_key") >= cut)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log weight of every document, and whether a sample drawn in proportion to the weights holds it.

    The target model is fitted on labelled documents, the raw model on all.
    """
    docs, targets = table(spark, folder, "documents"), target_documents(table(spark, folder, "labels"))
    return resample(docs, fit_log_ratios(marked_texts(docs, targets)), targets=targets, temperature=1.0)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects.

    Next to no noise is added, so that ordinary documents stay.  Rows without an id are judged like others.
    """
    targets = target_documents(table(spark, folder, "labels"))
    log_ratios = fit_log_ratios(marked_texts(docs, targets))
    cut = resample(docs, log_ratios, targets=targets).where("kept").agg(F.min("sample_key")).first()[0]
    return docs.where(sampling_key(log_weight(F.col("text"), log_ratios)) >= F.lit(cut))
