"""Documents drawn for their likeness to a target text collection.

Texts are cut by a pre-tokeniser that needs no vocabulary: a pattern splits the lower-cased text into
words with their offsets.  Runs of neighbouring words are hashed into a fixed number of buckets, once
for the documents and once for the target texts.  A bucket's gain is the log ratio of the two
smoothed shares; a document weighs the mean gain of its runs, and Gumbel noise fixed by its id turns
the highest weights into a sample without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vecferry.llm.tables import stored, table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # letters and digits of ASCII once lower-cased, and all beyond ASCII
GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
PIECE = 2000  # letters split at once, as long texts take the splitter longer for each word
HELD_BYTES = 64 << 20  # text of words a worker keeps the hashes of before it starts anew


def word_splitter():
    """Pre-tokeniser that returns the words of a text with their offsets and drops what lies between."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)


def words_of(text: str, splitter) -> Iterator[str]:
    """Words of a lower-cased text, split piece by piece; pieces end between words."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        piece = text[start:gap.start() if gap else len(text)]
        yield from (piece[begin:end] for _, (begin, end) in splitter.pre_tokenize_str(piece))
        start += len(piece)


def run_buckets(text: str, splitter, known: dict[str, int], max_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of all its runs of 1 to ``max_words`` words.

    A run's bucket is the CRC-32 of its words joined by one space, modulo ``buckets``.  The hash of a
    longer run goes on from that of the run one word shorter.
    """
    text = text.encode("utf-8", "replace").lower().decode()  # bytes lower-case A-Z only
    words = list(words_of(text, splitter))
    for word in set(words):
        if word not in known:
            known[word] = zlib.crc32(word.encode())
    hashes = [known[word] for word in words]
    runs = [np.array(hashes, dtype=np.int64)]
    for length in range(2, max_words + 1):
        hashes = [zlib.crc32(b" " + word.encode(), before) for before, word in zip(hashes, words[length - 1:])]
        runs.append(np.array(hashes, dtype=np.int64))
    return len(words), np.concatenate(runs) % buckets


def hashed_runs(rows: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, runs`` for ``rows`` (doc_id, text); ``runs`` holds bucket numbers in as few bytes as they need."""
    number = np.min_scalar_type(buckets - 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter, known, held = word_splitter(), {}, 0
        for batch in batches:
            found = []
            for text in batch["text"]:
                before = len(known)
                found.append(run_buckets(text or "", splitter, known, max_words, buckets))
                held += len(text or "") if len(known) > before else 0
                if held > HELD_BYTES:
                    known, held = {}, 0
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                "runs": [runs.astype(number).tobytes() for _, runs in found]})

    return rows.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, "doc_id bigint, n_words bigint, runs binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; only these ``buckets`` totals reach the driver."""
    number = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch["runs"]:
                total += np.bincount(np.frombuffer(row, dtype=number), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, dtype=np.int64)
    for row in runs.select("runs").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target share to raw share, with one run added to every bucket."""
    size, raw_all, target_all = len(raw), int(raw.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (raw_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def mean_gain(runs: Column, gains: np.ndarray) -> Column:
    """Floored mean of the gains of a document's runs; 0 without runs."""
    number = np.min_scalar_type(len(gains) - 1)

    @F.pandas_udf("bigint")
    def weigh(rows: pd.Series) -> pd.Series:
        found = (gains[np.frombuffer(row, dtype=number)] for row in rows)
        return pd.Series([int(g.sum()) // len(g) if len(g) else 0 for g in found], dtype="int64")

    return weigh(runs)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise drawn from the SHA-256 of seed and id; null without an id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
                       buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (doc_id, text).

    ``target`` (text) holds the texts to be alike.  Of the documents with ``min_words`` words or
    more, ``percent`` percent are drawn by the highest score (weight plus noise), ties to the smaller
    id; ``rank`` numbers them from 1 and is null for all others.  Null texts have no words.  Rows
    without an id get a weight but no score, and are never drawn.  Repeated rows count, and may be
    drawn, as often as they occur.  Other columns are ignored, and an empty table gives an empty result.

    Scores are whole thousandths within a narrow range, so a table with one row per score, which says
    how many documents lie above it, places every document without a global sort.
    """
    runs = stored(hashed_runs(docs, max_words, buckets), "hashed-runs")
    target_runs = hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(target_runs, buckets))
    width = np.min_scalar_type(buckets - 1).itemsize
    scored = runs.select("doc_id", "n_words", (F.octet_length("runs") / width).cast("bigint").alias("n_features"),
                         mean_gain(F.col("runs"), gains).alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    long_enough = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    per_score = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    draws = (per_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    reached = per_score.select("score", above.alias("above")).where(F.col("above") < draws)
    placed = (scored.withColumn("candidate", long_enough)
              .join(reached.withColumn("candidate", F.lit(True)), ["candidate", "score"], "left"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = placed.where("above is not null").select(*columns, place.alias("rank"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    return drawn.unionAll(placed.where("above is null").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def sample_documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return sample_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
