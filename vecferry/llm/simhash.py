"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every differing bit spoils at most one of the eight bytes of a fingerprint, so two fingerprints at
most ``max_bits`` apart share at least ``8 - max_bits`` bytes at the same positions.  The inverted
index has one posting list for each set of that many positions and their bytes: two fingerprints
meet in a list exactly when their count of shared positional bytes reaches the guaranteed minimum,
and pairs below it are never built.  Members of a list are verified bit by bit, and each list
reports the groups it found, not their pairs, so a large group of copies stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.components import connected_components
from vecferry.llm.tables import stored, table

BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text as a bigint.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; shingles are hashed
    with XXH64 (seed 42) and count as often as they occur.  A bit is set if it is set in over half
    of the hashes.  A shorter text is one shingle; null and wordless texts give 0.
    """

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), dtype=np.uint64)
        for row, text in enumerate(texts):
            words = (text or "").encode("utf-8", "replace").lower().split()
            n = max(1, len(words) - shingle_words + 1) if words else 0
            ones = np.zeros(64, dtype=np.int64)
            for start in range(0, n, BLOCK):
                part = words[start:start + BLOCK + shingle_words - 1] if n > 1 else words
                shingles = zip(*(part[i:] for i in range(shingle_words))) if n > 1 else [part]
                hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[row] = np.packbits(2 * ones > n, bitorder="little").view("<u8")[0]
        return pd.Series(out.view(np.int64))

    return fingerprint(text)


def _groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``values``, the smallest one it is linked to by steps of up to ``max_bits`` bits."""
    values = np.sort(values)
    label = np.arange(len(values))
    differing = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << i for i in range(64) if differing >> i & 1]
    if len(values) <= 64:
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits, 1))
    else:
        found = []
        for n in range(1, max_bits + 1):
            for flips in combinations(bits, n):
                other = values ^ np.uint64(sum(flips))
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                mine = np.flatnonzero((values[at] == other) & (other > values))
                found.append((mine, at[mine]))
        a, b = (np.concatenate(x) for x in zip(*found))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return np.stack([values, values[label]])
        label = new


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: links that join all fingerprints (distinct ``fp``) reachable in steps of up to ``max_bits`` bits.

    A posting list holds fingerprints that agree in all but ``max_bits`` bytes: with the usual two
    bits at most 65,536 distinct ones, whatever the number of documents.
    """
    lists = []
    for free in combinations(range(8), max_bits):
        mask = ~sum(0xFF << 8 * i for i in free) & (1 << 64) - 1
        lists.append(F.struct(F.lit(len(lists)).alias("positions"),
                              F.col("fp").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("shared")))
    postings = fingerprints.select("fp", F.explode(F.array(*lists)).alias("key"))
    lists = postings.groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [np.empty((2, 0), dtype=np.uint64)]
            for fps in batch["fps"]:
                fps = np.asarray(fps, dtype=np.int64).view(np.uint64)
                if len(fps) > 2:
                    links.append(_groups(fps, max_bits))
                elif int(fps[0] ^ fps[1]).bit_count() <= max_bits:
                    links.append(fps[:, None])
            a, b = np.concatenate(links, axis=1).view(np.int64)
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return lists.mapInPandas(verify, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of up to ``max_bits`` differing
    bits.  Rows with equal fingerprints, repeated rows and all wordless texts among them, are always
    linked.  A row without an id belongs to its component but never names it; the id of a component
    without any is null.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash")
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document, repeated rows included."""
    found = near_duplicate_components(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_component(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with only the row of the smallest doc_id of each component, once.

    Rows without an id cannot be told apart from each other and stay.
    """
    named = near_duplicate_components(docs.where("doc_id is not null"))
    first = named.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(
        docs.where("doc_id is null"))
