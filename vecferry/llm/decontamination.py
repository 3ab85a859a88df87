"""Benchmark decontamination by greedy string tiling.

A document that shares a run of ``min_match`` words with a benchmark item is a candidate for it.
The item is then covered with tiles: the longest runs of words it has in common with the document,
none overlapping, found by running Karp-Rabin matching from long to short.  The share of the item
under tiles decides.  Tiles may lie in any order in the document, so a passage whose sentences were
rearranged is covered like one copied straight.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.tables import table

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id:bigint, coverage:double, tiles:array<struct<doc_word:int, item_word:int, words:int>>>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _rolling(ids: list[int], length: int, marked: list[bool]) -> Iterator[tuple[int, int]]:
    """Position and Karp-Rabin hash of each window of ``length`` unmarked ids."""
    base, mod = 1_000_003, (1 << 61) - 1
    top, value, free = pow(base, length - 1, mod), 0, 0
    for end, word in enumerate(ids):
        if marked[end]:
            value = free = 0
            continue
        if free == length:
            value, free = (value - ids[end - length] * top) % mod, free - 1
        value, free = (value * base + word) % mod, free + 1
        if free == length:
            yield end - length + 1, value


def greedy_tiles(item: list[int], text: list[int], min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(item position, text position, length)`` covering ``item`` with runs it shares with ``text``."""
    in_item, in_text, tiles = [False] * len(item), [False] * len(text), []
    search = max(min_match, len(item) // 2)
    while True:
        windows = defaultdict(list)
        for at, value in _rolling(item, search, in_item):
            windows[value].append(at)
        matches = []
        for t, value in _rolling(text, search, in_text):
            for i in windows.get(value, ()):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and not in_item[i + n] and not in_text[t + n]):
                    n += 1
                if n >= search:
                    matches.append((-n, i, t))
        again = False
        for n, i, t in sorted(matches):
            if any(in_item[i:i - n]) or any(in_text[t:t - n]):
                again = True  # partly taken by a longer tile; what is left is found in the next pass
                continue
            in_item[i:i - n] = in_text[t:t - n] = [True] * -n
            tiles.append((i, t, -n))
        if not again:
            if search == min_match:
                return tiles
            search = max(min_match, search // 2)


class Benchmark:
    """Benchmark items as word numbers, with an index of their runs of ``min_match`` words."""

    def __init__(self, items: list[tuple[int | None, str]], min_match: int):
        self.min_match, self.numbers, self.items = min_match, {}, []
        self.seeds: dict[int, list[int]] = defaultdict(list)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if len(words) >= min_match:
                for seed in set(self.hashes(np.array(words, dtype=np.uint64)).tolist()):
                    self.seeds[seed].append(len(self.items))
                self.items.append((item_id, words))
        self.seed_hashes = np.sort(np.fromiter(self.seeds, dtype=np.uint64, count=len(self.seeds)))

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        n = max(0, len(numbers) - self.min_match + 1)
        value = np.zeros(n, dtype=np.uint64)
        for i in range(self.min_match):
            value = (value ^ numbers[i:i + n]) * MIX
            value ^= value >> np.uint64(29)
        return value

    def leaks(self, text: str | None, min_coverage: float) -> list[dict]:
        """Items covered by ``text``, with coverage and tiles."""
        numbers = np.array([self.numbers.get(w, 0) for w in words_of(text)], dtype=np.uint64)
        hashes = self.hashes(numbers)
        if not len(hashes) or not len(self.seed_hashes):
            return []
        at = np.minimum(np.searchsorted(self.seed_hashes, hashes), len(self.seed_hashes) - 1)
        shared = np.flatnonzero(self.seed_hashes[at] == hashes)
        by_item: dict[int, list[int]] = defaultdict(list)
        for position in shared.tolist():
            for number in self.seeds[int(hashes[position])]:
                by_item[number].append(position)
        found = []
        for number, starts in sorted(by_item.items()):
            item_id, item = self.items[number]
            runs, origin, left = [], [], {}
            for run in np.split(np.array(starts), np.flatnonzero(np.diff(starts) > 1) + 1):
                first, last = int(run[0]), int(run[-1]) + self.min_match
                run_words = numbers[first:last].tolist()
                key = tuple(run_words)
                if key not in left:  # more copies of a run than the item has of any of its words cover nothing new
                    left[key] = max(map(item.count, set(run_words)))
                if left[key]:
                    left[key] -= 1
                    runs += [*run_words, -len(runs) - 1]  # a number no item has ends each run
                    origin += range(first, last + 1)
            tiles = greedy_tiles(item, runs, self.min_match)
            coverage = sum(n for _, _, n in tiles) / len(item)
            if coverage >= min_coverage:
                found.append({"item_id": item_id, "coverage": coverage, "tiles": [
                    {"doc_word": origin[t], "item_word": i, "words": n} for i, t, n in sorted(tiles)]})
        return found


def benchmark_blocks(items: DataFrame, min_match: int = 5, block_chars: int = 8_000_000) -> Iterator[Benchmark]:
    """The items (item_id, text) in blocks of bounded size, each small enough to send to every task."""
    block, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size > block_chars:
            yield Benchmark(block, min_match)
            block, size = [], 0
    if block:
        yield Benchmark(block, min_match)


def leaks_in(text: Column, benchmark: Benchmark, min_coverage: float = 0.8) -> Column:
    """Array of ``item_id, coverage, tiles`` for the items of one block that a text covers."""

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([benchmark.leaks(text, min_coverage) for text in texts], dtype="object")

    return search(text)


def find_leaks(docs: DataFrame, items: DataFrame, min_match: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every benchmark item that a document covers.

    Words are compared without case and punctuation.  Items of fewer than ``min_match`` words and
    null texts match nothing.  A repeated item counts once; different texts under one id are items of
    their own, and so are those without an id.
    """
    found = None
    for block in benchmark_blocks(items, min_match):
        part = docs.select("doc_id", F.inline(leaks_in(F.col("text"), block, min_coverage)))
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = docs.select("doc_id", F.inline(F.from_json(F.lit("[]"), LEAKS))).limit(0)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked benchmark items per document, with the share of the item covered and its tiles."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that cover a benchmark item."""
    for block in benchmark_blocks(table(spark, folder, "benchmark")):
        docs = docs.where(F.size(leaks_in(F.col("text"), block)) == 0)
    return docs
