"""Scores of documents: likeness to target texts against brute force, toxicity against held-out labels."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from vecferry.llm import target_sampling, toxicity

ODD_TEXTS = [None, "", " \n", "ÀB_c 12x", "one", "x" * 5000, "Same words here " * 3, "Same words here " * 3, "long ünder text, " * 700]


@pytest.mark.parametrize("max_words", [1, 2])
def test_documents_drawn_like_a_target_match_brute_force(spark, max_words):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünder", "THE", "snow☃man"]
    texts = [", ".join(draw.choices(vocabulary, k=draw.randint(1, 40))) for _ in range(120)] + ODD_TEXTS
    rows = [(i, t, 9, "x") for i, t in enumerate(texts)] + [(3, texts[3], 9, "x"), (None, texts[4] * 9, 9, "x")]
    target = [" ".join(vocabulary[:20]), None, "the the snow☃man"]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = word.findall((text or "").encode().lower().decode())
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 97 for r in runs]

    raw, like = (Counter(b for t in side for b in buckets(t)[1]) for side in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((like[b] + 1) * (raw.total() + 97) / ((raw[b] + 1) * (like.total() + 97)))) for b in range(97)]
    want, able = [], []
    for doc_id, text, *_ in rows:
        n, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"5:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc_id, len(found), weight, score))
        able += [want[-1]] if n >= 10 and doc_id is not None else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, runs string").repartition(3)
    likes = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.sample_like_target(docs, likes, 30, 10, max_words, buckets=97, seed=5).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    drawn = sorted(able, key=lambda r: (-r[3], r[0]))[:30 * len(able) // 100]
    assert [tuple(r)[:4] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert target_sampling.sample_like_target(docs.limit(0), likes).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_the_nearest_term():
    terms = ["scum", "moron", "worthless", "pathetic", "mora-"]
    automaton, draw = toxicity.TermAutomaton(terms), random.Random(2)
    for _ in range(4000):
        word = list(draw.choice(terms).rstrip("-"))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randint(0, 1)] = draw.choices("mworñ", k=draw.randint(0, 1))
        word = "".join(word)
        near = [(d, t) for t in terms[:4] if (d := edit_distance(word, t)) <= toxicity.allowed_edits(t)]
        assert automaton.nearest(word) == min(near, default=(0, "mora-") if word.startswith("mora") else None), word


def test_toxic_texts_are_told_from_quoted_and_harmless_ones(spark):
    draw = random.Random(4)  # made-up texts around made-up insults
    plain = [a + b for a in "bdfgklmn" for b in ("ane", "ilo", "oru", "est", "umba")]

    def words(k):
        return " ".join(draw.choices(plain, k=k))

    def text(i):
        insult = draw.choice(["snorgle", "blathwit"])
        kinds = [f"{words(9)} you {insult} {words(9)}", f'{words(9)} reported the word "{insult}" {words(9)}', words(20), words(30)]
        return kinds[i % 4], i % 4 == 0

    labelled = spark.createDataFrame([text(i) for i in range(1600)], "text string, toxic boolean")
    model = toxicity.fit_toxicity(labelled)
    held_out = [text(i) for i in range(200)]
    held_out += [(f"{words(5)} you sn0rgle {words(5)}", True), (None, False), ("", False), (words(20000), False)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, (t, _) in enumerate(held_out)], "doc_id long, text string, score double")
    wrong = [r.doc_id for r in toxicity.score_toxicity(docs, model).collect() if (r.score >= 0.5) != held_out[r.doc_id][1]]
    assert len(wrong) <= 4 and not {200, 201, 202, 203} & set(wrong)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    unlearned = toxicity.fit_toxicity(labelled.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, unlearned).collect()} == {0.5}
