"""Operators that judge, group or split documents, against brute force on small tables made for the tests."""

import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from vecferry.llm import components, decontamination, importance, licenses, mixing, quality_rules, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, fp string, component_id long, words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, null and empty texts, a long one, clashing column names."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions in the old tower".split()
    texts = [" ".join(base[i:] + base[:i]) + f" number {i % 7} line\nend of text {i % 5}" for i in range(40)]
    texts += [texts[0]] * 5 + [texts[1].upper()] * 2 + [None, "", "  \n\t", "one", "two words", " nbsp  wide", " ".join(base * 400)]
    texts += ["#### $$$$ %%%% word " * 10, "same eight words again and again and again\n" * 6]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", -1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(docs):
    rows = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    root = {i: i for i in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in rows:
        for b in rows:
            if a < b and (rows[a] ^ rows[b]).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_components(docs).collect()}
    assert got == {i: (fp, find(i)) for i, fp in rows.items()}
    kept = simhash.keep_one_per_component(None, docs.unionAll(docs), "").collect()
    assert sorted(r.doc_id for r in kept) == sorted({find(i) for i in rows})


def test_links_join_a_large_cloud_of_fingerprints(spark):
    cloud = {(1 << i | 1 << j | 1 << k) for i in range(16) for j in range(i, 16) for k in range(j, 16)} | {0xFFFF << 40}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in cloud], "fp long"))
    found = components.connected_components(links)
    assert found.count() == len(cloud) - 1 and found.select("root").distinct().count() == 1
    assert components.connected_components(links.limit(0)).count() == 0


def test_text_counts_match_definitions(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.text_counts(docs.select("doc_id", "text", F.col("text").alias("original"))).collect():
        text = r.original or ""
        words = word.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if word.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_outliers_of_their_group_only(docs):
    counts = quality_rules.text_counts(docs.select("doc_id", "lang", "source", "text"))
    judged = {r.doc_id: r for r in quality_rules.apply_rules(counts).collect()}
    assert len(judged) == docs.count()
    assert all(judged[i].kept for i in range(47))
    assert "symbols_per_word" in judged[54].failed_rules and judged[55].base_failed and judged[47].base_failed
    assert quality_rules.apply_rules(counts.limit(0)).count() == 0


def test_shards_are_gapless_and_near_equal(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 1).alias("size"),
                                     F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.xxhash64("id")).alias("key"))
    shards = sharding.assign_shards(rows.unionAll(rows.limit(3))).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 16 and sum(s.n for s in shards) == 20003
    assert all(s.last + 1 == s.n == s.slots for s in shards)
    assert max(s.size for s in shards) < 1.05 * min(s.size for s in shards)
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_mix_meets_its_target(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("tokens"), F.when(
        F.col("id") < 2000, "big").when(F.col("id") < 2800, "mid").when(F.col("id") < 2990, None).otherwise("tiny").alias("source"))
    used = mixing.mix(rows, repetition=2.0, block_tokens=500).collect()
    total, mixed = Counter(), Counter()
    for r in rows.collect():
        total[r.source] += r.tokens
    for r in used:
        mixed[r.source] += r.tokens
    passes = {s: mixed[s] / total[s] for s in total}
    assert passes["big"] == pytest.approx(1) and max(passes.values()) == pytest.approx(2, abs=0.2)
    assert {r.doc_id for r in used} == set(range(3000)) and len({(r.doc_id, r["pass"]) for r in used}) == len(used)
    early = Counter(r.source for r in used if r.position < 0.5)
    assert early["big"] == pytest.approx(1000, rel=0.1)
    small = mixing.mix(rows, entropy=1.3, budget=10000, block_tokens=500).groupBy("source").agg(
        F.sum("tokens").alias("n"), F.first("weight").alias("w")).collect()
    assert all(0 <= r.n - 10000 * r.w < 51 for r in small)
    assert mixing.mix(rows.limit(0), repetition=2.0).count() == 0


ITEM = ("which planet has the longest day of all eight planets in our system and "
        "why does its slow turn outlast a whole year there").split()


def test_tiling_finds_rearranged_passages_only(spark):
    noise = [f"word{i}" for i in range(300)]
    texts = {1: noise + ITEM + noise, 2: ITEM[12:] + noise + ITEM[:12], 3: noise + ITEM[:10] + noise, 4: noise,
             5: [w.upper() + "," for w in ITEM], 6: (ITEM[:12] + noise[:3]) * 200 + ITEM[12:]}
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in texts.items()] + [(7, None, "x"), (None, " ".join(ITEM), "x")],
                                 "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, " ".join(ITEM)), (10, "too short"), (11, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {r.doc_id for r in found} == {1, 2, 5, 6, None} and {r.item_id for r in found} == {9}
    moved = next(r for r in found if r.doc_id == 2).tiles[0]
    assert (moved.doc_word, moved.item_word, moved.words) == (len(ITEM[12:] + noise), 0, 12)
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    more = spark.createDataFrame([(9, " ".join(noise[50:70])), (None, " ".join(noise[80:99]))], "item_id long, text string")
    found = decontamination.find_leaks(docs.where("doc_id in (4, 5)"), items.unionAll(items).unionAll(more)).collect()
    assert sorted((r.doc_id, str(r.item_id)) for r in found) == [(4, "9"), (4, "None"), (5, "9")]


def test_items_that_repeat_a_phrase_are_covered_when_rearranged():
    phrase, rest, noise = ITEM[:8], ITEM[8:16], [f"word{i}" for i in range(9)]
    benchmark = decontamination.Benchmark([(1, " ".join(phrase + rest + phrase))], 5)
    text = " ".join(phrase + noise + phrase + noise + rest + (noise + phrase) * 50)
    assert [leak["coverage"] for leak in benchmark.leaks(text, 0.8)] == [1.0]


def test_each_source_sets_its_own_quality_bounds(spark):
    """The same text passes where many lines repeat as a rule, and fails where none do."""
    def lines(i, repeats):
        every = [f"{k} text {i} of words {k}" for k in range(10 - repeats)]
        return "\n".join(x for k, line in enumerate(every) for x in ([line, every[0]] if 0 < k <= repeats else [line]))

    rows = [(i, "en", "menus", lines(i, i % 5)) for i in range(600)] + [(1000 + i, "en", "books", lines(i, 0)) for i in range(600)]
    odd = [(5000, "en", "menus", lines(7, 3)), (5001, "en", "books", lines(7, 3)), (5002, None, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, source string, text string")
    judged = {r.doc_id: r for r in quality_rules.apply_rules(quality_rules.text_counts(docs)).collect()}
    assert judged[5000].kept and judged[5001].failed_rules == ["dup_line_share"] and not judged[5002].kept
    assert all(judged[i].kept for i in range(600)) and all(judged[1000 + i].kept for i in range(600))


def test_classifier_rejects_what_the_target_lacks(spark):
    clean = [(i, f"plain words about topic{i % 9} and more plain words {i}", 1, 0) for i in range(300)]
    rude = [(1000 + i, f"plain words about topic{i % 9} grumblefink{'s' * (i % 3)} {i}", 1, 1) for i in range(100)]  # made-up slur
    rows = spark.createDataFrame(clean + rude + [(5000, None, None, None), (5001, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    fit = rows.where("doc_id % 2 = 0")
    ratios = importance.fit_log_ratios(importance.marked_texts(rows, importance.target_documents(fit)))
    kept = {r.doc_id: r.kept for r in importance.resample(rows, ratios).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[1000 + i] for i in range(100)) and kept[5000]
    assert importance.resample(rows.limit(0), ratios).count() == 0 and importance.fit_log_ratios(rows.selectExpr("text", "true target")).empty


def test_classifier_rejects_repetition_of_ordinary_words(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    clean = [(i, " ".join(words[(i + 7 * k) % 400] for k in range(40)), 1, 0) for i in range(400)]
    stuck = [(1000 + i, " ".join([words[3 * i]] * 20 + [words[3 * i + 1]] * 20), 0, 0) for i in range(100)]  # made-up junk
    rows = spark.createDataFrame(clean + stuck, "doc_id long, text string, quality int, toxic int")
    fit = rows.where("doc_id % 2 = 0")
    ratios = importance.fit_log_ratios(importance.marked_texts(rows, importance.target_documents(fit)))
    kept = {r.doc_id: r.kept for r in importance.resample(rows, ratios).collect()}
    assert all(kept[i] for i in range(400)) and not any(kept[1000 + i] for i in range(100))


def test_kth_largest_is_exact_with_ties(spark):
    values = sorted([(x * 37 % 1000) / 7 for x in range(2000)], reverse=True)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance.kth_largest(df, "v", k) for k in (1, 2, 777, 2000)] == [values[k - 1] for k in (1, 2, 777, 2000)]


def test_passages_are_lines_paragraphs_and_the_whole():
    text = "\n a\nb\n  \nc\n\n\nd\n"
    assert sorted(text[i:j] for i, j in licenses.passages(text)) == sorted([" a", "b", " a\nb", "c", "c", "d", "d", text])
    assert list(licenses.passages("")) == list(licenses.passages(" \n" * 5)) == []
    assert len(list(licenses.passages("a\n" + " " * 1_000_000 + "\nb"))) == 5
    title = "Apache License\n    Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS\n"
    assert [f["license"] for f in licenses.LicenseIndex(licenses.TEMPLATES, 0.8).scan(title)] == ["Apache-2.0"]


def test_license_index_agrees_with_comparing_every_template(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"some words\n{notice}\nmore", notice.upper(), "a license to drive under version two", None, "",
             licenses.TEMPLATES["MIT"][1].replace(" free of charge,", ""), licenses.TEMPLATES["BSD-3-Clause"][1].replace(" and ", "\nand ")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in df.select("doc_id", F.inline(licenses.licenses_in(F.col("text")))).collect()}
    assert found == {(0, "Apache-2.0"), (1, "Apache-2.0"), (5, "MIT"), (6, "BSD-3-Clause")}
    index = licenses.LicenseIndex(licenses.TEMPLATES, 0.8)
    for text in [t for all_texts in licenses.TEMPLATES.values() for t in all_texts]:
        words = text.split()
        for cut in range(0, len(words), 3):
            part = " ".join(words[:cut] + words[cut + 2:])
            best = max(licenses.dice(licenses.bigrams(part), grams) for grams, _ in index.templates)
            assert (best >= 0.8) == (index.best(part) is not None)
            assert best < 0.8 or index.sign.search(part.lower())


def test_notices_are_found_inside_other_text():
    index = licenses.LicenseIndex(licenses.TEMPLATES, 0.8)
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with "
              "the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n")
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License\n"
           "as published by the Free Software Foundation; either version {}\nof the License, or (at your option) any later version.\n")
    bsd2, bsd3 = licenses.TEMPLATES["BSD-2-Clause"], licenses.TEMPLATES["BSD-3-Clause"]
    prose = "we began this long ago and {} so everyone can take part in what comes next"
    for text, name in [(apache, "Apache-2.0"), (gnu.format(2), "GPL-2.0"), (gnu.format(3), "GPL-3.0"), (bsd2[1], "BSD-2-Clause"),
                       (bsd2[2], "BSD-2-Clause"), (bsd3[1], "BSD-3-Clause"),
                       (prose.format("Licensed under the Apache License, Version 2.0,"), "Apache-2.0")]:
        assert [f["license"] for f in index.scan(text)] == [name], text
