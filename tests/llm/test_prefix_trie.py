"""The prefix trie against a count of all prefixes."""

import hashlib
import random

import numpy as np
import pytest

from vecferry.llm import prefix_trie


def brute_force(sequences):
    """Rows of the trie for conversations given as id -> list of (role, text)."""
    members = {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(c)
    rows = set()
    for node, convs in members.items():
        inside = [m for m in members if m[:len(node)] == node]
        childless = [m for m in inside if not any(len(k) == len(m) + 1 and k[:-1] == m for k in inside)]
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in inside if m)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(m) == len(node) + 1 for m in inside), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("part_nodes", [3, 40, 1 << 17])
def test_trie_matches_all_prefixes(spark, part_nodes):
    draw = random.Random(part_nodes)
    turns = {c: [(draw.choice(["user", ""]), draw.choice(["", "ä", "made-up turn"])) for _ in range(draw.randint(1, 6))] for c in range(150)}
    turns |= {c: turns[3] for c in range(200, 260)} | {-4: [("user", f"deep {i}") for i in range(300)]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1) for c, seq in turns.items() for i, (role, text) in enumerate(seq)]
    rows.append((None, 1, "user", "nobody's", "x", 1))
    draw.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string, node int")
    silent = spark.createDataFrame([(3,), (900,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(given.repartition(5), silent, part_nodes).collect()
    want = brute_force({**turns, 900: []})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations_give_no_trie(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    only_root = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(7, 0, None, 1, 0, 1, 0)]


def test_closing_parentheses_match_a_stack():
    draw = random.Random(6)
    for n in (1, 2, 5, 64, 777):
        signs, stack, partner = [1], [0], {}
        while stack:
            if signs.count(1) < n and draw.random() < 0.6:
                stack.append(len(signs))
                signs.append(1)
            else:
                partner[stack.pop()] = len(signs)
                signs.append(-1)
        opened = np.array(sorted(partner))
        assert prefix_trie.find_close(np.cumsum(signs), opened).tolist() == [partner[i] for i in opened.tolist()]
