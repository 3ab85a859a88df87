"""What conversations share: the trie of their turn sequences.

A node of the trie is a distinct sequence of first turns; its members are the conversations that start
with it.  Sequences are sorted, so that each task holds a contiguous part of the trie.  It writes its
part down as balanced parentheses, an opening one where a node begins and a closing one where its
subtree ends.  The depth reached after each parenthesis, with the minima of ever larger blocks, leads
from an opening parenthesis to its closing one; in between lies the subtree, and differences of running
totals give its members, leaves and savings.

Only the first and the last sequence of a part, its spines, may go on in a neighbouring part.  They are
passed on with what hangs off them, and merged by the same steps until one part holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.llm.tables import stored

KEY = 16  # bytes of a turn's digest
FEW = 8  # sequences a part holds at least, so that passing two spines on always leaves less to do
SMALL = 100_000  # merged nodes that are sent to all tasks
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
PART = f"{NODE}, node binary, parent binary, path binary, sizes array<bigint>, marks array<array<bigint>>, ends array<string>"
NOBODY = hashlib.sha256().hexdigest()


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Position of the closing parenthesis for each ``opened`` one, given the depth after every parenthesis.

    That is the first later position with a smaller depth.  The search climbs from single positions
    to blocks of 2, 4, 8 ... until a block's minimum is small enough, and descends into that block.
    """
    lowest = [excess]
    while len(lowest[-1]) > 1:
        low = lowest[-1]
        lowest.append(np.minimum(low[::2], np.append(low[1::2], low[-1:] if len(low) % 2 else low[:0])))
    goal, at, height = excess[opened] - 1, opened + 1, np.zeros(len(opened), dtype=np.int64)
    todo = np.arange(len(opened))
    for level, low in enumerate(lowest):
        height[todo] = level
        missed = todo[low[at[todo]] > goal[todo]]
        left = missed[at[missed] % 2 == 0]
        right = missed[at[missed] % 2 == 1]
        at[left] += 1  # the neighbour below the same parent
        todo = np.concatenate([left[low[at[left]] > goal[left]], right])
        at[todo] = (at[todo] + 1) // 2
    for level in range(len(lowest) - 2, -1, -1):
        down = np.flatnonzero(height > level)
        at[down] *= 2
        at[down] += lowest[level][at[down]] > goal[down]
    return at


def least_in(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of ``values[start:end]`` for many ranges, each covered by two spans of a power of two."""
    out, width, span = np.empty(len(start), dtype=values.dtype), 1, values
    while width <= len(values):
        mine = np.flatnonzero((end - start >= width) & (end - start < 2 * width))
        out[mine] = np.minimum(span[start[mine]], span[end[mine] - width])
        span, width = np.minimum(span[:-width], span[width:]), 2 * width
    return out


def prefix_ids(path: bytes) -> list[bytes]:
    """Digests that identify the node of every prefix of a path, the root's first."""
    state, ids = hashlib.blake2b(digest_size=KEY), []
    for at in range(0, len(path) + 1, KEY):
        ids.append(state.copy().digest())
        state.update(path[at:at + KEY])
    return ids


def encode_part(rows: list[tuple], last_part: bool, merged: bool) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Finished nodes and open spines of consecutive sequences (path, sizes, marks, ends).

    A mark adds to the node at its depth what is known already: conversations that end there or below,
    their smallest id, and the children, leaves and savings of finished subtrees.
    """
    depth, parent, size, ends, amounts, ids = [], [], [], [], [], []
    before, nodes = b"", []
    for path, sizes, marks, digests in rows:
        own_ids = prefix_ids(path) if merged else []
        keep = min(len(nodes), 1)
        while keep < len(nodes) and keep <= len(sizes) and path[KEY * (keep - 1):KEY * keep] == before[KEY * (keep - 1):KEY * keep]:
            keep += 1
        del nodes[keep:]
        for d in range(keep, len(sizes) + 1):
            parent.append(nodes[-1] if d else 0)
            nodes.append(len(depth))
            depth.append(d)
            size.append(sizes[d - 1] if d else 0)
            ends.append(None)
            amounts.append([0, np.iinfo(np.int64).max, 0, 0, 0])
            ids.append(own_ids[d] if merged else None)
        for (d, n, first, *hanging), digest in zip(marks, digests):
            own = amounts[nodes[d]]
            own[:] = own[0] + n, min(own[1], first), *(a + b for a, b in zip(own[2:], hanging))
            ends[nodes[d]] = digest or ends[nodes[d]]
        before = path

    depth, parent, size = (np.array(x, dtype=np.int64) for x in (depth, parent, size))
    n, first, kids, leaves, saved = np.array(amounts, dtype=np.int64).T.copy()
    at = np.arange(len(depth))
    opened = 2 * at - depth
    parentheses = np.full(2 * len(depth), -1)
    parentheses[opened] = 1
    close = find_close(np.cumsum(parentheses), opened)
    end = at + (close - opened + 1) // 2

    spines = [] if last_part else [list(range(len(rows[0][1]) + 1)), nodes]
    is_open = np.zeros(len(depth), dtype=bool)
    for spine in spines:
        is_open[spine] = True

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[at]

    n, first = below(n), least_in(first, at, end)
    is_leaf = (parentheses[np.minimum(opened + 1, len(parentheses) - 1)] == -1) & (kids == 0) & ~is_open
    leaves = below(leaves + is_leaf)
    saved = below(saved + np.where(is_open, 0, (n - 1) * size))
    kids += np.bincount(parent[1:][~is_open[1:]], minlength=len(depth))
    inner = np.flatnonzero(is_open & (at > 0))
    own = [x.copy() for x in (n, leaves, saved)]
    for values, total in zip(own, (n, leaves, saved)):  # an open child passes its own amounts on
        np.subtract.at(values, parent[inner], total[inner])

    paths = [rows[0][0], rows[-1][0]] if spines else []
    open_id = {node: i for path, spine in zip(paths, spines) for node, i in zip(spine, prefix_ids(path))}
    done = np.flatnonzero(~is_open)
    known = ~is_open[parent[done]] & (done > 0)
    out = pd.DataFrame({
        "conv_id": first[done], "depth": depth[done], "parent_conv_id": pd.array(first[parent[done]], dtype="Int64"),
        "n_convs": n[done], "n_children": kids[done], "n_leaves": leaves[done], "saved_tokens": saved[done],
        "ends_sha256": [ends[i] or NOBODY for i in done], "node": [ids[i] for i in done],
        "parent": [open_id.get(i) for i in parent[done]]})
    out.loc[~known, "parent_conv_id"] = pd.NA
    shared = len(set(spines[0]) & set(spines[1])) if spines else 0
    passed = []
    for path, spine, since in zip(paths, spines, (shared, 0)):
        if since < len(spine):
            passed.append({"path": path, "sizes": size[spine[1:]].tolist(), "ends": [ends[i] for i in spine[since:]], "marks": [
                [int(x) for x in (depth[i], own[0][i], first[i], kids[i], own[1][i], own[2][i])] for i in spine[since:]]})
    return out, pd.DataFrame(passed)


def encode_parts(sequences: DataFrame, part_nodes: int, last_part: bool, merged: bool) -> DataFrame:
    """``encode_part`` over the sorted partitions of ``sequences``, cut wherever ``part_nodes`` are reached."""
    columns = [c.split(" ")[0] for c in PART.split(", ")]

    def nodes_and_spines(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        for found in encode_part(rows, last_part, merged):
            found = found.reindex(columns=columns).astype(object)
            yield found.where(found.notna(), None)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(batch["path"], batch["sizes"], batch["marks"], batch["ends"]):
                if held >= part_nodes and len(rows) >= FEW and not last_part:
                    yield from nodes_and_spines(rows)
                    rows, held = [], 0
                rows.append((bytes(row[0]), *row[1:]))
                held += len(row[1]) + 1
        if rows:
            yield from nodes_and_spines(rows)

    return sequences.select("path", "sizes", "marks", "ends").mapInPandas(encode, PART)


def end_digests(members: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: SHA-256 of the ascending, comma-joined ``conv_id`` of each ``sequence``.

    The ids stream through the hash, so a sequence that very many conversations share is never held whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for sequence, ids in batch.groupby("sequence", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if sequence == now:
                    state.update(b"," + text)
                    continue
                if now is not None:
                    done.append((now, state.hexdigest()))
                now, state = sequence, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["sequence", "ends_sha256"])

    members = members.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    return members.mapInPandas(digest, "sequence string, ends_sha256 string")


def distinct_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns once: digests of its turns as ``path``, their text sizes, and its conversations."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * KEY)
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")),
                                allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.array_join("t.key", "")
    members = stored(whole.select("conv_id", F.sha2(path, 256).alias("sequence"), F.unhex(path).alias("path"),
                                  F.col("t.size").alias("sizes")), "turn-sequences")
    found = members.groupBy("sequence", "path", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    zero = F.lit(0).cast("bigint")
    mark = F.array(F.size("sizes").cast("bigint"), "n", "first", zero, zero, zero)
    return found.join(end_digests(members), "sequence").select(
        "path", "sizes", F.array(mark).alias("marks"), F.array("ends_sha256").alias("ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = 1 << 17) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, the smallest conversation that starts with the sequence; ``depth``, its
    number of turns; ``parent_conv_id``, the parent's conv_id, null for the root; ``n_convs``,
    conversations that start with it; ``n_children``; ``n_leaves``, nodes without children in its
    subtree; ``saved_tokens``, bytes of text saved in its subtree if every node's last turn were kept
    once; and ``ends_sha256`` of the ascending ids of conversations that end there.

    Turns are ordered by ``turn``, null first and equal numbers by their digest; repeated rows are turns
    of their own.  A null role or text is empty.  ``conversations`` (conv_id) may name conversations
    without turns, which belong to the root alone.  Rows without conv_id are left out, other columns are
    ignored, and without conversations there is no root.  A conversation's digests, 16 bytes a turn, are
    held at once; its texts never are.
    """
    columns = [c.split(" ")[0] for c in NODE.split(", ")]
    rows = distinct_sequences(turns, conversations).repartitionByRange("path").sortWithinPartitions("path")
    parts = stored(encode_parts(rows, part_nodes, last_part=False, merged=False), "trie-part")
    finished, merged = parts.where("path is null"), None
    while True:
        spines = parts.where("path is not null").select("path", "sizes", "marks", "ends")
        left = spines.agg(F.count("*").alias("rows"), F.sum(F.size("sizes") + 1).alias("nodes")).first()
        if not left.rows:
            break
        last_part = left.nodes <= part_nodes or left.rows <= FEW
        parts_left = 1 if last_part else max(1, min(left.nodes // part_nodes, left.rows // FEW))
        spines = spines.coalesce(1) if parts_left == 1 else spines.repartitionByRange(parts_left, "path")
        parts = stored(encode_parts(spines.sortWithinPartitions("path"), part_nodes, last_part, merged=True), "trie-part")
        nodes = parts.where("path is null")
        merged = nodes if merged is None else merged.unionAll(nodes)
    if merged is None:
        return finished.select(columns)
    every = finished.unionAll(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    parents = F.broadcast(parents) if merged.count() <= SMALL else parents
    waiting = every.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    return every.where("parent is null").select(columns).unionAll(waiting.select(columns))
