"""Nearest-centroid assignment inside tasks, with NumPy over Arrow batches.

Centroids are small -- at most ``nlist`` vectors per index -- so they are
broadcast once to every executor; each task scores its batch of vectors
against them with array arithmetic and keeps the best list.  Scores are in
double precision and rounded to 6 decimals before comparing, and ties go to
the lower list id (the first best in list order).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Numbers held at once while distances are summed term by term.
SCRATCH = 1 << 22
# Scores computed at once by products: few enough to stay in a core's cache.
CACHED = 1 << 18


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every row of ``c``, in scratch memory of a fixed size."""
    out = np.empty((x.shape[0], c.shape[0]))
    step = max(1, SCRATCH // max(1, c.size))
    for i in range(0, x.shape[0], step):
        d = x[i:i + step, None, :] - c[None, :, :]
        out[i:i + step] = np.einsum("ijk,ijk->ij", d, d)
    return out


def scores(x: np.ndarray, c: np.ndarray, metric: str, exact: bool = True) -> np.ndarray:
    """Score of every row of ``x`` against every centroid ``c``; larger is better.

    ``exact`` sums squared differences term by term, as the stated tie rules
    need; otherwise L2 uses the matrix-product expansion, which is much
    faster and good enough while training centroids.
    """
    if metric == "L2" and not exact:
        return -((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)[None, :])
    if metric == "L2":
        return -squared_distances(x, c)
    prod = x @ c.T
    if metric == "COSINE":
        prod = prod / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(c, axis=1))
    return prod


def best_dense(x: np.ndarray, c: np.ndarray, metric: str, exact: bool = True) -> np.ndarray:
    """Index of the best centroid per row (L2 least distance, IP/COSINE largest product)."""
    s = np.round(scores(x, c, metric, exact), 6)
    return np.argmax(s, axis=1)


def best_lists(x: np.ndarray, c: np.ndarray, metric: str, exact: bool = True) -> np.ndarray:
    """As :func:`best_dense`, for L2 and IP much faster: single precision finds each row's list where no other is close."""
    if metric == "COSINE" or len(c) < 2:
        return best_dense(x.astype(np.float64), c, metric, exact)
    weights = np.hstack([2 * c, -(c * c).sum(axis=1)[:, None]]) if metric == "L2" else c
    longest, weights = np.sqrt((weights * weights).sum(axis=1).max()), weights.astype(np.float32).T
    # Rounding to 6 decimals, and of the products, may hide a difference of this size.
    error = 2.5e-7 * (len(weights) + 8) * longest
    best, step = np.empty(len(x), dtype=np.int64), max(1, CACHED // len(c))
    for at in range(0, len(x), step):
        part = x[at:at + step]
        rows = part.astype(np.float32)
        if metric == "L2":
            rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
        with np.errstate(over="ignore", invalid="ignore"):
            s = rows @ weights
            found = s.argmax(axis=1)
            near = s[np.arange(len(s)), found] - (2e-6 + error * np.sqrt(np.einsum("ij,ij->i", rows, rows))).astype(np.float32)
            unsure = np.flatnonzero(np.count_nonzero(s >= near[:, None], axis=1) != 1)
        if len(unsure):
            found[unsure] = best_dense(part[unsure].astype(np.float64), c, metric, exact)
        best[at:at + step] = found
    return best


def binary_distances(x: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """HAMMING or JACCARD distance of every packed bit vector of ``x`` to every one of ``c``."""
    xb = np.unpackbits(x, axis=1).astype(np.float64)
    cb = np.unpackbits(c, axis=1).astype(np.float64)
    common = xb @ cb.T
    nx, nc = xb.sum(axis=1)[:, None], cb.sum(axis=1)[None, :]
    if metric == "HAMMING":
        return nx + nc - 2 * common
    union = nx + nc - common
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(union == 0, 0.0, 1.0 - common / union)


def best_binary(x: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """Best centroid per packed bit vector under HAMMING or JACCARD distance."""
    return np.argmin(np.round(binary_distances(x, c, metric), 6), axis=1)


def assigner(centroids: dict, binary: bool = False):
    """A ``mapInPandas`` function adding ``list_id`` for rows of ``index_key, vec``.

    ``centroids`` maps an index key to ``(metric, matrix)`` where row ``i`` of
    the matrix is list ``i``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = centroids.value if hasattr(centroids, "value") else centroids
        for pdf in batches:
            out = np.full(len(pdf), -1, dtype=np.int32)
            for key, idx in pdf.groupby("index_key", sort=False).indices.items():
                if key not in table or len(table[key][1]) == 0:
                    continue
                metric, c = table[key]
                vecs = pdf["vec"].to_numpy()[idx]
                if binary:
                    x = np.stack([np.frombuffer(v, dtype=np.uint8) for v in vecs])
                    out[idx] = best_binary(x, c, metric)
                else:
                    out[idx] = best_lists(np.stack(vecs), c, metric)
            yield pdf.drop(columns=["vec"]).assign(list_id=out)
    return run
