import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck_rows
from vecferry.operators import indexes as ix


@pytest.mark.parametrize("job,sql", [
    (ix.assign_ivf_lists, ix.ASSIGN_IVF_LISTS_SQL),
    (ix.rebuild_scalar_index, ix.REBUILD_SCALAR_INDEX_SQL),
    (ix.build_sparse_inverted_index, ix.BUILD_SPARSE_INVERTED_INDEX_SQL),
], ids=["assign_ivf_lists", "rebuild_scalar_index", "build_sparse_inverted_index"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_index_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), root, sql)


def test_normalized_vectors_have_unit_length(spark, small):
    rows = ix.normalize_vectors(spark, small).collect()
    assert rows
    for r in rows:
        if r.unit is not None:
            assert abs(math.sqrt(sum(float(x) * float(x) for x in r.unit)) - 1) < 1e-6


def test_binary_lists_match_brute_force(spark, small):
    got = sorted((r.coll_id, r.pk, r.list_id) for r in ix.assign_binary_lists(spark, small).collect())
    _, specs = duck_rows(small, """select i.coll_id, i.metric_type, try_cast(i.params['nlist'] as int), f.dim
        from catalog_indexes i join catalog_fields f on f.coll_id = i.coll_id and f.field_name = 'bvec'
        where i.index_type = 'BIN_IVF_FLAT' and i.field_name = 'bvec'""")
    want = []
    for coll_id, metric, nlist, dim in specs:
        _, rows = duck_rows(small, f"""select pk, bvec, updated_at, batch_ts from entity_rows
            where coll_id = {coll_id} and bvec is not null and octet_length(bvec) * 8 = {dim}""")
        latest = {}
        for pk, b, u, t in rows:
            if pk is not None and (pk not in latest or (u, t) > latest[pk][0]):
                latest[pk] = ((u, t), b)
        cents = [np.unpackbits(np.frombuffer(latest[k][1], dtype=np.uint8)) for k in sorted(latest)[:nlist]]
        for pk, b, _, _ in rows:
            x = np.unpackbits(np.frombuffer(b, dtype=np.uint8))
            best = None
            for i, c in enumerate(cents):
                if metric == "HAMMING":
                    d = float(np.sum(x != c))
                else:
                    union = np.sum(x | c)
                    d = 0.0 if union == 0 else 1 - np.sum(x & c) / union
                d = round(d, 6)
                if best is None or d < best[0]:
                    best = (d, i)
            want.append((coll_id, pk, best[1]))
    assert got == sorted(want)


def test_kmeans_laws(spark, small):
    """Every row is in its best list, every centroid is the mean of its rows, and no list is empty."""
    from vecferry.functions.vectors import norm
    from vecferry.sources import Export
    ex = Export(spark, small)
    postings, table = ix.kmeans_lists(spark, ex)
    placed = Counter((r.index_key, r.pk, r.pk_str, r.list_id) for r in postings.collect())
    rows = ix.valid_dense(ex.rows, ix.ivf_specs(ex)).select(
        "index_key", "pk", "pk_str", "vec", "metric", norm(F.col("vec")).alias("norm")).collect()
    assert rows and set(table) == {r.index_key for r in rows}
    best = Counter()
    for key, (_, c) in table.items():
        own = [r for r in rows if r.index_key == key]
        x = np.array([np.array(r.vec) / (r.norm if r.metric == "COSINE" else 1) for r in own])
        score = -((x[:, None] - c[None]) ** 2).sum(axis=2) if own[0].metric == "L2" else x @ c.T
        at = np.round(score, 6).argmax(axis=1)
        best.update((key, r.pk, r.pk_str, int(i)) for r, i in zip(own, at))
        assert set(at) == set(range(len(c)))
        for i in range(len(c)):
            assert np.allclose(c[i], x[at == i].mean(axis=0), atol=1e-5)
    assert placed == best


def test_extend_places_only_new_rows_and_marks_stale_indexes(spark, small, tmp_path):
    out = str(tmp_path / "ext")
    got = ix.extend_vector_index(spark, small, "2025-05-01 00:00:00", out).collect()
    _, later = duck_rows(small, "select count(*) from entity_rows where batch_ts >= timestamp '2025-05-01'")
    assert len(got) <= later[0][0]
    states = {r.state for r in spark.read.parquet(f"{out}/index_state").collect()}
    assert states <= {"stale", "extended"}


def test_verify_finds_a_moved_and_a_missing_posting(spark, small, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    ix.rebuild_vector_index(spark, small, good)
    for r in ix.verify_vector_index(spark, small, good).collect():
        assert r.indexed_rows == r.valid_rows and r.unplaced == r.misplaced == 0
    postings = spark.read.schema(ix.ASSIGNED).parquet(f"{good}/postings").select(*ix.ASSIGNED.names).collect()
    key = next(p.index_key for p in postings if p.list_id == 1)
    own = [p for p in postings if p.index_key == key]
    moved, *kept = own[1:]
    changed = kept + [moved.__class__(*moved[:4], 1 - min(moved.list_id, 1))]
    spark.createDataFrame(changed, ix.ASSIGNED).write.partitionBy("index_key", "list_id").parquet(f"{bad}/postings")
    spark.read.parquet(f"{good}/centroids").write.parquet(f"{bad}/centroids")
    found = {f"{r.coll_id}/{r.index_name}": r for r in ix.verify_vector_index(spark, small, bad).collect()}[key]
    assert (found.unplaced, found.misplaced, found.indexed_rows) == (1, 1, found.valid_rows - 1)


def bits(vectors):
    return np.unpackbits(np.array([np.frombuffer(bytes(v), dtype=np.uint8) for v in vectors]), axis=1).astype(np.int64)


def bit_distances(x, c, metric):
    common, either = x @ c.T, x.sum(axis=1)[:, None] + c.sum(axis=1)[None, :]
    if metric == "HAMMING":
        return (either - 2 * common).astype(float)
    return np.where(either == common, 0.0, 1 - common / np.maximum(either - common, 1))


def check_bit_clusters(lists, x, first, metric, nlist):
    """The laws of a clustering of the vectors ``x``; ``first`` are the fixed centroids it must not cost more than."""
    lists = sorted(lists, key=lambda r: r.list_id)
    assert [r.list_id for r in lists] == list(range(min(nlist, len(np.unique(x, axis=0)))))
    c = bits([r.centroid for r in lists])
    away = bit_distances(x, c, metric)
    best = np.argmin(np.round(away, 6), axis=1)
    for i, r in enumerate(lists):
        mine = x[best == i]
        assert r.rows == len(mine) > 0
        assert r.cost == pytest.approx(away[best == i, i].sum())
        if metric == "HAMMING":
            twice = 2 * mine.sum(axis=0)
            assert ((twice == len(mine)) | (c[i] == (twice > len(mine)))).all()
    assert sum(r.cost for r in lists) <= bit_distances(x, first, metric).min(axis=1).sum() + 1e-6


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_bit_vector_clusters_keep_their_laws(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    got = ix.rebuild_binary_vector_index(spark, root, str(tmp_path / "index")).collect()
    valid = ix.valid_binary(ix.Export(spark, root)).persist()
    first = ix.lowest_keys(ix.current_valid(valid)).collect()
    rows = valid.select("index_key", "coll_id", "metric", "nlist", "pk", "vec").collect()
    assert rows
    for key in {r.index_key for r in rows}:
        mine = [r for r in rows if r.index_key == key]
        check_bit_clusters([r for r in got if r.coll_id == mine[0].coll_id], bits([r.vec for r in mine]),
                           bits([r.vec for r in first if r.index_key == key]), mine[0].metric, mine[0].nlist)
    posted = spark.read.schema(ix.ASSIGNED).parquet(str(tmp_path / "index" / "postings"))
    assert sorted((r.index_key, str(r.pk)) for r in posted.collect()) == sorted((r.index_key, str(r.pk)) for r in rows)
    sizes = Counter((r.coll_id, r.list_id) for r in posted.collect())
    assert sizes == {(r.coll_id, r.list_id): r.rows for r in got}


@pytest.mark.parametrize("metric", ["HAMMING", "JACCARD"])
def test_equal_lowest_keys_still_give_every_list_rows(spark, metric):
    # The lowest keys all hold the same vector, so all lists but one start without rows.
    vectors = [b"\x00\x00"] * 6 + [bytes([i, 255 - i]) for i in range(40)]
    rows = [("a", 1, i, None, v, metric, 8, 16, "pk", 1, 1) for i, v in enumerate(vectors)]
    rows += [("b", 2, i, None, b"\x07", metric, 5, 8, "pk", 1, 1) for i in range(3)]
    valid = spark.createDataFrame(rows, "index_key string, coll_id bigint, pk bigint, pk_str string, vec binary, metric string, "
                                  "nlist int, dim int, key_field string, updated_at int, batch_ts int")
    found = ix.cluster_bits(spark, valid)
    spread = [ix.T.Row(list_id=i, centroid=c.tobytes(), rows=n, cost=cost)
              for i, (c, n, cost) in enumerate(zip(*found["a"][1:]))]
    check_bit_clusters(spread, bits(vectors), bits(vectors[:8]), metric, 8)
    assert found["b"][1].tolist() == [[7]] and found["b"][2].tolist() == [3]


@pytest.mark.parametrize("metric", ["L2", "IP"])
def test_fast_assignment_equals_the_exact_one_near_ties(metric):
    from vecferry.functions.nearest import best_dense, best_lists
    rng = np.random.default_rng(1)
    c = rng.normal(size=(40, 12)).astype(np.float32).astype(np.float64)
    c[20:] = c[:20] + rng.choice([0, 1e-7, 1e-5], size=(20, 1))
    x = np.vstack([rng.normal(size=(3000, 12)), c, (c[:-1] + c[1:]) / 2, np.full((1, 12), 1e30)]).astype(np.float32)
    assert (best_lists(x, c, metric) == best_dense(x.astype(np.float64), c, metric)).all()


def test_centroids_pass_over_all_vectors_after_settling_on_a_few(spark, monkeypatch):
    """Made-up vectors; one in eight is drawn for the start, the last passes must still see every row."""
    monkeypatch.setattr(ix, "SAMPLE_VECTORS", 500)
    x = np.random.default_rng(2).normal(size=(4000, 6)).astype(np.float32)
    n = np.arange(4000) % 3 + 1
    points = spark.createDataFrame([("a", v.tolist(), int(i)) for v, i in zip(x, n)], "index_key string, vec array<float>, n bigint")
    metric, c = ix.train_centroids(spark, points, {"a": ("L2", x[:16].astype(np.float64))})["a"]
    at = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert len(c) == 16
    for i in range(16):
        assert np.allclose(c[i], np.average(x[at == i], axis=0, weights=n[at == i]), atol=1e-5)


def test_centroids_of_a_middling_index_need_few_passes_over_all_vectors(spark, caplog):
    x = np.random.default_rng(3).normal(size=(40_000, 2)).astype(np.float32)
    points = spark.createDataFrame(pd.DataFrame({"index_key": "a", "vec": x.tolist(), "n": 1})).selectExpr(
        "index_key", "cast(vec as array<float>) as vec", "n")
    with caplog.at_level("INFO", logger=ix.__name__):
        _, centroids = ix.train_centroids(spark, points, {"a": ("L2", x[:12].astype(np.float64))})["a"]
    assert len(centroids) == 12
    assert sum("k-means step" in r.getMessage() for r in caplog.records) <= 2
