import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from vecferry.operators import profiles as p

ORACLE_CASES = [
    (p.count_collections, p.COUNT_COLLECTIONS_SQL),
    (p.vector_norm_profile, p.VECTOR_NORM_PROFILE_SQL),
    (p.sparse_vector_profile, p.SPARSE_VECTOR_PROFILE_SQL),
    (p.binary_vector_profile, p.BINARY_VECTOR_PROFILE_SQL),
    (p.estimate_load_memory, p.ESTIMATE_LOAD_MEMORY_SQL),
    (p.catalog_inventory, p.CATALOG_INVENTORY_SQL),
    (p.collection_freshness, p.COLLECTION_FRESHNESS_SQL),
    (p.late_row_report, p.LATE_ROW_REPORT_SQL),
    (p.partition_key_skew, p.PARTITION_KEY_SKEW_SQL),
    (p.category_variant_groups, p.CATEGORY_VARIANT_GROUPS_SQL),
    (p.field_null_profile, p.FIELD_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_profile_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), root, sql)


def test_approx_distinct_keys_within_two_percent(spark, mid):
    got = {r.coll_id: (r.rows, r.est_keys) for r in p.approx_distinct_keys(spark, mid).collect()}
    exact = duck(mid, """
        select e.coll_id, count(*) as rows,
               count(distinct case when f.field_name = 'pk_str' then e.pk_str else e.pk::varchar end) as keys
        from entity_rows e join catalog_fields f on f.coll_id = e.coll_id and f.is_primary
        group by 1""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        rows, est = got[rec.coll_id]
        assert rows == rec.rows
        assert abs(est - rec.keys) <= 0.02 * rec.keys


def test_approx_norm_quantiles_rank_within_one_percent(spark, mid):
    got = p.approx_norm_quantiles(spark, mid).collect()
    norms = duck(mid, """
        select e.coll_id, sqrt(list_sum(list_transform(e.vec, lambda x: x::double * x::double))) as n
        from entity_rows e join catalog_fields f on f.coll_id = e.coll_id and f.field_name = 'vec'
        where len(e.vec) = f.dim and len(list_filter(e.vec, lambda x: not isfinite(x))) = 0""")
    by_coll = {c: sorted(g["n"].tolist()) for c, g in norms.groupby("coll_id")}
    assert {r.coll_id for r in got} == set(by_coll)
    for r in got:
        values = by_coll[r.coll_id]
        below = sum(v < r.norm_q - 1e-12 for v in values) / len(values)
        at_or_below = sum(v <= r.norm_q + 1e-12 for v in values) / len(values)
        assert below - 0.01 <= r.p <= at_or_below + 0.01


def test_approx_top_categories_bounds(spark, mid):
    got = {(r.coll_id, r.category): r.est_rows for r in p.approx_top_categories(spark, mid).collect()}
    exact = duck(mid, """
        select coll_id, category, count(*) as n, sum(count(*)) over (partition by coll_id) as total
        from entity_rows where category is not null group by 1, 2""")
    for rec in exact.itertuples():
        key = (rec.coll_id, rec.category)
        if rec.n > 0.05 * rec.total:
            assert key in got
        if rec.n < 0.04 * rec.total:
            assert key not in got
        if key in got:
            assert abs(got[key] - rec.n) <= 0.01 * rec.total


def test_late_rows_counted_strictly_after_delay(spark):
    # A row exported exactly one day after its write is not late; one microsecond more is.
    from datetime import datetime
    df = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), datetime(2024, 1, 2)),
         (1, datetime(2024, 1, 1), datetime(2024, 1, 2, 0, 0, 0, 1))],
        "coll_id long, updated_at timestamp_ntz, batch_ts timestamp_ntz")
    delay = F.expr("timestampdiff(MICROSECOND, updated_at, batch_ts)")
    assert [r[0] for r in df.select(delay > 86_400_000_000).collect()] == [False, True]
