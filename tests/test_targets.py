import pytest

from tests.oracle import assert_matches
from vecferry.operators import migrate as m
from vecferry.operators import targets as t
from vecferry.operators.collections import append_collection
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import Warehouse


@pytest.mark.parametrize("job,sql", [
    (t.migrate_deferred_index, t.MIGRATE_DEFERRED_INDEX_SQL),
    (t.load_collections, t.LOAD_COLLECTIONS_SQL),
    (t.incremental_migration, t.INCREMENTAL_MIGRATION_SQL),
], ids=["migrate_deferred_index", "load_collections", "incremental_migration"])
def test_target_jobs_match_sql(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_data_only_appends_every_row(spark, small):
    for r in t.migrate_data_only(spark, small).collect():
        assert r.rows_after == r.rows_before + r.rows_read


def test_data_only_refuses_missing_target(spark, small):
    with pytest.raises(m.MigrationRefused):
        t.migrate_data_only(spark, small, "sandbox.tmp_copy")


def test_load_stops_at_missing_target(spark, small):
    with pytest.raises(m.MigrationRefused):
        t.load_collections(spark, small, "default.quickstart,sandbox.tmp_copy")


def test_resume_twice_copies_nothing(spark, small):
    ex = Export(spark, small)
    wh = m.import_target_state(ex, Warehouse(spark, new_run_dir(spark, "t")))
    first = {r.collection: r for r in t.resume(spark, ex, wh).collect()}
    second = {r.collection: r for r in t.resume(spark, ex, wh).collect()}
    assert all(r.rows_copied == 0 for r in second.values())
    for name, r in first.items():
        assert r.rows_after == r.rows_before + r.rows_copied
        assert second[name].rows_after == r.rows_after


def test_rollback_keeps_only_older_collections(spark, small):
    assert_matches(t.rollback_partial_migration(spark, small), small, t.ROLLBACK_PARTIAL_MIGRATION_SQL)


def test_rows_lacking_are_found_in_one_shuffle(spark):
    """Copies are counted against the target's, and no row is moved a second time to look them up there."""
    columns = ("t_db string, t_coll string, declared array<string>, auto_id boolean, pk long, pk_str string, vec array<float>, "
               "sparse map<long, float>, bvec binary, title string, category string, price double, tags array<string>, "
               "meta string, dyn string, part_name string, updated_at timestamp_ntz")

    def rows(*held):
        return spark.createDataFrame([("d", "c", ["pk", "price", "sparse"], False, pk, None, None, {2: 1.0, 1: 2.0}, None, None, None, price,
                                       None, None, "x", "p", None) for pk, price in held], columns)

    nan = float("nan")
    missing = t.lacking(rows((1, nan), (1, nan), (1, nan), (2, 0.5), (3, 0.5), (None, None)), rows((1, nan), (2, 0.5), (2, 0.5), (3, 0.6)))
    assert sorted((r.pk or 0, str(r.price), r.sparse[1], r.dyn) for r in missing.collect()) == [
        (0, "None", 2.0, "x"), (1, "nan", 2.0, "x"), (1, "nan", 2.0, "x"), (3, "0.5", 2.0, "x")]
    assert missing._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
