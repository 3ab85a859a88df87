import pytest

from tests.oracle import assert_matches
from vecferry.operators import migrate as m
from vecferry.operators import targets
from vecferry.operators import upkeep as u
from vecferry.operators.indexes import index_postings
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import Warehouse


def test_increments_copy_every_row_once(spark, small):
    wh = Warehouse(spark, new_run_dir(spark, "t"))
    assert_matches(u.run_scheduled_increments(spark, small, target=wh), small, u.RUN_SCHEDULED_INCREMENTS_SQL)
    again = u.run_scheduled_increments(spark, small, run_times=(None,), target=wh).collect()
    assert all(r.rows_copied == 0 and r.since == r.watermark for r in again)
    assert wh.rows().count() == Export(spark, small).rows.count()


def test_expired_rows_leave_the_target_and_its_indexes(spark, small):
    wh = Warehouse(spark, new_run_dir(spark, "t"))
    m.migrate(spark, small, wh, "telemetry.*,imagery.photo_embeds")
    others = wh.rows().where("db_name = 'imagery'").count()
    old = index_postings(wh, "telemetry", "log_lines_sparse", "sparse").select("pk").distinct().count()
    assert_matches(u.expire_target_rows(spark, small, target=wh), small, u.EXPIRE_TARGET_ROWS_SQL)
    assert wh.rows().where("db_name = 'imagery'").count() == others
    kept = wh.rows().where("coll_name = 'log_lines_sparse'")
    posted = index_postings(wh, "telemetry", "log_lines_sparse", "sparse").select("pk").distinct()
    assert 0 < posted.count() < old and posted.join(kept, "pk", "left_anti").count() == 0
    assert all(r.rows_expired == 0 for r in u.expire_target_rows(spark, small, target=wh).collect())


def test_completed_target_is_loaded_and_stays(spark, small):
    ex = Export(spark, small)
    wh = m.import_target_state(ex, Warehouse(spark, new_run_dir(spark, "t")))
    first = u.migrate_and_load(spark, small, target=wh).collect()
    assert len(first) == ex.colls.count() and [r.seq for r in first] == list(range(1, len(first) + 1))
    assert all(r.rows_after == r.rows_before + r.rows_copied for r in first)
    assert wh.catalog("indexes").where("state = 'pending'").count() == 0
    alias = ex.aliases.join(ex.colls.select("coll_id", "db_name", "coll_name"), "coll_id").first()
    assert wh.collection(alias.db_name, alias.alias).count() == next(
        r.rows_after for r in first if r.collection == f"{alias.db_name}.{alias.coll_name}")
    second = u.migrate_and_load(spark, small, target=wh).collect()
    assert [(r.collection, r.rows_after, 0, "already_loaded") for r in first] == [
        (r.collection, r.rows_after, r.rows_copied, r.status) for r in second]


def test_fresh_copies_replace_collections_and_leave_others_alone(spark, small):
    ex = Export(spark, small)
    wh = m.import_target_state(ex, Warehouse(spark, new_run_dir(spark, "t")))
    mine = "db_name = 'shopfront' and coll_name = 'product_vecs'"
    old, tree = wh.rows().where(mine).count(), set(wh.rows().inputFiles())
    assert_matches(u.replace_target_collections(spark, small, target=wh), small, u.REPLACE_TARGET_COLLECTIONS_SQL)
    again = u.replace_target_collections(spark, small, "shopfront.product_vecs", target=wh).first()
    assert again.rows_before == again.rows_after != old and again.fields_changed == 0
    source = ex.rows.join(ex.colls.where(mine), "coll_id", "left_semi").select("pk", "title", "price", "updated_at")
    assert wh.rows().where(mine).select(source.columns).exceptAll(source).count() == 0
    extra = wh.rows().where("title like '% (edited)'").select("db_name", "coll_name").distinct()
    assert extra.join(ex.colls, ["db_name", "coll_name"]).count() == 0
    assert tree & set(wh.rows().inputFiles())
    assert wh.catalog("indexes").where("state = 'pending'").count() == 0


def test_an_incomplete_copy_replaces_nothing(spark, small, monkeypatch):
    wh = m.import_target_state(Export(spark, small), Warehouse(spark, new_run_dir(spark, "t")))
    old = sorted(map(tuple, wh.counts().collect()))
    monkeypatch.setattr(u, "rows_for_targets", lambda *args: m.rows_for_targets(*args).where("pk % 2 = 0"))
    with pytest.raises(m.MigrationRefused, match="shopfront.product_vecs"):
        u.replace_target_collections(spark, small, "shopfront.*", target=wh)
    assert sorted(map(tuple, wh.counts().collect())) == old


def test_rows_appended_after_a_replacement_count(spark, small):
    wh = m.import_target_state(Export(spark, small), Warehouse(spark, new_run_dir(spark, "t")))
    names = spark.createDataFrame([("shopfront", "product_vecs")], "db_name string, coll_name string")
    all_rows, mine = wh.rows().count(), wh.rows().where("coll_name = 'product_vecs'")
    held = mine.count()
    wh.replace_collections(names, mine.limit(5))
    assert wh.rows().count() == all_rows - held + 5
    wh.append_rows(wh.rows().where("coll_name in ('product_vecs', 'faq_chunks')"))
    assert wh.rows().where("coll_name = 'product_vecs'").count() == 10
    wh.replace_collections(names, mine.limit(0))
    assert wh.rows().where("coll_name = 'product_vecs'").count() == 0


def test_indexes_are_built_in_one_go_before_loading(spark, small, monkeypatch):
    built, build = [], u.build_indexes
    for module in (u, targets):
        monkeypatch.setattr(module, "build_indexes", lambda s, wh, names: built.append(names) or build(s, wh, names))
    name = "imagery.photo_embeds,default.quickstart"
    assert [r.status for r in u.migrate_and_load(spark, small, name).collect()]
    assert [sorted(names) for names in built] == [[("default", "quickstart"), ("imagery", "photo_embeds")]]
