import pytest

from tests.oracle import assert_matches, duck_rows
from vecferry.operators import migrate as m
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import Warehouse


def test_migrate_collections_matches_sql(spark, small):
    assert_matches(m.migrate_collections(spark, small), small, m.MIGRATE_COLLECTIONS_SQL)


def test_migrate_to_database_matches_sql(spark, small):
    assert_matches(m.migrate_to_database(spark, small), small, m.MIGRATE_TO_DATABASE_SQL)


def test_refused_run_changes_nothing(spark, small):
    wh = m.import_target_state(Export(spark, small), Warehouse(spark, new_run_dir(spark, "t")))
    before = wh.rows().count(), wh.catalog("collections").count()
    with pytest.raises(m.MigrationRefused):
        m.migrate(spark, small, wh, "sandbox.*,default.quickstart")
    assert (wh.rows().count(), wh.catalog("collections").count()) == before


def test_target_db_clashes_are_refused(spark, small):
    wh = Warehouse(spark, new_run_dir(spark, "t"))
    with pytest.raises(m.MigrationRefused):
        m.migrate(spark, small, wh, "helpdesk.faq_chunks,legacy.faq_chunks", target_db="merged")
    with pytest.raises(m.MigrationRefused):
        m.migrate(spark, small, wh, "default.Scratch,default.scratch", target_db="merged")


def test_copy_keeps_values_partitions_and_empty_partitions(spark, mid):
    small = mid
    wh = Warehouse(spark, new_run_dir(spark, "t"))
    m.migrate(spark, small, wh, "sandbox.partition_test,imagery.photo_embeds", batch_size=7)
    ex = Export(spark, small)
    src = ex.rows.join(ex.colls.where("coll_name in ('partition_test', 'photo_embeds')"), "coll_id", "left_semi")
    cols = ["pk", "part_name", "title", "updated_at", "price"]
    got = wh.rows().select(*cols)
    assert got.exceptAll(src.select(*cols)).count() == 0
    assert src.select(*cols).exceptAll(got).count() == 0
    parts = {r.part_name for r in wh.rows().where("coll_name = 'partition_test'").select("part_name").collect()}
    assert "007" in parts and "7" in parts
    assert wh.exists(wh.partition_path("imagery", "photo_embeds", "archive"))
    empty = spark.read.schema(wh.rows().schema).parquet(
        wh.partition_path("imagery", "photo_embeds", "archive"))
    assert empty.count() == 0
    files = spark.read.parquet(wh.rows_path).inputFiles()
    for f in files[:20]:
        assert spark.read.parquet(f).count() <= 7


def test_auto_id_rows_arrive_without_broadcast_joins(spark, small, tmp_path):
    auto = Export(spark, small).colls.where("auto_id").select("db_name", "coll_name").collect()
    names = ",".join(f"{r.db_name}.{r.coll_name}" for r in auto)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = m.migrate(spark, small, Warehouse(spark, str(tmp_path / "wh")), names, skip_index=True).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    _, want = duck_rows(small, "select c.db_name || '.' || c.coll_name, count(e.coll_id) from catalog_colls c "
                               "left join entity_rows e using (coll_id) where c.auto_id group by all")
    assert {r.collection: (r.rows_read, r.rows_written) for r in report} == {k: (n, n) for k, n in want}
