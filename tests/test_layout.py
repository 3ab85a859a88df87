import pytest

from tests.oracle import assert_matches, duck_rows
from vecferry.operators import layout as lay


@pytest.mark.parametrize("job,sql", [
    (lay.copy_named_partitions, lay.COPY_NAMED_PARTITIONS_SQL),
    (lay.export_collection_folders, lay.EXPORT_COLLECTION_FOLDERS_SQL),
    (lay.compact_small_files, lay.COMPACT_SMALL_FILES_SQL),
], ids=["copy_named_partitions", "export_collection_folders", "compact_small_files"])
def test_layout_matches_sql(spark, mid, job, sql):
    assert_matches(job(spark, mid), mid, sql)


def test_partition_by_key_laws(spark, mid):
    got = lay.partition_by_key(spark, mid).collect()
    _, want = duck_rows(mid, """
        select e.coll_id, e.category, count(*) from entity_rows e
        join catalog_fields f on f.coll_id = e.coll_id and f.is_partition_key and f.field_name = 'category'
        group by all""")
    _, parts = duck_rows(mid, "select coll_id, num_partitions from catalog_colls where num_partitions is not null")
    n = dict(parts)
    assert sorted(((r.coll_id, r.key_value, r.rows) for r in got), key=repr) == sorted(want, key=repr)
    for r in got:
        assert 0 <= r.part_bucket < n[r.coll_id]
    again = {(r.coll_id, r.key_value): r.part_bucket for r in lay.partition_by_key(spark, mid).collect()}
    assert again == {(r.coll_id, r.key_value): r.part_bucket for r in got}


def test_shards_hold_all_rows(spark, mid):
    got = lay.shard_by_primary_key(spark, mid).collect()
    _, want = duck_rows(mid, """select c.coll_id, c.num_shards, count(e.coll_id)
        from catalog_colls c left join entity_rows e using (coll_id) group by all""")
    assert sorted((r.coll_id, r.num_shards, r.rows) for r in got) == sorted(want)
    for r in got:
        assert (r.shards_used == 0) == (r.rows == 0)
        assert r.shards_used <= r.num_shards


def test_compaction_bounds_file_sizes(spark, mid):
    from vecferry.operators.migrate import import_target_state
    from vecferry.session import new_run_dir
    from vecferry.sources import Export
    from vecferry.sources.warehouse import Warehouse
    wh = import_target_state(Export(spark, mid), Warehouse(spark, new_run_dir(spark, "t")))
    before = wh.rows()
    out = lay.compact(wh, max_rows=50)
    from vecferry.functions.rows import comparable
    a = out.select(*[comparable(c) for c in out.columns])
    b = before.select(*[comparable(c) for c in out.columns])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert set(wh.rows().inputFiles()).isdisjoint(before.inputFiles())
    for f in out.inputFiles():
        assert spark.read.parquet(f).count() <= 50


def test_folders_alone_restore_their_collections(spark, small):
    assert_matches(lay.restore_from_export(spark, small), small, lay.RESTORE_FROM_EXPORT_SQL)
    from vecferry.functions.rows import comparable
    from vecferry.session import new_run_dir
    from vecferry.sources import Export
    from vecferry.sources.warehouse import Warehouse
    out, ex = new_run_dir(spark, "export"), Export(spark, small)
    lay.export_collection_folders(spark, small, out, "helpdesk.*")
    folder, wh = lay.ExportedFolders(spark, out), Warehouse(spark, new_run_dir(spark, "t"))
    mine = ex.rows.join(ex.colls.where("db_name = 'helpdesk'"), "coll_id", "left_semi")
    columns = [comparable(c) for c in ex.rows.columns]
    assert folder.rows.select(columns).exceptAll(mine.select(columns)).count() == 0
    assert folder.rows.count() == mine.count() > 0
    lay.restore(folder, wh)
    assert all(small not in file for file in wh.rows().inputFiles() + folder.rows.inputFiles())
    alias = ex.aliases.join(ex.colls.where("db_name = 'helpdesk'").select("coll_id", "coll_name"), "coll_id").first()
    assert wh.resolve("helpdesk", alias.alias) == alias.coll_name
    assert wh.catalog("indexes").where("state = 'pending'").count() == 0
