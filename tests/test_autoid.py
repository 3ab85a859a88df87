import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows
from vecferry.operators import autoid


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_new_keys_are_dense_above_target_and_keep_old_keys(spark, request, scale):
    root = request.getfixturevalue(scale)
    out = autoid.regenerate_auto_id(spark, root).collect()
    _, floors = duck_rows(root, """
        select c.coll_id, greatest(coalesce(max(t.pk), 0), 0) as m, 
               (select count(*) from entity_rows e where e.coll_id = c.coll_id) as n
        from catalog_colls c left join target_rows t on t.db_name = c.db_name and t.coll_name = c.coll_name
        where c.auto_id group by c.coll_id""")
    _, old = duck_rows(root, """
        select e.coll_id, e.pk from entity_rows e join catalog_colls c using (coll_id) where c.auto_id""")
    for coll_id, m, n in floors:
        new = sorted(r.new_pk for r in out if r.coll_id == coll_id)
        assert new == list(range(m + 1, m + n + 1))
    assert sorted((r.coll_id, r.old_pk) for r in out if r.old_pk is not None) == \
        sorted(x for x in old if x[1] is not None)
    assert sum(r.old_pk is None for r in out) == sum(x[1] is None for x in old)


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 3).alias("coll_id"), F.col("id").alias("v"))
    floors = spark.createDataFrame([(0, 100), (1, 0), (2, -5)], "coll_id long, floor long")
    for parts in (1, 7, 31):
        got = autoid.number_rows(rows.repartition(parts), floors).groupBy("coll_id").agg(
            F.min("new_pk"), F.max("new_pk"), F.countDistinct("new_pk"), F.count("*")).collect()
        by = {r[0]: tuple(r[1:]) for r in got}
        assert by[0] == (101, 100 + 1667, 1667, 1667)
        assert by[1] == (1, 1667, 1667, 1667)
        assert by[2] == (-4, -5 + 1666, 1666, 1666)


def test_no_row_is_lost_when_the_input_was_shuffled(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 60000).select((F.col("id") % 3).alias("coll_id"), F.col("id").alias("v"),
                                 F.create_map(F.col("id"), F.lit(1.0)).alias("sparse")).write.parquet(path)
    shuffled = spark.read.parquet(path).groupBy("coll_id", "v").agg(F.first("sparse").alias("sparse"))
    floors = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "coll_id long, floor long")
    got = autoid.number_rows(shuffled, floors)
    assert got.count() == 60000
    assert got.select("coll_id", "new_pk").distinct().count() == 60000
    assert got.agg(F.max("new_pk")).first()[0] == 20000
