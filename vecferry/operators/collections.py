"""Single-collection building blocks: scan, clone through the target's alias, append in batches.

These are the steps a migration is made of, usable on their own: read one
collection with the schema its catalog declares, recreate one collection
(definition, partitions, aliases, rows) in a target, and append one
collection's rows to an existing target in files of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.functions.vectors import is_valid
from vecferry.operators.migrate import MigrationRefused, copy_rows, migrate, open_target
from vecferry.plans.checks import planned_targets
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import Warehouse


def declared_columns(ex: Export, db: str, name: str) -> tuple[int, list[str]]:
    """Collection id and its columns: declared fields in field order, then partition,
    undeclared fields where allowed, and the update time."""
    coll = ex.colls.where((F.col("db_name") == db) & (F.col("coll_name") == name)).collect()
    if not coll:
        raise ValueError(f"collection {db}.{name} does not exist")
    fields = [r.field_name for r in ex.fields.where(F.col("coll_id") == coll[0].coll_id)
              .orderBy("field_id").select("field_name").collect()]
    extra = ["dyn"] if coll[0].enable_dynamic else []
    return coll[0].coll_id, fields + ["part_name"] + extra + ["updated_at"]


def scan_collection(spark: SparkSession, root: str, collection: str = "shopfront.product_vecs") -> DataFrame:
    """Every row of one collection with the columns its catalog declares.

    The filter on ``coll_id`` and the column list reach the Parquet scan, so
    only that collection's row groups and declared columns are read.
    """
    ex = Export(spark, root)
    db, _, name = collection.partition(".")
    coll_id, cols = declared_columns(ex, db, name)
    return ex.rows.where(F.col("coll_id") == coll_id).select(*cols)


SCAN_COLLECTION_SQL = """
select pk, vec, sparse, title, category, tags, part_name, dyn, updated_at from entity_rows
where coll_id = (select coll_id from catalog_colls where db_name = 'shopfront' and coll_name = 'product_vecs')
"""


def clone_collection(spark: SparkSession, root: str, collection: str = "imagery.photo_embeds",
                     alias: str = "photos") -> DataFrame:
    """Recreate one collection in a fresh target and read it back through one of its aliases.

    Returns per partition: rows, the sum of keys and the count of valid
    vectors, as read from the copy.
    """
    wh = Warehouse(spark, new_run_dir(spark, "clone"))
    migrate(spark, root, wh, collection)
    db = collection.partition(".")[0]
    dims = wh.catalog("fields").where(F.col("field_name") == "vec").select("db_name", "coll_name", "dim")
    rows = wh.collection(db, alias).join(dims, ["db_name", "coll_name"], "left")
    return rows.groupBy("part_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.col("pk").cast("decimal(38,0)")).alias("key_sum"),
        F.count_if(F.coalesce(is_valid(F.col("vec"), F.col("dim")), F.lit(False))).cast("bigint")
        .alias("valid_vectors"))


CLONE_COLLECTION_SQL = """
select e.part_name, count(*)::bigint as rows, sum(e.pk::hugeint)::decimal(38,0) as key_sum,
  count(*) filter (where len(e.vec) = f.dim and len(list_filter(e.vec, lambda x: not isfinite(x))) = 0)::bigint
    as valid_vectors
from entity_rows e join catalog_colls c using (coll_id)
join catalog_fields f on f.coll_id = e.coll_id and f.field_name = 'vec'
where c.db_name = 'imagery' and c.coll_name = 'photo_embeds'
group by e.part_name
"""


def append_collection(spark: SparkSession, root: str, collection: str = "shopfront.product_vecs",
                      batch_size: int = 128, target: Warehouse | None = None) -> DataFrame:
    """Append one collection's rows to its existing target in files of at most ``batch_size`` rows.

    Nothing is overwritten or deduplicated; returns the copies each key has
    in the target afterwards.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    plan = planned_targets(spark, ex, collection, "", None)
    db, _, name = collection.partition(".")
    if not wh.catalog("collections").where((F.col("db_name") == db) & (F.col("coll_name") == name)).count():
        raise MigrationRefused(f"target {collection} does not exist")
    copy_rows(ex, wh, plan, [p.coll_id for p in plan.collect()], batch_size)
    return (wh.collection(db, name).groupBy("pk", "pk_str")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies")))


APPEND_COLLECTION_SQL = """
with c as (select coll_id from catalog_colls where db_name = 'shopfront' and coll_name = 'product_vecs'),
r as (select pk, pk_str from entity_rows where coll_id = (select coll_id from c)
      union all select pk, pk_str from target_rows where db_name = 'shopfront' and coll_name = 'product_vecs')
select pk, pk_str, count(*)::bigint as copies from r group by all
"""


def migrate_with_skip(spark: SparkSession, root: str, collections: str = "imagery.*,telemetry.*,sandbox.*",
                      skip: str = "imagery.empty_staging,telemetry.*", target: Warehouse | None = None) -> DataFrame:
    """Migrate a selection minus a skip list; skipped collections are never scanned."""
    ex = Export(spark, root)
    wh = open_target(ex, target)
    return migrate(spark, root, wh, collections, skip)


MIGRATE_WITH_SKIP_SQL = """
select row_number() over (order by list_position(['imagery', 'sandbox'], c.db_name), c.coll_name)::int as seq,
  c.db_name || '.' || c.coll_name as collection, c.db_name || '.' || c.coll_name as target,
  count(e.coll_id)::bigint as rows_read, count(e.coll_id)::bigint as rows_written
from catalog_colls c left join entity_rows e using (coll_id)
where c.db_name in ('imagery', 'sandbox') and c.coll_name <> 'empty_staging'
group by c.db_name, c.coll_name
"""
