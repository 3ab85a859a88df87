"""Migrate selected collections from the source export into a target warehouse.

``migrate`` is the whole run: resolve selectors, refuse the run if any target
clashes (before anything is written), create missing databases and the
definitions of every target collection (fields, partitions -- empty ones as
empty folders --, aliases, indexes), copy the rows of *all* selected
collections in one distributed write, build the declared indexes once the
rows have landed, and report per collection what was read and written.

Only metadata (the selection, catalog rows, per-collection counts) ever
reaches the driver.  The rows move scan -> projection -> partitioned write
in one stage per input split; auto-ID collections additionally number their
rows as described in :mod:`vecferry.operators.autoid`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.functions.keys import collection_specs, key_text, qualified
from vecferry.operators.autoid import number_rows
from vecferry.plans.checks import planned_targets
from vecferry.session import new_run_dir, run_together
from vecferry.sources import Export
from vecferry.sources.warehouse import ROW_VALUE_COLUMNS, Warehouse


class MigrationRefused(RuntimeError):
    """The plan clashes with the target; nothing was created or written."""


def shard_of(key: F.Column, num_shards: F.Column) -> F.Column:
    """Shard of a primary key: a 64-bit hash of its text modulo the shard count."""
    return F.pmod(F.xxhash64(key), F.coalesce(num_shards, F.lit(1))).cast("int")


def import_target_state(ex: Export, wh: Warehouse) -> Warehouse:
    """Load an export of the target cluster (its collections and rows) into a warehouse.

    Target collections keep their load state and field list; their rows are
    placed by the shard count of the source collection of the same name
    (one shard for collections the source lacks).
    """
    tc = ex.target_colls
    src = ex.colls.select("db_name", "coll_name", "num_shards", "coll_id")
    colls = tc.join(src.drop("coll_id"), ["db_name", "coll_name"], "left")
    dbs = (tc.select("db_name").union(ex.spark.range(1).select(F.lit("default")))
           .distinct().withColumn("properties", F.create_map().cast("map<string,string>")))
    keys = collection_specs(ex.colls, ex.fields).select("db_name", "coll_name", "key_field")
    rows = (ex.target_rows.join(F.broadcast(src.drop("coll_id")), ["db_name", "coll_name"], "left")
            .join(F.broadcast(keys), ["db_name", "coll_name"], "left")
            .withColumn("shard", shard_of(key_text(F.coalesce("key_field", F.lit("pk"))),
                                          F.col("num_shards"))))
    run_together(lambda: wh.write_catalog("collections", colls, mode="overwrite"),
                 lambda: wh.write_catalog("databases", dbs, mode="overwrite"),
                 lambda: wh.append_rows(rows))
    return wh


def _existing(wh: Warehouse) -> set[tuple[str, str]]:
    return {(r.db_name, r.coll_name) for r in wh.catalog("collections").select("db_name", "coll_name").collect()}


def plan_problems(plan: list, ex: Export, wh: Warehouse, target_db: str | None) -> list[str]:
    """Reasons the planned targets cannot be created, empty when the plan is safe."""
    problems = []
    existing = _existing(wh)
    for p in plan:
        if (p.t_db, p.t_coll) in existing:
            problems.append(f"{p.db_name}.{p.coll_name}: target {p.t_db}.{p.t_coll} exists")
    if target_db:
        names: dict[str, list] = {}
        for p in plan:
            names.setdefault(p.t_coll.lower(), []).append(p)
        for group in names.values():
            if len({p.t_coll for p in group}) > 1:
                problems.append("targets differ only by case: " + ", ".join(p.t_coll for p in group))
            elif len(group) > 1:
                problems.append("several collections map to " + f"{target_db}.{group[0].t_coll}")
        ids = [p.coll_id for p in plan]
        aliases = ex.aliases.where(F.col("coll_id").isin(ids)).collect() if ids else []
        seen: dict[str, int] = {}
        for a in aliases:
            k = a.alias.lower()
            if k in seen and seen[k] != a.coll_id:
                problems.append(f"alias {a.alias} is copied twice into {target_db}")
            seen[k] = a.coll_id
            clash = [p for p in plan if p.t_coll.lower() == k and p.coll_id != a.coll_id]
            if clash:
                problems.append(f"alias {a.alias} equals collection {clash[0].t_coll}")
    return problems


def create_definitions(ex: Export, wh: Warehouse, plan: DataFrame, target_db: str | None,
                       index_state: str) -> None:
    """Create missing databases and every target collection's definition."""
    existing_dbs = {r.db_name for r in wh.catalog("databases").collect()}
    wanted = {r.t_db for r in plan.select("t_db").distinct().collect()} - existing_dbs
    if wanted:
        if target_db:
            dbs = ex.spark.createDataFrame([(d, {}) for d in wanted], "db_name string, properties map<string,string>")
        else:
            dbs = ex.dbs.where(F.col("db_name").isin(sorted(wanted))).select("db_name", "properties")
        wh.write_catalog("databases", dbs)
    named = plan.select("coll_id", F.col("t_db").alias("db_name"), F.col("t_coll").alias("coll_name"))
    colls = (ex.colls.drop("db_name", "coll_name").join(named, "coll_id")
             .withColumn("load_state", F.lit("NotLoad"))
             .withColumn("created_at", F.localtimestamp().cast("timestamp_ntz"))
             .join(ex.fields.groupBy("coll_id").agg(F.array_sort(F.collect_list(F.struct(
                 "field_id", "field_name", "data_type", "dim", "max_length"))).alias("fl")), "coll_id", "left")
             .withColumn("fields", F.transform("fl", lambda f: F.struct(
                 f["field_name"].alias("field_name"), f["data_type"].alias("data_type"),
                 f["dim"].alias("dim"), f["max_length"].alias("max_length")))))
    parts = ex.parts.join(named, "coll_id")
    run_together(
        lambda: wh.write_catalog("collections", colls),
        lambda: wh.write_catalog("fields", ex.fields.join(named, "coll_id")),
        lambda: wh.write_catalog("partitions", parts),
        lambda: wh.write_catalog("aliases", ex.aliases.join(named, "coll_id")),
        lambda: wh.write_catalog("indexes", ex.indexes.join(named, "coll_id")
                                 .withColumn("state", F.lit(index_state))))
    wh.make_partition_dirs()


def rows_for_targets(ex: Export, wh: Warehouse, plan: DataFrame, start: int = 1) -> DataFrame:
    """Source rows of the planned collections shaped for the target, with fresh auto-ID keys.

    Keys of auto-ID collections continue above the largest key the target
    collection already holds, so repeated appends never reuse a key.  The
    source ``coll_id`` stays available as ``source_id``.
    """
    specs = collection_specs(ex.colls, ex.fields).select("coll_id", "auto_id", "num_shards", "key_field")
    chosen = plan.select("coll_id", "t_db", "t_coll").join(specs, "coll_id")
    known = chosen.collect()
    # One row for each selected collection, held by the driver anyway: small enough to send to every task.
    meta = F.broadcast(ex.spark.createDataFrame(known, chosen.schema))
    rows = ex.rows.where(F.col("coll_id").isin([r.coll_id for r in known])).join(meta, "coll_id")
    tops = wh.rows().groupBy(F.col("db_name").alias("t_db"), F.col("coll_name").alias("t_coll")).agg(
        F.max("pk").alias("top"))
    floors = (meta.where(F.col("auto_id")).select("coll_id", "t_db", "t_coll")
              .join(tops, ["t_db", "t_coll"], "left")
              .select("coll_id", F.greatest(F.coalesce("top", F.lit(start - 1)), F.lit(start - 1))
                      .cast("bigint").alias("floor")))
    fresh = number_rows(rows.where(F.col("auto_id")), floors).withColumn("pk", F.col("new_pk")).drop("new_pk")
    out = rows.where(~F.coalesce(F.col("auto_id"), F.lit(False))).unionByName(fresh)
    return out.select(*ROW_VALUE_COLUMNS, F.col("t_db").alias("db_name"), F.col("t_coll").alias("coll_name"),
                      "part_name", shard_of(key_text(), F.col("num_shards")).alias("shard"),
                      F.col("coll_id").alias("source_id"))


def copy_rows(ex: Export, wh: Warehouse, plan: DataFrame, ids: list[int],
              batch_size: int | None = None) -> dict[int, int]:
    """Append the rows of every planned collection in one write; returns rows read per collection.

    The rows read are counted at the source, so a row lost on the way shows in the report.  Indexes
    that were built before become ``stale`` if rows arrive.
    """
    from vecferry.operators.indexes import mark_stale

    wh.append_rows(rows_for_targets(ex, wh, plan).drop("source_id"), batch_size)
    counts = ex.rows.where(F.col("coll_id").isin(ids)).groupBy("coll_id").agg(F.count(F.lit(1)).alias("n"))
    read = dict.fromkeys(ids, 0) | {r.coll_id: r.n for r in counts.collect()}
    mark_stale(wh, [(p.t_db, p.t_coll) for p in plan.collect() if read[p.coll_id]])
    return read


def migrate(spark: SparkSession, root: str, wh: Warehouse, collections: str = "*", skip: str = "",
            target_db: str | None = None, skip_index: bool = False,
            batch_size: int | None = 1000) -> DataFrame:
    """Copy the selected collections with their definitions and rows into ``wh``.

    Refuses the whole run, before creating anything, if a target exists or --
    with ``target_db`` -- two targets or copied aliases would clash.  Indexes
    are built after the rows land unless ``skip_index``; their definitions are
    then stored as ``deferred`` for :func:`vecferry.operators.indexes.build_indexes`.
    Returns ``seq, collection, target, rows_read, rows_written``.
    """
    return migrate_from(Export(spark, root), wh, collections, skip, target_db, skip_index, batch_size)


def migrate_from(ex: Export, wh: Warehouse, collections: str = "*", skip: str = "", target_db: str | None = None,
                 skip_index: bool = False, batch_size: int | None = 1000) -> DataFrame:
    """:func:`migrate` from tables that are open already."""
    spark = ex.spark
    plan = planned_targets(spark, ex, collections, skip, target_db).cache()
    entries = plan.collect()
    problems = plan_problems(entries, ex, wh, target_db)
    if problems:
        plan.unpersist()
        raise MigrationRefused("; ".join(problems))
    create_definitions(ex, wh, plan, target_db, "deferred" if skip_index else "pending")
    read = copy_rows(ex, wh, plan, [p.coll_id for p in entries], batch_size)
    if not skip_index:
        from vecferry.operators.indexes import build_indexes

        build_indexes(spark, wh, [(p.t_db, p.t_coll) for p in entries])
    report = report_rows(spark, wh, entries, read)
    plan.unpersist()
    return report


def report_rows(spark: SparkSession, wh: Warehouse, entries: list, read: dict[int, int]) -> DataFrame:
    """``seq, collection, target, rows_read, rows_written`` with targets counted from the warehouse."""
    written = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    data = [(p.seq, f"{p.db_name}.{p.coll_name}", f"{p.t_db}.{p.t_coll}", read.get(p.coll_id, 0),
             int(written.get((p.t_db, p.t_coll), 0))) for p in entries]
    return spark.createDataFrame(
        data, "seq int, collection string, target string, rows_read bigint, rows_written bigint")


def open_target(ex: Export, target: Warehouse | None) -> Warehouse:
    """``target`` itself, or a copy of the exported target when none is given."""
    return target or import_target_state(ex, Warehouse(ex.spark, new_run_dir(ex.spark, "target")))


# Collections the exported target holds already; a run that selected them would be refused.
HELD_COLLECTIONS = "default.quickstart,shopfront.*,helpdesk.faq_chunks"

# Collections that clash by name or alias once all databases are gathered in one.
CLASHING_COLLECTIONS = "legacy.faq_chunks,default.Scratch,default.quickstart"


def migrate_collections(spark: SparkSession, root: str, collections: str = "*",
                        skip: str = HELD_COLLECTIONS, batch_size: int = 1000,
                        target: Warehouse | None = None) -> DataFrame:
    """Migrate collections into ``target``, or a copy of the exported one, and report per collection."""
    return migrate(spark, root, open_target(Export(spark, root), target), collections, skip, batch_size=batch_size)


MIGRATE_COLLECTIONS_SQL = """
select row_number() over (order by c.db_name, c.coll_name)::int as seq,
  c.db_name || '.' || c.coll_name as collection, c.db_name || '.' || c.coll_name as target,
  count(e.coll_id)::bigint as rows_read, count(e.coll_id)::bigint as rows_written
from catalog_colls c left join entity_rows e using (coll_id)
where c.db_name <> 'shopfront' and (c.db_name, c.coll_name) not in (('default', 'quickstart'), ('helpdesk', 'faq_chunks'))
group by c.db_name, c.coll_name
"""


def migrate_to_database(spark: SparkSession, root: str, target_db: str = "consolidated",
                        collections: str = "*", skip: str = CLASHING_COLLECTIONS,
                        target: Warehouse | None = None) -> DataFrame:
    """Gather collections of several databases into one target database."""
    return migrate(spark, root, open_target(Export(spark, root), target), collections, skip, target_db=target_db)


MIGRATE_TO_DATABASE_SQL = """
select row_number() over (order by c.db_name, c.coll_name)::int as seq,
  c.db_name || '.' || c.coll_name as collection, 'consolidated.' || c.coll_name as target,
  count(e.coll_id)::bigint as rows_read, count(e.coll_id)::bigint as rows_written
from catalog_colls c left join entity_rows e using (coll_id)
where (c.db_name, c.coll_name) not in (('legacy', 'faq_chunks'), ('default', 'Scratch'), ('default', 'quickstart'))
group by c.db_name, c.coll_name
"""
