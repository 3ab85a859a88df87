"""Recurring jobs on a lasting target: increments, completing and loading, fresh copies, expiry of old rows.

They work on the warehouse given as ``target`` and can be run on it again and
again: a run picks up where the last one left the target.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.operators.indexes import build_indexes
from vecferry.operators.migrate import MigrationRefused, copy_rows, create_definitions, migrate, open_target, rows_for_targets
from vecferry.operators.targets import latest_watermarks, load_collections, resume
from vecferry.plans.checks import alias_map, planned_targets
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NAMES = ["db_name", "coll_name"]
LONGEST_TTL = 10**11  # seconds; longer than any two timestamps lie apart


def run_scheduled_increments(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                             run_times: tuple[str | None, ...] = ("2025-05-01", "2025-06-01", None),
                             target: Warehouse | None = None) -> DataFrame:
    """One incremental copy for each of ``run_times``, each going on from the watermarks stored in the target.

    A run sees what was exported before its time (None: everything) and copies the rows exported
    after the collection's watermark, so every row is copied exactly once.  Missing target
    collections are created first, with deferred indexes.  Without ``target`` it starts empty.
    """
    ex = Export(spark, root)
    wh = target or Warehouse(spark, new_run_dir(spark, "increments"))
    plan = planned_targets(spark, ex, collections, skip).cache()
    entries = plan.collect()
    held = {(r.db_name, r.coll_name) for r in wh.catalog("collections").collect()}
    new = [p.coll_id for p in entries if (p.t_db, p.t_coll) not in held]
    if new:
        create_definitions(ex, wh, plan.where(F.col("coll_id").isin(new)), None, "deferred")
    report = []
    for run, end in enumerate(run_times, 1):
        since = latest_watermarks(wh)
        due = F.lit(False)
        for p in entries:
            mark = since.get(f"{p.db_name}.{p.coll_name}")
            mine = F.col("coll_id") == p.coll_id
            due = due | (mine if mark is None else mine & (F.col("batch_ts") > F.lit(str(mark)).cast("timestamp_ntz")))
        part = Export(spark, root)
        part.rows = ex.rows.where(due if end is None else due & (F.col("batch_ts") < F.lit(end).cast("timestamp_ntz")))
        copied = copy_rows(part, wh, plan, [p.coll_id for p in entries])
        marks = {r.coll_id: r.mark for r in part.rows.groupBy("coll_id").agg(F.max("batch_ts").alias("mark")).collect()}
        after = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
        rows = []
        for p in entries:
            name = f"{p.db_name}.{p.coll_name}"
            rows.append((run, name, since.get(name), copied[p.coll_id], marks.get(p.coll_id) or since.get(name),
                         after.get((p.t_db, p.t_coll), 0)))
        done = spark.createDataFrame(rows, "run int, collection string, since timestamp_ntz, rows_copied bigint, "
                                           "watermark timestamp_ntz, rows_after bigint")
        done.drop("run", "since").coalesce(1).write.mode("append").parquet(f"{wh.root}/catalog/watermarks")
        report += rows
    plan.unpersist()
    return spark.createDataFrame(report, done.schema)


RUN_SCHEDULED_INCREMENTS_SQL = """
with r as (select * from (values (1, timestamp '2025-05-01'), (2, timestamp '2025-06-01'), (3, timestamp '9999-01-01')) v(run, ends)),
m as (select r.run, c.coll_id, c.db_name || '.' || c.coll_name as collection, count(e.coll_id) as n, max(e.batch_ts) as mark
      from r cross join catalog_colls c left join entity_rows e on e.coll_id = c.coll_id and e.batch_ts < r.ends
      group by all)
select run, collection, lag(mark) over w as since, (n - coalesce(lag(n) over w, 0))::bigint as rows_copied,
  mark as watermark, n::bigint as rows_after
from m window w as (partition by coll_id order by run)
"""


def complete_definitions(ex: Export, wh: Warehouse, plan: DataFrame) -> None:
    """Add fields, partitions, aliases and indexes to planned target collections that have none of them."""
    named = plan.select("coll_id", F.col("t_db").alias("db_name"), F.col("t_coll").alias("coll_name"))
    for name, source in [("fields", ex.fields), ("partitions", ex.parts), ("aliases", ex.aliases),
                         ("indexes", ex.indexes.withColumn("state", F.lit("pending")))]:
        held = wh.catalog(name).select(*NAMES).distinct()
        lacking = source.join(named, "coll_id").join(held, NAMES, "left_anti")
        wh.write_catalog(name, ex.spark.createDataFrame(lacking.collect(), lacking.schema))
    wh.make_partition_dirs()


def migrate_and_load(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                     target: Warehouse | None = None) -> DataFrame:
    """Complete every selected collection in the target, build its indexes, then load it.

    Rows are completed as in :func:`vecferry.operators.targets.resume_migration`, so a second run
    copies nothing.  Readers can use the source's aliases (``Warehouse.collection``); aliases that
    differ from another name in letter case only are logged.  The first collection that cannot be
    loaded stops the job.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    held = {f"{r.db_name}.{r.coll_name}" for r in wh.catalog("collections").collect()}
    copied = {r.collection: r for r in resume(spark, ex, wh, collections, skip, index=False).collect()}
    plan = planned_targets(spark, ex, collections, skip)
    complete_definitions(ex, wh, plan)
    for r in alias_map(spark, root).where("clash").join(plan, NAMES, "left_semi").collect():
        log.warning("alias %s of %s.%s equals another name but for letter case", r.alias, r.db_name, r.coll_name)
    pending = {(r.db_name, r.coll_name) for r in wh.catalog("indexes").where("state = 'pending'").collect()}
    grown = [tuple(name.split(".", 1)) for name, r in copied.items() if name in held and r.rows_copied]
    build_indexes(spark, wh, sorted(pending.union(grown)))
    loaded = load_collections(spark, root, collections, skip, target=wh).collect()
    return spark.createDataFrame(
        [(r.seq, r.collection, copied[r.collection].rows_before, copied[r.collection].rows_copied, r.rows, r.status)
         for r in loaded],
        "seq int, collection string, rows_before bigint, rows_copied bigint, rows_after bigint, status string")


def expire_target_rows(spark: SparkSession, root: str, as_of: str | None = None,
                       target: Warehouse | None = None) -> DataFrame:
    """Delete target rows older than the ``collection.ttl.seconds`` of their collection.

    A row's age is counted from ``updated_at`` to ``as_of``, by default the latest export time; rows
    without ``updated_at`` stay.  Indexes of collections that lost rows are built anew.  Without
    ``target``, the collections with a time to live are first copied into an empty one.  A run that
    finds nothing expired rewrites nothing.
    """
    ex = Export(spark, root)
    ttl = ex.colls.select(*NAMES, F.expr("try_cast(properties['collection.ttl.seconds'] as bigint)").alias("ttl_seconds"))
    limits = ttl.where("ttl_seconds > 0").collect()
    wh = target or Warehouse(spark, new_run_dir(spark, "expiring"))
    if target is None and limits:
        migrate(spark, root, wh, ",".join(f"{r.db_name}.{r.coll_name}" for r in limits))
    # One row for each collection, held by the driver anyway.
    ttl = F.broadcast(spark.createDataFrame(limits, ttl.schema))
    as_of = as_of or str(ex.rows.agg(F.max("batch_ts")).first()[0] or "1970-01-01")
    age = F.lit(as_of).cast("timestamp_ntz") - F.col("updated_at")
    limit = F.least("ttl_seconds", F.lit(LONGEST_TTL)) * F.expr("INTERVAL '1' SECOND")
    rows = wh.rows().join(ttl, NAMES).withColumn("expired", F.coalesce(age > limit, F.lit(False)))
    before = rows.groupBy(*NAMES).agg(F.count("*").alias("rows_before"), F.count_if("expired").alias("rows_expired")).collect()
    shrunk = [(r.db_name, r.coll_name) for r in before if r.rows_expired]
    if shrunk:
        names = F.broadcast(spark.createDataFrame(shrunk, "db_name string, coll_name string"))
        wh.replace_collections(names, rows.where(~F.col("expired")).join(names, NAMES, "left_semi"))
        build_indexes(spark, wh, shrunk)
    counted = spark.createDataFrame(before, "db_name string, coll_name string, rows_before bigint, rows_expired bigint")
    after = wh.rows().join(ttl, NAMES, "left_semi").groupBy(*NAMES).agg(
        F.count("*").alias("rows_after"), F.min("updated_at").alias("oldest_kept"))
    return (ttl.join(counted, NAMES, "left").join(after, NAMES, "left").fillna(0, ["rows_before", "rows_expired", "rows_after"])
            .select(F.concat_ws(".", *NAMES).alias("collection"), "ttl_seconds", "rows_before", "rows_expired",
                    "rows_after", "oldest_kept"))


EXPIRE_TARGET_ROWS_SQL = """
with c as (select coll_id, db_name || '.' || coll_name as collection,
             try_cast(properties['collection.ttl.seconds'] as bigint) as ttl from catalog_colls),
e as (select e.coll_id, e.updated_at, e.updated_at < (select max(batch_ts) from entity_rows) - to_seconds(c.ttl) as expired
      from entity_rows e join c using (coll_id) where c.ttl > 0)
select c.collection, c.ttl as ttl_seconds, count(e.coll_id)::bigint as rows_before,
  count(*) filter (where e.expired)::bigint as rows_expired, count(*) filter (where not e.expired)::bigint as rows_after,
  min(e.updated_at) filter (where not e.expired) as oldest_kept
from c left join e using (coll_id) where c.ttl > 0 group by c.collection, c.ttl
"""


def differing_fields(source: DataFrame, target: DataFrame) -> DataFrame:
    """``db_name, coll_name, fields_changed``: fields on one side only or with another type, dim or text length.

    Both sides hold ``db_name, coll_name, field_name, data_type, dim, max_length``; lengths count for VarChar only.
    """
    length = F.when(F.col("data_type") == "VarChar", F.col("max_length"))
    kind = F.struct("data_type", "dim", length.alias("max_length"))
    sides = [df.select(*NAMES, "field_name", kind.alias(side)) for df, side in ((source, "s"), (target, "t"))]
    both = sides[0].join(sides[1], [*NAMES, "field_name"], "full")
    return both.groupBy(*NAMES).agg(F.count_if(~F.col("s").eqNullSafe(F.col("t"))).cast("int").alias("fields_changed"))


def replace_target_collections(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                               target: Warehouse | None = None) -> DataFrame:
    """Replace the selected collections that the target holds by fresh copies of the source's.

    The copies are written beside the old rows and counted against the source first.  If one is
    incomplete, the run stops and every old collection stays in use.  Otherwise one small file switches
    all of them over; definitions and aliases follow the source, indexes are built anew, and
    collections that were loaded are loaded again.  Other collections are not read or written.  The
    old rows' files stay on disk for readers that have begun.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    held = wh.catalog("collections").select(F.col("db_name").alias("t_db"), F.col("coll_name").alias("t_coll"),
                                            "load_state", "fields")
    plan = planned_targets(spark, ex, collections, skip).join(held, ["t_db", "t_coll"])
    entries = plan.collect()  # one row for each collection
    plan = spark.createDataFrame(entries, plan.schema)
    names = [(p.t_db, p.t_coll) for p in entries]
    named = spark.createDataFrame(names, "db_name string, coll_name string")
    before = {(r.db_name, r.coll_name): r.rows for r in wh.counts().join(named, NAMES, "left_semi").collect()}
    declared = ex.fields.join(plan.select("coll_id", *NAMES), "coll_id")
    changed = differing_fields(declared, plan.select(*NAMES, F.inline("fields")))
    changed = {(r.db_name, r.coll_name): r.fields_changed for r in changed.collect()}

    folder = wh.stage_rows(rows_for_targets(ex, wh, plan.drop("load_state", "fields")))
    copied = {(r.db_name, r.coll_name): r["count"] for r in wh.staged_rows(folder).groupBy(*NAMES).count().collect()}
    source = ex.rows.join(plan.select("coll_id"), "coll_id", "left_semi").groupBy("coll_id").count()
    source = {r.coll_id: r["count"] for r in source.collect()}
    partial = [f"{p.t_db}.{p.t_coll}" for p in entries if copied.get((p.t_db, p.t_coll), 0) != source.get(p.coll_id, 0)]
    if partial:
        raise MigrationRefused("incomplete copies, nothing was replaced: " + ", ".join(partial))

    wh.use_rows(folder, names, replaces=True)
    for name in ("collections", "fields", "partitions", "aliases", "indexes"):
        wh.replace_catalog(name, wh.catalog(name).join(named, NAMES, "left_anti"))
    create_definitions(ex, wh, plan.drop("load_state", "fields"), None, "pending")
    build_indexes(spark, wh, names)
    loaded = {(p.t_db, p.t_coll) for p in entries if p.load_state == "Loaded"}
    if loaded:
        load_collections(spark, root, ",".join(f"{d}.{c}" for d, c in sorted(loaded)), target=wh)
    after = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    return spark.createDataFrame(
        [(f"{d}.{c}", before.get((d, c), 0), after.get((d, c), 0), changed.get((d, c), 0), (d, c) in loaded)
         for d, c in names],
        "collection string, rows_before bigint, rows_after bigint, fields_changed int, loaded boolean")


REPLACE_TARGET_COLLECTIONS_SQL = """
with h as (select c.coll_id, t.* from catalog_colls c join target_colls t using (db_name, coll_name)),
s as (select h.db_name, h.coll_name, f.field_name, f.data_type, f.dim, f.max_length from h join catalog_fields f using (coll_id)),
t as (select db_name, coll_name, x.field_name, x.data_type, x.dim, x.max_length
      from (select db_name, coll_name, unnest(fields) as x from h)),
d as (select db_name, coll_name, count(*) filter (
        where s.data_type is distinct from t.data_type or s.dim is distinct from t.dim
          or (s.data_type = 'VarChar' and s.max_length is distinct from t.max_length)) as n
      from s full join t using (db_name, coll_name, field_name) group by all)
select h.db_name || '.' || h.coll_name as collection,
  (select count(*) from target_rows r where r.db_name = h.db_name and r.coll_name = h.coll_name)::bigint as rows_before,
  (select count(*) from entity_rows e where e.coll_id = h.coll_id)::bigint as rows_after,
  d.n::int as fields_changed, h.load_state = 'Loaded' as loaded
from h join d using (db_name, coll_name)
"""
