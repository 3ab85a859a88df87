"""Jobs against an existing target: data-only copies, deferred indexes, loading, resuming, increments.

Each job works on the warehouse given as ``target`` -- without one, on a copy
of the exported target's state -- checks the whole
plan before writing, appends rows in one distributed write and answers from
what the warehouse holds afterwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.functions.keys import collection_specs, key_text, qualified
from vecferry.functions.rows import content
from vecferry.operators.autoid import number_rows, row_hash
from vecferry.operators.indexes import build_indexes, mark_stale
from vecferry.operators.migrate import (HELD_COLLECTIONS, MigrationRefused, copy_rows, create_definitions, migrate,
                                        open_target, shard_of)
from vecferry.plans.checks import planned_targets
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.warehouse import ROW_VALUE_COLUMNS, Warehouse

# Collections the exported target already holds, with field lists matching the source's.
EXISTING_COLLECTIONS = HELD_COLLECTIONS


def schema_problems(ex: Export, wh: Warehouse, plan: DataFrame) -> list[str]:
    """Targets that are missing or whose fields differ from the source's in name, type or dim."""
    problems = []
    targets = wh.catalog("collections").select(
        F.col("db_name").alias("t_db"), F.col("coll_name").alias("t_coll"), "fields")
    joined = plan.join(targets, ["t_db", "t_coll"], "left")
    src = (ex.fields.groupBy("coll_id").agg(F.array_sort(F.collect_list(F.struct(
        "field_name", "data_type", "dim"))).alias("src_fields")))
    tgt = F.array_sort(F.transform("fields", lambda f: F.struct(
        f["field_name"].alias("field_name"), f["data_type"].alias("data_type"), f["dim"].alias("dim"))))
    for r in joined.join(src, "coll_id", "left").select(
            "db_name", "coll_name", "t_db", "t_coll", F.col("fields").isNull().alias("missing"),
            (F.coalesce("src_fields", F.array()) == tgt).alias("same")).collect():
        if r.missing:
            problems.append(f"target {r.t_db}.{r.t_coll} does not exist")
        elif not r.same:
            problems.append(f"fields of {r.t_db}.{r.t_coll} differ from {r.db_name}.{r.coll_name}")
    return problems


def migrate_data_only(spark: SparkSession, root: str, collections: str = EXISTING_COLLECTIONS,
                      skip: str = "", target_db: str | None = None, batch_size: int | None = None,
                      target: Warehouse | None = None) -> DataFrame:
    """Append the selected collections' rows into existing targets, creating nothing.

    Refuses the run before writing if a target is missing or its fields
    differ in names, types or dim (order and lengths may differ).  Nothing is
    deduplicated: a second run appends every row again.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    plan = planned_targets(spark, ex, collections, skip, target_db).cache()
    problems = schema_problems(ex, wh, plan)
    if problems:
        raise MigrationRefused("; ".join(problems))
    entries = plan.collect()
    before = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    read = copy_rows(ex, wh, plan, [p.coll_id for p in entries], batch_size)
    after = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    data = [(f"{p.db_name}.{p.coll_name}", f"{p.t_db}.{p.t_coll}", int(before.get((p.t_db, p.t_coll), 0)),
             read[p.coll_id], int(after.get((p.t_db, p.t_coll), 0))) for p in entries]
    return spark.createDataFrame(
        data, "collection string, target string, rows_before bigint, rows_read bigint, rows_after bigint")


def migrate_deferred_index(spark: SparkSession, root: str, collections: str = "*",
                           skip: str = HELD_COLLECTIONS, target: Warehouse | None = None) -> DataFrame:
    """Copy without indexes, then build every declared index in a separate step; report both phases."""
    ex = Export(spark, root)
    wh = open_target(ex, target)
    copied = migrate(spark, root, wh, collections, skip, skip_index=True).collect()

    def phase(name: str) -> list[tuple]:
        counts = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
        ready = {}
        for r in wh.catalog("indexes").where(F.col("state").isin("ready", "definition_only")).collect():
            ready[(r.db_name, r.coll_name)] = ready.get((r.db_name, r.coll_name), 0) + 1
        out = []
        for r in copied:
            db, coll = r.target.split(".", 1)
            out.append((r.collection, name, int(counts.get((db, coll), 0)), ready.get((db, coll), 0)))
        return out

    first = phase("copied")
    build_indexes(spark, wh, [tuple(r.target.split(".", 1)) for r in copied])
    return spark.createDataFrame(first + phase("indexed"),
                                 "collection string, phase string, rows bigint, indexes_ready int")


MIGRATE_DEFERRED_INDEX_SQL = """
with c as (select c.coll_id, c.db_name || '.' || c.coll_name as collection,
             (select count(*) from entity_rows e where e.coll_id = c.coll_id) as n,
             (select count(*) from catalog_indexes i where i.coll_id = c.coll_id) as k
           from catalog_colls c where c.db_name <> 'shopfront'
             and (c.db_name, c.coll_name) not in (('default', 'quickstart'), ('helpdesk', 'faq_chunks')))
select collection, 'copied' as phase, n::bigint as rows, 0 as indexes_ready from c
union all select collection, 'indexed', n::bigint, k::int from c
"""


def load_collections(spark: SparkSession, root: str, collections: str = EXISTING_COLLECTIONS,
                     skip: str = "", target_db: str | None = None, target: Warehouse | None = None) -> DataFrame:
    """Load selected target collections into cluster memory, one at a time, skipping loaded ones.

    Selectors resolve against the source catalog.  A target whose state is
    ``Loaded`` is skipped; any other is cached eagerly (memory, spilling to
    disk) and marked ``Loaded``.  A missing target stops the job there,
    naming it; earlier loads stay in place and stay recorded.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    entries = planned_targets(spark, ex, collections, skip, target_db).collect()
    states = {(r.db_name, r.coll_name): r.load_state for r in wh.catalog("collections").collect()}
    out, missing, stored = [], None, wh.rows()
    for p in entries:
        name = (p.t_db, p.t_coll)
        if name not in states:
            missing = f"{p.t_db}.{p.t_coll}"
            break
        rows = stored.where((F.col("db_name") == p.t_db) & (F.col("coll_name") == p.t_coll))
        if states[name] == "Loaded":
            status, n = "already_loaded", rows.count()
        else:
            cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
            status, n = "loaded", cached.count()
            states[name] = "Loaded"
        out.append((p.seq, f"{p.t_db}.{p.t_coll}", status, int(n)))
    colls = wh.catalog("collections")
    loaded = spark.createDataFrame([(d, c) for (d, c), s in states.items() if s == "Loaded"],
                                   "db_name string, coll_name string").withColumn("now", F.lit(True))
    wh.replace_catalog("collections", colls.join(loaded, ["db_name", "coll_name"], "left").withColumn(
        "load_state", F.when(F.col("now"), "Loaded").otherwise(F.col("load_state"))).drop("now"))
    if missing:
        raise MigrationRefused(f"cannot load {missing}: no such target collection")
    return spark.createDataFrame(out, "seq int, collection string, status string, rows bigint")


LOAD_COLLECTIONS_SQL = """
with s as (select * from (values ('default', 'quickstart', 1), ('helpdesk', 'faq_chunks', 7)) v(db_name, coll_name, o)
           union all select db_name, coll_name, 1 + row_number() over (order by coll_name)
           from catalog_colls where db_name = 'shopfront')
select row_number() over (order by s.o)::int as seq, s.db_name || '.' || s.coll_name as collection,
  case when t.load_state = 'Loaded' then 'already_loaded' else 'loaded' end as status,
  (select count(*) from target_rows r where r.db_name = s.db_name and r.coll_name = s.coll_name)::bigint as rows
from s join target_colls t using (db_name, coll_name)
"""


def latest_watermarks(wh: Warehouse) -> dict[str, datetime]:
    """``collection -> watermark`` that earlier incremental runs left in the warehouse."""
    path = f"{wh.root}/catalog/watermarks"
    if not wh.exists(path):
        return {}
    marks = wh.spark.read.parquet(path).groupBy("collection").agg(F.max("watermark").alias("mark")).where("mark is not null")
    return {r.collection: r.mark for r in marks.collect()}


def stored_watermarks(wh: Warehouse, entries: list) -> dict[int, datetime]:
    """``coll_id -> watermark`` for the planned collections, each of which must have one."""
    found = latest_watermarks(wh)
    missing = [n for n in (f"{p.db_name}.{p.coll_name}" for p in entries) if n not in found]
    if missing:
        raise MigrationRefused("no watermark is stored for " + ", ".join(missing))
    return {p.coll_id: found[f"{p.db_name}.{p.coll_name}"] for p in entries}


def incremental_migration(spark: SparkSession, root: str, collections: str = EXISTING_COLLECTIONS,
                          skip: str = "", since: str | None = "2025-05-01 00:00:00",
                          target: Warehouse | None = None) -> DataFrame:
    """Append rows exported at or after ``since`` (by export time) and store the new watermark.

    With ``since=None`` each collection goes on after the watermark that the
    last run stored in ``target``; a collection without one is refused.

    Late rows -- written long before they were exported -- are still picked
    up because selection uses ``batch_ts``, not ``updated_at``.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    plan = planned_targets(spark, ex, collections, skip, None).cache()
    entries = plan.collect()
    existing = {(r.db_name, r.coll_name) for r in wh.catalog("collections").collect()}
    missing = [f"{p.t_db}.{p.t_coll}" for p in entries if (p.t_db, p.t_coll) not in existing]
    if missing:
        raise MigrationRefused("targets do not exist: " + ", ".join(missing))
    before = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    recent = Export(spark, root)
    if since:
        old = dict.fromkeys((p.coll_id for p in entries), datetime.fromisoformat(since))
        recent.rows = ex.rows.where(F.col("batch_ts") >= F.lit(since).cast("timestamp_ntz"))
    else:
        old = stored_watermarks(wh, entries)
        newer = F.lit(False)
        for coll_id, mark in old.items():
            newer = newer | ((F.col("coll_id") == coll_id) & (F.col("batch_ts") > F.lit(str(mark)).cast("timestamp_ntz")))
        recent.rows = ex.rows.where(newer)
    marks = (recent.rows.join(plan.select("coll_id"), "coll_id", "left_semi")
             .groupBy("coll_id").agg(F.max("batch_ts").alias("mark")))
    copied = copy_rows(recent, wh, plan, [p.coll_id for p in entries], None)
    mark = {r.coll_id: r.mark for r in marks.collect()}
    data = []
    for p in entries:
        n = copied[p.coll_id]
        data.append((f"{p.db_name}.{p.coll_name}", n, mark.get(p.coll_id) or old[p.coll_id],
                     int(before.get((p.t_db, p.t_coll), 0)) + n))
    out = spark.createDataFrame(data, "collection string, rows_copied bigint, watermark timestamp_ntz, "
                                      "rows_after bigint")
    out.coalesce(1).write.mode("append").parquet(f"{wh.root}/catalog/watermarks")
    return out


INCREMENTAL_MIGRATION_SQL = """
with s as (select coll_id, db_name, coll_name, case when db_name = 'default' then 1 when db_name = 'helpdesk' then 3 else 2 end as o
           from catalog_colls where (db_name, coll_name) in (('default', 'quickstart'), ('helpdesk', 'faq_chunks'))
             or db_name = 'shopfront')
select s.db_name || '.' || s.coll_name as collection,
  (select count(*) from entity_rows e where e.coll_id = s.coll_id and e.batch_ts >= timestamp '2025-05-01')::bigint as rows_copied,
  coalesce((select max(batch_ts) from entity_rows e where e.coll_id = s.coll_id and e.batch_ts >= timestamp '2025-05-01'),
           timestamp '2025-05-01') as watermark,
  ((select count(*) from target_rows r where r.db_name = s.db_name and r.coll_name = s.coll_name)
   + (select count(*) from entity_rows e where e.coll_id = s.coll_id and e.batch_ts >= timestamp '2025-05-01'))::bigint as rows_after
from s
"""


def resume_migration(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                     target: Warehouse | None = None) -> DataFrame:
    """Finish an interrupted migration: create missing targets, copy only rows the target lacks.

    Rows match on content (declared fields, ``part_name``, ``updated_at``;
    not ``pk`` in auto-ID collections).  A content occurring ``s`` times in the
    source and ``t`` times in the target gets ``max(0, s - t)`` more copies,
    so a second run copies nothing.  Existing target rows are never changed.
    The indexes of collections created here are built once their rows are there.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    return resume(spark, ex, wh, collections, skip)


def lacking(source: DataFrame, held: DataFrame) -> DataFrame:
    """Rows of ``source`` that ``held`` lacks: ``max(0, s - t)`` where equal content occurs ``s`` and ``t`` times.

    Both sides hold ``t_db, t_coll`` and what :func:`content` reads.  They are grouped together, so every
    row moves once, and copies are counted before they do.
    """
    target, c = ["t_db", "t_coll"], content().alias("c")
    # The same one of several copies is taken whenever the rows are read, as their numbering needs.
    both = source.select(*target, c, F.lit(1).alias("n"), F.struct(*source.columns).alias("r"), row_hash(source, 3).alias("place")).unionByName(
        held.select(*target, c, F.lit(-1).alias("n")), allowMissingColumns=True)
    missing = both.groupBy(*target, "c").agg(F.sum("n").alias("missing"), F.min_by("r", "place").alias("r")).where("missing > 0")
    return missing.select("r.*", F.explode(F.sequence(F.lit(1), F.col("missing"))).alias("_")).drop("_")


def resume(spark: SparkSession, ex: Export, wh: Warehouse, collections: str = "*", skip: str = "",
           index: bool = True) -> DataFrame:
    """:func:`resume_migration` against a given warehouse; without ``index``, new indexes stay ``pending``."""
    plan = planned_targets(spark, ex, collections, skip, None).cache()
    entries = plan.collect()
    existing = {(r.db_name, r.coll_name) for r in wh.catalog("collections").collect()}
    fresh = plan.where(~F.concat_ws(".", "t_db", "t_coll").isin([f"{d}.{c}" for d, c in existing]))
    if fresh.count():
        create_definitions(ex, wh, fresh, None, "pending")
    before = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    specs = collection_specs(ex.colls, ex.fields).select("coll_id", "auto_id", "declared", "num_shards", "key_field")
    chosen = plan.select("coll_id", "t_db", "t_coll").join(specs, "coll_id")
    known = chosen.collect()
    # One row for each selected collection, held by the driver anyway: small enough to send to every task.
    meta = F.broadcast(spark.createDataFrame(known, chosen.schema))
    stored = wh.rows().withColumnsRenamed({"db_name": "t_db", "coll_name": "t_coll"})

    def missing(auto_id: bool) -> DataFrame:
        """Rows to copy; only collections that the target holds rows of are compared with it."""
        mine = [r for r in known if r.auto_id == auto_id]
        begun = [r for r in mine if before.get((r.t_db, r.t_coll))]
        rows = ex.rows.select("coll_id", *ROW_VALUE_COLUMNS, "part_name").join(meta, "coll_id")
        whole = rows.where(F.col("coll_id").isin([r.coll_id for r in mine if r not in begun]))
        if not begun:
            return whole
        ids = [r.coll_id for r in begun]
        names = F.concat_ws(".", "t_db", "t_coll").isin([f"{r.t_db}.{r.t_coll}" for r in begun])
        held = stored.where(names).join(meta.where(F.col("coll_id").isin(ids)), ["t_db", "t_coll"])
        return whole.unionByName(lacking(rows.where(F.col("coll_id").isin(ids)), held))

    tops = stored.groupBy("t_db", "t_coll").agg(F.max("pk").alias("top"))
    floors = (meta.where(F.col("auto_id")).join(tops, ["t_db", "t_coll"], "left")
              .select("coll_id", F.coalesce("top", F.lit(0)).cast("bigint").alias("floor")))
    renumbered = number_rows(missing(True), floors).withColumn("pk", F.col("new_pk")).drop("new_pk")
    rows = missing(False).unionByName(renumbered)
    wh.append_rows(rows.select(*ROW_VALUE_COLUMNS, F.col("t_db").alias("db_name"), F.col("t_coll").alias("coll_name"),
                               "part_name", shard_of(key_text(), F.col("num_shards")).alias("shard")))
    if index:
        build_indexes(spark, wh, [(p.t_db, p.t_coll) for p in entries if (p.t_db, p.t_coll) not in existing])
    after = {(r.db_name, r.coll_name): r.rows for r in wh.counts().collect()}
    source = {r.coll_id: r.n for r in ex.rows.join(plan.select("coll_id"), "coll_id", "left_semi")
              .groupBy("coll_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    data = []
    for p in entries:
        b, a = int(before.get((p.t_db, p.t_coll), 0)), int(after.get((p.t_db, p.t_coll), 0))
        data.append((f"{p.db_name}.{p.coll_name}", int(source.get(p.coll_id, 0)), b, a - b, a))
    mark_stale(wh, [(p.t_db, p.t_coll) for p, r in zip(entries, data) if r[3] and (p.t_db, p.t_coll) in existing])
    plan.unpersist()
    return spark.createDataFrame(
        data, "collection string, rows_source bigint, rows_before bigint, rows_copied bigint, rows_after bigint")


def rollback(spark: SparkSession, wh: Warehouse, run_started: str, out: str) -> DataFrame:
    """Copy of ``wh`` without what a run started at ``run_started`` created, written to ``out``.

    Collections created at or after the run's start are dropped with their
    rows; collections that existed before keep every row and setting.  The
    old warehouse is left untouched, so the rollback itself can be undone.
    """
    colls = wh.catalog("collections")
    start = F.lit(run_started).cast("timestamp_ntz")
    kept = colls.where(F.col("created_at") < start)
    rolled = Warehouse(spark, out)
    rolled.write_catalog("collections", kept, mode="overwrite")
    rolled.write_catalog("databases", wh.catalog("databases"), mode="overwrite")
    for name in ("fields", "partitions", "aliases", "indexes"):
        rolled.write_catalog(name, wh.catalog(name).join(kept.select("db_name", "coll_name"),
                                                         ["db_name", "coll_name"], "left_semi"), mode="overwrite")
    rolled.append_rows(wh.rows().join(kept.select("db_name", "coll_name"), ["db_name", "coll_name"], "left_semi"))
    before = wh.counts().withColumnRenamed("rows", "rows_before")
    after = rolled.counts().withColumnRenamed("rows", "rows_after")
    return (colls.select("db_name", "coll_name", "created_at")
            .join(before, ["db_name", "coll_name"], "left").join(after, ["db_name", "coll_name"], "left")
            .select(qualified().alias("collection"),
                    F.when(F.col("created_at") < start, "kept").otherwise("dropped").alias("action"),
                    F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")))


def rollback_partial_migration(spark: SparkSession, root: str,
                               run_started: str = "2025-04-30 00:00:00",
                               target: Warehouse | None = None) -> DataFrame:
    """Undo the stopped copy run that left the exported target half done.

    The run that started at ``run_started`` created the target collections
    dated from then on; they are dropped with their rows, and the collections
    that existed before the run are kept whole.
    """
    ex = Export(spark, root)
    wh = open_target(ex, target)
    return rollback(spark, wh, run_started, new_run_dir(spark, "rolled-back"))


ROLLBACK_PARTIAL_MIGRATION_SQL = """
select t.db_name || '.' || t.coll_name as collection,
  case when t.created_at < timestamp '2025-04-30' then 'kept' else 'dropped' end as action,
  count(r.db_name)::bigint as rows_before,
  case when t.created_at < timestamp '2025-04-30' then count(r.db_name) else 0 end::bigint as rows_after
from target_colls t left join target_rows r using (db_name, coll_name)
group by t.db_name, t.coll_name, t.created_at
"""
