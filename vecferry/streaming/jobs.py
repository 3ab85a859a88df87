"""Streaming jobs over the export: copy, upsert, late-row watermarking, windows, quarantine, versions.

Every job reads the export with :func:`export_stream` (explicit schema),
keeps its progress in a checkpoint, and writes through :class:`BatchLog` so a
micro-batch replayed after a stop is never written twice.  Per-batch state
that the jobs carry between micro-batches (key floors, per-export-time maxima,
emitted windows) is small: one row per collection, export time step or
window.  The functions run the stream until it has caught up with the files
present now and return the final result, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecferry.functions.keys import collection_specs, key_fields, key_text, qualified
from vecferry.operators.autoid import number_rows
from vecferry.operators.validate import with_reasons
from vecferry.session import new_run_dir
from vecferry.sources import Export
from vecferry.sources.export import ENTITY_ROWS
from vecferry.streaming.source import BatchLog, export_stream, run_until_caught_up

def _delay_micros(spark: SparkSession, delay: str) -> int:
    return spark.sql(f"select timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01 00:00:00', "
                     f"TIMESTAMP_NTZ'2000-01-01 00:00:00' + INTERVAL {delay})").first()[0]


# -- copy ---------------------------------------------------------------------

FLOORS = T.StructType([T.StructField("coll_id", T.LongType()), T.StructField("floor", T.LongType())])
COPIED = T.StructType(ENTITY_ROWS.fields + [T.StructField("db_name", T.StringType()),
                                            T.StructField("coll_name", T.StringType())])


def stream_copy_collections(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Copy the export into the target as it arrives; auto-ID keys continue across micro-batches.

    Returns, per collection with rows, the rows in the target and the latest
    export time copied.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "stream-copy")
    target, floors_log = BatchLog(spark, f"{out}/target"), BatchLog(spark, f"{out}/key_floors")
    specs = collection_specs(ex.colls, ex.fields).select(
        "coll_id", "db_name", "coll_name", "auto_id", "key_field").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if target.committed(batch_id) and floors_log.committed(batch_id):
            return
        rows = batch.join(specs, "coll_id")
        used = floors_log.read(FLOORS).groupBy("coll_id").agg(F.max("floor").alias("used"))
        floors = (specs.where(F.col("auto_id")).select("coll_id").join(used, "coll_id", "left")
                  .select("coll_id", F.coalesce("used", F.lit(0)).cast("bigint").alias("floor")))
        fresh = number_rows(rows.where(F.col("auto_id")), floors).withColumn("pk", F.col("new_pk")).drop("new_pk")
        placed = rows.where(~F.col("auto_id")).unionByName(fresh).select(*COPIED.fieldNames()).cache()
        target.write(batch_id, placed)
        grown = placed.join(specs.where(F.col("auto_id")).select("coll_id"), "coll_id", "left_semi") \
            .groupBy("coll_id").agg(F.max("pk").alias("floor"))
        floors_log.write(batch_id, grown.select("coll_id", F.col("floor").cast("bigint")))
        placed.unpersist()

    run_until_caught_up(export_stream(spark, root, files_per_batch), f"{out}/checkpoint", handle)
    specs.unpersist()
    return (target.read(COPIED).groupBy("db_name", "coll_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("batch_ts").alias("max_batch_ts"))
            .select(qualified().alias("collection"), "rows", "max_batch_ts"))


STREAM_COPY_COLLECTIONS_SQL = """
select c.db_name || '.' || c.coll_name as collection, count(*)::bigint as rows, max(e.batch_ts) as max_batch_ts
from entity_rows e join catalog_colls c using (coll_id) group by c.db_name, c.coll_name
"""


# -- upsert -------------------------------------------------------------------

LATEST = T.StructType([T.StructField(n, t) for n, t in [
    ("coll_id", T.LongType()), ("pk", T.LongType()), ("pk_str", T.StringType()), ("part_name", T.StringType()),
    ("title", T.StringType()), ("updated_at", T.TimestampNTZType()), ("batch_ts", T.TimestampNTZType())]])


def stream_upsert_latest(spark: SparkSession, root: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep the current version of every key while the export streams in.

    A streaming aggregation keyed by (collection, key) keeps the newest row in
    Spark's state store (checkpointed, so it survives restarts); each
    micro-batch's changed keys are merged into the target log.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "stream-upsert")
    log = BatchLog(spark, f"{out}/target")
    keys = key_fields(ex.fields)
    keyed = (export_stream(spark, root, files_per_batch).join(keys, "coll_id")
             .withColumn("key", key_text()).where(F.col("key").isNotNull()))
    payload = F.struct(*[c for c in LATEST.fieldNames() if c != "coll_id"])
    latest = keyed.groupBy("coll_id", "key").agg(
        F.max_by(payload, F.struct("updated_at", "batch_ts")).alias("r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, batch.select("coll_id", "key", "r.*"))

    query = (latest.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    merged = log.read(T.StructType(LATEST.fields[:1] + [T.StructField("key", T.StringType())] + LATEST.fields[1:]))
    return (merged.groupBy("coll_id", "key")
            .agg(F.max_by(F.struct(*LATEST.fieldNames()[1:]), F.struct("updated_at", "batch_ts")).alias("r"))
            .select("coll_id", "r.*"))


STREAM_UPSERT_LATEST_SQL = """
select coll_id, pk, pk_str, part_name, title, updated_at, batch_ts from (
  select e.*, row_number() over (partition by e.coll_id, k order by e.updated_at desc, e.batch_ts desc) as rn
  from (select e.*, case when f.field_name = 'pk_str' then e.pk_str else e.pk::varchar end as k
        from entity_rows e join catalog_fields f on f.coll_id = e.coll_id and f.is_primary) e
  where k is not null)
where rn = 1
"""


# -- watermark ----------------------------------------------------------------

STEP_MAX = T.StructType([T.StructField("batch_ts", T.TimestampNTZType()),
                         T.StructField("max_updated", T.TimestampNTZType())])


def flag_late(batch: DataFrame, steps: BatchLog, delay_us: int) -> tuple[DataFrame, DataFrame]:
    """Rows of a micro-batch with ``late``, and this batch's per-export-time maxima.

    The watermark of export time ``b`` is the largest ``updated_at`` among
    rows exported before ``b`` (in earlier micro-batches or earlier in this
    one) minus the delay; a row is late when its ``updated_at`` is earlier.
    Rows of the same export time never affect each other.  The per-time
    maxima are one row per export time step, a table bounded by the time span.
    """
    mine = batch.groupBy("batch_ts").agg(F.max("updated_at").alias("max_updated"))
    known = steps.read(STEP_MAX).unionByName(mine).groupBy("batch_ts").agg(
        F.max("max_updated").alias("max_updated"))
    before = Window.orderBy("batch_ts").rowsBetween(Window.unboundedPreceding, -1)
    marks = known.select("batch_ts", F.max("max_updated").over(before).alias("seen"))
    limit = F.expr(f"timestampadd(MICROSECOND, -{delay_us}, seen)")
    flagged = batch.join(F.broadcast(marks), "batch_ts", "left").withColumn(
        "late", F.coalesce(F.col("updated_at") < limit, F.lit(False))).drop("seen")
    return flagged, mine


COUNTS = T.StructType([T.StructField("coll_id", T.LongType()), T.StructField("kept_rows", T.LongType()),
                       T.StructField("dropped_rows", T.LongType())])


def stream_late_row_drop(spark: SparkSession, root: str, delay: str = "1 day", out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Drop rows older than the export-time watermark; count kept and dropped rows per collection.

    Dropped rows are written to a side table with the rest of their values.
    """
    out = out or new_run_dir(spark, "stream-late")
    counts, dropped, steps = (BatchLog(spark, f"{out}/{n}") for n in ("counts", "dropped", "steps"))
    delay_us = _delay_micros(spark, delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged, mine = flag_late(batch, steps, delay_us)
        flagged = flagged.cache()
        counts.write(batch_id, flagged.groupBy("coll_id").agg(
            F.count_if(~F.col("late")).alias("kept_rows"), F.count_if(F.col("late")).alias("dropped_rows")))
        dropped.write(batch_id, flagged.where(F.col("late")).drop("late"))
        steps.write(batch_id, mine)
        flagged.unpersist()

    run_until_caught_up(export_stream(spark, root, files_per_batch), f"{out}/checkpoint", handle)
    return counts.read(COUNTS).groupBy("coll_id").agg(
        F.sum("kept_rows").cast("bigint").alias("kept_rows"),
        F.sum("dropped_rows").cast("bigint").alias("dropped_rows"))


STREAM_LATE_ROW_DROP_SQL = """
with t as (select batch_ts, max(updated_at) as m from entity_rows group by 1),
w as (select batch_ts, max(m) over (order by batch_ts rows between unbounded preceding and 1 preceding) as seen from t),
f as (select e.coll_id, coalesce(e.updated_at < w.seen - interval 1 day, false) as late
      from entity_rows e join w using (batch_ts))
select coll_id, count(*) filter (where not late)::bigint as kept_rows,
  count(*) filter (where late)::bigint as dropped_rows
from f group by 1
"""

WINDOW_KEYS = T.StructType([T.StructField("coll_id", T.LongType()),
                            T.StructField("window_start", T.TimestampNTZType()),
                            T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
WINDOWS = T.StructType([T.StructField("coll_id", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
                        T.StructField("rows", T.LongType()), T.StructField("keys", T.LongType())])


def stream_window_counts(spark: SparkSession, root: str, delay: str = "1 day", out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Kept rows and distinct keys per collection and hour of ``updated_at``, each window emitted once.

    Late rows are dropped as in :func:`stream_late_row_drop`.  A window is
    emitted when the watermark passes its end, and the remaining windows
    when the input is exhausted.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "stream-windows")
    partial, steps, emitted = (BatchLog(spark, f"{out}/{n}") for n in ("partial", "steps", "windows"))
    delay_us = _delay_micros(spark, delay)
    keys = key_fields(ex.fields).cache()

    def pending(watermark) -> DataFrame:
        """Windows not emitted yet (those ending by ``watermark``, or all when it is None)."""
        done = emitted.read(WINDOWS).select("coll_id", "window_start")
        rows = partial.read(WINDOW_KEYS).join(done, ["coll_id", "window_start"], "left_anti")
        if watermark is not None:
            rows = rows.where(F.expr("window_start + INTERVAL 1 HOUR") <= F.lit(str(watermark)).cast("timestamp_ntz"))
        return rows.groupBy("coll_id", "window_start").agg(
            F.sum("n").alias("rows"), F.countDistinct("key").alias("keys"))

    def emit(batch_id: int, watermark) -> None:
        emitted.write(batch_id, pending(watermark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged, mine = flag_late(batch, steps, delay_us)
        kept = flagged.where(~F.col("late")).join(keys, "coll_id", "left")
        partial.write(batch_id, kept.groupBy(
            "coll_id", F.window("updated_at", "1 hour")["start"].alias("window_start"), key_text().alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))
        steps.write(batch_id, mine)
        # The next file may go on with the newest export time, whose rows are judged by earlier ones only.
        seen = steps.read(STEP_MAX)
        newest = seen.select(F.max("batch_ts")).scalar()
        top = seen.where(F.col("batch_ts") < newest).agg(F.max("max_updated")).first()[0]
        mark = None if top is None else spark.sql(
            f"select timestampadd(MICROSECOND, -{delay_us}, TIMESTAMP_NTZ'{top}')").first()[0]
        if mark is not None:
            emit(batch_id, mark)

    run_until_caught_up(export_stream(spark, root, files_per_batch), f"{out}/checkpoint", handle)
    keys.unpersist()
    # Windows still open are reported as they stand once the input is exhausted, but not
    # emitted: more input may still reach them, and each window is emitted only once.
    final = emitted.read(WINDOWS).unionByName(pending(None))
    return final.select("coll_id", "window_start", F.col("rows").cast("bigint"), F.col("keys").cast("bigint"))


STREAM_WINDOW_COUNTS_SQL = """
with t as (select batch_ts, max(updated_at) as m from entity_rows group by 1),
w as (select batch_ts, max(m) over (order by batch_ts rows between unbounded preceding and 1 preceding) as seen from t),
k as (select e.*, case when f.field_name = 'pk_str' then e.pk_str else e.pk::varchar end as key
      from entity_rows e join w using (batch_ts) left join catalog_fields f on f.coll_id = e.coll_id and f.is_primary
      where not coalesce(e.updated_at < w.seen - interval 1 day, false))
select coll_id, date_trunc('hour', updated_at) as window_start, count(*)::bigint as rows,
  count(distinct key)::bigint as keys
from k group by all
"""


# -- quarantine and versions --------------------------------------------------

SPLIT = T.StructType([T.StructField("coll_id", T.LongType()), T.StructField("valid_rows", T.LongType()),
                      T.StructField("quarantined_rows", T.LongType())])


def stream_quarantine_invalid(spark: SparkSession, root: str, out: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Pass valid streamed rows on to the target and divert invalid ones, with reasons, to quarantine."""
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "stream-quarantine")
    valid_log, bad_log, counts = (BatchLog(spark, f"{out}/{n}") for n in ("target", "quarantine", "counts"))
    fields = ex.fields.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_reasons(batch, fields).cache()
        valid_log.write(batch_id, checked.where(F.size("reasons") == 0).drop("reasons"))
        bad_log.write(batch_id, checked.where(F.size("reasons") > 0))
        counts.write(batch_id, checked.groupBy("coll_id").agg(
            F.count_if(F.size("reasons") == 0).alias("valid_rows"),
            F.count_if(F.size("reasons") > 0).alias("quarantined_rows")))
        checked.unpersist()

    run_until_caught_up(export_stream(spark, root, files_per_batch), f"{out}/checkpoint", handle)
    fields.unpersist()
    return counts.read(SPLIT).groupBy("coll_id").agg(
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.sum("quarantined_rows").cast("bigint").alias("quarantined_rows"))


VERSIONS = T.StructType([T.StructField("coll_id", T.LongType()), T.StructField("key", T.StringType()),
                         T.StructField("updated_at", T.TimestampNTZType()), T.StructField("pk", T.LongType()),
                         T.StructField("pk_str", T.StringType()), T.StructField("n", T.LongType()),
                         T.StructField("first_batch_ts", T.TimestampNTZType()),
                         T.StructField("last_batch_ts", T.TimestampNTZType())])


def stream_version_counts(spark: SparkSession, root: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per key: distinct versions, rows, and first and last export time, as a change-log summary.

    Each micro-batch adds partial counts per (key, version); the summary
    combines them, so a key's history is never gathered in one place.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "stream-versions")
    log = BatchLog(spark, f"{out}/partial")
    keys = key_fields(ex.fields).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.join(keys, "coll_id").withColumn("key", key_text()).where(F.col("key").isNotNull())
        log.write(batch_id, keyed.groupBy("coll_id", "key", "updated_at").agg(
            F.first("pk").alias("pk"), F.first("pk_str").alias("pk_str"), F.count(F.lit(1)).alias("n"),
            F.min("batch_ts").alias("first_batch_ts"), F.max("batch_ts").alias("last_batch_ts")))

    run_until_caught_up(export_stream(spark, root, files_per_batch), f"{out}/checkpoint", handle)
    keys.unpersist()
    return log.read(VERSIONS).groupBy("coll_id", "key").agg(
        F.first("pk").alias("pk"), F.first("pk_str").alias("pk_str"),
        F.countDistinct("updated_at").cast("bigint").alias("versions"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("first_batch_ts").alias("first_batch_ts"), F.max("last_batch_ts").alias("last_batch_ts")
    ).drop("key")


STREAM_VERSION_COUNTS_SQL = """
select coll_id, any_value(pk) as pk, any_value(pk_str) as pk_str, count(distinct updated_at)::bigint as versions,
  count(*)::bigint as rows, min(batch_ts) as first_batch_ts, max(batch_ts) as last_batch_ts
from (select e.*, case when f.field_name = 'pk_str' then e.pk_str else e.pk::varchar end as key
      from entity_rows e join catalog_fields f on f.coll_id = e.coll_id and f.is_primary) e
where key is not null
group by coll_id, key
"""
