"""Physical layout of copied collections: key partitions, named partitions, shards, folders, compaction.

Every job here *writes* the layout it promises and answers from what it reads
back, so the answer proves the layout.  Writes are single distributed jobs
over all affected collections; AQE's rebalance splits any hot partition
across tasks instead of sending it to one writer.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecferry.functions.keys import collection_specs, key_text, qualified
from vecferry.operators.autoid import number_rows
from vecferry.operators.migrate import migrate_from, open_target, shard_of
from vecferry.operators.profiles import row_bytes
from vecferry.plans.selectors import selection
from vecferry.session import new_run_dir, run_together
from vecferry.sources import Export
from vecferry.sources.export import ENTITY_ROWS
from vecferry.sources.warehouse import ROWS_SCHEMA, Warehouse, escape_path_name


def bucket_of(value: F.Column, n: F.Column) -> F.Column:
    """Partition bucket of a key value: 64-bit hash of its text modulo ``n``; null is one value."""
    return F.pmod(F.xxhash64(value), n).cast("int")


def _write(df: DataFrame, path: str, partition_cols: list[str], max_rows: int | None = None) -> None:
    writer = df.hint("rebalance", *partition_cols).write.mode("errorifexists").partitionBy(*partition_cols)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    writer.parquet(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    Warehouse(spark, path)  # reads partition names as text
    return spark.read.schema(schema).parquet(path)


def partition_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spread partition-key collections over their partition count by a hash of the key value.

    Writes the rows partitioned by ``coll_id, part_bucket`` and reports, per
    collection and distinct key value (exact text; null is one value), the
    bucket and row count read back from the written layout.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "by-key")
    specs = (collection_specs(ex.colls, ex.fields)
             .where(F.col("partition_key").isNotNull() & F.col("num_partitions").isNotNull())
             .select("coll_id", "partition_key", "num_partitions"))
    keys = [r.partition_key for r in specs.select("partition_key").distinct().collect()]
    value = F.lit(None).cast("string")
    for k in keys:
        value = F.when(F.col("partition_key") == k, F.col(k).cast("string")).otherwise(value)
    rows = (ex.rows.join(specs, "coll_id")
            .withColumn("key_value", value)
            .withColumn("part_bucket", bucket_of(F.col("key_value"), F.col("num_partitions")))
            .drop("partition_key", "num_partitions"))
    _write(rows, out, ["coll_id", "part_bucket"])
    schema = T.StructType([f for f in ENTITY_ROWS.fields if f.name != "coll_id"]
                          + [T.StructField("key_value", T.StringType()),
                             T.StructField("coll_id", T.LongType()),
                             T.StructField("part_bucket", T.IntegerType())])
    written = _read(spark, out, schema)
    return (written.groupBy("coll_id", "key_value", "part_bucket")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def copy_named_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recreate every named partition of non-key collections, empty ones included.

    Rows are written partitioned by ``coll_id, part_name`` (exact text, so
    '007' and '7' stay apart); partitions without rows become empty folders.
    Reports rows per catalog partition as read back.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "named-parts")
    plain = (collection_specs(ex.colls, ex.fields).where(F.col("partition_key").isNull())
             .select("coll_id"))
    rows = ex.rows.join(plain, "coll_id", "left_semi")
    _write(rows, out, ["coll_id", "part_name"])
    parts = ex.parts.join(plain, "coll_id", "left_semi").select("coll_id", "part_name")
    wh = Warehouse(spark, out)
    from vecferry.sources.warehouse import escape_path_name
    wh.make_dirs([f"{out}/coll_id={r.coll_id}/part_name={escape_path_name(r.part_name)}"
                  for r in parts.collect()])
    schema = T.StructType([f for f in ENTITY_ROWS.fields if f.name not in ("coll_id", "part_name")]
                          + [T.StructField("coll_id", T.LongType()), T.StructField("part_name", T.StringType())])
    counts = _read(spark, out, schema).groupBy("coll_id", "part_name").agg(F.count(F.lit(1)).alias("n"))
    return parts.join(counts, ["coll_id", "part_name"], "left").select(
        "coll_id", "part_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))


COPY_NAMED_PARTITIONS_SQL = """
select p.coll_id, p.part_name,
  (select count(*) from entity_rows e where e.coll_id = p.coll_id and e.part_name = p.part_name)::bigint as rows
from catalog_parts p
where not exists (select 1 from catalog_fields f where f.coll_id = p.coll_id and f.is_partition_key)
"""


def shard_by_primary_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each collection bucketed into its shard count by primary key, then count shards used."""
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "shards")
    specs = collection_specs(ex.colls, ex.fields).select("coll_id", "num_shards", "key_field")
    rows = (ex.rows.join(specs, "coll_id")
            .withColumn("shard", shard_of(key_text(), F.col("num_shards")))
            .drop("num_shards", "key_field"))
    _write(rows, out, ["coll_id", "shard"])
    schema = T.StructType([f for f in ENTITY_ROWS.fields if f.name != "coll_id"]
                          + [T.StructField("coll_id", T.LongType()), T.StructField("shard", T.IntegerType())])
    written = (_read(spark, out, schema).groupBy("coll_id")
               .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("shard").alias("used")))
    return ex.colls.select("coll_id", "num_shards").join(written, "coll_id", "left").select(
        "coll_id", F.col("num_shards").cast("int"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("used", F.lit(0)).cast("int").alias("shards_used"))


def export_collection_folders(spark: SparkSession, root: str, out: str | None = None,
                              collections: str = "*", skip: str = "") -> DataFrame:
    """Write the selected collections as one folder per database, collection and partition.

    Each run writes a new folder tree (``out`` must not exist), so an export
    is never appended to; rows keep every value.  Empty catalog partitions
    become empty folders that read back as zero rows with the declared schema.
    The collections' definitions are stored with them, so that the folder
    alone is enough to restore them (:class:`ExportedFolders`).
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "export")
    sel = selection(spark, ex.colls, collections, skip)
    rows = ex.rows.join(sel.select("coll_id", "db_name", "coll_name"), "coll_id")
    _write(rows.drop("coll_id"), out, ["db_name", "coll_name", "part_name"])
    parts = ex.parts.join(sel, "coll_id").select("db_name", "coll_name", "part_name")
    wh = Warehouse(spark, out)
    wh.make_dirs([f"{out}/db_name={escape_path_name(r.db_name)}/coll_name={escape_path_name(r.coll_name)}"
                  f"/part_name={escape_path_name(r.part_name)}" for r in parts.collect()])
    back = ExportedFolders(spark, out)
    tables = {"catalog_dbs": ex.dbs.join(sel, "db_name", "left_semi"), "catalog_colls": ex.colls, "catalog_fields": ex.fields,
              "catalog_parts": ex.parts, "catalog_aliases": ex.aliases, "catalog_indexes": ex.indexes}

    def store(name: str, df: DataFrame) -> None:
        mine = df.join(sel.select("coll_id"), "coll_id", "left_semi") if "coll_id" in df.columns else df
        mine.coalesce(1).write.mode("errorifexists").parquet(back.path(name))

    run_together(*(partial(store, name, df) for name, df in tables.items()))
    counts = back.rows_by_name.groupBy("db_name", "coll_name", "part_name").agg(F.count(F.lit(1)).alias("n"))
    return parts.join(counts, ["db_name", "coll_name", "part_name"], "left").select(
        qualified().alias("collection"), "part_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))


class ExportedFolders(Export):
    """The tables of :func:`export_collection_folders`, read from its folder alone.

    Definitions lie in ``_definitions``, which readers of the rows skip for its leading underscore.
    """

    def path(self, name: str) -> str:
        return f"{self.root}/_definitions/{name}.parquet"

    @property
    def rows_by_name(self) -> DataFrame:
        names = [T.StructField(c, T.StringType()) for c in ("db_name", "coll_name", "part_name")]
        values = [f for f in ENTITY_ROWS.fields if f.name not in ("coll_id", "part_name")]
        return _read(self.spark, self.root, T.StructType(values + names))

    @cached_property
    def rows(self) -> DataFrame:
        ids = self.colls.select("coll_id", "db_name", "coll_name")
        return self.rows_by_name.join(ids, ["db_name", "coll_name"]).select(ENTITY_ROWS.fieldNames())


EXPORT_COLLECTION_FOLDERS_SQL = """
select c.db_name || '.' || c.coll_name as collection, p.part_name,
  (select count(*) from entity_rows e where e.coll_id = p.coll_id and e.part_name = p.part_name)::bigint as rows
from catalog_parts p join catalog_colls c using (coll_id)
"""


def restore(folder: ExportedFolders, wh: Warehouse) -> None:
    """Create and fill every exported collection in ``wh`` from its folders, then build its indexes."""
    migrate_from(folder, wh, batch_size=None)


def partition_contents(wh: Warehouse) -> DataFrame:
    """Rows, latest change, bytes and rows with undeclared fields of every target partition, empty ones too.

    Keys and undeclared fields are left out of ``bytes``.
    """
    name = ["db_name", "coll_name"]
    declared = wh.catalog("fields").where("field_name <> 'pk'").groupBy(*name).agg(F.collect_set("field_name").alias("declared"))
    dynamic = wh.catalog("collections").select(*name, F.coalesce("enable_dynamic", F.lit(False)).alias("dynamic"))
    rows = wh.rows().join(dynamic.join(declared, name, "left"), name).withColumn("enable_dynamic", F.lit(False))
    found = rows.groupBy(*name, "part_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("latest"), F.sum(sum(row_bytes())).alias("bytes"),
        F.count_if(F.col("dynamic") & F.col("dyn").isNotNull()).alias("dyn_rows"))
    known = wh.catalog("partitions").select(*name, "part_name")
    return known.union(found.select(known.columns)).distinct().join(found, known.columns, "left").select(
        qualified().alias("collection"), "part_name", F.coalesce("rows", F.lit(0)).alias("rows"), "latest",
        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("dyn_rows", F.lit(0)).alias("dyn_rows"))


def restore_from_export(spark: SparkSession, root: str, out: str | None = None, collections: str = "*", skip: str = "",
                        target: Warehouse | None = None) -> DataFrame:
    """Export the selected collections to folders, rebuild them from these alone and report what arrived.

    ``target`` must not hold any of them; without it they are restored into an empty warehouse.
    """
    out = out or new_run_dir(spark, "export")
    export_collection_folders(spark, root, out, collections, skip)
    wh = target or Warehouse(spark, new_run_dir(spark, "restored"))
    restore(ExportedFolders(spark, out), wh)
    return partition_contents(wh)


RESTORE_FROM_EXPORT_SQL = """
with d as (select c.coll_id, c.db_name || '.' || c.coll_name as collection, c.enable_dynamic,
             (select list(field_name) from catalog_fields f where f.coll_id = c.coll_id) as fields from catalog_colls c),
r as (select e.coll_id, e.part_name, e.updated_at, d.enable_dynamic and e.dyn is not null as dynamic,
        case when list_contains(fields, 'vec') then coalesce(4 * len(e.vec), 0) else 0 end
        + case when list_contains(fields, 'sparse') then coalesce(12 * cardinality(e.sparse), 0) else 0 end
        + case when list_contains(fields, 'bvec') then coalesce(octet_length(e.bvec), 0) else 0 end
        + case when list_contains(fields, 'price') and e.price is not null then 8 else 0 end
        + case when list_contains(fields, 'pk_str') then coalesce(strlen(e.pk_str), 0) else 0 end
        + case when list_contains(fields, 'title') then coalesce(strlen(e.title), 0) else 0 end
        + case when list_contains(fields, 'category') then coalesce(strlen(e.category), 0) else 0 end
        + case when list_contains(fields, 'meta') then coalesce(strlen(e.meta), 0) else 0 end
        + case when list_contains(fields, 'tags')
               then coalesce(list_sum(list_transform(e.tags, lambda t: coalesce(strlen(t), 0))), 0) else 0 end as n
      from entity_rows e join d using (coll_id)),
p as (select coll_id, part_name from catalog_parts union select coll_id, part_name from entity_rows)
select d.collection, p.part_name, count(r.coll_id)::bigint as rows, max(r.updated_at) as latest,
  coalesce(sum(r.n), 0)::bigint as bytes, count(*) filter (where r.dynamic)::bigint as dyn_rows
from p join d using (coll_id) left join r on r.coll_id = p.coll_id and r.part_name = p.part_name
group by all
"""


def compact(wh: Warehouse, max_rows: int = 1000) -> DataFrame:
    """Rewrite the warehouse rows into files of at most ``max_rows`` rows, partition by partition.

    Rows of each partition are numbered densely (in parallel, see
    :func:`number_rows`) and grouped into runs of ``max_rows``; each run is one
    write task and so one file.  The new files take over when all are complete.
    """
    rows = wh.rows().withColumn("__part", F.xxhash64("db_name", "coll_name", "part_name"))
    floors = rows.select("__part").distinct().withColumn("floor", F.lit(-1).cast("bigint"))
    numbered = number_rows(rows, floors, out="__n", group="__part")
    runs = numbered.withColumn("__run", F.floor(F.col("__n") / F.lit(max_rows)))
    laid = (runs.repartition("db_name", "coll_name", "part_name", "__run")
            .sortWithinPartitions("db_name", "coll_name", "part_name", "shard")
            .drop("__part", "__n", "__run"))
    laid.select(*ROWS_SCHEMA.fieldNames()).write.mode("errorifexists") \
        .partitionBy("db_name", "coll_name", "part_name").option("maxRecordsPerFile", max_rows).parquet(wh.next_rows_path())
    wh.make_partition_dirs()
    return wh.rows()


def compact_small_files(spark: SparkSession, root: str, max_rows: int = 1000,
                        target: Warehouse | None = None) -> DataFrame:
    """Compact every target collection into files of at most ``max_rows`` rows and report file counts."""
    ex = Export(spark, root)
    wh = open_target(ex, target)
    compacted = compact(wh, max_rows)
    per_file = (compacted.withColumn("file", F.input_file_name())
                .groupBy("db_name", "coll_name", "part_name", "file").agg(F.count(F.lit(1)).alias("n")))
    per_part = per_file.groupBy("db_name", "coll_name", "part_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("f"))
    per_coll = per_part.groupBy("db_name", "coll_name").agg(
        F.sum("n").alias("rows"), F.sum(F.ceil(F.col("n") / F.lit(max_rows))).alias("min_files"),
        F.sum("f").alias("files"))
    return wh.catalog("collections").select("db_name", "coll_name").join(per_coll, ["db_name", "coll_name"], "left").select(
        qualified().alias("collection"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["rows", "min_files", "files"]])


COMPACT_SMALL_FILES_SQL = """
with p as (select db_name, coll_name, part_name, count(*) as n from target_rows group by all)
select t.db_name || '.' || t.coll_name as collection, coalesce(sum(p.n), 0)::bigint as rows,
  coalesce(sum(ceil(p.n / 1000)), 0)::bigint as min_files, coalesce(sum(ceil(p.n / 1000)), 0)::bigint as files
from target_colls t left join p using (db_name, coll_name)
group by t.db_name, t.coll_name
"""
