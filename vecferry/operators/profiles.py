"""Profiles of the source and target: counts, vector health, nulls, sizes, lag.

Each job scans ``entity_rows`` once, joins the small per-collection settings
(broadcast by the optimizer, whose size check falls back to a shuffle join),
and aggregates by collection with map-side partial aggregation, so the only
shuffle carries one partial row per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.functions.keys import collection_specs, key_text, qualified
from vecferry.functions.vectors import all_finite, bit_count, has_dim, is_zero, norm
from vecferry.plans.selectors import selection
from vecferry.sources import Export


def _seconds_between(start: str, end: str) -> F.Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


# Row count of each selected collection, with its display name.
def count_collections(spark: SparkSession, root: str, collections: str = "*",
                      skip: str = "") -> DataFrame:
    """Exact row count of each selected collection; repeats count, empty ones give 0."""
    ex = Export(spark, root)
    sel = selection(spark, ex.colls, collections, skip)
    counts = ex.rows.groupBy("coll_id").agg(F.count(F.lit(1)).alias("n"))
    return sel.join(counts, "coll_id", "left").select(
        qualified().alias("collection"), F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))


COUNT_COLLECTIONS_SQL = """
select c.db_name || '.' || c.coll_name as collection,
       (select count(*) from entity_rows e where e.coll_id = c.coll_id)::bigint as rows
from catalog_colls c
"""


def vector_norm_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dense-vector health per collection declaring ``vec``.

    Counts null vectors, wrong lengths, non-finite and zero vectors, and the
    range and mean of the Euclidean lengths of valid vectors.
    """
    ex = Export(spark, root)
    dims = ex.fields.where(F.col("field_name") == "vec").select("coll_id", "dim")
    v, d = F.col("vec"), F.col("dim")
    right = has_dim(v, d)
    valid = right & all_finite(v)
    length = F.when(valid, norm(v))
    stats = (ex.rows.select("coll_id", "vec").join(dims, "coll_id")
             .groupBy("coll_id").agg(
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(v.isNull()).alias("null_vecs"),
                 F.count_if(v.isNotNull() & (F.size(v) != d)).alias("wrong_dim"),
                 F.count_if(right & ~all_finite(v)).alias("non_finite"),
                 F.count_if(right & is_zero(v)).alias("zero"),
                 F.count_if(valid).alias("valid"),
                 F.min(length).alias("min_norm"),
                 F.max(length).alias("max_norm"),
                 F.avg(length).alias("mean_norm")))
    counts = ["rows", "null_vecs", "wrong_dim", "non_finite", "zero", "valid"]
    return dims.join(stats, "coll_id", "left").select(
        "coll_id", F.col("dim").cast("int").alias("dim"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "min_norm", "max_norm", "mean_norm")


VECTOR_NORM_PROFILE_SQL = """
with d as (select coll_id, dim from catalog_fields where field_name = 'vec'),
r as (
  select e.coll_id, e.vec, d.dim,
         e.vec is not null and len(e.vec) = d.dim as right_len,
         len(list_filter(e.vec, lambda x: not isfinite(x))) = 0 as fin,
         len(list_filter(e.vec, lambda x: x <> 0)) = 0 as zero_all,
         sqrt(list_sum(list_transform(e.vec, lambda x: x::double * x::double))) as nrm
  from entity_rows e join d using (coll_id))
select d.coll_id, d.dim::int as dim,
  count(r.coll_id)::bigint as rows,
  count(*) filter (where r.coll_id is not null and r.vec is null)::bigint as null_vecs,
  count(*) filter (where r.vec is not null and len(r.vec) <> r.dim)::bigint as wrong_dim,
  count(*) filter (where right_len and not fin)::bigint as non_finite,
  count(*) filter (where right_len and zero_all)::bigint as zero,
  count(*) filter (where right_len and fin)::bigint as valid,
  min(nrm) filter (where right_len and fin) as min_norm,
  max(nrm) filter (where right_len and fin) as max_norm,
  avg(nrm) filter (where right_len and fin) as mean_norm
from d left join r using (coll_id)
group by d.coll_id, d.dim
"""


def sparse_vector_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sparse-vector health per collection declaring ``sparse``."""
    ex = Export(spark, root)
    decl = ex.fields.where(F.col("field_name") == "sparse").select("coll_id")
    s = F.col("sparse")
    n = F.when(s.isNotNull(), F.size(s))
    stats = (ex.rows.select("coll_id", "sparse").join(decl, "coll_id")
             .groupBy("coll_id").agg(
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(s.isNull()).alias("null_vecs"),
                 F.count_if(n == 0).alias("empty_vecs"),
                 F.sum(n).alias("entries"),
                 F.max(n).alias("max_entries"),
                 F.max(F.array_max(F.map_keys(s))).alias("max_dim_index"),
                 F.count_if(F.exists(F.map_values(s), lambda w: w < 0)).alias("negative_rows")))
    return decl.join(stats, "coll_id", "left").select(
        "coll_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["rows", "null_vecs", "empty_vecs", "entries"]],
        F.col("max_entries").cast("int").alias("max_entries"),
        F.col("max_dim_index").cast("bigint").alias("max_dim_index"),
        F.coalesce("negative_rows", F.lit(0)).cast("bigint").alias("negative_rows"))


SPARSE_VECTOR_PROFILE_SQL = """
with d as (select coll_id from catalog_fields where field_name = 'sparse'),
r as (select e.coll_id, e.sparse, cardinality(e.sparse) as n from entity_rows e join d using (coll_id))
select d.coll_id,
  count(r.coll_id)::bigint as rows,
  count(*) filter (where r.coll_id is not null and r.sparse is null)::bigint as null_vecs,
  count(*) filter (where n = 0)::bigint as empty_vecs,
  coalesce(sum(n), 0)::bigint as entries,
  max(n)::int as max_entries,
  max(list_max(map_keys(r.sparse)))::bigint as max_dim_index,
  count(*) filter (where len(list_filter(map_values(r.sparse), lambda w: w < 0)) > 0)::bigint as negative_rows
from d left join r using (coll_id)
group by d.coll_id
"""


def binary_vector_profile(spark: SparkSession, root: str) -> DataFrame:
    """Binary-vector health per collection declaring ``bvec`` of ``dim`` bits."""
    ex = Export(spark, root)
    dims = ex.fields.where(F.col("field_name") == "bvec").select("coll_id", "dim")
    b, d = F.col("bvec"), F.col("dim")
    valid = b.isNotNull() & (F.length(b) * 8 == d)
    stats = (ex.rows.select("coll_id", "bvec").join(dims, "coll_id")
             .groupBy("coll_id").agg(
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(b.isNull()).alias("null_vecs"),
                 F.count_if(b.isNotNull() & ~valid).alias("wrong_length"),
                 F.count_if(valid).alias("valid"),
                 F.sum(F.when(valid, bit_count(b))).alias("bits")))
    return dims.join(stats, "coll_id", "left").select(
        "coll_id", F.col("dim").cast("int").alias("dim"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["rows", "null_vecs", "wrong_length", "valid"]],
        F.when(F.col("valid") > 0, F.col("bits") / (F.col("dim") * F.col("valid")))
        .cast("double").alias("bit_share"))


BINARY_VECTOR_PROFILE_SQL = """
with d as (select coll_id, dim from catalog_fields where field_name = 'bvec'),
r as (select e.coll_id, e.bvec, d.dim,
        e.bvec is not null and octet_length(e.bvec) * 8 = d.dim as ok,
        bit_count(e.bvec::bit) as bits
      from entity_rows e join d using (coll_id))
select d.coll_id, d.dim::int as dim,
  count(r.coll_id)::bigint as rows,
  count(*) filter (where r.coll_id is not null and r.bvec is null)::bigint as null_vecs,
  count(*) filter (where r.bvec is not null and not ok)::bigint as wrong_length,
  count(*) filter (where ok)::bigint as valid,
  case when count(*) filter (where ok) > 0
       then (sum(bits) filter (where ok))::double / (d.dim * count(*) filter (where ok)) end as bit_share
from d left join r using (coll_id)
group by d.coll_id, d.dim
"""

# Declared-field columns of the export, with the kind of emptiness each can have.
_EMPTY_TEST = {
    "pk": None, "price": None,
    "pk_str": "string", "title": "string", "category": "string", "meta": "string",
    "dyn": "string", "part_name": "string",
    "vec": "array", "tags": "array", "sparse": "map", "bvec": "binary",
}


def _empty(name: str, kind: str | None) -> F.Column:
    c = F.col(name)
    if kind == "string":
        return F.length(c) == 0
    if kind in ("array", "map"):
        return F.size(c) == 0
    if kind == "binary":
        return F.octet_length(c) == 0
    return F.lit(False)


def field_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and empty values of every declared field, one row per catalog field.

    One pass counts, per collection, nulls and empties of every value column;
    the counts are then unpivoted and matched to the declared fields.
    """
    ex = Export(spark, root)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, kind in _EMPTY_TEST.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(F.coalesce(_empty(name, kind), F.lit(False))).alias(f"{name}__empties"))
    per_coll = ex.rows.groupBy("coll_id").agg(*aggs)
    stacked = per_coll.select(
        "coll_id", "rows",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("field_name"), F.col(f"{n}__nulls").alias("nulls"),
                     F.col(f"{n}__empties").alias("empties"))
            for n in _EMPTY_TEST])).alias("f"))
    stacked = stacked.select("coll_id", "rows", "f.*")
    out = ex.fields.select("coll_id", "field_name").join(
        stacked, ["coll_id", "field_name"], "left")
    # A declared name that is no export column holds no value in any row.
    known = F.col("field_name").isin(list(_EMPTY_TEST))
    totals = per_coll.select("coll_id", F.col("rows").alias("coll_rows"))
    return out.join(totals, "coll_id", "left").select(
        "coll_id", "field_name",
        F.coalesce("coll_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(known, F.coalesce("nulls", F.lit(0)))
        .otherwise(F.coalesce("coll_rows", F.lit(0))).cast("bigint").alias("nulls"),
        F.coalesce("empties", F.lit(0)).cast("bigint").alias("empties"))


def row_bytes() -> tuple[F.Column, F.Column]:
    """Bytes of a row's vectors and of its scalars, for rows with ``declared`` (field names) and ``enable_dynamic``."""
    def declared(name: str) -> F.Column:
        return F.array_contains(F.col("declared"), name)

    def size_if(name: str, expr: F.Column) -> F.Column:
        return F.when(declared(name), F.coalesce(expr, F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    vector = (size_if("vec", 4 * F.size(F.col("vec")))
              + size_if("sparse", 12 * F.size(F.col("sparse")))
              + size_if("bvec", F.octet_length("bvec")))
    tag_bytes = F.aggregate(F.col("tags"), F.lit(0).cast("bigint"),
                            lambda acc, t: acc + F.coalesce(F.octet_length(t), F.lit(0)))
    scalar = (size_if("pk", F.when(F.col("pk").isNotNull(), F.lit(8)))
              + size_if("price", F.when(F.col("price").isNotNull(), F.lit(8)))
              + size_if("pk_str", F.octet_length("pk_str"))
              + size_if("title", F.octet_length("title"))
              + size_if("category", F.octet_length("category"))
              + size_if("meta", F.octet_length("meta"))
              + size_if("tags", tag_bytes)
              + F.when(F.col("enable_dynamic"), F.coalesce(F.octet_length("dyn"), F.lit(0)))
              .otherwise(F.lit(0)).cast("bigint"))
    return vector, scalar


def estimate_load_memory(spark: SparkSession, root: str) -> DataFrame:
    """Bytes the declared fields of each collection take when loaded, by a fixed rule.

    Dense vectors take 4 bytes per element, sparse vectors 12 per entry,
    binary vectors their byte length; ``pk`` and ``price`` 8 bytes; text its
    UTF-8 length; tags the UTF-8 bytes of all elements; undeclared fields of
    dynamic collections their JSON text length.  Nulls take nothing.
    """
    ex = Export(spark, root)
    specs = collection_specs(ex.colls, ex.fields).select(
        "coll_id", "db_name", "coll_name", "enable_dynamic", "declared")

    vector, scalar = row_bytes()
    sizes = (ex.rows.join(specs.select("coll_id", "enable_dynamic", "declared"), "coll_id")
             .groupBy("coll_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum(vector).alias("vector_bytes"),
                                     F.sum(scalar).alias("scalar_bytes")))
    return specs.join(sizes, "coll_id", "left").select(
        qualified().alias("collection"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["rows", "vector_bytes", "scalar_bytes"]],
        (F.coalesce("vector_bytes", F.lit(0)) + F.coalesce("scalar_bytes", F.lit(0)))
        .cast("bigint").alias("total_bytes"))


ESTIMATE_LOAD_MEMORY_SQL = """
with d as (
  select c.coll_id, c.db_name, c.coll_name, c.enable_dynamic,
         list(f.field_name) as declared
  from catalog_colls c left join catalog_fields f using (coll_id)
  group by all),
r as (
  select e.coll_id,
    (case when list_contains(declared, 'vec') then coalesce(4 * len(e.vec), 0) else 0 end
     + case when list_contains(declared, 'sparse') then coalesce(12 * cardinality(e.sparse), 0) else 0 end
     + case when list_contains(declared, 'bvec') then coalesce(octet_length(e.bvec), 0) else 0 end) as vb,
    (case when list_contains(declared, 'pk') and e.pk is not null then 8 else 0 end
     + case when list_contains(declared, 'price') and e.price is not null then 8 else 0 end
     + case when list_contains(declared, 'pk_str') then coalesce(strlen(e.pk_str), 0) else 0 end
     + case when list_contains(declared, 'title') then coalesce(strlen(e.title), 0) else 0 end
     + case when list_contains(declared, 'category') then coalesce(strlen(e.category), 0) else 0 end
     + case when list_contains(declared, 'meta') then coalesce(strlen(e.meta), 0) else 0 end
     + case when list_contains(declared, 'tags')
            then coalesce(list_sum(list_transform(e.tags, lambda t: coalesce(strlen(t), 0))), 0) else 0 end
     + case when d.enable_dynamic then coalesce(strlen(e.dyn), 0) else 0 end) as sb
  from entity_rows e join d using (coll_id))
select d.db_name || '.' || d.coll_name as collection,
  count(r.coll_id)::bigint as rows,
  coalesce(sum(vb), 0)::bigint as vector_bytes,
  coalesce(sum(sb), 0)::bigint as scalar_bytes,
  (coalesce(sum(vb), 0) + coalesce(sum(sb), 0))::bigint as total_bytes
from d left join r using (coll_id)
group by d.db_name, d.coll_name
"""


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per source database: collections, empty ones, rows, partitions, aliases, indexes, settings."""
    ex = Export(spark, root)
    rows = ex.rows.groupBy("coll_id").agg(F.count(F.lit(1)).alias("n_rows"))

    def per_coll(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("coll_id").agg(F.count(F.lit(1)).alias(name))

    colls = (ex.colls
             .join(rows, "coll_id", "left")
             .join(per_coll(ex.parts, "n_parts"), "coll_id", "left")
             .join(per_coll(ex.aliases, "n_aliases"), "coll_id", "left")
             .join(per_coll(ex.indexes, "n_indexes"), "coll_id", "left"))
    per_db = colls.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("collections"),
        F.count_if(F.coalesce("n_rows", F.lit(0)) == 0).alias("empty_collections"),
        F.sum("n_rows").alias("rows"),
        F.sum("n_parts").alias("partitions"),
        F.sum("n_aliases").alias("aliases"),
        F.sum("n_indexes").alias("indexes"),
        F.count_if(F.col("enable_dynamic")).alias("dynamic_collections"),
        F.count_if(F.col("auto_id")).alias("auto_id_collections"))
    cols = ["collections", "empty_collections", "rows", "partitions", "aliases", "indexes",
            "dynamic_collections", "auto_id_collections"]
    return ex.dbs.select("db_name").join(per_db, "db_name", "left").select(
        "db_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


CATALOG_INVENTORY_SQL = """
with c as (
  select c.db_name, c.coll_id, c.enable_dynamic, c.auto_id,
    (select count(*) from entity_rows e where e.coll_id = c.coll_id) as n_rows,
    (select count(*) from catalog_parts p where p.coll_id = c.coll_id) as n_parts,
    (select count(*) from catalog_aliases a where a.coll_id = c.coll_id) as n_aliases,
    (select count(*) from catalog_indexes i where i.coll_id = c.coll_id) as n_indexes
  from catalog_colls c)
select d.db_name,
  count(c.coll_id)::bigint as collections,
  count(*) filter (where c.coll_id is not null and n_rows = 0)::bigint as empty_collections,
  coalesce(sum(n_rows), 0)::bigint as rows,
  coalesce(sum(n_parts), 0)::bigint as partitions,
  coalesce(sum(n_aliases), 0)::bigint as aliases,
  coalesce(sum(n_indexes), 0)::bigint as indexes,
  count(*) filter (where c.enable_dynamic)::bigint as dynamic_collections,
  count(*) filter (where c.auto_id)::bigint as auto_id_collections
from catalog_dbs d left join c using (db_name)
group by d.db_name
"""


def collection_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How far each target collection lags its source, by the latest ``updated_at`` on each side."""
    ex = Export(spark, root)
    src = ex.rows.groupBy("coll_id").agg(F.max("updated_at").alias("source_latest"))
    tgt = ex.target_rows.groupBy("db_name", "coll_name").agg(
        F.max("updated_at").alias("rows_latest"))
    exists = ex.target_colls.select("db_name", "coll_name", F.lit(True).alias("present"))
    out = (ex.colls.select("coll_id", "db_name", "coll_name")
           .join(src, "coll_id", "left")
           .join(exists, ["db_name", "coll_name"], "left")
           .join(tgt, ["db_name", "coll_name"], "left"))
    target_latest = F.when(F.col("present").isNotNull(), F.col("rows_latest"))
    return out.select(
        qualified().alias("collection"), "source_latest",
        F.col("present").isNotNull().alias("target_exists"),
        target_latest.alias("target_latest"),
    ).withColumn("lag_seconds", _seconds_between("target_latest", "source_latest"))


COLLECTION_FRESHNESS_SQL = """
with s as (select coll_id, max(updated_at) as source_latest from entity_rows group by 1),
t as (select db_name, coll_name, max(updated_at) as rows_latest from target_rows group by 1, 2),
x as (
  select c.db_name || '.' || c.coll_name as collection, s.source_latest,
    tc.db_name is not null as target_exists,
    case when tc.db_name is not null then t.rows_latest end as target_latest
  from catalog_colls c left join s using (coll_id)
  left join target_colls tc on tc.db_name = c.db_name and tc.coll_name = c.coll_name
  left join t on t.db_name = c.db_name and t.coll_name = c.coll_name)
select *, floor(epoch_us(source_latest - target_latest) / 1000000)::bigint as lag_seconds from x
"""


def late_row_report(spark: SparkSession, root: str, max_delay: str = "1 day") -> DataFrame:
    """Rows per collection and export day, and how many arrived later than ``max_delay``."""
    ex = Export(spark, root)
    delay = F.expr("timestampdiff(MICROSECOND, updated_at, batch_ts)")
    limit = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01 00:00:00', "
                   f"TIMESTAMP_NTZ'2000-01-01 00:00:00' + INTERVAL {max_delay})")
    return (ex.rows.groupBy("coll_id", F.to_date("batch_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > limit).alias("late_rows"),
                 F.max(delay).alias("max_delay_us"))
            .select("coll_id", "day", F.col("rows").cast("bigint"),
                    F.col("late_rows").cast("bigint"),
                    F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint")
                    .alias("max_delay_seconds")))


LATE_ROW_REPORT_SQL = """
select coll_id, batch_ts::date as day, count(*)::bigint as rows,
  count(*) filter (where batch_ts - updated_at > interval 1 day)::bigint as late_rows,
  floor(max(epoch_us(batch_ts - updated_at)) / 1000000)::bigint as max_delay_seconds
from entity_rows group by 1, 2
"""


def partition_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly partition-key collections fill their partitions (fullest vs. mean)."""
    ex = Export(spark, root)
    keyed = ex.colls.where(F.col("num_partitions").isNotNull()).select("coll_id", "num_partitions")
    per_part = (ex.rows.join(keyed.select("coll_id"), "coll_id", "left_semi")
                .groupBy("coll_id", "part_name").agg(F.count(F.lit(1)).alias("n")))
    per_coll = per_part.groupBy("coll_id").agg(
        F.count(F.lit(1)).alias("used"), F.sum("n").alias("rows"), F.max("n").alias("max_rows"))
    out = keyed.join(per_coll, "coll_id", "left").select(
        "coll_id", F.col("num_partitions").cast("int").alias("partitions"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["used", "rows", "max_rows"]])
    return out.withColumn(
        "skew", F.when(F.col("rows") > 0,
                       F.col("max_rows") / (F.col("rows") / F.col("partitions"))).cast("double"))


PARTITION_KEY_SKEW_SQL = """
with p as (select coll_id, part_name, count(*) as n from entity_rows group by 1, 2),
c as (select coll_id, count(*) as used, sum(n) as rows, max(n) as max_rows from p group by 1)
select k.coll_id, k.num_partitions::int as partitions,
  coalesce(c.used, 0)::bigint as used, coalesce(c.rows, 0)::bigint as rows,
  coalesce(c.max_rows, 0)::bigint as max_rows,
  case when coalesce(c.rows, 0) > 0 then c.max_rows / (c.rows / k.num_partitions) end as skew
from catalog_colls k left join c using (coll_id)
where k.num_partitions is not null
"""


def category_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Category values that only differ in letter case or surrounding white space."""
    ex = Export(spark, root)
    per_value = (ex.rows.where(F.col("category").isNotNull())
                 .groupBy("coll_id", "category").agg(F.count(F.lit(1)).alias("n")))
    normal = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", ""))
    # One row per distinct raw value, so each group holds only its distinct spellings.
    return (per_value.groupBy("coll_id", normal.alias("normal"))
            .agg(F.array_sort(F.collect_list("category")).alias("variants"),
                 F.sum("n").cast("bigint").alias("rows"))
            .where(F.size("variants") >= 2))


CATEGORY_VARIANT_GROUPS_SQL = """
with v as (select coll_id, category, count(*) as n from entity_rows where category is not null group by 1, 2)
select coll_id, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) as normal,
  list_sort(list(category)) as variants, sum(n)::bigint as rows
from v group by 1, 2 having count(*) >= 2
"""


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct primary keys per collection.

    ``rsd`` is the sketch's relative standard deviation; 0.005 keeps the
    estimate within 2% with a wide margin while each group's sketch stays a
    few tens of kilobytes, merged map-side before the shuffle.
    """
    ex = Export(spark, root)
    specs = collection_specs(ex.colls, ex.fields).select("coll_id", "key_field")
    return (ex.rows.join(specs, "coll_id")
            .groupBy("coll_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct(key_text(), rsd).cast("double").alias("est_keys")))


def approx_norm_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of valid dense-vector lengths per collection.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most ``1 / accuracy`` of the group's rows.
    """
    ex = Export(spark, root)
    dims = ex.fields.where(F.col("field_name") == "vec").select("coll_id", "dim")
    probs = [0.01, 0.5, 0.99]
    q = (ex.rows.select("coll_id", "vec").join(dims, "coll_id")
         .where(has_dim(F.col("vec"), F.col("dim")) & all_finite(F.col("vec")))
         .groupBy("coll_id")
         .agg(F.percentile_approx(norm(F.col("vec")), probs, accuracy).alias("qs")))
    return q.select("coll_id", F.posexplode("qs").alias("i", "norm_q")).select(
        "coll_id", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "norm_q")


def approx_top_categories(spark: SparkSession, root: str, share: float = 0.045) -> DataFrame:
    """Category values holding more than about ``share`` of a collection's categorised rows.

    Counts are exact: a grouped count with map-side combining costs one
    narrow shuffle of (collection, value) partial counts, which bounds the
    work by the number of distinct values rather than rows.  ``share`` lies
    between the 4% a value must exceed to be reported and the 5% above which
    it must be.
    """
    ex = Export(spark, root)
    counts = (ex.rows.where(F.col("category").isNotNull())
              .groupBy("coll_id", "category").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("coll_id").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "coll_id")
            .where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("coll_id", "category", F.col("n").cast("double").alias("est_rows")))


FIELD_NULL_PROFILE_SQL = """
with r as (select coll_id, count(*) as rows from entity_rows group by 1),
u as (
  select coll_id, 'pk' as field_name, pk is null as is_null, false as is_empty from entity_rows
  union all select coll_id, 'price', price is null, false from entity_rows
  union all select coll_id, 'pk_str', pk_str is null, coalesce(length(pk_str) = 0, false) from entity_rows
  union all select coll_id, 'title', title is null, coalesce(length(title) = 0, false) from entity_rows
  union all select coll_id, 'category', category is null, coalesce(length(category) = 0, false) from entity_rows
  union all select coll_id, 'meta', meta is null, coalesce(length(meta) = 0, false) from entity_rows
  union all select coll_id, 'dyn', dyn is null, coalesce(length(dyn) = 0, false) from entity_rows
  union all select coll_id, 'part_name', part_name is null, coalesce(length(part_name) = 0, false) from entity_rows
  union all select coll_id, 'vec', vec is null, coalesce(len(vec) = 0, false) from entity_rows
  union all select coll_id, 'tags', tags is null, coalesce(len(tags) = 0, false) from entity_rows
  union all select coll_id, 'sparse', sparse is null, coalesce(cardinality(sparse) = 0, false) from entity_rows
  union all select coll_id, 'bvec', bvec is null, coalesce(octet_length(bvec) = 0, false) from entity_rows),
c as (select coll_id, field_name, count(*) filter (where is_null) as nulls,
        count(*) filter (where is_empty) as empties from u group by 1, 2)
select f.coll_id, f.field_name, coalesce(r.rows, 0)::bigint as rows,
  coalesce(c.nulls, 0)::bigint as nulls, coalesce(c.empties, 0)::bigint as empties
from catalog_fields f left join r using (coll_id) left join c using (coll_id, field_name)
"""
