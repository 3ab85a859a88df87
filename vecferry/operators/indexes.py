"""Index builds as Spark jobs: inverted lists, lookup tables, sparse postings.

Index contents are never copied from the source; they are rebuilt from the
rows.  Inverted-list (IVF) indexes need centroids: either fixed ones -- the
current vectors of the ``nlist`` lowest keys -- or k-means centroids trained
with Lloyd iterations.  Either way the centroids are at most ``nlist``
vectors per index, so they are broadcast and every task assigns its rows
locally; only per-list partial sums travel to the driver between k-means
iterations.  Postings are written partitioned by list, lookup tables sorted
by value, sparse postings clustered by dimension.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecferry.functions.cells import matrix
from vecferry.functions.keys import key_fields, key_text
from vecferry.functions.nearest import assigner, best_lists, binary_distances
from vecferry.functions.vectors import all_finite, has_dim, is_zero, norm, scaled
from vecferry.session import new_run_dir, run_together, spread
from vecferry.sources import Export

log = logging.getLogger(__name__)

IVF_TYPES = ["IVF_FLAT", "IVF_PQ"]
SCALAR_TYPES = ["INVERTED", "STL_SORT", "Trie"]
SCALAR_FIELDS = ["category", "price", "title", "tags"]
# Buckets that spread one collection's keys over many tasks when picking its lowest keys.
KEY_BUCKETS = 1024
# Distinct vectors per index that centroids settle on before they pass over all, about.
SAMPLE_VECTORS = 1 << 16
# Tasks whose sums the driver adds up itself.
DIRECT_SUMS = 32

ASSIGNED = T.StructType([
    T.StructField("index_key", T.StringType()), T.StructField("coll_id", T.LongType()),
    T.StructField("pk", T.LongType()), T.StructField("pk_str", T.StringType()),
    T.StructField("list_id", T.IntegerType())])
# Keys cross into Python as text: pandas turns nullable 64-bit integers into floats.
_ASSIGNED_TEXT = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "pk" else f
                               for f in ASSIGNED.fields])


def ivf_specs(ex: Export, types: list[str] = IVF_TYPES, field: str = "vec") -> DataFrame:
    """``coll_id, index_name, index_key, metric, nlist, dim, key_field`` of the inverted-list indexes."""
    dims = ex.fields.where(F.col("field_name") == field).select("coll_id", "dim")
    return (ex.indexes.where(F.col("index_type").isin(types) & (F.col("field_name") == field))
            .join(dims, "coll_id").join(key_fields(ex.fields), "coll_id")
            .select("coll_id", "index_name",
                    F.concat_ws("/", F.col("coll_id").cast("string"), "index_name").alias("index_key"),
                    F.col("metric_type").alias("metric"),
                    F.expr("try_cast(params['nlist'] as int)").alias("nlist"), "dim", "key_field"))


def valid_dense(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows joined to their index with a usable vector (right length, finite, non-zero for COSINE)."""
    v = F.col("vec")
    ok = has_dim(v, F.col("dim")) & all_finite(v) & ~((F.col("metric") == "COSINE") & is_zero(v))
    return rows.join(specs, "coll_id").where(ok)


def lowest_keys(df: DataFrame, k: str = "nlist") -> DataFrame:
    """The ``k`` lowest keys per index with ``list_id`` = their rank from 0.

    ``df`` holds one row per (index, key).  A first window ranks keys inside
    hash buckets, so a collection of any size spreads over many tasks; the
    second ranks only the surviving candidates.
    """
    num = F.when(F.col("key_field") == "pk", F.col("pk"))
    txt = F.when(F.col("key_field") == "pk_str", F.col("pk_str"))
    bucket = F.pmod(F.xxhash64("pk", "pk_str"), F.lit(KEY_BUCKETS))
    w1 = Window.partitionBy("index_key", bucket).orderBy(num, txt)
    w2 = Window.partitionBy("index_key").orderBy(num, txt)
    cand = df.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= F.col(k))
    return (cand.withColumn("list_id", (F.row_number().over(w2) - 1).cast("int"))
            .where(F.col("list_id") < F.col(k)).drop("__r"))


def current_valid(valid: DataFrame) -> DataFrame:
    """Per index and key, the valid row with the latest ``updated_at``, then ``batch_ts``."""
    keyed = valid.withColumn("__key", key_text()).where(F.col("__key").isNotNull())
    return (keyed.groupBy("index_key", "__key")
            .agg(F.max_by(F.struct("coll_id", "pk", "pk_str", "vec", "metric", "nlist", "key_field"),
                          F.struct("updated_at", "batch_ts")).alias("r"))
            .select("index_key", "r.*"))


def collect_centroids(centroids: DataFrame, binary: bool = False) -> dict:
    """``index_key -> (metric, matrix)`` on the driver: at most ``nlist`` vectors per index."""
    table: dict = {}
    for r in centroids.select("index_key", "metric", "list_id", "vec").orderBy("index_key", "list_id").collect():
        table.setdefault(r.index_key, (r.metric, []))[1].append(r.vec)
    if binary:
        return {k: (m, np.stack([np.frombuffer(bytes(v), dtype=np.uint8) for v in vs]))
                for k, (m, vs) in table.items()}
    return {k: (m, np.asarray(vs, dtype=np.float32).astype(np.float64)) for k, (m, vs) in table.items()}


def assign(spark: SparkSession, rows: DataFrame, table: dict, binary: bool = False) -> DataFrame:
    """``index_key, coll_id, pk, pk_str, list_id`` for rows with ``index_key, vec``; centroids broadcast."""
    shared = spark.sparkContext.broadcast(table)
    return (spread(rows.select("index_key", "coll_id", F.col("pk").cast("string").alias("pk"), "pk_str", "vec"))
            .mapInPandas(assigner(shared, binary), _ASSIGNED_TEXT)
            .withColumn("pk", F.col("pk").cast("bigint")))


def fixed_centroid_lists(spark: SparkSession, ex: Export, centroid_rows: DataFrame,
                         assign_rows: DataFrame) -> DataFrame:
    """Assign ``assign_rows`` to centroids taken from the lowest keys of ``centroid_rows``."""
    centroids = lowest_keys(current_valid(centroid_rows))
    table = collect_centroids(centroids)
    return assign(spark, assign_rows, table)


def assign_ivf_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every valid vector of each IVF index assigned to the nearest of fixed centroids (lowest keys)."""
    ex = Export(spark, root)
    valid = valid_dense(ex.rows, ivf_specs(ex))
    return fixed_centroid_lists(spark, ex, valid, valid).select("coll_id", "pk", "pk_str", "list_id")


def extend_vector_index(spark: SparkSession, root: str, since: str = "2025-05-01 00:00:00",
                        out: str | None = None) -> DataFrame:
    """Rows exported at or after ``since`` added to lists whose centroids predate it.

    Centroids are chosen as in :func:`assign_ivf_lists` among rows exported
    before ``since`` only, so existing lists are never retrained.  The new
    postings are appended below ``out``; an index whose new rows cannot be
    placed (no centroid existed before ``since``) is recorded as ``stale``.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "ivf-extend")
    specs = ivf_specs(ex)
    valid = valid_dense(ex.rows, specs)
    cut = F.lit(since).cast("timestamp_ntz")
    before, after = valid.where(F.col("batch_ts") < cut), valid.where(F.col("batch_ts") >= cut)
    placed = fixed_centroid_lists(spark, ex, before, after).persist(StorageLevel.MEMORY_AND_DISK)
    placed.where(F.col("list_id") >= 0).hint("rebalance", "index_key", "list_id") \
        .write.mode("append").partitionBy("index_key", "list_id").parquet(f"{out}/postings")
    state = (specs.select("index_key", "coll_id", "index_name")
             .join(placed.groupBy("index_key").agg(F.count_if(F.col("list_id") < 0).alias("unplaced")),
                   "index_key", "left")
             .select("coll_id", "index_name", F.when(F.coalesce("unplaced", F.lit(0)) > 0, "stale")
                     .otherwise("extended").alias("state")))
    state.coalesce(1).write.mode("append").parquet(f"{out}/index_state")
    result = placed.where(F.col("list_id") >= 0).select("coll_id", "pk", "pk_str", "list_id")
    return result


def valid_binary(ex: Export) -> DataFrame:
    """Rows joined to their BIN_IVF_FLAT index with a bit vector of the declared length as ``vec``."""
    return (ex.rows.join(ivf_specs(ex, ["BIN_IVF_FLAT"], "bvec"), "coll_id")
            .where(F.col("bvec").isNotNull() & (F.octet_length("bvec") * 8 == F.col("dim")))
            .withColumn("vec", F.col("bvec")))


def assign_binary_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every valid bit vector of each BIN_IVF_FLAT index assigned to the nearest fixed centroid."""
    valid = valid_binary(Export(spark, root))
    fixed = collect_centroids(lowest_keys(current_valid(valid)), binary=True)
    return assign(spark, valid, fixed, binary=True).select("coll_id", "pk", "list_id")


ASSIGN_IVF_LISTS_SQL = """
with spec as (
  select i.coll_id, i.metric_type as metric, try_cast(i.params['nlist'] as int) as nlist, f.dim, k.field_name as kf
  from catalog_indexes i join catalog_fields f on f.coll_id = i.coll_id and f.field_name = 'vec'
  join catalog_fields k on k.coll_id = i.coll_id and k.is_primary
  where i.index_type in ('IVF_FLAT', 'IVF_PQ') and i.field_name = 'vec'),
v as (
  select e.*, s.metric, s.nlist, s.kf, case when s.kf = 'pk_str' then e.pk_str else e.pk::varchar end as k
  from entity_rows e join spec s using (coll_id)
  where len(e.vec) = s.dim and len(list_filter(e.vec, lambda x: not isfinite(x))) = 0
    and not (s.metric = 'COSINE' and len(list_filter(e.vec, lambda x: x <> 0)) = 0)),
cur as (
  select * from (select *, row_number() over (partition by coll_id, k order by updated_at desc, batch_ts desc) as rn
                 from v where k is not null) where rn = 1),
c as (
  select coll_id, vec as cvec, metric, row_number() over (
           partition by coll_id order by case when kf = 'pk' then pk end, case when kf = 'pk_str' then pk_str end) - 1 as list_id, nlist
  from cur qualify list_id < nlist),
s as (
  select v.coll_id, v.pk, v.pk_str, c.list_id,
    round(case c.metric
      when 'L2' then -list_sum(list_transform(list_zip(v.vec, c.cvec), lambda p: (p[1]::double - p[2]::double) * (p[1]::double - p[2]::double)))
      when 'IP' then list_sum(list_transform(list_zip(v.vec, c.cvec), lambda p: p[1]::double * p[2]::double))
      else list_sum(list_transform(list_zip(v.vec, c.cvec), lambda p: p[1]::double * p[2]::double))
           / (sqrt(list_sum(list_transform(v.vec, lambda x: x::double * x::double)))
              * sqrt(list_sum(list_transform(c.cvec, lambda x: x::double * x::double)))) end, 6) as score,
    v.rowid_ as r
  from (select *, row_number() over () as rowid_ from v) v join c using (coll_id))
select coll_id, pk, pk_str, list_id::int as list_id from s
qualify row_number() over (partition by r order by score desc, list_id) = 1
"""


# -- k-means ----------------------------------------------------------------

def list_sums(x: np.ndarray, n: np.ndarray, c: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows per list, and the sum of their vectors, when row ``i`` of ``x`` stands for ``n[i]`` equal rows."""
    best = best_lists(x, c, metric, exact=False)
    order = np.argsort(best, kind="stable")
    ids, starts = np.unique(best[order], return_index=True)
    counts, sums = np.zeros(len(c), dtype=np.int64), np.zeros_like(c)
    counts[ids] = np.add.reduceat(n[order], starts)
    sums[ids] = np.add.reduceat(x[order] * n[order, None].astype(np.float64), starts, axis=0)
    return counts, sums


class Lloyd:
    """One index's centroids while they settle, moved by the counts and sums of each pass."""

    def __init__(self, metric: str, centroids: np.ndarray, patience: int):
        self.metric, self.c, self.patience = metric, centroids, patience
        self.settled, self.since, self.seen = len(centroids) == 0, 0, set()

    def move(self, counts: np.ndarray, sums: np.ndarray) -> None:
        held = np.flatnonzero(counts)
        # Centroids are stored as floats, like the vectors they summarise.
        c = (sums[held] / counts[held, None]).astype(np.float32).astype(np.float64)
        # Settled when no centroid moves by more than float rounding.
        if c.shape == self.c.shape and np.allclose(c, self.c, rtol=1e-6, atol=1e-9):
            self.settled = True
        elif (state := hash(c.tobytes())) in self.seen or self.metric != "L2" and self.since >= self.patience:
            c = np.delete(c, np.argmin(counts[held]), axis=0)
            self.seen, self.since = set(), 0
        else:
            self.seen.add(state)
            self.since += 1
        self.c = c


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's vectors of an index as one row of bytes, which later passes read without conversion."""
    for batch in batches:
        for key in batch["index_key"].unique():
            mine = pa.Table.from_batches([batch]).filter(pc.equal(batch["index_key"], key))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()]), pa.array([matrix(mine["vec"]).astype(np.float32).tobytes()], pa.binary()),
                 pa.array([mine["n"].to_numpy().astype(np.int64).tobytes()], pa.binary())], names=["index_key", "x", "n"])


def _partial_sums(table):
    """``mapInArrow`` function: a task's counts and sums per index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for key, x, n in zip(*(batch[name].to_pylist() for name in ("index_key", "x", "n"))):
                metric, c = table.value[key]
                found = list_sums(np.frombuffer(x, np.float32).reshape(-1, c.shape[1]), np.frombuffer(n, np.int64), c, metric)
                total[key] = [a + b for a, b in zip(total[key], found)] if key in total else found
        yield _sums_table(total).combine_chunks().to_batches()[0] if total else pa.RecordBatch.from_pylist([], SUMS_ARROW)
    return run


SUMS = "index_key string, counts binary, sums binary"
SUMS_ARROW = pa.schema([("index_key", pa.string()), ("counts", pa.binary()), ("sums", pa.binary())])


def _sums_table(total: dict) -> pa.Table:
    return pa.Table.from_pylist([{"index_key": key, "counts": counts.tobytes(), "sums": sums.tobytes()}
                                 for key, (counts, sums) in total.items()], SUMS_ARROW)


def _added(table: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(v, np.int64) for v in table["counts"].to_pylist())
    sums = sum(np.frombuffer(v, np.float64) for v in table["sums"].to_pylist())
    return _sums_table({table["index_key"][0].as_py(): (counts, sums)})


def _settled_on_sample(table, patience: int):
    """``applyInArrow`` function: the centroids of one index, settled on its sampled vectors."""
    def run(sample: pa.Table) -> pa.Table:
        key = sample["index_key"][0].as_py()
        metric, c = table.value[key]
        sample = sample.sort_by("place")
        x, n = matrix(sample["vec"]).astype(np.float32), sample["n"].to_numpy()
        # Lists that products cannot keep apart are given up sooner on fewer vectors.
        for part in (16, 4, 1) if metric != "L2" and len(x) > 128 * len(c) else (1,):
            index = Lloyd(metric, c, patience)
            while not index.settled:
                index.move(*list_sums(x[:len(x) // part], n[:len(x) // part], index.c, metric))
            c = index.c
        return pa.table({"index_key": [key], "centroids": pa.array([c.tobytes()], pa.binary())})
    return run


def train_centroids(spark: SparkSession, points: DataFrame, init: dict, patience: int = 30) -> dict:
    """Lloyd iterations per index until its centroids stop moving; empty lists are dropped.

    Assigning by largest product, unlike by least distance, may go round in
    circles.  An index whose centroids come back to an earlier state, or that
    assigns by product and has not settled in ``patience`` iterations, gives up
    its smallest list and goes on; so every index settles, some with fewer
    lists than asked for.

    ``points`` holds ``index_key, vec, n``: distinct vectors (already unit length
    for COSINE) and their numbers of rows.  Centroids first settle on about
    ``SAMPLE_VECTORS`` vectors of each index, one task per index.  From there, each
    iteration is one distributed pass over all vectors of the indexes still moving;
    the driver only sees ``nlist`` sums per index, from at most ``DIRECT_SUMS`` tasks.  Indexes that settle leave the loop.
    """
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    whole = 1 << 30
    sizes = {r.index_key: r["count"] for r in points.groupBy("index_key").count().collect() if r.index_key in init}
    if not sizes:
        return dict(init)
    share = spark.createDataFrame([(key, min(whole, whole * SAMPLE_VECTORS // n)) for key, n in sizes.items()],
                                  "index_key string, share long")
    sample = points.join(F.broadcast(share), "index_key").where(F.pmod(F.xxhash64("vec"), F.lit(whole)) < F.col("share"))
    shared = spark.sparkContext.broadcast(init)
    started = (sample.select("index_key", "vec", "n", F.xxhash64("vec").alias("place")).repartition(len(sizes), "index_key").groupBy("index_key")
               .applyInArrow(_settled_on_sample(shared, patience), "index_key string, centroids binary").collect())
    table = dict(init)
    for r in started:
        metric, c = init[r.index_key]
        table[r.index_key] = metric, np.frombuffer(bytes(r.centroids)).reshape(-1, c.shape[1])
    # The sample has shown which lists last, so passes over all vectors wait less for the others.
    indexes = {key: Lloyd(*table[key], max(1, patience // 6)) for key in sizes}
    packed = (spread(points.select("index_key", "vec", "n")).mapInArrow(_packed, "index_key string, x binary, n binary")
              .coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK))
    many = packed.rdd.getNumPartitions() > DIRECT_SUMS
    step = 0
    while active := sorted(key for key, index in indexes.items() if not index.settled):
        shared = spark.sparkContext.broadcast({key: (indexes[key].metric, indexes[key].c) for key in active})
        sums = packed.where(F.col("index_key").isin(active)).mapInArrow(_partial_sums(shared), SUMS)
        # One row per index reaches the driver, or a few: adding these up in Spark would take longer than a pass.
        totals: dict = {}
        for r in (sums.groupBy("index_key").applyInArrow(_added, SUMS) if many else sums).collect():
            found = np.frombuffer(bytes(r.counts), np.int64), np.frombuffer(bytes(r["sums"])).reshape(indexes[r.index_key].c.shape)
            totals[r.index_key] = [a + b for a, b in zip(totals[r.index_key], found)] if r.index_key in totals else found
        shared.unpersist()
        step += 1
        log.info("k-means step %d: %d indexes still moving", step, len(active))
        for key, found in totals.items():
            indexes[key].move(*found)
    packed.unpersist()
    points.unpersist()
    return table | {key: (index.metric, index.c) for key, index in indexes.items()}


def list_metric(metric: str) -> str:
    """How rows choose among trained centroids: by plain product for COSINE too, whose rows have unit length."""
    return "IP" if metric == "COSINE" else metric


def kmeans_lists(spark: SparkSession, ex: Export) -> tuple[DataFrame, dict]:
    """Train k-means per IVF index and assign every valid row; returns ``(postings, centroids)``."""
    specs = ivf_specs(ex)
    valid = valid_dense(ex.rows, specs)
    unit = F.when(F.col("metric") == "COSINE", scaled(F.col("vec"), 1.0 / norm(F.col("vec")))).otherwise(F.col("vec"))
    # Iterations rescan the points; keep them materialised (spilling to disk if needed).
    points = spread(valid.withColumn("vec", unit).select(
        "index_key", "coll_id", "pk", "pk_str", "vec", "metric", "nlist", "key_field")).persist(
        StorageLevel.MEMORY_AND_DISK)
    distinct = (points.groupBy("index_key", "vec").agg(F.min(F.struct(
        F.when(F.col("key_field") == "pk", F.col("pk")).alias("n"),
        F.when(F.col("key_field") == "pk_str", F.col("pk_str")).alias("t"))).alias("first"),
        F.first("metric").alias("metric"), F.first("nlist").alias("nlist"), F.first("key_field").alias("key_field"),
        F.count(F.lit(1)).alias("n"))
        .select("index_key", "vec", "metric", "nlist", "key_field", "n",
                F.col("first.n").alias("pk"), F.col("first.t").alias("pk_str"))).persist(StorageLevel.MEMORY_AND_DISK)
    init = {key: (list_metric(metric), c) for key, (metric, c) in collect_centroids(lowest_keys(distinct)).items()}
    table = train_centroids(spark, distinct, init)
    postings = assign(spark, points, table)
    return postings, table


def rebuild_vector_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train k-means centroids per IVF index, write centroids and postings (partitioned by list), read back."""
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "ivf")
    postings, table = kmeans_lists(spark, ex)
    rows = [(k, i, c.astype(np.float32).tolist()) for k, (_, m) in table.items() for i, c in enumerate(m)]
    spark.createDataFrame(rows, "index_key string, list_id int, centroid array<float>") \
        .write.mode("errorifexists").parquet(f"{out}/centroids")
    # Lists are many and small: one task would spend its time opening their files.
    tasks = spark.sparkContext.defaultParallelism
    postings.repartition(tasks, "index_key", "list_id").write.mode("errorifexists").partitionBy("index_key", "list_id").parquet(f"{out}/postings")
    from vecferry.sources.warehouse import Warehouse

    Warehouse(spark, out)
    back = spark.read.schema(ASSIGNED).parquet(f"{out}/postings")
    return back.select("coll_id", "pk", "pk_str", "list_id")


def verify_vector_index(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Check an IVF index: every valid row has one posting, in the list of its best centroid.

    ``index`` is a folder written by :func:`rebuild_vector_index`; without it one is built first.
    Postings and the lists that rows belong in are counted for each key, whose rows may repeat: a
    posting missing altogether is ``unplaced``, one in another list ``misplaced``.
    """
    ex = Export(spark, root)
    if index is None:
        index = new_run_dir(spark, "ivf")
        rebuild_vector_index(spark, root, index)
    specs = ivf_specs(ex)
    metrics = {r.index_key: list_metric(r.metric) for r in specs.select("index_key", "metric").collect()}
    table: dict = {}
    for r in spark.read.parquet(f"{index}/centroids").orderBy("index_key", "list_id").collect():
        table.setdefault(r.index_key, (metrics[r.index_key], []))[1].append(r.centroid)
    table = {k: (m, np.asarray(v, dtype=np.float32).astype(np.float64)) for k, (m, v) in table.items()}
    valid = valid_dense(ex.rows, specs)
    unit = F.when(F.col("metric") == "COSINE", scaled(F.col("vec"), 1.0 / norm(F.col("vec")))).otherwise(F.col("vec"))
    posted = spark.read.schema(ASSIGNED).parquet(f"{index}/postings")
    one, none = F.lit(1), F.lit(0)
    both = (assign(spark, valid.withColumn("vec", unit), table).withColumns({"want": one, "have": none})
            .unionByName(posted.withColumns({"want": none, "have": one})))
    key = ["index_key", "coll_id", "pk", "pk_str"]
    per_key = (both.groupBy(*key, "list_id").agg(F.sum("want").alias("want"), F.sum("have").alias("have"))
               .groupBy(*key).agg(F.sum("want").alias("want"), F.sum("have").alias("have"),
                                  F.sum(F.greatest(F.col("have") - F.col("want"), none)).alias("elsewhere")))
    per = per_key.groupBy("index_key").agg(
        F.sum("want").alias("valid_rows"), F.sum("have").alias("indexed_rows"),
        F.sum(F.greatest(F.col("want") - F.col("have"), none)).alias("unplaced"),
        F.sum(F.col("elsewhere") - F.greatest(F.col("have") - F.col("want"), none)).alias("misplaced"))
    lists = posted.groupBy("index_key").agg(F.countDistinct("list_id").alias("lists"))
    return specs.select("index_key", "coll_id", "index_name").join(per, "index_key", "left").join(
        lists, "index_key", "left").select("coll_id", "index_name", *[
            F.coalesce(c, none).cast("bigint").alias(c)
            for c in ["valid_rows", "indexed_rows", "unplaced", "misplaced", "lists"]])


# -- clustering bit vectors --------------------------------------------------

BIT_SUMS = T.StructType([
    T.StructField("index_key", T.StringType()), T.StructField("list_id", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("cost", T.DoubleType()),
    T.StructField("ones", T.ArrayType(T.LongType())), T.StructField("far", T.DoubleType()),
    T.StructField("far_vec", T.BinaryType())])


def _bit_sums(table):
    """``mapInPandas`` function: per task and list the rows, their cost, the set bits at each place and the farthest vector."""
    def run(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby("index_key", sort=False):
                metric, c = table.value[key]
                x = np.stack([np.frombuffer(v, dtype=np.uint8) for v in part["vec"]])
                n = part["n"].to_numpy()
                away = binary_distances(x, c, metric)
                best = np.argmin(np.round(away, 6), axis=1)
                away = away[np.arange(len(x)), best]
                for i in np.unique(best):
                    mine = best == i
                    far = int(np.argmax(np.where(mine, away, -1.0)))
                    held = acc.setdefault((key, int(i)), [0, 0.0, 0, (-1.0, b"")])
                    held[0] += int(n[mine].sum())
                    held[1] += float((away[mine] * n[mine]).sum())
                    held[2] = held[2] + n[mine] @ np.unpackbits(x[mine], axis=1).astype(np.int64)
                    held[3] = max(held[3], (float(away[far]), x[far].tobytes()))
        yield pd.DataFrame([(*at, n, cost, ones.tolist(), *far) for at, (n, cost, ones, far) in acc.items()],
                           columns=BIT_SUMS.names)
    return run


def cluster_bits(spark: SparkSession, valid: DataFrame) -> dict:
    """``index_key -> (metric, centroids, rows per list, cost per list)`` for the rows of :func:`valid_binary`.

    Starts from the vectors of the lowest keys.  In each pass over the distinct vectors, every centroid
    takes the commoner value of each bit among its list's rows (its own where both are equally common),
    and an empty list takes the farthest vector of another.  Either makes the clustering cheaper under
    HAMMING, so it settles.  Under JACCARD a pass that does not help is undone, and the index is done.
    An index gets ``nlist`` lists, or one for each distinct vector if there are fewer; none is empty.
    """
    starts = collect_centroids(lowest_keys(current_valid(valid)), binary=True)
    points = spread(valid.groupBy("index_key", "vec").agg(F.count("*").alias("n"))).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = (points.groupBy("index_key").agg(F.count("*").alias("vectors"))
             .join(valid.select("index_key", "metric", "nlist", "dim").distinct(), "index_key").collect())
    table: dict = {}
    for r in sizes:
        k = min(r.nlist or 0, r.vectors)
        if k > 0:
            held = np.unique(starts[r.index_key][1], axis=0) if r.index_key in starts else np.empty((0, r.dim // 8), np.uint8)
            table[r.index_key] = (r.metric, np.vstack([held, np.zeros((k - len(held), r.dim // 8), np.uint8)]))
    done: dict = {}
    best: dict = {}  # the cheapest state of each index so far: centroids, rows, cost, farthest vectors
    while active := sorted(set(table) - set(done)):
        shared = spark.sparkContext.broadcast({key: table[key] for key in active})
        added = F.aggregate(F.collect_list("ones"), F.transform(F.first("ones"), lambda x: F.lit(0).cast("bigint")),
                            lambda total, v: F.zip_with(total, v, lambda a, b: a + b))
        lists = (points.where(F.col("index_key").isin(active)).mapInPandas(_bit_sums(shared), BIT_SUMS)
                 .groupBy("index_key", "list_id")
                 .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), added.alias("ones"),
                      F.max(F.struct("far", "far_vec")).alias("far")).collect())
        shared.unpersist()
        for key in active:
            metric, c = table[key]
            mine = [r for r in lists if r.index_key == key]
            rows, cost = np.zeros(len(c), dtype=np.int64), np.zeros(len(c))
            bits = np.unpackbits(c, axis=1)
            for r in mine:
                rows[r.list_id], cost[r.list_id] = r.n, r.cost
                twice = 2 * np.asarray(r.ones)
                bits[r.list_id] = np.where(twice == r.n, bits[r.list_id], twice > r.n)
            fresh = np.packbits(bits, axis=1)
            far = sorted(((r.far.far, bytes(r.far.far_vec)) for r in mine if r.far.far > 0), reverse=True)
            if key in best and cost.sum() >= best[key][2].sum() * (1 - 1e-12):
                c, rows, cost, far = best[key]
                fresh = c.copy()
            best[key] = (c, rows, cost, far)
            for i, (_, vector) in zip(np.flatnonzero(rows == 0), far):
                fresh[i] = np.frombuffer(vector, dtype=np.uint8)
            if np.array_equal(fresh, c):
                done[key] = (metric, c, rows, cost)
            table[key] = (metric, fresh)
    points.unpersist()
    return done


def write_binary_lists(spark: SparkSession, ex: Export, centroids: str, postings: str) -> None:
    """Cluster the bit vectors of every BIN_IVF_FLAT index; write its centroids, and each list's rows by their keys."""
    valid = valid_binary(ex)
    found = cluster_bits(spark, valid)
    rows = [(key, i, c[i].tobytes(), int(n[i]), float(cost[i])) for key, (_, c, n, cost) in found.items() for i in range(len(c))]
    spark.createDataFrame(rows, "index_key string, list_id int, centroid binary, rows bigint, cost double") \
        .coalesce(1).write.mode("append").parquet(centroids)
    lists = assign(spark, valid.where(F.col("nlist") > 0), {key: f[:2] for key, f in found.items()}, binary=True)
    lists.hint("rebalance", "index_key", "list_id").write.mode("append").partitionBy("index_key", "list_id").parquet(postings)


def rebuild_binary_vector_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cluster the bit vectors of each BIN_IVF_FLAT index into its declared lists; one row per list, read back.

    Centroids are written to ``<out>/centroids``, the keys of each list's rows to ``<out>/postings``.
    """
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "binary-ivf")
    write_binary_lists(spark, ex, f"{out}/centroids", f"{out}/postings")
    names = ivf_specs(ex, ["BIN_IVF_FLAT"], "bvec").select("index_key", "coll_id", "index_name")
    return (spark.read.parquet(f"{out}/centroids").join(names, "index_key")
            .select("coll_id", "index_name", "list_id", "centroid", "rows", "cost"))


# -- scalar and sparse ------------------------------------------------------

def scalar_entries(ex: Export) -> DataFrame:
    """``coll_id, index_name, value_text, value_num, key`` per indexed value of each row."""
    idx = ex.indexes.where(F.col("index_type").isin(SCALAR_TYPES) & F.col("field_name").isin(SCALAR_FIELDS))
    rows = ex.rows.join(key_fields(ex.fields), "coll_id").withColumn("key", key_text())
    parts = []
    for field in SCALAR_FIELDS:
        on = idx.where(F.col("field_name") == field).select("coll_id", "index_name")
        r = rows.join(on, "coll_id")
        if field == "tags":
            r = r.select("coll_id", "index_name", "key",
                         F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("value_text"),
                         F.lit(None).cast("double").alias("value_num"))
        elif field == "price":
            r = r.select("coll_id", "index_name", "key", F.lit(None).cast("string").alias("value_text"),
                         F.col("price").alias("value_num")).where(F.col("value_num").isNotNull())
        else:
            r = r.select("coll_id", "index_name", "key", F.col(field).alias("value_text"),
                         F.lit(None).cast("double").alias("value_num")).where(F.col("value_text").isNotNull())
        parts.append(r)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_scalar_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lookup tables for scalar indexes: each value with its rows and distinct keys, written sorted by value."""
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "lookup")
    entries = scalar_entries(ex)
    order = ["coll_id", "index_name", "value_text", "value_num", "key"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(out)
    back = spark.read.schema(entries.schema).parquet(out)
    return (back.groupBy("coll_id", "index_name", "value_text", "value_num")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.countDistinct("key").cast("bigint").alias("keys")))


REBUILD_SCALAR_INDEX_SQL = """
with i as (select coll_id, index_name, field_name from catalog_indexes
           where index_type in ('INVERTED', 'STL_SORT', 'Trie') and field_name in ('category', 'price', 'title', 'tags')),
r as (select e.*, case when k.field_name = 'pk_str' then e.pk_str else e.pk::varchar end as key
      from entity_rows e join catalog_fields k on k.coll_id = e.coll_id and k.is_primary),
v as (
  select r.coll_id, i.index_name, r.category as value_text, null::double as value_num, key
  from r join i on i.coll_id = r.coll_id and i.field_name = 'category' where r.category is not null
  union all select r.coll_id, i.index_name, r.title, null, key
  from r join i on i.coll_id = r.coll_id and i.field_name = 'title' where r.title is not null
  union all select r.coll_id, i.index_name, null, r.price, key
  from r join i on i.coll_id = r.coll_id and i.field_name = 'price' where r.price is not null
  union all select coll_id, index_name, t, null, key from (
    select r.coll_id, i.index_name, unnest(list_distinct(r.tags)) as t, key
    from r join i on i.coll_id = r.coll_id and i.field_name = 'tags') where t is not null)
select coll_id, index_name, value_text, value_num, count(*)::bigint as rows, count(distinct key)::bigint as keys
from v group by all
"""


def sparse_postings(ex: Export) -> DataFrame:
    """Kept entries of each sparse-vector index: the ``floor(r * entries)`` smallest weights are dropped."""
    idx = (ex.indexes.where((F.col("index_type") == "SPARSE_INVERTED_INDEX") & (F.col("field_name") == "sparse"))
           .select("coll_id", F.coalesce(F.expr("try_cast(params['drop_ratio_build'] as double)"),
                                          F.lit(0.0)).alias("ratio")))
    rows = (ex.rows.join(idx, "coll_id")
            .where(F.col("sparse").isNotNull() & all_finite(F.map_values("sparse"))))
    # Drop order: smaller weight first; among equal weights the higher dimension first.
    ordered = F.array_sort(F.map_entries("sparse"), lambda a, b: F.when(
        a["value"] < b["value"], -1).when(a["value"] > b["value"], 1).when(
        a["key"] > b["key"], -1).when(a["key"] < b["key"], 1).otherwise(0))
    n = F.size("sparse")
    drop = F.floor(F.col("ratio") * n).cast("int")
    kept = F.slice(ordered, drop + 1, F.greatest(n - drop, F.lit(0)))
    return rows.select("coll_id", "pk", F.explode(kept).alias("e")).select(
        "coll_id", F.col("e.key").alias("dim_index"), "pk", F.col("e.value").alias("weight"))


def build_sparse_inverted_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings of each sparse-vector index written clustered by dimension, then read back."""
    ex = Export(spark, root)
    out = out or new_run_dir(spark, "sparse")
    post = sparse_postings(ex)
    post.repartitionByRange("coll_id", "dim_index", "pk").sortWithinPartitions("coll_id", "dim_index", "pk") \
        .write.mode("errorifexists").parquet(out)
    return spark.read.schema(post.schema).parquet(out).select("coll_id", "dim_index", "pk", "weight")


BUILD_SPARSE_INVERTED_INDEX_SQL = """
with i as (select coll_id, coalesce(try_cast(params['drop_ratio_build'] as double), 0) as ratio
           from catalog_indexes where index_type = 'SPARSE_INVERTED_INDEX' and field_name = 'sparse'),
r as (select e.coll_id, e.pk, e.sparse, i.ratio, row_number() over () as rid
      from entity_rows e join i using (coll_id)
      where e.sparse is not null and len(list_filter(map_values(e.sparse), lambda w: not isfinite(w))) = 0),
x as (select coll_id, pk, rid, ratio, cardinality(sparse) as n, unnest(map_keys(sparse)) as dim_index,
             unnest(map_values(sparse)) as weight from r),
o as (select *, row_number() over (partition by rid order by weight, dim_index desc) as pos from x)
select coll_id, dim_index, pk, weight from o where pos > floor(ratio * n)
"""


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Rows of cosine-metric collections with their vector length and unit-length vector."""
    ex = Export(spark, root)
    cosine = (ex.indexes.where((F.col("field_name") == "vec") & (F.col("metric_type") == "COSINE"))
              .select("coll_id").distinct())
    dims = ex.fields.where(F.col("field_name") == "vec").select("coll_id", "dim")
    rows = ex.rows.join(cosine, "coll_id", "left_semi").join(dims, "coll_id", "left")
    v = F.col("vec")
    length = F.when(has_dim(v, F.col("dim")) & all_finite(v), norm(v))
    return rows.select("coll_id", "pk", "pk_str", length.alias("norm"),
                       F.when(length > 0, scaled(v, 1.0 / length)).alias("unit"))


# Index types each build produces; any other declared type keeps its definition only.
BUILT_TYPES = IVF_TYPES + SCALAR_TYPES + ["BIN_IVF_FLAT", "SPARSE_INVERTED_INDEX"]


def warehouse_view(wh, targets: list[tuple[str, str]]):
    """The warehouse's rows and catalog for ``targets``, shaped like an export (``coll_id`` keyed)."""
    from types import SimpleNamespace

    # One row for each collection: sent to every task, so the rows stay where they are.
    names = F.broadcast(wh.spark.createDataFrame(targets, "db_name string, coll_name string"))
    cid = F.xxhash64("db_name", "coll_name").alias("coll_id")

    def keyed(df: DataFrame) -> DataFrame:
        return df.join(names, ["db_name", "coll_name"], "left_semi").select(cid, "*")

    rows = keyed(wh.rows()).withColumn("batch_ts", F.col("updated_at"))
    return SimpleNamespace(spark=wh.spark, rows=rows, fields=keyed(wh.catalog("fields")),
                           indexes=keyed(wh.catalog("indexes")), colls=keyed(wh.catalog("collections")))


def build_indexes(spark: SparkSession, wh, targets: list[tuple[str, str]]) -> None:
    """Build every declared index of the target collections from the rows they hold now.

    Inverted lists with their centroids (fixed ones, from the lowest keys), lookup
    tables and sparse postings are written to a new folder under ``<warehouse>/indexes``;
    the catalog then names it as the place of each index, so a rebuilt index
    takes over whole.  Its state becomes ``ready``, or ``definition_only`` for
    types that keep only their definition.
    """
    if not targets:
        return
    view = warehouse_view(wh, targets)
    # The three builds read the same rows; keep them materialised (spilling if large) meanwhile.
    view.rows = view.rows.persist(StorageLevel.MEMORY_AND_DISK)
    base = f"{wh.root}/indexes/{uuid.uuid4().hex}"

    def inverted_lists() -> None:
        valid = valid_dense(view.rows, ivf_specs(view))
        table = collect_centroids(lowest_keys(current_valid(valid)))
        rows = [(key, i, vector.tolist()) for key, (_, c) in table.items() for i, vector in enumerate(c)]
        spark.createDataFrame(rows, "index_key string, list_id int, centroid array<double>").coalesce(1) \
            .write.mode("append").parquet(f"{base}/centroids")
        # Lists are many and small: one task would spend its time opening their files.
        assign(spark, valid, table).repartition(spark.sparkContext.defaultParallelism, "index_key", "list_id").write.mode("append") \
            .partitionBy("index_key", "list_id").parquet(f"{base}/inverted_lists")
        write_binary_lists(spark, view, f"{base}/binary_centroids", f"{base}/inverted_lists")

    def lookup_tables() -> None:
        scalar_entries(view).repartitionByRange("coll_id", "index_name", "value_text", "value_num", "key") \
            .sortWithinPartitions("coll_id", "index_name", "value_text", "value_num", "key") \
            .write.mode("append").parquet(f"{base}/lookup")

    def sparse_lists() -> None:
        sparse_postings(view).repartitionByRange("coll_id", "dim_index", "pk") \
            .sortWithinPartitions("coll_id", "dim_index", "pk").write.mode("append").parquet(f"{base}/sparse")

    run_together(inverted_lists, lookup_tables, sparse_lists)
    view.rows.unpersist()
    names = spark.createDataFrame(targets, "db_name string, coll_name string").withColumn("touched", F.lit(True))
    idx = wh.catalog("indexes").join(names, ["db_name", "coll_name"], "left")
    state = F.when(F.col("touched").isNull(), F.col("state")).when(
        F.col("index_type").isin(BUILT_TYPES), "ready").otherwise("definition_only")
    folder = F.when(F.col("touched").isNull(), F.col("folder")).otherwise(base)
    wh.replace_catalog("indexes", idx.withColumns({"state": state, "folder": folder}).drop("touched"))


def mark_stale(wh, targets: list[tuple[str, str]]) -> None:
    """Note that built indexes of collections whose rows have changed no longer cover all of them."""
    indexes = wh.catalog("indexes")
    held = {(r.db_name, r.coll_name) for r in indexes.where("state = 'ready'").select("db_name", "coll_name").collect()}
    if names := sorted(held & set(targets)):
        changed = F.struct("db_name", "coll_name").isin([F.struct(F.lit(d), F.lit(c)) for d, c in names])
        wh.replace_catalog("indexes", indexes.withColumn(
            "state", F.when(changed & (F.col("state") == "ready"), "stale").otherwise(F.col("state"))))


def index_postings(wh, db: str, coll: str, kind: str) -> DataFrame | None:
    """Postings of a target collection's built indexes (``inverted_lists``, ``lookup`` or ``sparse``), None if not built."""
    mine = (F.col("db_name") == db) & (F.col("coll_name") == coll)
    built = wh.catalog("indexes").where(mine & F.col("folder").isNotNull()).select("folder").first()
    if built is None:
        return None
    return wh.spark.read.parquet(f"{built.folder}/{kind}").where(F.col("coll_id") == F.xxhash64(F.lit(db), F.lit(coll)))
