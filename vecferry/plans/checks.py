"""Pre-flight planning over the catalog: targets, conflicts, definitions, indexes.

These jobs read only catalog tables (one row per database, collection,
field, partition, alias or index) and the list of collections the target
already has.  They are still DataFrame jobs -- joins and aggregations the
optimizer plans with broadcast joins -- so a catalog of any size is handled
without driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecferry.functions.keys import qualified
from vecferry.plans.selectors import selection
from vecferry.sources import Export


def planned_targets(spark: SparkSession, ex: Export, collections: str = "*", skip: str = "",
                    target_db: str | None = None) -> DataFrame:
    """Selected collections with the database and name each one takes in the target."""
    sel = selection(spark, ex.colls, collections, skip)
    tdb = F.lit(target_db) if target_db else F.col("db_name")
    return sel.select("seq", "coll_id", "db_name", "coll_name",
                      tdb.alias("t_db"), F.col("coll_name").alias("t_coll"))


def check_target_conflicts(spark: SparkSession, root: str, collections: str = "*",
                           skip: str = "", target_db: str | None = None) -> DataFrame:
    """Every reason the planned migration would clash with the target, one row per collection and problem.

    ``exists``: the target already has that exact collection.  ``name_clash``:
    another selected collection maps to the same target.  ``case_clash``:
    another target name is equal ignoring letter case but not equal.
    ``alias_clash``: one of its aliases equals, ignoring case, another copied
    alias or a collection name in the same target database.
    """
    ex = Export(spark, root)
    plan = planned_targets(spark, ex, collections, skip, target_db)
    me = plan.alias("me")
    other = plan.alias("other")
    tc = ex.target_colls.select(F.col("db_name").alias("x_db"), F.col("coll_name").alias("x_coll"))

    exists = plan.join(tc, (F.col("t_db") == F.col("x_db")) & (F.col("t_coll") == F.col("x_coll")),
                       "left_semi").withColumn("problem", F.lit("exists"))
    same_target = (F.col("me.t_db") == F.col("other.t_db")) & (F.col("me.coll_id") != F.col("other.coll_id"))
    name_clash = (me.join(other, same_target & (F.col("me.t_coll") == F.col("other.t_coll")), "left_semi")
                  .withColumn("problem", F.lit("name_clash")))
    case_clash = (me.join(other, same_target
                          & (F.lower("me.t_coll") == F.lower("other.t_coll"))
                          & (F.col("me.t_coll") != F.col("other.t_coll")), "left_semi")
                  .withColumn("problem", F.lit("case_clash")))
    # Target names the same database will hold besides each alias's own collection.
    names = (plan.select("t_db", F.col("t_coll").alias("name"), "coll_id")
             .unionByName(ex.target_colls.select(F.col("db_name").alias("t_db"),
                                                 F.col("coll_name").alias("name"),
                                                 F.lit(None).cast("bigint").alias("coll_id"))))
    copied = plan.join(ex.aliases, "coll_id").select("seq", "coll_id", "db_name", "coll_name",
                                                     "t_db", "t_coll", "alias")
    a, b = copied.alias("a"), copied.alias("b")
    alias_vs_alias = a.join(b, (F.col("a.t_db") == F.col("b.t_db"))
                            & (F.lower("a.alias") == F.lower("b.alias"))
                            & ((F.col("a.coll_id") != F.col("b.coll_id"))
                               | (F.col("a.alias") != F.col("b.alias"))), "left_semi")
    n = names.alias("n")
    alias_vs_name = a.join(n, (F.col("a.t_db") == F.col("n.t_db"))
                           & (F.lower("a.alias") == F.lower("n.name"))
                           & ~((F.col("n.coll_id") == F.col("a.coll_id"))
                               | ((F.col("n.name") == F.col("a.t_coll")))), "left_semi")
    alias_clash = (alias_vs_alias.unionByName(alias_vs_name)
                   .select("seq", "coll_id", "db_name", "coll_name", "t_db", "t_coll")
                   .withColumn("problem", F.lit("alias_clash")))
    cols = ["db_name", "coll_name", "t_db", "t_coll", "problem"]
    found = (exists.select(*cols).unionByName(name_clash.select(*cols))
             .unionByName(case_clash.select(*cols)).unionByName(alias_clash.select(*cols))
             .distinct())
    return found.select(qualified().alias("source"), qualified("t_db", "t_coll").alias("target"),
                        "problem")


CHECK_TARGET_CONFLICTS_SQL = """
with p as (select coll_id, db_name, coll_name, db_name as t_db, coll_name as t_coll from catalog_colls),
names as (select t_db, t_coll as name, coll_id from p
          union all select db_name, coll_name, null from target_colls),
al as (select p.*, a.alias from p join catalog_aliases a using (coll_id)),
found as (
  select db_name, coll_name, t_db, t_coll, 'exists' as problem from p
  where exists (select 1 from target_colls t where t.db_name = p.t_db and t.coll_name = p.t_coll)
  union select db_name, coll_name, t_db, t_coll, 'name_clash' from p
  where exists (select 1 from p q where q.t_db = p.t_db and q.coll_id <> p.coll_id and q.t_coll = p.t_coll)
  union select db_name, coll_name, t_db, t_coll, 'case_clash' from p
  where exists (select 1 from p q where q.t_db = p.t_db and q.coll_id <> p.coll_id
                and lower(q.t_coll) = lower(p.t_coll) and q.t_coll <> p.t_coll)
  union select db_name, coll_name, t_db, t_coll, 'alias_clash' from al
  where exists (select 1 from al b where b.t_db = al.t_db and lower(b.alias) = lower(al.alias)
                and (b.coll_id <> al.coll_id or b.alias <> al.alias))
     or exists (select 1 from names n where n.t_db = al.t_db and lower(n.name) = lower(al.alias)
                and not (n.coll_id is not distinct from al.coll_id or n.name = al.t_coll)))
select db_name || '.' || coll_name as source, t_db || '.' || t_coll as target, problem from found
"""


def alias_map(spark: SparkSession, root: str) -> DataFrame:
    """Every alias with its collection, flagging names a case-insensitive catalog cannot hold.

    An alias clashes when, in its database, another alias or a collection other
    than its own has the same name ignoring letter case.
    """
    ex = Export(spark, root)
    named = ex.aliases.join(ex.colls.select("coll_id", "db_name", "coll_name"), "coll_id")
    a, b = named.alias("a"), named.alias("b")
    by_alias = a.join(b, (F.col("a.db_name") == F.col("b.db_name"))
                      & (F.lower("a.alias") == F.lower("b.alias"))
                      & ((F.col("a.coll_id") != F.col("b.coll_id")) | (F.col("a.alias") != F.col("b.alias"))),
                      "left_semi")
    c = ex.colls.select(F.col("coll_id").alias("c_id"), F.col("db_name").alias("c_db"),
                        F.col("coll_name").alias("c_name"))
    by_coll = a.join(c, (F.col("a.db_name") == F.col("c_db")) & (F.col("a.coll_id") != F.col("c_id"))
                     & (F.lower("a.alias") == F.lower("c_name")), "left_semi")
    flagged = by_alias.unionByName(by_coll).select("coll_id", "alias").distinct() \
        .withColumn("clash", F.lit(True))
    return named.join(flagged, ["coll_id", "alias"], "left").select(
        "db_name", "alias", "coll_name", F.coalesce("clash", F.lit(False)).alias("clash"))


ALIAS_MAP_SQL = """
with n as (select a.coll_id, a.alias, c.db_name, c.coll_name from catalog_aliases a join catalog_colls c using (coll_id))
select db_name, alias, coll_name,
  exists (select 1 from n b where b.db_name = n.db_name and lower(b.alias) = lower(n.alias)
          and (b.coll_id <> n.coll_id or b.alias <> n.alias))
  or exists (select 1 from catalog_colls c where c.db_name = n.db_name and c.coll_id <> n.coll_id
             and lower(c.coll_name) = lower(n.alias)) as clash
from n
"""


def create_target_databases(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                            target_db: str | None = None) -> DataFrame:
    """Which target databases a migration creates, and with which properties.

    The target already has ``default`` and every database named in
    ``target_colls``.  Without ``target_db`` each database of a selected
    collection (other than ``default``) is created with the source's
    properties; with it, only ``target_db`` is created, without properties.
    """
    ex = Export(spark, root)
    plan = planned_targets(spark, ex, collections, skip, target_db)
    existing = (ex.target_colls.select("db_name").union(spark.range(1).select(F.lit("default")))
                .distinct().withColumn("present", F.lit(True)))
    wanted = plan.select(F.col("t_db").alias("db_name")).distinct()
    if not target_db:
        wanted = wanted.where(F.col("db_name") != "default")
        props = ex.dbs.select("db_name", F.col("properties").alias("src_props"))
    else:
        props = spark.createDataFrame([], "db_name string, src_props map<string,string>")
    empty = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    create_props = F.coalesce("src_props", empty) if not target_db else empty
    return (wanted.join(existing, "db_name", "left").join(props, "db_name", "left")
            .select("db_name",
                    F.when(F.col("present"), "exists").otherwise("create").alias("action"),
                    F.when(F.col("present"), F.lit(None)).otherwise(create_props).alias("properties")))


CREATE_TARGET_DATABASES_SQL = """
with w as (select distinct db_name from catalog_colls where db_name <> 'default'),
e as (select db_name from target_colls union select 'default')
select w.db_name,
  case when e.db_name is not null then 'exists' else 'create' end as action,
  case when e.db_name is null then d.properties end as properties
from w left join e using (db_name) left join catalog_dbs d using (db_name)
"""


def clone_definitions(spark: SparkSession, root: str, collections: str = "*", skip: str = "",
                      target_db: str | None = None) -> DataFrame:
    """The definition items each target collection receives, with every setting as JSON text.

    Items: the collection itself (description, properties, shards, partition
    count, consistency level, flags), each field, each partition (empty ones
    and ``_default`` included), each alias and each index.  Values are copied
    verbatim.
    """
    ex = Export(spark, root)
    plan = planned_targets(spark, ex, collections, skip, target_db).select(
        "coll_id", qualified("t_db", "t_coll").alias("target"))
    opts = {"ignoreNullFields": "false"}

    def item(df: DataFrame, kind: str, name: str, settings: list[str]) -> DataFrame:
        return plan.join(df, "coll_id").select(
            "target", F.lit(kind).alias("kind"), F.col(name).alias("name"),
            F.to_json(F.struct(*settings), opts).alias("detail"))

    colls = item(ex.colls, "collection", "coll_name",
                 ["description", "auto_id", "enable_dynamic", "num_shards", "num_partitions",
                  "consistency_level", "properties"])
    fields = item(ex.fields, "field", "field_name",
                  ["field_id", "data_type", "element_type", "dim", "max_length", "max_capacity",
                   "is_primary", "auto_id", "is_partition_key", "nullable", "description"])
    parts = item(ex.parts, "partition", "part_name", ["part_name"])
    aliases = item(ex.aliases, "alias", "alias", ["alias"])
    indexes = item(ex.indexes, "index", "index_name",
                   ["field_name", "index_type", "metric_type", "params"])
    return colls.unionByName(fields).unionByName(parts).unionByName(aliases).unionByName(indexes)


def check_schema_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """Field-by-field comparison of each source collection with the existing target of the same name.

    Status is the first that applies: ``missing_in_target``,
    ``extra_in_target``, ``type_differs``, ``dim_differs``,
    ``shorter_in_target`` (smaller ``max_length``), else ``same``.
    """
    ex = Export(spark, root)
    pairs = ex.colls.join(ex.target_colls.select("db_name", "coll_name", "fields"),
                          ["db_name", "coll_name"])
    src = pairs.join(ex.fields, "coll_id").select(
        "db_name", "coll_name", "field_name", F.col("data_type").alias("s_type"),
        F.col("dim").alias("s_dim"), F.col("max_length").alias("s_len"))
    tgt = pairs.select("db_name", "coll_name", F.explode("fields").alias("f")).select(
        "db_name", "coll_name", F.col("f.field_name").alias("field_name"),
        F.col("f.data_type").alias("t_type"), F.col("f.dim").alias("t_dim"),
        F.col("f.max_length").alias("t_len"))
    both = src.withColumn("s", F.lit(True)).join(
        tgt.withColumn("t", F.lit(True)), ["db_name", "coll_name", "field_name"], "full")
    status = (F.when(F.col("t").isNull(), "missing_in_target")
              .when(F.col("s").isNull(), "extra_in_target")
              .when(~F.col("s_type").eqNullSafe(F.col("t_type")), "type_differs")
              .when(~F.col("s_dim").eqNullSafe(F.col("t_dim")), "dim_differs")
              .when(F.col("t_len") < F.col("s_len"), "shorter_in_target")
              .otherwise("same"))
    return both.select(qualified().alias("collection"), "field_name", status.alias("status"))


CHECK_SCHEMA_COMPATIBILITY_SQL = """
with pairs as (select c.coll_id, c.db_name, c.coll_name, t.fields
               from catalog_colls c join target_colls t using (db_name, coll_name)),
s as (select p.db_name, p.coll_name, f.field_name, f.data_type as s_type, f.dim as s_dim, f.max_length as s_len
      from pairs p join catalog_fields f using (coll_id)),
t as (select db_name, coll_name, u.f.field_name as field_name, u.f.data_type as t_type, u.f.dim as t_dim,
             u.f.max_length as t_len from (select db_name, coll_name, unnest(fields) as f from pairs) u)
select coalesce(s.db_name, t.db_name) || '.' || coalesce(s.coll_name, t.coll_name) as collection,
  coalesce(s.field_name, t.field_name) as field_name,
  case when t.field_name is null then 'missing_in_target'
       when s.field_name is null then 'extra_in_target'
       when s_type is distinct from t_type then 'type_differs'
       when s_dim is distinct from t_dim then 'dim_differs'
       when t_len < s_len then 'shorter_in_target'
       else 'same' end as status
from s full join t on s.db_name = t.db_name and s.coll_name = t.coll_name and s.field_name = t.field_name
"""

# What the rebuild produces for each index type.
INVERTED_LIST_TYPES = ["IVF_FLAT", "IVF_PQ", "BIN_IVF_FLAT"]
POSTINGS_TYPES = ["SPARSE_INVERTED_INDEX"]
LOOKUP_TYPES = ["INVERTED", "STL_SORT", "Trie"]
# Metrics that apply to float vectors and to binary vectors.
FLOAT_METRICS = ["L2", "IP", "COSINE"]
BINARY_METRICS = ["HAMMING", "JACCARD"]


def index_build_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each declared index with what the rebuild produces and any problem with its settings."""
    ex = Export(spark, root)
    fields = ex.fields.select("coll_id", "field_name", F.col("data_type"))
    idx = ex.indexes.join(fields, ["coll_id", "field_name"], "left")
    t = F.col("index_type")
    build = (F.when(t.isin(INVERTED_LIST_TYPES), "inverted_lists")
             .when(t.isin(POSTINGS_TYPES), "postings")
             .when(t.isin(LOOKUP_TYPES), "lookup")
             .otherwise("definition_only"))
    raw = F.col("params").getItem("nlist")
    as_int = F.when(raw.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(params['nlist'] as int)"))
    m = F.col("metric_type")
    mismatch = (((F.col("data_type") == "FloatVector") & m.isin(BINARY_METRICS))
                | ((F.col("data_type") == "BinaryVector") & m.isin(FLOAT_METRICS)))
    problem = (F.when(F.col("data_type").isNull(), "unknown_field")
               .when(mismatch, "metric_mismatch")
               .when(raw.isNotNull() & F.coalesce(as_int <= 0, F.lit(True)), "bad_param"))
    return idx.select("coll_id", "index_name", "field_name", "index_type", build.alias("build"),
                      as_int.alias("nlist"), problem.alias("problem"))


INDEX_BUILD_PLAN_SQL = """
select i.coll_id, i.index_name, i.field_name, i.index_type,
  case when i.index_type in ('IVF_FLAT', 'IVF_PQ', 'BIN_IVF_FLAT') then 'inverted_lists'
       when i.index_type = 'SPARSE_INVERTED_INDEX' then 'postings'
       when i.index_type in ('INVERTED', 'STL_SORT', 'Trie') then 'lookup'
       else 'definition_only' end as build,
  case when regexp_full_match(i.params['nlist'], '[+-]?[0-9]+') then try_cast(i.params['nlist'] as int) end as nlist,
  case when f.data_type is null then 'unknown_field'
       when (f.data_type = 'FloatVector' and i.metric_type in ('HAMMING', 'JACCARD'))
         or (f.data_type = 'BinaryVector' and i.metric_type in ('L2', 'IP', 'COSINE')) then 'metric_mismatch'
       when i.params['nlist'] is not null
         and coalesce(case when regexp_full_match(i.params['nlist'], '[+-]?[0-9]+')
                           then try_cast(i.params['nlist'] as int) end > 0, false) = false then 'bad_param'
  end as problem
from catalog_indexes i left join catalog_fields f using (coll_id, field_name)
"""

RESOLVE_SELECTORS_SQL = """
select row_number() over (order by db_name, coll_name)::int as seq, db_name, coll_name, coll_id
from catalog_colls
"""
