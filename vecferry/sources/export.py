"""The source export: catalog tables, entity rows and the target's state.

Every table is read with an explicit schema, so a job never depends on
inference and a streaming read can use the same definition.  Catalog tables
are small (one row per database, collection, field, ...); the row tables
``entity_rows`` and ``target_rows`` grow with the data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns holding the values of declared fields, shared by entity and target rows.
VALUE_FIELDS = [
    T.StructField("pk", T.LongType()),
    T.StructField("pk_str", T.StringType()),
    T.StructField("part_name", T.StringType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
    T.StructField("sparse", T.MapType(T.LongType(), T.FloatType())),
    T.StructField("bvec", T.BinaryType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StringType()),
    T.StructField("dyn", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
]

# Names of the columns that may hold declared field values.
VALUE_COLUMNS = [f.name for f in VALUE_FIELDS if f.name not in ("part_name", "updated_at")]

ENTITY_ROWS = T.StructType(
    [T.StructField("coll_id", T.LongType())]
    + VALUE_FIELDS
    + [T.StructField("batch_ts", T.TimestampNTZType())]
)

TARGET_ROWS = T.StructType(
    [T.StructField("db_name", T.StringType()), T.StructField("coll_name", T.StringType())]
    + VALUE_FIELDS
)

SCHEMAS: dict[str, T.StructType] = {
    "catalog_dbs": T.StructType([
        T.StructField("db_name", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "catalog_colls": T.StructType([
        T.StructField("coll_id", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("coll_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("auto_id", T.BooleanType()),
        T.StructField("enable_dynamic", T.BooleanType()),
        T.StructField("num_shards", T.IntegerType()),
        T.StructField("num_partitions", T.IntegerType()),
        T.StructField("consistency_level", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "catalog_fields": T.StructType([
        T.StructField("coll_id", T.LongType()),
        T.StructField("field_id", T.LongType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("max_capacity", T.IntegerType()),
        T.StructField("is_primary", T.BooleanType()),
        T.StructField("auto_id", T.BooleanType()),
        T.StructField("is_partition_key", T.BooleanType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]),
    "catalog_parts": T.StructType([
        T.StructField("coll_id", T.LongType()),
        T.StructField("part_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "catalog_aliases": T.StructType([
        T.StructField("coll_id", T.LongType()),
        T.StructField("alias", T.StringType()),
    ]),
    "catalog_indexes": T.StructType([
        T.StructField("coll_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("index_type", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]),
    "target_colls": T.StructType([
        T.StructField("db_name", T.StringType()),
        T.StructField("coll_name", T.StringType()),
        T.StructField("load_state", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("field_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("dim", T.IntegerType()),
            T.StructField("max_length", T.IntegerType()),
        ]))),
    ]),
    "entity_rows": ENTITY_ROWS,
    "target_rows": TARGET_ROWS,
}

class Export:
    """Lazy DataFrames over the tables of one export folder.

    ``Export(spark, "/data/export")`` reads ``/data/export/<table>.parquet``.
    Nothing is scanned until an action runs; column pruning and filter
    pushdown reach the Parquet scan because every read is a plain
    ``spark.read`` with a fixed schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def dbs(self) -> DataFrame:
        return self.table("catalog_dbs")

    @cached_property
    def colls(self) -> DataFrame:
        return self.table("catalog_colls")

    @cached_property
    def fields(self) -> DataFrame:
        return self.table("catalog_fields")

    @cached_property
    def parts(self) -> DataFrame:
        return self.table("catalog_parts")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("catalog_aliases")

    @cached_property
    def indexes(self) -> DataFrame:
        return self.table("catalog_indexes")

    @cached_property
    def rows(self) -> DataFrame:
        return self.table("entity_rows")

    @cached_property
    def target_colls(self) -> DataFrame:
        return self.table("target_colls")

    @cached_property
    def target_rows(self) -> DataFrame:
        return self.table("target_rows")
