"""Collection settings joined to rows, and the text form of primary keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collection_specs(colls: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per collection with its settings and what its fields declare.

    Adds ``key_field`` (``pk`` or ``pk_str``), ``partition_key`` (the field
    flagged as partition key, or null), ``vec_dim`` and ``bvec_dim`` (declared
    dimensions of the dense and binary vector fields, null if undeclared) and
    ``declared`` (the set of declared field names).  Both inputs are catalog
    tables with one row per collection or field, so the result stays small and
    the optimizer broadcasts it when joined to row tables.
    """
    decl = fields.groupBy("coll_id").agg(
        F.max(F.when(F.col("is_primary"), F.col("field_name"))).alias("key_field"),
        F.max(F.when(F.col("is_partition_key"), F.col("field_name"))).alias("partition_key"),
        F.max(F.when(F.col("field_name") == "vec", F.col("dim"))).alias("vec_dim"),
        F.max(F.when(F.col("field_name") == "bvec", F.col("dim"))).alias("bvec_dim"),
        F.collect_set("field_name").alias("declared"),
    )
    return colls.join(decl, "coll_id", "left")


def key_text(key_field: Column | str = "key_field") -> Column:
    """The primary key as text: ``pk`` in decimal, or ``pk_str`` where that is primary."""
    kf = F.col(key_field) if isinstance(key_field, str) else key_field
    return F.when(kf == "pk_str", F.col("pk_str")).otherwise(F.col("pk").cast("string"))


def key_fields(fields: DataFrame) -> DataFrame:
    """``coll_id, key_field`` for every collection with a primary field."""
    return (
        fields.where(F.col("is_primary"))
        .groupBy("coll_id")
        .agg(F.min("field_name").alias("key_field"))
    )


def qualified(db: str = "db_name", coll: str = "coll_name") -> Column:
    """``'db.coll'`` display name of a collection."""
    return F.concat_ws(".", F.col(db), F.col(coll))
