"""Fresh primary keys for auto-ID collections, numbered densely without a global sort.

A collection with ``auto_id`` gets new keys from the target: ``m + 1`` to
``m + n`` where ``m`` is the larger of ``start - 1`` and the target's largest
key.  A single ``row_number`` over the whole collection would run in one
task, so instead:

1. every row falls into one of ``BUCKETS`` buckets by a hash of its own values;
2. a running sum over the bucket sizes -- at most ``BUCKETS`` rows per
   collection -- gives every bucket its first number;
3. rows are numbered inside their bucket.

Buckets and the order within them depend on nothing but the rows, so the sizes
hold however the input is partitioned, and when a lost task is computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

BUCKETS = 4096


def row_hash(rows: DataFrame, seed: int) -> Column:
    """64-bit hash of all values of a row; maps by their sorted entries."""
    values = [F.sort_array(F.map_entries(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name)
              for f in rows.schema.fields]
    return F.xxhash64(F.lit(seed), *values)


def number_rows(rows: DataFrame, floors: DataFrame, out: str = "new_pk",
                group: str = "coll_id") -> DataFrame:
    """Add ``out``: per ``group`` value the numbers ``floor + 1 .. floor + n``, each used once.

    ``floors`` holds ``<group>, floor`` for every group present in ``rows``.
    """
    hashed = (rows.withColumns({"__order": row_hash(rows, 1), "__bucket": F.pmod(row_hash(rows, 2), F.lit(BUCKETS))}))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (hashed.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
               .join(floors, group)
               .select(group, "__bucket", (F.col("floor") + F.col("__before")).alias("__base")))
    # Rows that tie are equal in every column, so either may take either number.
    place = F.row_number().over(Window.partitionBy(group, "__bucket").orderBy("__order"))
    return (hashed.withColumn("__place", place).join(offsets, [group, "__bucket"])
            .withColumn(out, F.col("__base") + F.col("__place")).drop("__order", "__bucket", "__place", "__base"))


def key_floors(colls: DataFrame, target_rows: DataFrame, start: int = 1) -> DataFrame:
    """``coll_id, floor``: the larger of ``start - 1`` and the target's largest key, per auto-ID collection."""
    existing = target_rows.groupBy("db_name", "coll_name").agg(F.max("pk").alias("top"))
    return (colls.where(F.col("auto_id")).select("coll_id", "db_name", "coll_name")
            .join(existing, ["db_name", "coll_name"], "left")
            .select("coll_id", F.greatest(F.coalesce("top", F.lit(start - 1)), F.lit(start - 1))
                    .cast("bigint").alias("floor")))


def regenerate_auto_id(spark, root: str, start: int = 1) -> DataFrame:
    """Every row of every auto-ID collection with its source key and a fresh key above the target's."""
    from vecferry.sources import Export

    ex = Export(spark, root)
    floors = key_floors(ex.colls, ex.target_rows, start)
    rows = ex.rows.select("coll_id", F.col("pk").alias("old_pk")).join(
        floors.select("coll_id"), "coll_id", "left_semi")
    return number_rows(rows, floors).select("coll_id", "old_pk", "new_pk")
