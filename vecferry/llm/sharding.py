"""Shards of near-equal size by sampled splitters.

Rows are ordered by a hash of their text.  A sample that favours large rows gives the quantiles that
cut this order into many small ranges; a text so frequent that it fills several ranges gets a range
of its own, which is subdivided by row id.  The exact sizes of the pieces then decide which
neighbouring pieces form a shard.  Equal texts therefore stay together unless a piece boundary has
to fall among them, and no shard differs from the others by more than about a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vecferry.llm.tables import stored, table


def sampled_splitters(rows: DataFrame, key: str, size: str, ranges: int, per_range: int = 64) -> list[int]:
    """Ascending boundaries that cut ``rows`` into about ``ranges`` ranges of ``key`` of equal total ``size``.

    Each row is drawn with a probability in proportion to its size.  A key that several quantiles
    fall on becomes a range of its own.
    """
    total = rows.agg(F.sum(size)).first()[0] or 1
    unit = F.pmod(F.xxhash64(F.lit(3), *rows.columns), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(unit < F.col(size) * (ranges * per_range / total))
    cuts = drawn.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    own_range = {a + 1 for a, b in zip(cuts, cuts[1:]) if a == b and a < (1 << 63) - 1}
    return sorted({*cuts, *own_range})


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    cuts = F.array(*map(F.lit, splitters)) if len(splitters) < 64 else F.from_json(
        F.lit("[" + ",".join(map(str, splitters)) + "]"), "array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))))

    def step(at: Column, width: Column) -> Column:
        ahead = at + width
        return F.when((ahead <= len(splitters)) & (F.get(cuts, ahead - 1) <= key), ahead).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def assign_shards(rows: DataFrame, shards: int = 16, rows_per_range: int = 20_000) -> DataFrame:
    """``rows`` (doc_id, size, key, ...) with ``shard`` and ``slot``, the gapless place within the shard.

    The number of ranges follows the number of rows, from 64 for each shard up to 65,536.  Repeated
    rows get places of their own; a row larger than a shard's share makes its shard larger.
    """
    count = rows.count()
    ranges = min(65_536, max(64 * shards, 1 << (count // rows_per_range).bit_length()))
    rows = rows.withColumn("range", range_of(F.col("key"), sampled_splitters(rows, "key", "size", ranges)))
    filled = rows.groupBy("range").agg(F.sum("size").alias("filled"))
    even = (rows.agg(F.sum("size")).first()[0] or 1) / ranges
    overfull = filled.select("range", F.ceil(F.col("filled") / (2 * even)).alias("parts"))
    pieces = rows.join(overfull, "range").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    pieces = stored(pieces.drop("parts"), "shard-pieces")
    sizes = pieces.groupBy("range", "part").agg(F.sum("size").alias("piece"), F.count("*").alias("n"))
    order = Window.orderBy("range", "part")
    middle = F.sum("piece").over(order) - F.col("piece") / 2
    placed = sizes.withColumn("shard", F.least(F.floor(middle * shards / (even * ranges)), F.lit(shards - 1)).cast("int"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("n")
    placed = placed.select("range", "part", "shard", first.alias("first"))
    within = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id"))
    return (pieces.withColumn("within", within).join(placed, ["range", "part"])
            .withColumn("slot", F.col("first") + F.col("within") - 1).drop("range", "part", "within", "first"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return assign_shards(stored(rows, "shard-rows")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
