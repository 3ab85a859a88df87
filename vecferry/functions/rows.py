"""Row content in comparable form.

Spark cannot group, join or compare ``map`` columns, so a sparse vector is
turned into its entries sorted by index: two maps are equal exactly when
those arrays are.  Grouping and joining on the result treat NaN as equal to
NaN, as Spark normalises floating point keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(m: Column | str) -> Column:
    c = F.col(m) if isinstance(m, str) else m
    return F.array_sort(F.map_entries(c))


def comparable(name: str) -> Column:
    """The column in a form usable as a grouping or join key."""
    if name == "sparse":
        return sorted_entries(name).alias(name)
    return F.col(name)


# Columns that can hold declared field values; ``dyn`` holds undeclared ones.
CONTENT_COLUMNS = ["pk", "pk_str", "vec", "sparse", "bvec", "title", "category", "price", "tags", "meta"]


def content(declared: str = "declared", auto_id: str = "auto_id") -> Column:
    """A row's content: its declared fields, ``part_name`` and ``updated_at``, as one comparable struct.

    Undeclared columns are masked to null and ``pk`` is left out of auto-ID
    collections, whose keys the target generates.  Structs compare null-safe
    with ``<=>`` and group exactly; NaN equals NaN.
    """
    parts = []
    for name in CONTENT_COLUMNS:
        keep = F.array_contains(F.col(declared), name)
        if name == "pk":
            keep = keep & ~F.coalesce(F.col(auto_id), F.lit(False))
        parts.append(F.when(keep, comparable(name)).alias(name))
    return F.struct(*parts, F.col("part_name"), F.col("updated_at"))
