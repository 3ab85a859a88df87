"""Expand collection selectors and skip lists into an ordered selection.

A selector list is comma separated; items are trimmed and one trailing empty
item is ignored.  ``*`` selects every collection, ``db.*`` every collection of
``db``, ``db.name`` one collection and a bare ``name`` means ``default.name``.
Wildcards expand in ascending ``(db_name, coll_name)`` by code point.  Skip
items resolve the same way and remove every occurrence; a collection chosen
twice keeps its first position.

The catalog of collections is metadata -- one row per collection -- so it is
collected once to the driver, matched there, and the selection is returned as
a small DataFrame that joins to row tables by ``coll_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SelectorError(ValueError):
    """A selector item is malformed or names a collection the source lacks."""


SELECTION_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType(), False),
    T.StructField("db_name", T.StringType(), False),
    T.StructField("coll_name", T.StringType(), False),
    T.StructField("coll_id", T.LongType(), False),
])


def split_items(text: str | None) -> list[str]:
    """Comma-separated items, trimmed; one trailing empty item is dropped."""
    if text is None:
        return []
    items = [item.strip() for item in text.split(",")]
    if items and items[-1] == "":
        items.pop()
    return items


def _expand(item: str, catalog: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    if item == "":
        raise SelectorError("empty selector item")
    if item == "*":
        return sorted(catalog)
    parts = item.split(".")
    if len(parts) > 2:
        raise SelectorError(f"selector {item!r} has more than one '.'")
    db, name = parts if len(parts) == 2 else ("default", parts[0])
    if db == "" or name == "":
        raise SelectorError(f"selector {item!r} has an empty part")
    if "*" in db or ("*" in name and name != "*"):
        raise SelectorError(f"selector {item!r} uses '*' inside a name")
    if name == "*":
        return sorted(c for c in catalog if c[0] == db)
    found = [c for c in catalog if c[0] == db and c[1] == name]
    if not found:
        raise SelectorError(f"collection {db}.{name} does not exist in the source")
    return found


def resolve_names(collections: str | None, skip: str | None,
                  catalog: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """Pure resolution over ``(db_name, coll_name, coll_id)`` catalog entries."""
    chosen: list[tuple[str, str, int]] = []
    seen: set[tuple[str, str]] = set()
    for item in split_items(collections):
        for entry in _expand(item, catalog):
            if (entry[0], entry[1]) not in seen:
                seen.add((entry[0], entry[1]))
                chosen.append(entry)
    skipped = {(e[0], e[1]) for item in split_items(skip) for e in _expand(item, catalog)}
    return [e for e in chosen if (e[0], e[1]) not in skipped]


def selection(spark: SparkSession, colls: DataFrame, collections: str | None = "*",
              skip: str | None = "") -> DataFrame:
    """``seq, db_name, coll_name, coll_id`` of the selected collections, in order."""
    catalog = [(r.db_name, r.coll_name, r.coll_id)
               for r in colls.select("db_name", "coll_name", "coll_id").collect()]
    chosen = resolve_names(collections, skip, catalog)
    return spark.createDataFrame(
        [(i + 1, db, name, cid) for i, (db, name, cid) in enumerate(chosen)], SELECTION_SCHEMA)


def resolve_selectors(spark: SparkSession, root: str, collections: str = "*",
                      skip: str = "") -> DataFrame:
    """The ordered list of source collections a migration with these selectors copies."""
    from vecferry.sources import Export

    return selection(spark, Export(spark, root).colls, collections, skip)
