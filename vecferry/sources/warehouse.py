"""The target warehouse: collections stored as one partitioned Parquet tree plus catalog tables.

Layout below ``root``:

* ``rows/db_name=<db>/coll_name=<coll>/part_name=<part>/*.parquet`` -- the
  rows of every collection.  One partitioned tree lets a migration of many
  collections run as one distributed write, lets readers prune to a
  collection or partition by folder, and keeps names case-sensitive.  The
  ``shard`` column is the primary-key bucket (``pmod(xxhash64(key),
  num_shards)``); rows are clustered by it inside each file, so row-group
  statistics prune a key lookup to its shard without multiplying folders.
* ``rows-<n>/...`` -- the same tree after its n-th rewriting as a whole.  The newest one
  that was written completely is current; older ones are left alone.
* ``versions/<id>/...`` -- rows of single collections that were replaced, in the same layout.
  ``catalog/versions`` points each of them to its current folders; the others are not touched.
* ``catalog/<table>`` -- small Parquet tables describing the target:
  ``collections`` (settings and load state), ``fields``, ``partitions``,
  ``aliases``, ``indexes`` and ``databases``, keyed by ``db_name, coll_name``.
* ``indexes/<build>/`` -- tables of one index build; the ``indexes`` catalog names each index's folder.

Partition folders of empty partitions are created as empty folders, which
read back as zero rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecferry.sources.export import SCHEMAS, VALUE_FIELDS

ROWS_SCHEMA = T.StructType(
    [f for f in VALUE_FIELDS if f.name != "part_name"]
    + [T.StructField("db_name", T.StringType()), T.StructField("coll_name", T.StringType()),
       T.StructField("part_name", T.StringType()), T.StructField("shard", T.IntegerType())])
ROW_VALUE_COLUMNS = [f.name for f in VALUE_FIELDS if f.name != "part_name"]
PARTITION_COLUMNS = ["db_name", "coll_name", "part_name"]

_NAMES = [T.StructField("db_name", T.StringType()), T.StructField("coll_name", T.StringType())]


def _keyed(source: str) -> T.StructType:
    return T.StructType(_NAMES + [f for f in SCHEMAS[source].fields
                                  if f.name not in ("coll_id", "db_name", "coll_name")])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "databases": T.StructType([T.StructField("db_name", T.StringType()),
                               T.StructField("properties",
                                             T.MapType(T.StringType(), T.StringType()))]),
    "collections": T.StructType(
        _NAMES
        + [f for f in SCHEMAS["catalog_colls"].fields
           if f.name not in ("coll_id", "db_name", "coll_name", "created_at")]
        + [f for f in SCHEMAS["target_colls"].fields if f.name not in ("db_name", "coll_name")]),
    "fields": _keyed("catalog_fields"),
    "partitions": _keyed("catalog_parts"),
    "aliases": _keyed("catalog_aliases"),
    "indexes": T.StructType(_keyed("catalog_indexes").fields
                            + [T.StructField("state", T.StringType()), T.StructField("folder", T.StringType())]),
}


# One row for each collection and folder that holds rows of it beside the tree.  A row counts only for the
# tree it names.  ``replaces`` says that earlier rows, those of the tree included, no longer count.
VERSIONS = "db_name string, coll_name string, tree string, folder string, number bigint, replaces boolean"


def any_of(names: list[tuple[str, str]]) -> Column:
    """Whether a row belongs to one of the collections; a filter on folder names only."""
    return reduce(lambda a, b: a | b, [(F.col("db_name") == d) & (F.col("coll_name") == c) for d, c in names], F.lit(False))


# Characters Spark's partition writer escapes in folder names (plus control characters).
_RESERVED_IN_PATHS = set('"#%\'*/:=?\\\x7f{[]^')


def escape_path_name(value: str) -> str:
    """A partition value as Spark writes it into a folder name."""
    return "".join(f"%{ord(c):02X}" if c in _RESERVED_IN_PATHS or ord(c) < 0x20 else c
                   for c in value)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Warehouse:
    """A target warehouse rooted at a folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Partition names are text: '007' and '7' are different partitions, so
        # folder names must never be parsed as numbers when read back.
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")

    # -- files -------------------------------------------------------------
    def exists(self, path: str) -> bool:
        p, fs = _hadoop_path(self.spark, path)
        return fs.exists(p)

    def _replacements(self) -> list[str]:
        """Folders of replaced row trees, complete or not, oldest first."""
        p, fs = _hadoop_path(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [f"{self.root}/{n}" for n in sorted(n for n in names if n.startswith("rows-") and n[5:].isdigit())]

    @property
    def rows_path(self) -> str:
        """Folder of the current rows."""
        done = [path for path in self._replacements() if self.exists(f"{path}/_SUCCESS")]
        return done[-1] if done else f"{self.root}/rows"

    def next_rows_path(self) -> str:
        """Folder for a new row tree, which becomes current once a write into it has succeeded."""
        trees = self._replacements()
        return f"{self.root}/rows-{1 + int(trees[-1].rsplit('-', 1)[1]) if trees else 1:06d}"

    def make_partition_dirs(self) -> None:
        """Create the folders of the catalog's partitions, so that empty ones can be read."""
        parts = self.catalog("partitions").select("db_name", "coll_name", "part_name").collect()
        base = self.rows_path
        self.make_dirs([self.partition_path(r.db_name, r.coll_name, r.part_name, base) for r in parts])

    def make_dirs(self, paths: list[str]) -> None:
        """Create folders (metadata only; the driver asks the file system directly)."""
        for path in paths:
            p, fs = _hadoop_path(self.spark, path)
            fs.mkdirs(p)

    def partition_path(self, db: str, coll: str, part: str | None = None, base: str | None = None) -> str:
        """Folder of a collection, or of one of its partitions, in the current row tree or in ``base``."""
        path = f"{base or self.rows_path}/db_name={escape_path_name(db)}/coll_name={escape_path_name(coll)}"
        return path if part is None else f"{path}/part_name={escape_path_name(part)}"

    # -- catalog -----------------------------------------------------------
    def catalog_path(self, name: str) -> str:
        return f"{self.root}/catalog/{name}"

    def catalog(self, name: str) -> DataFrame:
        schema = CATALOG_SCHEMAS[name]
        if not self.exists(self.catalog_path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.catalog_path(name))

    def write_catalog(self, name: str, df: DataFrame, mode: str = "append") -> None:
        schema = CATALOG_SCHEMAS[name]
        # Settings the input does not carry are stored as nulls.
        (df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                     .cast(f.dataType).alias(f.name) for f in schema.fields])
         .coalesce(1).write.mode(mode).parquet(self.catalog_path(name)))

    def replace_catalog(self, name: str, df: DataFrame) -> None:
        """Rewrite a catalog table from a DataFrame that may read the old version."""
        rows = df.collect()  # catalog tables hold one row per collection or item
        self.write_catalog(name, self.spark.createDataFrame(rows, df.schema), mode="overwrite")

    # -- versions ----------------------------------------------------------
    def versions(self) -> tuple[list[tuple[str, str]], dict[str, list[tuple[str, str]]], int]:
        """Collections whose rows in the tree no longer count, current folders with their collections, last number."""
        path = self.catalog_path("versions")
        if not self.exists(path):
            return [], {}, 0
        tree = self.rows_path.rsplit("/", 1)[1]
        entries = self.spark.read.schema(VERSIONS).parquet(path).where(F.col("tree") == tree).orderBy("number").collect()
        replaced, folders = set(), {}
        for r in entries:
            name = (r.db_name, r.coll_name)
            if r.replaces:
                replaced.add(name)
                for names in folders.values():
                    names.discard(name)
            folders.setdefault(r.folder, set()).add(name)
        current = {folder: sorted(names) for folder, names in folders.items() if names}
        return sorted(replaced), current, max((r.number for r in entries), default=0)

    def stage_rows(self, df: DataFrame, *notes: str, max_rows_per_file: int | None = None) -> str:
        """Write rows to a folder of their own, which no reader sees until :meth:`use_rows` names it."""
        folder = f"versions/{uuid.uuid4().hex}"
        self._write_rows(df, f"{self.root}/{folder}", max_rows_per_file, *notes)
        return folder

    def staged_rows(self, folder: str, *notes: str) -> DataFrame:
        schema = T.StructType(ROWS_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in notes])
        return self.read_partitioned(f"{self.root}/{folder}", schema)

    def use_rows(self, folder: str, names: list[tuple[str, str]], replaces: bool) -> None:
        """Make a staged folder current for the collections ``names``, all at once, by writing one small file."""
        number = self.versions()[2] + 1
        tree = self.rows_path.rsplit("/", 1)[1]
        self.spark.createDataFrame([(d, c, tree, folder, number, replaces) for d, c in names], VERSIONS) \
            .coalesce(1).write.mode("append").parquet(self.catalog_path("versions"))

    # -- rows --------------------------------------------------------------
    def rows(self) -> DataFrame:
        """Every stored row, with its collection and partition as columns."""
        path = self.rows_path
        replaced, folders, _ = self.versions()
        if self.exists(path):
            rows = self.read_partitioned(path, ROWS_SCHEMA)
            rows = rows.where(~any_of(replaced)) if replaced else rows
        else:
            rows = self.spark.createDataFrame([], ROWS_SCHEMA)
        for folder, names in folders.items():
            rows = rows.unionByName(self.staged_rows(folder).where(any_of(names)))
        return rows

    def read_partitioned(self, path: str, schema: T.StructType) -> DataFrame:
        """Read a partitioned tree keeping partition values as written ('007' stays '007')."""
        return self.spark.read.schema(schema).parquet(path)

    def append_rows(self, df: DataFrame, max_rows_per_file: int | None = None) -> None:
        """Append rows (``ROWS_SCHEMA`` columns) as new files; existing files are never touched.

        The rebalance hint lets adaptive execution split partitions that one
        hot collection or partition would overload and merge small ones, so
        each task writes few folders and no task gets a third of the data.
        """
        if not self.versions()[0]:
            self._write_rows(df, self.rows_path, max_rows_per_file)
            return
        # Rows of replaced collections don't count in the tree; new ones go beside it.
        folder = self.stage_rows(df, max_rows_per_file=max_rows_per_file)
        names = self.staged_rows(folder).select("db_name", "coll_name").distinct().collect()
        self.use_rows(folder, [(r.db_name, r.coll_name) for r in names], replaces=False)

    def replace_collections(self, names: DataFrame, df: DataFrame, *notes: str) -> DataFrame:
        """Put ``df`` in place of all rows of the collections ``names`` (db_name, coll_name); read it back.

        The new rows take over when they are complete; ``df`` may read the old ones.  Rows of other
        collections are neither read nor written.  ``notes`` are further text columns of ``df`` to
        store with its rows.
        """
        chosen = [(r.db_name, r.coll_name) for r in names.select("db_name", "coll_name").distinct().collect()]
        folder = self.stage_rows(df, *notes)
        self.use_rows(folder, chosen, replaces=True)
        return self.staged_rows(folder, *notes).where(any_of(chosen))

    def _write_rows(self, df: DataFrame, path: str, max_rows_per_file: int | None, *notes: str) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in ROWS_SCHEMA.fields], *notes)
        out = out.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "shard")
        writer = out.write.mode("append").partitionBy(*PARTITION_COLUMNS)
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
        writer.parquet(path)

    def resolve(self, db: str, name: str) -> str:
        """The collection a name denotes in database ``db``: itself, or the collection an alias points to."""
        found = (self.catalog("aliases").where((F.col("db_name") == db) & (F.col("alias") == name))
                 .select("coll_name").collect())
        return found[0].coll_name if found else name

    def collection(self, db: str, name: str) -> DataFrame:
        """Rows of one collection, addressed by its name or one of its aliases; prunes to its folders."""
        coll = self.resolve(db, name)
        return self.rows().where((F.col("db_name") == db) & (F.col("coll_name") == coll))

    def counts(self) -> DataFrame:
        """``db_name, coll_name, rows`` for every collection holding rows."""
        return self.rows().groupBy("db_name", "coll_name").agg(F.count(F.lit(1)).alias("rows"))
