"""vecferry: migrate vector collections between Spark warehouses, as Spark jobs.

A *source export* is a folder of Parquet tables describing a vector-database
cluster: its catalog (databases, collections, fields, partitions, aliases,
indexes), every exported entity row, and the state of a target cluster that
an earlier copy run left behind.  The operators in this package plan a
migration from those tables, copy rows into a target warehouse folder with the
source's layout, rebuild indexes, keep the target in sync, and report on what
arrived -- all as DataFrame jobs that partition and shuffle the work.

Subpackages:

* ``sources``   -- reading the export with explicit schemas; the target warehouse layout.
* ``functions`` -- column expressions: keys, vector math, JSON typing, row content.
* ``plans``     -- selector resolution and pre-flight checks over the catalog.
* ``operators`` -- the batch jobs: profiles, layout, indexes, sync, migration.
* ``streaming`` -- Structured Streaming jobs over the export.
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python code to executors inside the tasks that use it, so
# Arrow-batched functions run on workers where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "plans", "operators", "streaming"]
