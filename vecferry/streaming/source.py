"""The export read as a stream, and an exactly-once sink for ``foreachBatch`` output.

The exporter appends Parquet files named ``entity_rows*.parquet``; the file
stream source picks them up in arrival order with the export's explicit
schema, and its checkpoint records which files each micro-batch consumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vecferry.sources.export import ENTITY_ROWS
from vecferry.sources.warehouse import _hadoop_path


def export_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over the export's entity row files."""
    reader = spark.readStream.schema(ENTITY_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/entity_rows*.parquet")


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop; a rerun resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BatchLog:
    """Exactly-once table of ``foreachBatch`` output, keyed by micro-batch id.

    Each batch writes its rows into a folder of its own attempt, then creates
    an empty commit marker named after the batch and the attempt.  A
    micro-batch replayed after a failure finds its marker and writes nothing
    again; an attempt that died mid-write left no marker, so its files are
    never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _markers(self) -> dict[int, str]:
        p, fs = _hadoop_path(self.spark, f"{self.path}/_commits")
        if not fs.exists(p):
            return {}
        out = {}
        for status in fs.listStatus(p):
            batch, _, attempt = status.getPath().getName().partition(".")
            out[int(batch)] = attempt
        return out

    def _folder(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/data/batch={batch_id:012d}-{attempt}"

    def last_batch(self) -> int:
        """Highest committed micro-batch id, or -1 when nothing is committed."""
        return max(self._markers(), default=-1)

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._markers()

    def write(self, batch_id: int, df: DataFrame) -> None:
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(self._folder(batch_id, attempt))
        p, fs = _hadoop_path(self.spark, f"{self.path}/_commits/{batch_id:012d}.{attempt}")
        fs.create(p, False).close()

    def read(self, schema: T.StructType) -> DataFrame:
        folders = [self._folder(b, a) for b, a in sorted(self._markers().items())]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
