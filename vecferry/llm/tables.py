"""Reading corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecferry.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, and still find them when the
    executor that wrote them is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
