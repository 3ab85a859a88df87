"""A training corpus from raw documents: classify, deduplicate, decontaminate, mix, encode.

Each stage is a function ``(spark, docs, folder)``.  Its result is written as Parquet and read again
as the next stage's documents, so a stage that has finished is never computed twice.
"""

from pyspark.sql import DataFrame, SparkSession

from vecferry.llm.decontamination import drop_leaking_documents
from vecferry.llm.importance import keep_good_documents
from vecferry.llm.mixing import mix_documents
from vecferry.llm.simhash import keep_one_per_component
from vecferry.llm.tables import stored, table
from vecferry.llm.token_files import encode_documents

STAGES = [
    ("quality classifier", keep_good_documents),
    ("simhash near-dedup", keep_one_per_component),
    ("benchmark decontamination", drop_leaking_documents),
    ("mixing sources", mix_documents),
    ("token files", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; the result of the last one."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
