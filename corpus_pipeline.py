"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept and is written before the next begins, so
a stage that fails is repeated alone. Its work files go when it has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermline.llm import queries
from thermline.llm.shared import work_files
from thermline.session import new_work_dir

STAGES = [
    ("quality rules", queries.keep_clean),
    ("near-duplicates", queries.keep_one_of_each_class),
    ("repeated strings", queries.cut_repeats),
    ("source mix", queries.balance),
    ("packing", queries.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline/{name.replace(' ', '-')}")
        with work_files(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
