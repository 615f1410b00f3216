"""Prepare a folder's ``documents`` for language-model training, from raw texts to packed sequences.

``STAGES`` names the steps in order. Each takes (spark, documents, folder), and its result is written to the shared work
folder before the next one reads it, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import stages
from tributary.session import work_dir

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near copies", stages.keep_one_of_near_copies),
    ("benchmark", stages.drop_benchmark_text),
    ("personal data", stages.mask_private_data),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
