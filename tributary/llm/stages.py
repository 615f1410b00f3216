"""Corpus preparation stages: each takes documents and returns those that stay, with the columns they came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontaminate, personal_data, quality, simhash
from tributary.llm.jobs import pack_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled ones among them."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored, score = quality.score_quality(docs, model)
    return scored.where(F.col(score) >= quality.THRESHOLD).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies.

    Rows that share an id are one document, and rows without an id stay.
    """
    groups = simhash.group_near_copies(docs.select("doc_id", "text"))
    copies = groups.where("key <> component").select(F.col("key").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found, hits = decontaminate.find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~F.col(f"{hits}.contaminated")).select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens a place in training sequences; one row for each piece."""
    return pack_documents(docs)
