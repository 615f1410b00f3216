"""Corpus jobs: each applies one operator to the whole tables of a folder and returns a digest row per document.

The operators return texts, spans and labels; the jobs reduce these to counts and SHA-256 digests, so that a result
can be compared between runs without holding the texts, or personal data, a second time.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import conversation_repair, decontaminate, kneser_ney, language_id, licenses, packing, periodic_runs, personal_data, quality, simhash, substring_dedup, token_files, vector_graph
from tributary.llm.text import hash_bucket
from tributary.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = hash_bucket("doc_id", 4) == 2
    model = quality.fit(docs.where(~held_out), _table(spark, folder, "labels"))
    scored, score = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those whose language is known."""
    docs = _table(spark, folder, "documents")
    held_out = hash_bucket("doc_id", 3) == 1
    model = language_id.fit(docs.where(~held_out))
    found, language = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(f"{language}.lang").alias("lang_pred"),
        F.col(f"{language}.score").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and from which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found, hits = decontaminate.find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col(f"{hits}.n_words").alias("n_words"),
        F.col(f"{hits}.n_hit").alias("n_hit"),
        F.size(f"{hits}.items").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", f"{hits}.items")).alias("items_sha256"),
        F.col(f"{hits}.contaminated").alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.group_near_copies(_table(spark, folder, "documents"))
    return groups.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def word_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise, cut and pack documents; one row for each piece."""
    made, pieces = packing.tokenise(docs.select("doc_id", "text"), word_tokenizer())
    rows = made.select("doc_id", F.posexplode(pieces).alias("piece", "part")).select(
        "doc_id", "piece", "part.start", "part.length", F.crc32("part.ids").alias("ids_crc32")
    )
    return packing.pack(rows)


def _count_of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, as counts, a digest of the fixed kinds and the list of all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found, spans = personal_data.find_personal_data(docs, personal_data.fit(docs))
    fixed = F.filter(spans, lambda s: s["kind"].isin(*personal_data.KINDS))
    counts = [_count_of_kind(spans, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(_listed(fixed)).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, with the places of four common phrases."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return vector_graph.search_nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = hash_bucket("doc_id", 5) == 1
    model = kneser_ney.fit(docs.where(~held_out))
    scored, result = kneser_ney.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        f"{result}.n_tokens",
        f"{result}.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        f"{result}.base_score",
        f"{result}.score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    left = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select(F.col("key").alias("doc_id"), "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def _repeats_more(a: Column, b: Column) -> Column:
    """Order runs by length over period, greatest first, then by start and period."""
    by_share = F.signum(b["length"] * a["period"] - a["length"] * b["period"])
    by_place = F.signum(a["start"] - b["start"])
    share_then_place = F.when(by_share != 0, by_share).when(by_place != 0, by_place)
    return share_then_place.otherwise(F.signum(a["period"] - b["period"])).cast("int")


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Where every document repeats a phrase three times or more in a row, and digests of the runs and of what is left without them."""
    found, name = periodic_runs.find_runs(docs.select("doc_id", "text"))
    runs = F.col(f"{name}.runs")
    strongest = F.get(F.array_sort(runs, _repeats_more), F.lit(0))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", runs.alias("runs"), strongest.alias("run"), _sha256(listed).alias("listed"), _sha256(F.col(f"{name}.kept")).alias("kept"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "run.start",
        "run.length",
        "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.col("listed").alias("runs_sha256"),
        F.col("kept").alias("collapsed_sha256"),
    )


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and say, from these files, where each document's ids are."""
    written = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), written, tokenizer)
    found = token_files.read_token_files(spark, written)
    length = (F.length("ids") / 4).cast("long")
    placed = token_files.place_in_corpus(found.withColumns({"n_tokens": length, "ids_crc32": F.crc32("ids")}).drop("ids"))
    return placed.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation that either table names; one without turns needs none."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"]))
    repaired = conversation_repair.repair_conversations(turns).select(
        F.col("key").alias("conv_id"), *counts, "audit", _sha256(F.array_join(lines, "\n")).alias("repaired_sha256")
    )
    named = conversations.select("conv_id").distinct()
    rows = named.join(repaired, named.conv_id.eqNullSafe(repaired.conv_id), "left").drop(repaired.conv_id)
    return rows.na.fill(0, counts).na.fill("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", _sha256(F.lit(""))))
