"""The text jobs over a folder of tables; each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (alignment, bpe, language_model, line_rules, near_duplicates, phrases, pieces, pii, quality,
                            sharding, toxicity)
from tallyhouse.llm.text import fold, labelled_sample, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SAMPLE_ROWS = 8000  # labelled documents that a classifier is fitted on, at most


def rank_file() -> str:
    """The vocabulary's rank file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def piece_file() -> str:
    """The piece vocabulary's model file in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's piece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip_digests(docs, pieces.load_vocabulary(piece_file()))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in every document."""
    byte_side = alignment.load_byte_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE))
    return alignment.align_documents(read_table(spark, data_dir, "documents"), byte_side,
                                     pieces.load_vocabulary(piece_file()))


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, bpe.load_ranks(rank_file()))


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    found = phrases.decontaminate(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_item_ids").cast("bigint").alias("n_near_items"))


def run_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", SAMPLE_ROWS))
    return quality.score(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", SAMPLE_ROWS))
    return toxicity.score(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line statistics of every document, and whether enough of it is content."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_rules.train(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", SAMPLE_ROWS))
    return line_rules.assess(docs, model)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return pii.find_spans(docs, pii.train(docs)).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from the documents outside fold 2 of 7."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, fold("doc_id", 7) != 2).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents."""
    docs = read_table(spark, data_dir, "documents")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    return sharding.shard_documents(docs, -(-total // 16)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
