"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it wrote and returns the documents it
keeps, with their columns; the last one returns them as token ids. A stage that
is lost half-way is simply written again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, near_duplicates, phrases, pii, quality
from tallyhouse.llm.queries import SAMPLE_ROWS, rank_file
from tallyhouse.llm.text import labelled_sample, read_table
from tallyhouse.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.train(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality", SAMPLE_ROWS))
    scored = quality.score(docs.withColumn("_text", F.col("text")), model, "_text")
    return scored.where("score >= 0.3").select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with ``_row``: a number that is unique to each row and the same at every read.

    Ids can't tell rows apart, as they may be null or repeated. A key is made of
    the number of the row's file and the row's place in that file.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number bigint, _file string")
    return placed.join(F.broadcast(numbers), "_file") \
        .select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias("_row"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Exactly one row of a group stays, also where ids are repeated or null; a
    null id comes last. Documents without words are in no group and all stay.
    """
    keyed = with_row_keys(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, width=5, percent=80, id_col="_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    folder = work_dir(spark, "kept-rows")
    groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")) \
        .select("first._row").write.parquet(folder)
    # Read back, its size is known: a small table is sent along, which spares shuffling the texts.
    kept = spark.read.schema("_row bigint").parquet(folder)
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat passages of the benchmark, each row judged by its own text."""
    keyed = with_row_keys(docs)
    found = phrases.decontaminate(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return keyed.join(found.where("contaminated").select("_row"), "_row", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    clean = pii.redact(docs, pii.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.load_ranks(rank_file()))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
