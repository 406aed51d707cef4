"""The corpus stages that drop documents, on rows that their ids can't tell apart."""

from __future__ import annotations

import corpus_pipeline

# Invented texts without a word in common.
A, B, C = (" ".join(f"{name}{i}" for i in range(20)) for name in "abc")


def stage(spark, folder, function, rows):
    """What the stage keeps of ``rows``, written to two files, when the benchmark holds text A."""
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("1", A)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = function(spark, spark.read.parquet(f"{folder}/documents.parquet"), str(folder))
    assert kept.columns == ["doc_id", "text"]
    return sorted(map(tuple, kept.collect()), key=repr)


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    rows = [(1, A), (1, A), (None, A), (2, A), (2, C), (None, B), (None, B), (3, ""), (3, ""), (None, None)]
    assert stage(spark, tmp_path, corpus_pipeline.drop_copies, rows) == sorted(
        [(1, A), (2, C), (None, B), (3, ""), (3, ""), (None, None)], key=repr)


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, tmp_path):
    rows = [(1, A), (1, A), (None, A), (2, A), (2, C), (None, B), (None, B), (3, ""), (None, None)]
    assert stage(spark, tmp_path, corpus_pipeline.drop_contaminated, rows) == sorted(
        [(2, C), (None, B), (None, B), (3, ""), (None, None)], key=repr)
