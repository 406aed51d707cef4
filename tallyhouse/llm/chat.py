"""Chat formatting with relational expressions only.

The turns of a conversation are collected as structs and sorted; an array
aggregation merges adjacent turns of one role into blocks; string expressions
write the blocks down. Everything runs inside Spark's own expressions.

A block reads ``<|im_start|>role``, a line feed, its texts joined by
``<|im_sep|>``, then ``<|im_end|>`` and a line feed. Texts can't forge these
marks: each ``<|`` inside a text is written ``<||``, which reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text. ``loss_spans`` are the code
    point ranges [start, end) of the texts whose role is ``learn_from``.

    Null texts and roles count as empty. Turns with equal numbers, repeated
    rows included, all stay, ordered by role and text. Rows with a null conv_id
    form one conversation. Other columns are ignored.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    blocks = F.aggregate(
        F.array_sort(F.collect_list(turn)),
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        lambda done, t: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["role"] == t["role"], F.lit(False)),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                t["role"].alias("role"),
                F.concat(F.try_element_at(done, F.lit(-1))["texts"], F.array(t["text"])).alias("texts")))))
        .otherwise(F.concat(done, F.array(F.struct(t["role"].alias("role"), F.array(t["text"]).alias("texts"))))))
    written = F.transform("blocks", lambda b: F.concat(
        F.lit(START), b["role"], F.lit("\n"), F.array_join(b["texts"], SEPARATOR), F.lit(END)))
    spans = F.aggregate(
        F.flatten(F.transform("blocks", lambda b: F.transform(b["texts"], lambda t, i: F.struct(
            # What stands before the text: the block's head for its first text, else the separator.
            F.when(i == 0, F.length(b["role"]) + len(START) + 1).otherwise(len(SEPARATOR)).alias("head"),
            F.length(t).alias("size"),
            F.when(i == F.size(b["texts"]) - 1, len(END)).otherwise(0).alias("tail"),
            (b["role"] == learn_from).alias("counts"))))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["head"] + t["size"] + t["tail"]).alias("at"),
            F.when(t["counts"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + t["head"]).alias("start"), (acc["at"] + t["head"] + t["size"]).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return turns.groupBy("conv_id").agg(blocks.alias("blocks")).select(
        "conv_id", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns as an array of (role, text), read back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring(b, F.locate("\n", b) + 1, F.length(b)), r"<\|im_sep\|>", -1),
        lambda text: F.struct(
            unescape(F.replace(F.substring(b, F.lit(len(START) + 1), F.locate("\n", b) - len(START) - 1),
                               F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(text).alias("text")))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, all read back from its formatted text."""
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))) \
        .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
