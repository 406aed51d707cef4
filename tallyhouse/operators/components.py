"""Connected components over links, without ever forming the pairs of a group."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: column ``node``; ``links``: (node, key), where nodes sharing a
    key are connected. Each round gives every key the smallest label of its
    nodes and every node the smallest label of its keys, then jumps each label
    to its own label (pointer jumping), so chains shrink fast. No pair of
    nodes is ever materialized. The state is checkpointed every round to the
    shared checkpoint folder, which bounds lineage and survives lost
    executors; the loop stops when no label changes, which it always does,
    because labels only ever get smaller.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    links = links.select("node", "key").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_label = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = links.join(key_label, "key").groupBy("node").agg(F.min("klabel").alias("klabel"))
        stepped = labels.join(via_keys, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("klabel", "label")).alias("low"))
        new = stepped.alias("a").join(stepped.alias("b"), F.col("a.low") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.col("a.label").alias("old"),
            F.least(F.col("a.low"), F.coalesce(F.col("b.low"), F.col("a.low"))).alias("label")).checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            log.info("components settled after %d rounds", rounds)
            return labels
