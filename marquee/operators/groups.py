"""Connected groups of things that share keys.

Groups are the connected components of the graph between nodes and their keys,
found by min-label propagation: every round, each key takes the smallest label
of its nodes and each node the smallest label of its keys, and then the label of
that label. The last step doubles a label's reach, so rounds grow with the
logarithm of the longest chain; they go on until nothing changes. Each round's
labels are checkpointed to the shared folder so the plan never grows with the
rounds, and a key with very many nodes is summed up before it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage, work_root


def linked_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows (node, label): nodes that share a key, directly or over others, get the smallest of them as label.

    ``nodes`` has the distinct column node, ``edges`` distinct rows (node, key).
    """
    work_root(edges.sparkSession)
    edges = cut_lineage(edges)
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label, "key").groupBy("node").agg(F.min("key_label").alias("offer"))
        hooked = cut_lineage(
            labels.join(offered, "node", "left").select(
                "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
            )
        )
        above = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = cut_lineage(hooked.join(above, "label").select("node", F.col("next").alias("label"), "old"))
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels
