"""Connected components of a link table, computed by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def _min_neighbour(edges: DataFrame, tasks: int) -> DataFrame:
    """Attach to each row (u, v) the smallest v of its u; hot nodes pre-aggregate, and the join splits them."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u").coalesce(tasks)


#: Links a task handles at least; small tables of links would else be dealt to many tasks, each with files of its own.
TASK_LINKS = 20_000


def _are_stars(edges: DataFrame) -> bool:
    """Whether every u has a single v, and no v is a u itself."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("up")), F.struct(F.col("v").alias("node"), F.lit(None).alias("up"))))
    nodes = edges.select(ends.alias("tie")).groupBy("tie.node").agg(F.count("tie.up").alias("ups"), F.count("*").alias("all"))
    return nodes.where("ups > 0 and all > 1").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node of ``links``; component is the smallest node reachable.

    Each round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones (large-star and small-star), until only stars are
    left. Rounds grow with the logarithm of the longest chain. Links with a
    null end and self-links are ignored. Rounds are written to the shared
    checkpoint folder, so a lost executor costs no earlier round.
    """
    u, v = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = cut_lineage(links.where(F.col(a) != F.col(b)).select(u, v).distinct())
    tasks = max(4, edges.count() // TASK_LINKS)
    edges = edges.coalesce(tasks)
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _min_neighbour(both, tasks).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        small = _min_neighbour(large.distinct().coalesce(tasks), tasks)
        pairs = F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        edges = cut_lineage(small.select(pairs.alias("pair")).select("pair.*").where("u != v").distinct().coalesce(tasks))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
