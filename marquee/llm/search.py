"""Exact nearest neighbours: products of query tiles and shards, the best of each tile, merged as a tree.

Vectors are packed into tiles, matrices of a few thousand rows. A grid deals
them out: a shard meets each group of queries, and a query tile each group of
shards, so that every pair of tiles meets in one task and neither side is ever
held whole. A tile keeps at most k candidates for a query, and lists are merged
in groups of bounded size until each query has one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.integers import as_long, integer_vectors, matrix
from marquee.session import cut_lineage

QUERY_TILE, SHARD_TILE = 1024, 4096
#: Lists that one step of the merge puts together.
FAN_IN = 32


def pack_tiles(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (ids, x, number): the vectors as matrices of at most ``size`` rows."""

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                columns = part["vec_id"].to_numpy(), matrix(part["x"])
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], ["ids", "x"])

    packed = vectors.select("vec_id", "x").mapInArrow(pack, "ids binary, x binary")
    return cut_lineage(packed.withColumn("number", F.xxhash64(F.monotonically_increasing_id())))


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, and so fast, wherever no sum can reach 2^53."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(queries.shape[1], 1)
    if most < 2**53:
        return (queries.astype(float) @ shard.T.astype(float)).astype(np.int64)
    return as_long(queries.astype(object) @ shard.T.astype(object))


def best_of_tile(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest allowed scores of each row; ``ids`` must rise, as ties go to the smaller id."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > k:
        bound = np.partition(scores, -k, axis=1)[:, -k, None]
        above, level = scores > bound, scores == bound
        allowed = allowed & (above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))))
    return np.nonzero(allowed)


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    scale: int = 1024,
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k rows with the highest inner product for each query.

    Components count as floor(scale * component), so scores are whole numbers
    and exact; ties go to the smaller vec_id. A query isn't compared with rows
    of its own id. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id; missing last components count as
    0. A query with fewer than k candidates gets them all. Of queries with the
    same id only the one with the smallest components counts; repeated
    candidates count each. Scores beyond a bigint are given as the largest one.
    """
    candidates, wanted = (integer_vectors(side.where(F.col(vec_id).isNotNull()), vec_id, vector, scale) for side in (rows, queries))
    shards = pack_tiles(candidates, SHARD_TILE)
    asked = pack_tiles(wanted.groupBy("vec_id").agg(F.min("x").alias("x")), QUERY_TILE)
    n_shards, n_asked = max(shards.count(), 1), max(asked.count(), 1)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = min(n_asked, max(1, round(math.sqrt(parts * n_asked / n_shards))))
    down = min(n_shards, max(1, parts // across))
    nodes = math.ceil(n_shards / FAN_IN)

    def dealt(number, groups: int):
        return F.pmod(number, F.lit(groups).cast("bigint"))

    def each(groups: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))

    left = asked.select(
        F.col("ids").alias("query_ids"), F.col("x").alias("query_x"), dealt(F.col("number"), across).alias("across"),
        each(down).alias("down"),
    )
    right = shards.select(
        "ids", "x", dealt(F.col("number"), down).alias("down"), dealt(F.xxhash64("number"), nodes).alias("node"),
        each(across).alias("across"),
    )

    def multiply(batches):
        for batch in batches:
            for asked_ids, asked_x, ids, x, node in zip(*(batch[c] for c in ("query_ids", "query_x", "ids", "x", "node"))):
                query_ids, found_ids = (np.frombuffer(b.as_buffer(), np.int64) for b in (asked_ids, ids))
                q, s = (
                    np.frombuffer(b.as_buffer(), np.int64).reshape(len(i), -1)
                    for b, i in ((asked_x, query_ids), (x, found_ids))
                )
                width = max(q.shape[1], s.shape[1])
                q, s = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, s))
                order = np.argsort(found_ids, kind="stable")
                found_ids, scores = found_ids[order], products(q, s[order])
                row, column = best_of_tile(scores, found_ids, query_ids[:, None] != found_ids, k)
                first = np.searchsorted(row, np.arange(len(query_ids) + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(-scores[row, column]), pa.array(found_ids[column])], ["down", "vec_id"]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids), pa.array(np.full(len(query_ids), node.as_py())), pa.ListArray.from_arrays(first, pairs)],
                    ["query_id", "node", "best"],
                )

    pairs = left.join(right, ["across", "down"]).select("query_ids", "query_x", "ids", "x", "node")
    found = pairs.mapInArrow(multiply, "query_id bigint, node bigint, best array<struct<down: bigint, vec_id: bigint>>")
    while True:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        found = found.groupBy("query_id", "node").agg(merged.alias("best"))
        if nodes == 1:
            break
        nodes = math.ceil(nodes / FAN_IN)
        found = found.withColumn("node", F.col("node") % nodes)
    ranked = found.select("query_id", F.posexplode("best").alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.down")).alias("score"))
