"""Link near-equal vectors: binary codes by iterative quantisation, multi-index Hamming search, exact rerank.

A rotation learnt on a bounded sample, one for each length of vector, turns
vectors into balanced binary codes of which near vectors share most bits. Codes are cut into parts; a pair within
the search radius agrees in some part up to one bit, so each vector looks up
every part and all its one-bit variants. The candidates' cosines are then
computed from the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.session import cut_lineage

BITS, PARTS = 64, 4
WIDTH = BITS // PARTS


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection to at most BITS dimensions whose signs quantise the sample with the least error."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - centre).T @ (unit - centre))
    axes = axes[:, ::-1][:, :BITS]
    flat = (unit - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (u @ v).T
    return centre, axes @ rotation


def code_parts(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The parts of each vector's code, with the part's number in the higher bits."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.zeros((len(vectors), BITS), np.int64)
    signs[:, : projection.shape[1]] = (unit - centre) @ projection > 0
    parts = (signs.reshape(-1, PARTS, WIDTH) << np.arange(WIDTH)).sum(axis=2)
    return parts + (np.arange(PARTS) << WIDTH)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Every length of list in the column, with the rows that have it."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(size):
        yield int(length), np.flatnonzero(size == length)


def learn_rotations(vectors: DataFrame, sample_rows: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centre and projection for each length of vector, learnt on at most ``sample_rows`` vectors of that length."""
    order = Window.partitionBy("size").orderBy(F.xxhash64("class"), "class")
    sample = vectors.select("class", "v", F.size("v").alias("size")).withColumn("n", F.row_number().over(order))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        centre, projection = learn_rotation(np.stack(rows.sort_values("n")["v"]).astype(np.float64))
        return pd.DataFrame({"size": rows["size"].iloc[:1], "centre": [centre], "projection": [projection.ravel()]})

    learnt = sample.where(F.col("n") <= sample_rows).groupBy("size").applyInPandas(
        learn, "size int, centre array<double>, projection array<double>"
    )
    return {r.size: (np.array(r.centre), np.array(r.projection).reshape(r.size, -1)) for r in learnt.toLocalIterator()}


def close_pairs(vectors: DataFrame, least: float, sample_rows: int) -> DataFrame:
    """Pairs (a, b), a < b, of rows (class, label, v) with equal labels and lengths and a cosine of at least ``least``."""
    rotations = vectors.sparkSession.sparkContext.broadcast(learn_rotations(vectors, sample_rows))

    def encode(batches):
        for batch in batches:
            parts = np.zeros((len(batch), PARTS), np.int64)
            for length, rows in by_length(batch["v"]):
                parts[rows] = code_parts(matrix(batch["v"].take(pa.array(rows))), *rotations.value[length])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), PARTS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("class", "label", "size")), lists], ["class", "label", "size", "parts"])

    label = vectors.schema["label"].dataType.simpleString()
    coded = cut_lineage(vectors.select("class", "label", F.size("v").alias("size"), "v").mapInArrow(
        encode, f"class bigint, label {label}, size int, parts array<bigint>"
    ))
    stored = coded.select(F.col("class").alias("b"), "label", "size", F.explode("parts").alias("part"))
    variants = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i).cast("bigint") for i in range(WIDTH)))
    asked = coded.select(F.col("class").alias("a"), "label", "size", F.explode("parts").alias("own")).select(
        "a", "label", "size", F.explode(F.transform(variants, lambda v: F.col("own").bitwiseXOR(v))).alias("part")
    )
    found = asked.join(stored, ["label", "size", "part"]).where("a < b").select("a", "b").distinct()
    left, right = (vectors.select(F.col("class").alias(c), F.col("v").alias(f"v{c}")) for c in "ab")

    def rerank(batches):
        for batch in batches:
            for _, rows in by_length(batch["va"]):
                part = batch.take(pa.array(rows))
                x, y = matrix(part["va"]), matrix(part["vb"])
                cosine = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
                near = pa.array(cosine >= least)
                yield pa.RecordBatch.from_arrays([part[c].filter(near) for c in "ab"], ["a", "b"])

    sides = found.join(left, "a").join(right, "b").select("a", "b", "va", "vb")
    return sides.mapInArrow(rerank, "a bigint, b bigint")


def dedup_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
    sample_rows: int = 5000,
) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one for every vector.

    Vectors with equal labels and lengths link at a cosine of at least ``least``. Equal
    vectors form one class, searched for once. The search is approximate: pairs
    whose codes differ in more than 7 bits can be missed, false links can't
    occur. Vectors that are null, zero or not finite, and those without a
    label, link with nothing.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    picked = rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).alias("label"), v.alias("v"), finite.alias("fine"))
    fits = F.col("fine") & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull()
    named = picked.withColumn("class", F.when(fits, F.xxhash64("label", "v")))
    classes = named.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("copies")
    )
    classes = cut_lineage(classes)
    pairs = cut_lineage(close_pairs(classes, least, sample_rows))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(classes.select(F.col("class").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    facts = (
        classes.select("class", "copies")
        .join(others.withColumnRenamed("a", "class"), "class", "left")
        .join(components(pairs).withColumnRenamed("node", "class"), "class", "left")
    )
    alone = F.xxhash64("vec_id", F.lit("alone"))
    placed = named.select("vec_id", F.coalesce("class", alone).alias("class")).join(facts, "class", "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).cast("bigint").alias("n_links"),
        F.coalesce("component", "class").alias("component"),
    )
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
