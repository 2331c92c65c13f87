"""Join documents whose sets of word n-grams are nearly equal, by PartEnum signatures.

Two sets of a size band with a Jaccard similarity of at least the threshold
differ in at most k elements. The elements' domain is split into blocks, so few
that one block holds at most one difference, and each block into parts; with
every choice of all parts but one, some choice of some block is free of
differences. The elements in each choice, hashed, are the set's signatures, and
similar sets share one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.similar import Sets, distinct, similar_groups
from marquee.llm.text import MIX, byte_table, hash_words, map_texts, mixed, split_words, window_hashes

WORDS = byte_table(lower=True, alphanumeric=False)
#: Each size band reaches this many times as far as the one before.
BAND = 1.5
#: Parts of a block.
PARTS = 2
#: From more parts than this on, a similar set surely shares a choice that isn't empty.
MANY = 64


def shingles(texts: pa.Array, n: int) -> Sets:
    """Hashes of every ``n`` consecutive words of each text; a text with fewer words has one of all its words."""
    words = split_words(texts, WORDS)
    hashes, count = hash_words(words), np.diff(words.first)
    at, values = window_hashes(hashes, words.first, n)
    for fewer in range(1, n):
        start, short = window_hashes(hashes, words.first, fewer)
        whole = np.isin(start, words.first[:-1][count == fewer])
        at, values = np.concatenate([at, start[whole]]), np.concatenate([values, short[whole] + np.uint64(fewer)])
    order = np.argsort(at, kind="stable")
    return Sets(values[order], np.searchsorted(at[order], words.first))


def signatures(sets: Sets, percent: int) -> Sets:
    """PartEnum signatures of distinct sets; a set near its band's end also has those of the next band."""
    size = np.diff(sets.first)
    band = np.floor(np.log(np.maximum(size, 1)) / math.log(BAND)).astype(np.int64)
    found = [_enumerate(sets, size, band, np.flatnonzero(size > 0), percent)]
    near = np.flatnonzero((size > 0) & (size * 100 >= percent * np.floor(BAND ** (band + 1.0))))
    found.append(_enumerate(sets, size, band + 1, near, percent))
    values, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return Sets(values[order], np.searchsorted(owner[order], np.arange(len(sets.first))))


def _enumerate(sets: Sets, size: np.ndarray, band: np.ndarray, chosen: np.ndarray, percent: int):
    """Signatures of the chosen sets within the given bands, and the sets they belong to."""
    largest = np.ceil(BAND ** (band[chosen] + 1.0))
    differences = np.floor(2 * largest * (100 - percent) / (100 + percent)).astype(np.int64)
    cells = (differences // 2 + 1) * PARTS
    offset = np.cumsum(cells) - cells
    values = sets.values[np.arange(size[chosen].sum()) + np.repeat(sets.first[chosen] - np.cumsum(size[chosen]) + size[chosen], size[chosen])]
    spread = mixed(values ^ MIX)
    place = np.repeat(offset, size[chosen]) + ((spread >> np.uint64(33)) % np.repeat(cells, size[chosen]).astype(np.uint64)).astype(np.int64)
    content = np.zeros(cells.sum(), np.uint64)
    np.add.at(content, place, mixed(spread + MIX))
    owner = np.repeat(chosen, cells)
    number = (np.arange(len(content)) - np.repeat(offset, cells)).astype(np.uint64)
    block = content.reshape(-1, PARTS)
    rest = (block.sum(axis=1, dtype=np.uint64)[:, None] - block).ravel()
    label = mixed(number * MIX + band[owner].astype(np.uint64))
    # Sets that have nothing in a choice agree there for no reason; what they have elsewhere is split once more.
    # Sets of many parts need no such help: over a third of the choices are free of differences, and that all of
    # those are empty has a probability below 1e-15.
    bare = np.flatnonzero((rest == 0) & (np.repeat(cells, cells) <= MANY))
    again = np.repeat(bare, cells[np.searchsorted(chosen, owner[bare])])
    nth = np.arange(len(again)) - np.searchsorted(again, again)
    other = content[offset[np.searchsorted(chosen, owner[again])] + nth]
    keep = rest != 0
    return (
        np.concatenate([mixed(rest[keep] + label[keep]), mixed(mixed(other + label[again]) + nth.astype(np.uint64))]),
        np.concatenate([owner[keep], owner[again]]),
    )


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 3, percent: int = 90) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for every document.

    Documents link if their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id reachable by links. Equal sets are compared once, whatever their number.
    Documents without words link with nothing. Without an id a document takes
    part, but names no component.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    def classes(texts: pa.Array) -> list[pa.Array]:
        sets = distinct(shingles(texts, n))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets.values), dtype=np.uint64)])[sets.first]
        size = np.diff(sets.first)
        return [pa.array(size), pa.array(mixed(np.diff(sums) + size.astype(np.uint64)).view(np.int64), mask=size == 0)]

    def with_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        found = classes(texts)[1]
        return found.drop_null().to_numpy(), texts.filter(found.is_valid())

    sized = map_texts(rows, F.col("doc_id"), F.col("text"), "n_shingles bigint, class bigint", classes)
    groups = similar_groups(
        rows.select("text"), with_words, lambda t: shingles(t, n), lambda sets: signatures(distinct(sets), percent), percent
    ).withColumnRenamed("id", "class")
    alone = F.coalesce("class", F.xxhash64("key", F.lit("no words")))
    placed = sized.withColumn("class", alone).join(groups, "class", "left").select(
        "key", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(names, "component").select(F.col("key").alias("doc_id"), "n_shingles", "component_id")
