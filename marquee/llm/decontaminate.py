"""Find benchmark passages in documents: Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one pattern). The search looks at the last few words
of a possible occurrence. A shift table says how far to move on when they end
no pattern; otherwise the bucket of patterns with that ending is tried, first
by the hash of their opening words and then by comparing the text itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import byte_table, covered, hash_words, map_texts, split_words, window_hashes

WORDS = byte_table(lower=True, alphanumeric=True)
SLOTS = np.uint64((1 << 20) - 1)
#: A cursor covers this many possible starts; all cursors of a block move at once.
STRIDE = 128


class Patterns(NamedTuple):
    """Patterns of ``length`` words, sorted by the hash of their last ``block`` words."""

    length: int
    block: int
    shift: np.ndarray
    ending: np.ndarray
    opening: np.ndarray
    text: list[bytes]
    item: list[str | None]


def compile_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """Shift tables and buckets, one set for each pattern length."""
    words = split_words(pa.array([text for _, text in items], pa.string()), WORDS)
    hashes, by_length = hash_words(words), defaultdict(dict)
    for k, (item, _) in enumerate(items):
        a, b = int(words.first[k]), int(words.first[k + 1])
        length = min(window, b - a)
        for at in range(a, b - length + 1) if length else ():
            by_length[length][bytes(words.text[words.start[at] : words.end[at + length - 1]]), item] = at
    return [_table(length, found, hashes) for length, found in sorted(by_length.items())]


def _table(length: int, found: dict[tuple[bytes, str | None], int], hashes: np.ndarray) -> Patterns:
    block = min(3, length)
    _, blocks = window_hashes(hashes, np.array([0, len(hashes)]), block)
    at = np.fromiter(found.values(), np.int64, len(found))
    shift = np.full(int(SLOTS) + 1, length - block + 1, np.int64)
    for offset in range(length - block + 1):
        shift[(blocks[at + offset] & SLOTS).astype(np.int64)] = length - block - offset
    ending, texts = blocks[at + length - block], list(found)
    order = np.argsort(ending, kind="stable")
    return Patterns(
        length, block, shift, ending[order], blocks[at[order]], [texts[i][0] for i in order], [texts[i][1] for i in order]
    )


def _possible(patterns: Patterns, blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Starts whose last words end some pattern, found by skipping along the texts."""
    stops = np.maximum(first[1:] - patterns.length + 1, first[:-1])
    cursors = -(-(stops - first[:-1]) // STRIDE)
    nth = np.arange(cursors.sum()) - np.repeat(np.cumsum(cursors) - cursors, cursors)
    at = np.repeat(first[:-1], cursors) + nth * STRIDE
    stop = np.minimum(at + STRIDE, np.repeat(stops, cursors))
    hits = []
    while len(at):
        step = patterns.shift[(blocks[at + patterns.length - patterns.block] & SLOTS).astype(np.int64)]
        hits.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate([np.zeros(0, np.int64), *hits])


def search(tables: list[Patterns], texts: pa.Array) -> list[pa.Array]:
    """For each text: its number of words, the words inside occurrences, and the items that occur."""
    words = split_words(texts, WORDS)
    hashes, owner = hash_words(words), words.owner()
    hit = np.zeros(len(hashes), bool)
    items = defaultdict(set)
    for p in tables:
        if len(hashes) < p.length:
            continue
        blocks = window_hashes(hashes, np.array([0, len(hashes)]), p.block)[1]
        at = _possible(p, blocks, words.first)
        ends = blocks[at + p.length - p.block]
        low, high = np.searchsorted(p.ending, ends, "left"), np.searchsorted(p.ending, ends, "right")
        count = high - low
        at = np.repeat(at, count)
        pattern = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        same = p.opening[pattern] == blocks[at]
        confirmed = []
        for start, k in zip(at[same].tolist(), pattern[same].tolist()):
            if words.text[words.start[start] : words.end[start + p.length - 1]].tobytes() == p.text[k]:
                confirmed.append(start)
                items[int(owner[start])].add(p.item[k])
        hit |= covered(len(hit), np.array(confirmed, np.int64), p.length)
    at = np.flatnonzero(hit)
    offsets = np.searchsorted(at, words.first)
    return [
        pa.array(np.diff(words.first)),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(at - words.first[owner[at]])),
        pa.array([sorted(items[d] - {None}) if d in items else [] for d in range(len(texts))], pa.list_(pa.string())),
    ]


def find_benchmark_text(
    docs: DataFrame,
    key: Column,
    text: Column,
    benchmark: DataFrame,
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    table_bytes: int = 1 << 24,
) -> DataFrame:
    """Rows (key, n_words, hits, items) for every document.

    ``hits`` lists the positions of the words that lie in an occurrence of a
    benchmark pattern, ``items`` the ids of those items, sorted as strings.
    Patterns of up to ``table_bytes`` of benchmark text go to the executors at
    once; a larger benchmark is searched for in several passes. Null texts have
    no words. Items without words never occur; one without an id marks words
    but is not listed. Repeated rows each get their own result.
    """
    known = benchmark.select(F.col(item).cast("string").alias("i"), F.col(item_text).alias("t"))
    passes = math.ceil((known.agg(F.sum(F.octet_length("t"))).first()[0] or 1) / table_bytes)
    none = [F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items")]
    rows = docs.select(key.alias("key"), text.alias("text"), *none)
    for k in range(passes):
        chosen = known.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == k).collect()
        tables = compile_patterns([tuple(r) for r in chosen], window)
        carried = ["key", "hits", "items", *(["text"] if k + 1 < passes else [])]
        found = map_texts(
            rows,
            F.struct(*carried),
            F.col("text"),
            "n_words bigint, hits array<bigint>, items array<string>",
            lambda texts, tables=tables: search(tables, texts),
        )
        rows = found.select(
            *(F.col(f"key.{c}").alias(c) for c in carried if c in ("key", "text")),
            "n_words",
            F.array_union("key.hits", "hits").alias("hits"),
            F.array_sort(F.array_union("key.items", "items")).alias("items"),
        )
    return rows
