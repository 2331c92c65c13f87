"""Remove word passages that another document already holds.

Exact grouping of every window of words in a corpus moves many times the
corpus. So a first pass counts windows in count-min sketches, one per block of
text, merged cell by cell. Their estimates are never too low, so windows whose
estimate is one occur once and can be left out. A second pass groups the others
exactly by a 64-bit fingerprint. Within a block, only the smallest document
that has a window asks on about it, so a passage in very many documents sends
one row for each block, not one for each document. Answers travel packed, in one
row for each range of documents, and come together as one row for each document.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sketch import BLOCK_BYTES, RANGES, by_range, cells_for, may_repeat, pack, repeated_cells, unpack
from marquee.llm.text import MIX, blocks, byte_table, covered, hash_words, mixed, split_words, window_hashes

WORDS = byte_table(lower=False, alphanumeric=False)
DOCS_IN_BATCH = 1024


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of four consecutive words within the window at each word.

    Neighbouring windows mostly share it, so dealing windows out by it keeps a
    document's runs together.
    """
    short = window_hashes(hashes, np.array([0, len(hashes)]), min(4, window))[1]
    least = short.copy()
    for k in range(1, window - min(4, window) + 1):
        np.minimum(least[:-k], short[k:], out=least[:-k])
    return least


def repeats(docs: DataFrame, window: int, cells: int) -> DataFrame:
    """Rows (ord, version, starts): windows of a document that also start in a smaller one."""

    def windows(texts: pa.Array) -> np.ndarray:
        words = split_words(texts, WORDS)
        return window_hashes(hash_words(words), words.first, window)[1]

    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, windows, cells))

    def ask(batches):
        for batch in batches:
            for part in blocks(batch["text"], BLOCK_BYTES):
                words = split_words(batch["text"][part], WORDS)
                word_hashes = hash_words(words)
                at, hashes = window_hashes(word_hashes, words.first, window)
                often = may_repeat(bitmap.value, hashes)
                at, hashes = at[often], hashes[often]
                near = anchors(word_hashes, window)[at]
                owner = np.searchsorted(words.first, at, side="right") - 1
                order, version = (batch[c][part].to_numpy()[owner] for c in ("ord", "version"))
                starts = (at - words.first[owner]).astype(np.int64)
                settled = order > smallest(hashes, order)
                for done in (False, True):
                    chosen = np.flatnonzero(settled == done)
                    key = version[chosen].astype(np.uint64) if done else near[chosen]
                    groups = [(r, chosen[g]) for r, g in by_range((key % np.uint64(RANGES)).astype(np.int64))]
                    columns = [[pack(x[g]) for _, g in groups] for x in (order, version, starts)]
                    prints = [b"" if done else hashes[g].tobytes() for _, g in groups]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r for r, _ in groups], pa.int32()), *(pa.array(c, pa.binary()) for c in [*columns, prints])],
                        ["range", "ord", "version", "starts", "prints"],
                    )

    def answer(batches):
        asked = defaultdict(list)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("ord", "version", "starts", "prints"))):
                data = [x.as_buffer() for x in row]
                known = len(data[3]) > 0
                for name, x in zip(("ord", "version", "starts"), data):
                    asked[name, known].append(unpack(x, np.int64))
                asked["prints", known].append(np.frombuffer(data[3], np.uint64))
        for known in (False, True):
            if not asked["ord", known]:
                continue
            order, version, starts, prints = (np.concatenate(asked[c, known]) for c in ("ord", "version", "starts", "prints"))
            if known:
                later = order > smallest(prints, order)
                order, version, starts = order[later], version[later], starts[later]
            for r, part in by_range((mixed(order.view(np.uint64) * MIX + version.view(np.uint64)) % np.uint64(RANGES)).astype(np.int64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r], pa.int32()), *(pa.array([pack(x[part])]) for x in (order, version, starts))],
                    ["range", "ord", "version", "starts"],
                )

    def gather(batches):
        found = [[np.zeros(0, np.int64)] for _ in range(3)]
        for batch in batches:
            for parts, column in zip(found, ("ord", "version", "starts")):
                parts += [unpack(x.as_buffer(), np.int64) for x in batch[column]]
        order, version, starts = map(np.concatenate, found)
        sorted_rows = np.lexsort((starts, version, order))
        order, version, starts = order[sorted_rows], version[sorted_rows], starts[sorted_rows]
        new = np.ones(len(order), bool)
        new[1:] = (order[1:] != order[:-1]) | (version[1:] != version[:-1])
        again = ~new
        again[1:] &= starts[1:] == starts[:-1]
        order, version, starts, new = (x[~again] for x in (order, version, starts, new))
        first = np.append(np.flatnonzero(new), len(order))
        for at in range(0, len(first) - 1, DOCS_IN_BATCH):
            cuts = first[at : at + DOCS_IN_BATCH + 1]
            lists = pa.ListArray.from_arrays(pa.array(cuts - cuts[0], pa.int32()), pa.array(starts[cuts[0] : cuts[-1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(order[cuts[:-1]]), pa.array(version[cuts[:-1]]), lists], ["ord", "version", "starts"])

    packed = "range int, ord binary, version binary, starts binary"
    asked = docs.mapInArrow(ask, f"{packed}, prints binary").repartition("range")
    return asked.mapInArrow(answer, packed).repartition("range").mapInArrow(gather, "ord bigint, version bigint, starts array<int>")


def smallest(prints: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row, the smallest ``order`` among rows with the same fingerprint."""
    if not len(prints):
        return order
    _, group = np.unique(prints, return_inverse=True)
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, order)
    return least[group]


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, max_cells: int = 1 << 28
) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept), one for every document.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id; ``kept`` has the other words joined by one
    space. Runs are judged on the input. Documents without an id come after
    all others and keep what only they share; rows that repeat an id don't
    count against each other. Null texts have no words. The sketch has as many
    cells as the text suggests, at most two rows of ``max_cells`` bits; on
    larger inputs more windows are grouped exactly, with the same result.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    last = F.lit(2**63 - 1)
    rows = rows.select("*", F.coalesce("doc_id", last).alias("ord"), F.xxhash64("text").alias("version"))
    found = repeats(rows, window, cells_for(rows, max_cells))
    joined = rows.join(found, ["ord", "version"], "left").select("doc_id", "text", "starts")

    def keep(batches):
        for batch in batches:
            for part in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], *kept_words(batch["text"][part], batch["starts"][part], window)],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return joined.mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def kept_words(texts: pa.Array, starts: pa.Array, window: int) -> list[pa.Array]:
    """Per text: its number of words, how many lie in the runs, and the others joined by a space."""
    words = split_words(texts, WORDS)
    runs = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], runs)
    keep = ~covered(len(words.start), at, window)
    text = words.text[:-8][np.repeat(keep, words.end + 1 - words.start)]
    sums = np.concatenate([[0], np.cumsum(keep)])[words.first]
    ends = np.concatenate([[0], np.cumsum((words.end + 1 - words.start) * keep)])[words.first]
    kept = [text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]
    n = np.diff(words.first)
    return [pa.array(n), pa.array(n - np.diff(sums)), pa.array(kept, pa.string())]
