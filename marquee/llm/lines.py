"""Keep one of every group of similar lines across all documents.

Lines are compared as sets of eight-byte shingles of their lower-cased words.
MinHash signatures in bands propose pairs, an exact Jaccard comparison decides,
and connected lines form a group, of which the first line stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.similar import Sets, sign_units, similar_groups, unpacked
from marquee.llm.sketch import cells_for, held_ids, may_repeat, repeated_cells
from marquee.llm.text import LOW_BYTES, MIX, Words, blocks, byte_table, eight_bytes, hash_long_spans, mixed, split_words
from marquee.session import cut_lineage

WORDS = byte_table(lower=True, alphanumeric=True)
#: A pair with a similarity of 0.8 shares one of 12 bands of 4 minima with a probability of 0.998.
BANDS, ROWS = 12, 4


def shingles(lines: pa.Array) -> Sets:
    """Every eight bytes in a row of each line's words; a shorter line is one shingle."""
    words = split_words(lines, WORDS)
    edges = np.concatenate([[0], words.end + 1])[words.first]
    length = np.maximum(np.diff(edges) - 1, 0)
    first = np.concatenate([[0], np.cumsum(np.where(length > 0, np.maximum(length - 7, 1), 0))])
    # All positions but the last ones of each line, and the start of a line that has no others.
    starts = np.ones(edges[-1], bool)
    ends = edges[1:][length > 0]
    for back in range(1, 9):
        starts[np.maximum(ends - back, 0)] = False
    starts[edges[:-1][length > 0]] = True
    values = eight_bytes(words.text)[: len(starts)][starts]
    short = np.flatnonzero((length > 0) & (length < 8))
    values[first[short]] &= LOW_BYTES[length[short]]
    return Sets(values, first)


#: Elements whose minima are taken at once, few enough for the processor's cache.
TILE = 1 << 16


def bands(sets: Sets) -> Sets:
    """Keys of each set: a hash of every band of its signature."""
    size = np.diff(sets.first)
    full = np.flatnonzero(size)
    spread = sets.values * MIX
    spread ^= spread >> np.uint64(32)
    spread *= MIX
    spread = (spread >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(17)
    hashes = [rng.integers(0, 1 << 32, 2, dtype=np.uint32) | np.array([1, 0], np.uint32) for _ in range(BANDS * ROWS)]
    least = np.zeros((len(hashes), len(full)), np.uint32)
    # Sets of about the same size fill the rows of a table, the shorter ones with their last element repeated.
    order, at = full[np.argsort(-size[full], kind="stable")], 0
    room = np.empty(max(TILE, *size[order[:1]]) if len(order) else 0, np.uint32)
    while at < len(order):
        width = size[order[at]]
        rows = order[at : at + max(TILE // width, 1)]
        rows = rows[2 * size[rows] >= width]
        table = spread[sets.first[rows][:, None] + np.minimum(np.arange(width), size[rows][:, None] - 1)]
        found = room[: table.size].reshape(table.shape)
        for i, (factor, shift) in enumerate(hashes):
            np.multiply(table, factor, out=found)
            np.add(found, shift, out=found)
            np.minimum.reduce(found, axis=1, out=least[i, at : at + len(rows)])
        at += len(rows)
    least = least[:, np.argsort(order)]
    keys = np.zeros((len(full), BANDS), np.uint64)
    for i in range(len(least)):
        keys[:, i // ROWS] = keys[:, i // ROWS] * MIX + least[i]
    keys = mixed(keys + np.arange(BANDS, dtype=np.uint64))
    return Sets(keys.ravel(), np.searchsorted(full, np.arange(len(sets.first))) * BANDS)


def _fingerprints(words: Words) -> np.ndarray:
    edges = np.concatenate([[0], words.end + 1])[words.first]
    return hash_long_spans(words.text, edges[:-1], edges[1:]).view(np.int64)


def line_ids(lines: pa.Array) -> np.ndarray:
    """Fingerprint of each line's words."""
    return _fingerprints(split_words(lines, WORDS))


def split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Fingerprints and lines of the texts, the text each is from and its place there, without lines that have no words."""
    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    words = split_words(lines, WORDS)
    full = np.diff(words.first) > 0
    return _fingerprints(words)[full], lines.filter(pa.array(full)), owner[full], place[full]


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Documents without lines that an earlier one resembles; all columns stay, with ``n_removed_lines`` added or replaced.

    Of each group of lines linked by a Jaccard similarity of at least
    ``percent`` / 100, the first by document id and place stays. Lines without
    letters or digits are never removed. Null texts stay null; documents
    without an id come last. Rows that repeat both id and text are treated
    alike, so the first of their lines stay in each of them.
    """
    docs = docs.drop("n_removed_lines")
    order, version = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(2**63 - 1)), F.xxhash64(text)
    rows = docs.where(F.col(text).isNotNull()).select(order.alias("ord"), version.alias("version"), F.col(text).alias("text"))

    def sign(batches):
        for batch in batches:
            for part in blocks(batch["text"]):
                ids, found, owner, place = split_lines(batch["text"][part])
                source = [batch[c][part].to_numpy()[owner] for c in ("ord", "version")]
                columns = *sign_units(ids, found, shingles, bands), *(x.astype(np.int64).tobytes() for x in (*source, place, ids))
                yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names)

    # One row for each block of text: the distinct lines with their keys, then where every line stands.
    names = ["keys", "counts", "ids", "ord", "version", "place", "id"]
    signed = cut_lineage(rows.mapInArrow(sign, ", ".join(f"{c} binary" for c in names)))
    groups = cut_lineage(
        similar_groups(rows.select("text"), lambda t: split_lines(t)[:2], shingles, bands, percent, signed=signed)
    )
    standing = signed.select(F.col("id").alias("text"))
    copied = repeated_cells(standing, unpacked, cells_for(standing, 1 << 26, 1))
    marked = docs.sparkSession.sparkContext.broadcast((copied, held_ids(groups, 1 << 24)))

    def find(batches):
        for batch in batches:
            columns = [unpacked(batch[c]) for c in names[3:]]
            held = np.logical_or(*(may_repeat(bitmap, columns[-1]) for bitmap in marked.value))
            yield pa.RecordBatch.from_arrays([pa.array(c[held].view(np.int64)) for c in columns], names[3:])

    # Only lines that occur again or resemble another can go or make others go.
    places = cut_lineage(signed.select(*names[3:]).mapInArrow(find, "ord bigint, version bigint, place bigint, id bigint"))
    where = F.struct("ord", "place", "version")
    first = places.groupBy("id").agg(F.min(where).alias("first"), F.max(where).alias("last"))
    ranked = first.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = ranked.groupBy("component").agg(F.min("first").alias("kept"), F.max("last").alias("end")).where("kept < end")
    doubled = ranked.join(kept, "component").select("id", "kept")
    own = ["__ord", "__version"]
    gone = places.join(doubled, "id").where(where != F.col("kept")).groupBy("ord", "version").agg(F.collect_set("place"))
    gone = cut_lineage(gone.toDF(*own, "__gone"))
    changed = docs.sparkSession.sparkContext.broadcast(held_ids(gone.select(F.xxhash64(*own).alias("id")), 1 << 24))

    @F.pandas_udf("boolean")
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(may_repeat(changed.value, keys.to_numpy().view(np.uint64)))

    # Texts that keep all their lines needn't be shuffled.
    keys = docs.withColumns({"__ord": order, "__version": version}).withColumn("__changed", may_change(F.xxhash64(*own)))
    joined = keys.where("__changed").join(gone, own, "left")
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("__gone", i.cast("bigint")))
    cleaned = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).cast("bigint")
    return joined.withColumns({text: cleaned, "n_removed_lines": removed}).select(*docs.columns, "n_removed_lines").unionByName(
        keys.where("not __changed").select(*docs.columns, F.lit(0).cast("bigint").alias("n_removed_lines"))
    )
