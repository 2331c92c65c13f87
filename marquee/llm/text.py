"""Split whole texts into words and hash them, many texts at a time with numpy.

Texts become one byte buffer in which every word is followed by one space, so
that later steps work on word positions and never on single Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

SPACE = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_table(lower: bool, alphanumeric: bool) -> np.ndarray:
    """Map each UTF-8 byte to itself, its lower-case letter, or a space if it separates words.

    With ``alphanumeric`` only ASCII letters, digits and non-ASCII characters
    make words; otherwise everything but ASCII white space does.
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if alphanumeric:
        table[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
    else:
        table[9:14] = SPACE
    return table


class Words(NamedTuple):
    """Words of several texts: word i is ``text[start[i]:end[i]]``; text d has words ``first[d]:first[d + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of every text (null: none), with 8 spare bytes after the buffer."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    mapped = table[raw]
    inside = mapped != SPACE
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    text = mapped[keep]
    end = np.flatnonzero(text == SPACE)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    first = np.searchsorted(np.flatnonzero(keep & ~inside), offsets - offsets[0])
    return Words(np.concatenate([text, np.zeros(8, np.uint8)]), start, end, first)


#: Most texts in a block, so that a text's number fits beside a hash in 64 bits.
BLOCK_TEXTS_BITS = 14


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Slices of about ``size`` bytes of text, small enough for the processor's cache; a longer text has its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right"))
        to = min(max(to, at + 1), at + (1 << BLOCK_TEXTS_BITS))
        yield slice(at, to)
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    once = h >> np.uint64(32)
    once ^= h
    once *= factor
    twice = once >> np.uint64(32)
    twice ^= once
    twice *= factor
    once >>= np.uint64(29)
    twice ^= once
    return twice


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """View of the buffer that gives, at each position, the next eight bytes as one number."""
    return np.ndarray((max(len(text) - 7, 0),), "<u8", buffer=text, strides=(1,))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """64-bit hash of each word, eight bytes at a time."""
    return hash_spans(words.text, words.start, words.end, seed)


def hash_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte range of the buffer."""
    view, length = eight_bytes(text), end - start
    h = mixed((view[start] & LOW_BYTES[np.minimum(length, 8)]) + (length.astype(np.uint64) + np.uint64(seed + 1)) * MIX)
    rest, at = np.flatnonzero(length > 8), 8
    while len(rest):
        part = view[start[rest] + at] & LOW_BYTES[np.minimum(length[rest] - at, 8)]
        h[rest] = mixed(h[rest] * MIX + part)
        at += 8
        rest = rest[length[rest] > at]
    return h


def hash_long_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, for ranges of very different lengths: all their eight bytes at once."""
    length = end - start
    count = (length + 7) // 8
    first = np.concatenate([[0], np.cumsum(count)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], count)
    at = np.repeat(start, count) + 8 * nth
    part = eight_bytes(text)[at] & LOW_BYTES[np.minimum(np.repeat(end, count) - at, 8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(mixed(part) + (nth.astype(np.uint64) + np.uint64(1)) * MIX), dtype=np.uint64)])[first]
    return mixed(np.diff(sums) + length.astype(np.uint64) * MIX)


def window_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``n`` consecutive words that lies within one text."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = hashes[: len(hashes) - n + 1].copy()
    for j in range(1, n):
        h = h * MIX + hashes[j : len(hashes) - n + 1 + j]
    left = np.repeat(first[1:], np.diff(first))[: len(h)] - np.arange(len(h))
    at = np.flatnonzero(left >= n)
    return at, mixed(h[at])


def covered(n_words: int, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Mark words that lie within any of the given runs."""
    marks = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + length, minlength=n_words + 1)
    return np.cumsum(marks[:n_words]) > 0


def map_texts(
    docs: DataFrame,
    key: Column,
    text: Column | str,
    fields: str,
    work: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Rows (key, *fields), where ``work`` turns an array of whole texts into one array per field.

    ``key`` may be any column, also a struct of the whole row, and comes back unchanged.
    If it holds the text, ``text`` may name its field, so that no text is sent twice.
    """
    field = text if isinstance(text, str) else None
    picked = docs.select(key.alias("key"), *([] if field else [text.cast("string").alias("text")]))
    added = StructType.fromDDL(fields)

    def run(batches):
        for batch in batches:
            texts = pc.struct_field(batch["key"], field) if field else batch["text"]
            for part in blocks(texts):
                yield pa.RecordBatch.from_arrays([batch["key"][part], *work(texts[part])], ["key", *added.names])
            # Else it would stay in memory while the next one is read.
            del batch, texts

    return picked.mapInArrow(run, StructType([picked.schema["key"], *added.fields]))
