"""Count-min sketches of 64-bit keys over a whole table, merged from its parts.

A sketch has two rows of cells and counts every key in one cell of each. Counts
are never too low, so a key whose cells don't both count more than one occurs
once. Blocks of input send their cells as sorted lists, which are added up range
by range; only bits or bytes of bounded number come together at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import blocks

#: Cells and keys are dealt to this many ranges; a task handles several.
RANGES = 4096
BLOCK_BYTES = 1 << 23
#: A sketch's cells are added up in at most this many ranges, of at least this many cells: small blocks send few rows.
SKETCH_RANGES, LEAST_WIDTH = 512, 1 << 13


def pack(values: np.ndarray) -> bytes:
    """Differences in byte planes, which the shuffle's compression shrinks well."""
    return np.ascontiguousarray(np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def by_range(ranges: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(range, positions in their order) for every range that occurs."""
    order = np.argsort(ranges.astype(np.uint16), kind="stable")
    cuts = np.flatnonzero(np.diff(ranges[order], prepend=-1))
    return [(int(ranges[part[0]]), part) for part in np.split(order, cuts[1:]) if len(part)]


def sketch_cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Cells of each key in the sketch's two rows of ``cells`` cells, as two lines of one array."""
    mask = np.uint64(cells - 1)
    return np.stack([hashes & mask, ((hashes >> np.uint64(32)) & mask) + np.uint64(cells)]).astype(np.int64)


def cells_for(texts: DataFrame, most: int, share: int = 4) -> int:
    """Cells in a row of the sketch: one for ``share`` bytes of the column ``text`` or more, at most ``most``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return min(max(1 << (int(size) // share).bit_length(), 1 << 16), most)


def repeated_cells(
    texts: DataFrame, keys: Callable[[pa.Array], np.ndarray], cells: int, least: int = 2
) -> np.ndarray:
    """Merged sketch of the keys of the column ``text``, as a bitmap: whether a cell counts ``least`` or more."""
    return _merged(texts, keys, cells, lambda counts: np.packbits(counts >= least))


def levels_of(texts: DataFrame, keys: Callable[[pa.Array], np.ndarray], cells: int) -> np.ndarray:
    """Merged sketch of the keys of the column ``text``, one byte a cell: the logarithm of its count, in eighths."""
    return _merged(texts, keys, cells, lambda counts: (8 * np.log2(np.maximum(counts, 1))).astype(np.uint8))


def level_of(levels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each key: the lower one of its two cells."""
    return levels[sketch_cells(keys, len(levels) // 2)].min(axis=0)


def _merged(
    texts: DataFrame, keys: Callable[[pa.Array], np.ndarray], cells: int, finish: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Counts of all cells, added up range by range and turned into bytes by ``finish``."""
    width = max(2 * cells // SKETCH_RANGES, LEAST_WIDTH)
    size = len(finish(np.zeros(width, np.int64)))

    def count(batches):
        for batch in batches:
            for part in blocks(batch["text"], BLOCK_BYTES):
                texts = batch["text"][part]
                found = np.concatenate([sketch_cells(keys(texts[small]), cells).ravel() for small in blocks(texts)])
                found.sort()
                groups = by_range(found // width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r for r, _ in groups], pa.int32()),
                        pa.array([pack((found[at] % width).astype(np.uint32)) for _, at in groups], pa.binary()),
                    ],
                    ["range", "cells"],
                )

    def merge(batches):
        parts = defaultdict(list)
        for batch in batches:
            for r, data in zip(batch["range"].to_pylist(), batch["cells"]):
                parts[r].append(unpack(data.as_buffer(), np.uint32))
        for r, found in parts.items():
            counts = finish(np.bincount(np.concatenate(found), minlength=width))
            yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([counts.tobytes()])], ["range", "cells"])

    schema = "range int, cells binary"
    merged = texts.select("text").mapInArrow(count, schema).repartition("range").mapInArrow(merge, schema)
    whole = np.zeros(2 * cells // width * size, np.uint8)
    for row in merged.toLocalIterator():
        whole[row.range * size : (row.range + 1) * size] = np.frombuffer(row.cells, np.uint8)
    return whole


def held_ids(ids: DataFrame, cells: int) -> np.ndarray:
    """Bitmap in which ``may_repeat`` finds every value of the column ``id``, which holds hashes."""
    return repeated_cells(
        ids.select(F.col("id").cast("string").alias("text")), lambda t: t.cast(pa.int64()).to_numpy().view(np.uint64), cells, 1
    )


def may_repeat(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both of a key's cells are marked; if not, it certainly occurs less often than they tell."""
    often = np.ones(len(keys), bool)
    for cell in sketch_cells(keys, len(bitmap) * 4):
        often &= (bitmap[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
    return often
