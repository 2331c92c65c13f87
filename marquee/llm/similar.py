"""Groups of similar texts: exact Jaccard links among texts that share a key, and their components."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.sketch import cells_for, held_ids, level_of, levels_of, may_repeat, repeated_cells
from marquee.llm.text import BLOCK_TEXTS_BITS, blocks, mixed
from marquee.session import cut_lineage


class Sets(NamedTuple):
    """Elements of several texts' sets: set d has ``values[first[d]:first[d + 1]]``."""

    values: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


#: Elements are compared by this many bits of their hash, beside which their text's number fits.
ELEMENT_BITS = np.uint64(64 - BLOCK_TEXTS_BITS)


def _keys(sets: Sets) -> np.ndarray:
    """Sorted (text, element) pairs without repeats, each in one number."""
    found = mixed(sets.values)
    found >>= np.uint64(BLOCK_TEXTS_BITS)
    found |= np.repeat(np.arange(len(sets.first) - 1, dtype=np.uint64) << ELEMENT_BITS, np.diff(sets.first))
    found.sort()
    return found[np.diff(found, prepend=found[:1] ^ np.uint64(1)) != 0]


def distinct(sets: Sets) -> Sets:
    """The sets with elements hashed, sorted and without repeats."""
    found = _keys(sets)
    first = np.searchsorted(found >> ELEMENT_BITS, np.arange(len(sets.first)))
    return Sets(found & ((np.uint64(1) << ELEMENT_BITS) - np.uint64(1)), first)


def jaccard_at_least(a: Sets, b: Sets, percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for each pair of sets; never for two empty ones."""
    both = np.sort(np.concatenate([_keys(a), _keys(b)]))
    again = both[1:][both[1:] == both[:-1]] >> ELEMENT_BITS
    pairs = len(a.first) - 1
    shared = np.bincount(again.astype(np.int64), minlength=pairs)
    union = np.bincount((both >> ELEMENT_BITS).astype(np.int64), minlength=pairs) - shared
    return (union > 0) & (100 * shared >= percent * union)


#: Splits whole texts into what is compared: ids, which are hashes, and their texts.
Units = Callable[[pa.Array], tuple[np.ndarray, pa.Array]]


def _once(units: Units, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The texts' units without those that repeat an id."""
    ids, found = units(texts)
    ids, first = np.unique(ids, return_index=True)
    return ids, found.take(pa.array(first))


def _texts_of(ids: DataFrame, docs: DataFrame, units: Units) -> DataFrame:
    """Rows (id, text) for the units named in the column ``id``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(held_ids(ids, 1 << 24))

    def pick(batches):
        for batch in batches:
            for part in blocks(batch["text"]):
                found, texts = _once(units, batch["text"][part])
                held = pa.array(may_repeat(bitmap.value, found.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(found).filter(held), texts.filter(held)], ["id", "text"])

    picked = docs.select("text").mapInArrow(pick, "id bigint, text string")
    return cut_lineage(picked.join(ids, "id", "left_semi").dropDuplicates(["id"]))


def _links(pairs: DataFrame, texts: DataFrame, elements: Callable[[pa.Array], Sets], percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose texts are similar enough, compared exactly."""
    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"
    )

    def compare(batches):
        for batch in batches:
            for part in blocks(batch["left"]):
                sets = [elements(batch[side][part]) for side in ("left", "right")]
                near = pa.array(jaccard_at_least(*sets, percent))
                yield pa.RecordBatch.from_arrays([batch[c][part].filter(near) for c in "ab"], ["a", "b"])

    return cut_lineage(sides.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"))


def rarest(sets: Sets, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest elements of each distinct set, of which similar sets share one: their set, place and value.

    Sets that agree to ``percent`` lack fewer than that share of each other's
    elements, so they can't differ in all of these. Elements are ordered by
    their frequency's level, then by value.
    """
    owner, size = sets.owner(), np.diff(sets.first)
    order = np.lexsort((level_of(levels, mixed(sets.values)), owner))
    place = np.arange(len(owner)) - sets.first[owner]
    chosen = place <= (size - (size * percent + 99) // 100)[owner]
    return owner[chosen], place[chosen], sets.values[order][chosen]


def _refined(texts: DataFrame, known: DataFrame, elements: Callable[[pa.Array], Sets], percent: int) -> DataFrame:
    """Rows (node, component) for the ``known`` links (a, b) and all further ones among the units (id, text).

    Large groups of nearly similar units share most of their keys. They are
    told apart by their rarest elements: a unit with many changes of its own
    has only those among them, and meets nobody. Units that share one are first
    compared with the most typical of them; pairs are formed only where that
    leaves them in different components.
    """
    counted = levels_of(texts, lambda t: mixed(distinct(elements(t)).values), cells_for(texts, 1 << 24))
    levels = texts.sparkSession.sparkContext.broadcast(counted)

    def find(batches):
        for batch in batches:
            for part in blocks(batch["text"]):
                sets = distinct(elements(batch["text"][part]))
                size = np.diff(sets.first)
                owner, place, values = rarest(sets, levels.value, percent)
                total = np.bincount(owner, level_of(levels.value, mixed(values)), len(size))
                common = total / np.maximum(np.bincount(owner, minlength=len(size)), 1)
                columns = values.view(np.int64), size[owner], place, common[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][part].take(pa.array(owner)), *map(pa.array, columns)], ["id", "element", "size", "place", "common"]
                )

    rare = texts.mapInArrow(find, "id bigint, element bigint, size bigint, place bigint, common double")
    typical = F.max(F.struct("common", "id", "size", "place")).alias("centre")
    met = rare.groupBy("element").agg(typical, F.min("id").alias("m"), F.max("id").alias("n")).where("m < n")
    rare = cut_lineage(rare.join(met.select("element", "centre"), "element"))

    def may_agree(size, place, other_size, other_place):
        """Whether enough elements are left from the shared one on."""
        return (100 + percent) * F.least(size - place, other_size - other_place) >= percent * (size + other_size)

    def placed(found: DataFrame) -> DataFrame:
        names = found.withColumnRenamed("node", "id")
        return rare.join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))

    near = may_agree(F.col("size"), F.col("place"), F.col("centre.size"), F.col("centre.place"))
    stars = rare.where((F.col("id") != F.col("centre.id")) & near).select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
    groups = components(known.unionByName(_links(stars.distinct(), texts, elements, percent)))
    left = placed(groups).select("element", "id", "size", "place", "component")
    mixed_up = left.groupBy("element").agg(F.min("component").alias("m"), F.max("component").alias("n")).where("m < n")
    left = cut_lineage(left.join(mixed_up.select("element"), "element"))
    x, y = left.alias("x"), left.alias("y")
    crossing = (
        (F.col("x.element") == F.col("y.element"))
        & (F.col("x.component") < F.col("y.component"))
        & may_agree(*(F.col(c) for c in ("x.size", "x.place", "y.size", "y.place")))
    )
    pairs = cut_lineage(x.join(y, crossing).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = _links(pairs, texts, elements, percent)
    if more.isEmpty():
        return groups
    return components(_as_links(groups).unionByName(more))


def _as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def unpacked(packed: pa.Array) -> np.ndarray:
    """All hashes in an array of packed ones."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in packed)])


def sign_units(ids: np.ndarray, texts: pa.Array, elements: Callable[[pa.Array], Sets], keys: Callable[[Sets], Sets]) -> list[bytes]:
    """The distinct units' keys, how many each has, and the units' ids, packed for ``similar_groups``."""
    ids, first = np.unique(ids, return_index=True)
    texts = texts.take(pa.array(first))
    found = [keys(elements(texts[some])) for some in blocks(texts)] or [Sets(np.zeros(0, np.uint64), np.zeros(1, np.int64))]
    return [np.concatenate(x).tobytes() for x in ([f.values for f in found], [np.diff(f.first) for f in found], [ids])]


#: Units of a key are compared pair by pair up to this number.
FEW = 16


def similar_groups(
    docs: DataFrame,
    units: Units,
    elements: Callable[[pa.Array], Sets],
    keys: Callable[[Sets], Sets],
    percent: int,
    max_cells: int = 1 << 28,
    signed: DataFrame | None = None,
) -> DataFrame:
    """Rows (id, component) for every unit of the column ``text`` that is similar to another.

    ``units`` splits the texts; units with the same id have the same elements.
    ``keys`` gives each set of elements the keys of which similar sets share
    one; ``signed`` may hold what ``sign_units`` made of all texts, as columns
    keys, counts and ids. Keys that a sketch shows to be unique are left out.
    First each unit is compared with the smallest id of every key it has, which
    settles keys of two units. Where a key still holds different components, its units are compared with each other if they are
    few, else by their rarest elements, so no component is split; pairs within
    one component add nothing and are never formed.
    """

    def sign(batches):
        for batch in batches:
            for part in blocks(batch["text"]):
                columns = sign_units(*units(batch["text"][part]), elements, keys)
                yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["keys", "counts", "ids"])

    if signed is None:
        signed = cut_lineage(docs.select("text").mapInArrow(sign, "keys binary, counts binary, ids binary"))

    packed = signed.select(F.col("keys").alias("text"))
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_cells(packed, unpacked, cells_for(packed, max_cells, 2)))

    def keep(batches):
        for batch in batches:
            for row in zip(*(batch[c] for c in ("keys", "counts", "ids"))):
                found, counts, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in row)
                often = may_repeat(bitmap.value, found.view(np.uint64))
                columns = found[often], np.repeat(ids, counts)[often]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id"])

    # Dealt out by key once; keys that only copies of one unit share go before the copies are dropped.
    keyed = signed.select("keys", "counts", "ids").mapInArrow(keep, "key bigint, id bigint").repartition("key")
    met = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last"), F.count("*").alias("rows"))
    shared = cut_lineage(keyed.join(met.where("centre < last").drop("last"), "key").distinct())
    tried = cut_lineage(shared.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())
    texts = _texts_of(shared.select("id").distinct(), docs, units)
    groups = components(_links(tried, texts, elements, percent))

    rest = shared.where("rows > 2 and id != centre")
    placed = rest.join(groups, rest.id == groups.node, "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("m"), F.max("component").alias("n"), (F.count("*") + 1).alias("units"))
    placed = cut_lineage(placed.join(open_keys.where("m < n").select("key", "units"), "key"))
    x, y = (placed.where(F.col("units") <= FEW).alias(side) for side in "xy")
    crossing = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    pairs = x.join(y, crossing).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    known = _as_links(groups).unionByName(_links(pairs, texts, elements, percent))
    still = placed.where(F.col("units") > FEW).select("id").distinct()
    left = cut_lineage(texts.join(still, "id", "left_semi"))
    found = components(known) if left.isEmpty() else _refined(left, known, elements, percent)
    return found.withColumnRenamed("node", "id")
