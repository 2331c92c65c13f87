"""Encode texts into SentencePiece ids and back with a weighted finite-state transducer.

The transducer has three layers: the model's normaliser, a trie with one
accepting path per piece, and one arc per byte for whatever no piece covers.
Composing it with a text gives a lattice of pieces; the encoding is the
lattice's cheapest path (costs add up along a path, the smallest sum wins).

Weights are the model's own negated log probabilities. A model whose scores are
merge ranks has no probabilities; its pieces then cost log(2 + rank), since a
piece's frequency falls about in inverse proportion to its rank.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import SPACE, hash_spans, map_texts

MARK = "▁"


class Transducer(NamedTuple):
    """Trie arcs (node, byte) -> child, pieces accepted at nodes, and the normaliser's rules."""

    arcs: np.ndarray
    children: np.ndarray
    accepts: np.ndarray
    costs: np.ndarray
    byte_ids: np.ndarray
    byte_cost: float
    spelling: np.ndarray
    spelling_at: np.ndarray
    rules: dict[int, str]
    prefix: bool
    collapse: bool
    words_apart: bool


def compile_model(path: str) -> Transducer:
    """Compile a SentencePiece model file; only the caller's process needs to reach the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = [model.get_score(i) for i in range(size)]
    plain = [
        not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(size)
    ]
    ranks = all(s == int(s) for s, p in zip(scores, plain) if p)
    texts = [model.id_to_piece(i).replace(MARK, " ").encode() if plain[i] else b"" for i in range(size)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    fallback = all(model.is_byte(i) for i in byte_ids)
    nodes: dict[tuple[int, int], int] = {}
    accepts, costs = [-1], [0.0]
    for i in filter(plain.__getitem__, range(size)):
        node = 0
        for byte in texts[i]:
            if (node, byte) not in nodes:
                nodes[node, byte] = len(accepts)
                accepts.append(-1)
                costs.append(0.0)
            node = nodes[node, byte]
        accepts[node], costs[node] = i, math.log(2 - scores[i]) if ranks else -scores[i]
    for b, i in enumerate(byte_ids):
        texts[i if fallback else model.unk_id()] = bytes([b]) if fallback else " ⁇ ".encode()
    arcs = np.array(list(nodes), np.int32).reshape(-1, 2)
    return Transducer(
        arcs,
        np.array(list(nodes.values()), np.int32),
        np.array(accepts, np.int32),
        np.array(costs, np.float32),
        np.array(byte_ids if fallback else [model.unk_id()] * 256, np.int32),
        max(costs) + 10,
        np.frombuffer(b"".join(texts), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in texts])]),
        *_normaliser(model),
        not any(b" " in t.lstrip(b" ") for t, p in zip(texts, plain) if p),
    )


def _normaliser(model: sentencepiece.SentencePieceProcessor) -> tuple[dict[int, str], bool, bool]:
    """Single characters that the model rewrites, whether it puts a space in front, whether it merges spaces."""
    prefix = model.normalize("a").startswith(MARK)
    known = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and c != SPACE]
    out = model.normalize([f"a{chr(c)}a" for c in known])
    inner = ((c, o.replace(MARK, " ")[1 + prefix : -1]) for c, o in zip(known, out))
    return {c: o for c, o in inner if o != chr(c)}, prefix, MARK * 2 not in model.normalize("a  a")


def normalise(t: Transducer, texts: pa.Array) -> pa.Array:
    """Apply the normaliser; null stays null."""
    if any(not chr(c).isascii() for c in t.rules if chr(c) != MARK) or any(c < 128 for c in t.rules):
        texts = pa.array([None if s is None else s.translate(t.rules) for s in texts.to_pylist()], pa.large_string())
    texts = pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")
    if t.collapse:
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, " +", " "), " ")
    return texts


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


def shortest_paths(t: Transducer, goto: np.ndarray, text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest pieces of the buffer: starts and ids. No piece may lie across any of ``cuts`` (which has both ends)."""
    n = len(text)
    limit = np.repeat(cuts[1:], np.diff(cuts))
    uncovered = np.flatnonzero(t.accepts[goto[0]][text] < 0).astype(np.int32)
    starts, ends = [uncovered], [uncovered + 1]
    ids, costs = [t.byte_ids[text[uncovered]]], [np.full(len(uncovered), t.byte_cost)]
    at, node, depth = np.arange(n, dtype=np.int32), np.zeros(n, np.int32), 0
    while len(at):
        node = goto[node, text[at + depth]]
        depth += 1
        alive = node > 0
        at, node = at[alive], node[alive]
        done = t.accepts[node] >= 0
        starts.append(at[done])
        ends.append(at[done] + depth)
        ids.append(t.accepts[node[done]])
        costs.append(t.costs[node[done]])
        going = at + depth < limit[at]
        at, node = at[going], node[going]
    lattice = []
    for parts in (starts, ends, ids, costs):
        lattice.append(np.concatenate(parts))
        parts.clear()
    start, end, piece, cost = lattice
    inner = np.bincount(start + 1, minlength=n + 2) - np.bincount(end, minlength=n + 2)
    free = np.flatnonzero(np.cumsum(inner)[: n + 1] == 0)
    lattice.append(end - free[np.searchsorted(free, end, "left") - 1])
    order = np.argsort(lattice[-1] * (n + 1) + end)
    # The lattice takes the most memory, so its parts are replaced one by one.
    del start, end, piece, cost
    for i in range(len(lattice)):
        lattice[i] = lattice[i][order]
    start, end, piece, cost, step = lattice
    groups = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
    rounds = np.searchsorted(step[groups], np.arange(1, step[-1] + 2)) if n else []
    best, back, inside = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.ones(n + 1)
    inside[free] = 0
    for a, b in zip(rounds[:-1], rounds[1:]):
        low, high = groups[a], groups[b] if b < len(groups) else len(end)
        total = best[start[low:high]] + cost[low:high]
        bounds = groups[a:b] - low
        least = np.minimum.reduceat(total, bounds)
        winner = np.flatnonzero(total == np.repeat(least, np.diff(np.append(bounds, high - low))))
        best[end[groups[a:b]]] = least * inside[end[groups[a:b]]]
        back[end[low:high][winner[::-1]]] = winner[::-1] + low
    return _traced(back, start, piece, free)


def _traced(back, start, piece, free):
    """Follow the back pointers of all stretches at once; returns starts and ids in text order."""
    at, found = free[1:], []
    floor = free[:-1]
    while len(at):
        edge = back[at]
        found.append(edge)
        at = start[edge]
        going = at > floor
        at, floor = at[going], floor[going]
    edges = np.concatenate([np.zeros(0, np.int64), *found])
    edges = edges[np.argsort(start[edges])]
    return start[edges], piece[edges]


def encode(t: Transducer, goto: np.ndarray, texts: pa.Array) -> pa.Array:
    """List of piece ids for every text; null for null."""
    plain = normalise(t, texts)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    filled = pc.fill_null(plain, nothing)
    if t.prefix:
        filled = pc.if_else(pc.equal(filled, nothing), filled, pc.binary_join_element_wise(space, filled, nothing))
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    cuts = np.zeros(len(raw) + 1, bool)
    cuts[offsets] = True
    if t.words_apart:
        cuts[1:-1] |= (raw[1:] == SPACE) & (raw[:-1] != SPACE)
    cuts = np.flatnonzero(cuts)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    _, pick, back = np.unique(hash_spans(padded, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
    length = np.diff(cuts)[pick]
    bounds = np.concatenate([[0], np.cumsum(length)])
    starts, ids = shortest_paths(t, goto, raw[_ranges(cuts[:-1][pick], length)], bounds)
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)[back]
    all_ids = ids[_ranges(first[:-1][back], count)]
    before = np.concatenate([[0], np.cumsum(count)])
    lists = before[np.searchsorted(cuts, offsets)] if len(cuts) > 1 else np.zeros(len(offsets), np.int64)
    found = pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(all_ids, pa.int32()))
    return pc.if_else(pc.is_valid(texts), found, pa.scalar(None, found.type))


def decode(t: Transducer, ids: pa.Array) -> pa.Array:
    """Text of every list of ids; null for null. Bytes that form no valid text become U+FFFD."""
    flat = ids.flatten().to_numpy()
    count = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    length = np.diff(t.spelling_at)[flat]
    data = t.spelling[_ranges(t.spelling_at[flat], length)]
    ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(count)])]
    if t.prefix:
        keep = np.ones(len(data), bool)
        keep[ends[:-1][count > 0]] = False
        data, ends = data[keep], ends - np.concatenate([[0], np.cumsum(count > 0)])
    binary = pa.Array.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    try:
        texts = binary.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([b.decode("utf-8", "replace") for b in binary.to_pylist()], pa.large_string())
    return pc.if_else(pc.is_valid(ids), texts, pa.scalar(None, pa.large_string()))


def dense(t: Transducer) -> np.ndarray:
    """Next node by (node, byte), 0 where there is none."""
    goto = np.zeros((len(t.accepts), 256), np.min_scalar_type(len(t.accepts)))
    goto[t.arcs[:, 0], t.arcs[:, 1]] = t.children
    return goto


def encode_texts(docs: DataFrame, key: Column, text: Column | str, model_path: str) -> DataFrame:
    """Rows (key, ids, restored) for every document; ``text`` is a column, or the name of a field of ``key``.

    ``restored`` tells whether decoding the ids gives the normalised text back.
    A null text has null ids and null ``restored``, an empty one an empty list.
    """
    transducer, tables = compile_model(model_path), []

    def work(texts: pa.Array) -> list[pa.Array]:
        if not tables:
            tables.append(dense(transducer))
        ids = encode(transducer, tables[0], texts)
        return [ids, pc.equal(decode(transducer, ids), normalise(transducer, texts))]

    return map_texts(docs, key, text, "ids array<int>, restored boolean", work)
