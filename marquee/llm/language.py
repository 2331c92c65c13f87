"""Identify a text's language by cross-parsing it with labelled text of each language.

A suffix automaton accepts every substring of a language's sample. Reading a
text through it gives the longest match from each phrase's start; where no
longer match exists, the next phrase begins. Text of the same language needs few
phrases, so the language with the fewest, weighted by the bits it takes to point
into its sample, wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import byte_table, map_texts, split_words

WORDS = byte_table(lower=True, alphanumeric=True)
UNKNOWN = "und"
#: Texts are parsed in stretches of this many bytes, all stretches at once.
STRETCH = 512


class Parser(NamedTuple):
    """Arcs (state, class) -> state of all languages' automata; ``roots`` has their first states."""

    languages: list[str]
    classes: np.ndarray
    arcs: np.ndarray
    roots: np.ndarray
    states: int
    bits: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Arcs of the smallest automaton that accepts all substrings; state 0 is the start."""
    arcs, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new, p = len(arcs), last
        arcs.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and s not in arcs[p]:
            arcs[p][s] = new
            p = link[p]
        if p >= 0:
            q = arcs[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(arcs)
                arcs.append(dict(arcs[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and arcs[p].get(s) == q:
                    arcs[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return arcs


def build_parser(samples: dict[str, str]) -> Parser:
    """One automaton per language over shared byte classes; the last class is padding."""
    texts = {lang: split_words(pa.array([text]), WORDS).text[:-8] for lang, text in sorted(samples.items())}
    texts = {lang: text for lang, text in texts.items() if len(text)}
    seen = np.unique(np.concatenate([np.zeros(1, np.uint8), *texts.values()]))
    classes = np.zeros(256, np.uint8)
    classes[seen] = np.arange(len(seen))
    arcs, roots, states = [], [], 0
    for text in texts.values():
        automaton = suffix_automaton(classes[text].tolist())
        roots.append(states)
        arcs += [(states + a, s, states + b) for a, out in enumerate(automaton) for s, b in out.items()]
        states += len(automaton)
    bits = np.log2([len(t) + 1 for t in texts.values()])
    return Parser(list(texts), classes, np.array(arcs, np.int32).reshape(-1, 3), np.array(roots, np.int32), states, bits)


def step_table(p: Parser) -> np.ndarray:
    """Twice the next state by (state, class), plus one where a new phrase begins there."""
    padding = int(p.classes.max()) + 1
    table = np.zeros((p.states, padding + 1), np.int32)
    origin = p.roots[np.searchsorted(p.roots, np.arange(p.states), side="right") - 1]
    table[p.arcs[:, 0], p.arcs[:, 1]] = p.arcs[:, 2]
    missing = table == 0
    again = table[origin]
    table = np.where(missing, np.where(again > 0, again, origin[:, None]) * 2 + 1, table * 2)
    table[p.roots] |= 1
    table[:, padding] = np.arange(p.states) * 2
    return table


def phrases(p: Parser, table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Number of phrases of every text (row) for every language (column)."""
    words = split_words(texts, WORDS)
    ends = np.concatenate([[0], words.end + 1])[words.first]
    stretches = -(-np.diff(ends) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), stretches)
    start = ends[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
    at = start[None, :] + np.arange(STRETCH)[:, None]
    symbols = np.where(at < ends[owner + 1], p.classes[words.text[np.minimum(at, len(words.text) - 1)]], table.shape[1] - 1)
    state = np.repeat(p.roots[:, None], len(owner), axis=1)
    count = np.zeros(state.shape)
    for row in symbols:
        state = table[state, row]
        count += state & 1
        state >>= 1
    return np.stack([np.bincount(owner, c, len(texts)) for c in count], axis=1).reshape(len(texts), len(p.roots))


def learn(
    labelled: DataFrame,
    key: Column,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 100,
    sample_chars: int = 1 << 15,
    total_chars: int = 1 << 19,
) -> Parser:
    """Build the parser from a bounded sample: about ``sample_rows`` texts a language, chosen by a hash of ``key``.

    Every chosen text gives an equally long stretch from its middle, so that
    no long text fills the sample. A language's stretches have about
    ``sample_chars`` characters in all, or fewer where many languages share
    ``total_chars``. Every language is learnt. Rows without text or language
    are not used.
    """
    known = labelled.select(
        (F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)).alias("h"), F.col(text).alias("t"), F.col(lang).alias("l")
    ).where("t is not null and l is not null")
    counts = known.groupBy("l").agg(F.count("*").alias("n"))
    languages = counts.count()
    if not languages:
        return build_parser({})
    most = min(sample_chars, max(total_chars // languages, 1))
    stretch = F.ceil(most / F.least("n", F.lit(sample_rows))).cast("int")
    start = F.greatest(F.floor((F.char_length("t") - stretch) / 2), F.lit(0)).cast("int") + 1
    chosen = known.join(counts, "l").where(F.col("h") * F.col("n") < sample_rows).select("l", "h", F.substr("t", start, stretch).alias("t"))
    samples: dict[str, str] = {}
    for row in chosen.orderBy("h", "l", "t").toLocalIterator():
        samples[row.l] = (samples.get(row.l, "") + " " + row.t)[: 2 * most]
    return build_parser(samples)


def identify(docs: DataFrame, key: Column, text: Column, parser: Parser) -> DataFrame:
    """Rows (key, lang_pred, score) for every document.

    ``score`` is how much less the best language needs than the next, from 0 to
    1. A text that is null or has no letters gets ``und`` and 0, as does every
    text if no language was learnt; equal languages go to the first by name.
    """
    tables: list[np.ndarray] = []

    def work(texts: pa.Array) -> list[pa.Array]:
        if not parser.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        if not tables:
            tables.append(step_table(parser))
        cost = phrases(parser, tables[0], texts) * parser.bits
        best = cost.argmin(axis=1)
        low = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
        score = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9)
        return [pa.array(parser.languages).take(pa.array(best)), pa.array(np.clip(score, 0, 1))]

    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = map_texts(docs, F.struct(key.alias("key"), letters.alias("letters")), text, "lang string, score double", work)
    return found.select(
        "key.key",
        F.when(F.col("key.letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("key.letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
