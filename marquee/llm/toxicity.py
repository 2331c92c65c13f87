"""Score texts for abuse by fuzzy lexicon matches and the words around them.

The lexicon is learnt: word beginnings that occur in many different contexts in
texts marked toxic and hardly elsewhere. A Levenshtein automaton is intersected
with the lexicon's trie, so one pass over a word's letters tells whether it
begins with an entry exactly or with one spelling error. Matches that stand
inside quotation marks in their context window count apart from open ones, and a
logistic model over the counts gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import byte_table, eight_bytes, map_texts, split_words

WORDS = byte_table(lower=True, alphanumeric=False)
#: Entries of at least this many letters also match with one error.
FUZZY_LENGTH = 5
#: Words on either side of a match that decide whether it is quoted.
CONTEXT = 8
OPENING, CLOSING = ('"', "“", "„", "«", "‘"), ('"', "”", "“", "»", "’")


class Automaton(NamedTuple):
    """Next state by (state, byte); 0 is dead, 1 the start. ``errors``: fewest errors with which a state accepts."""

    step: np.ndarray
    errors: np.ndarray


def build_automaton(lexicon: list[str]) -> Automaton:
    """Determinise the Levenshtein automata of all entries over their common trie.

    The first letter must be right. Errors count bytes, so replacing a
    non-ASCII letter takes as many as it has bytes.
    """
    children, room, accepts = [{}], [0], [None]
    for entry in sorted(set(lexicon)):
        data, node = entry.encode(), 0
        allowed = int(len(entry) >= FUZZY_LENGTH)
        for byte in data:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                room.append(0)
                accepts.append(None)
            node = children[node][byte]
            room[node] = max(room[node], allowed)
        accepts[node] = allowed

    def closed(found: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what a missing letter leads to."""
        more = {(c, 1) for n, e in found if n and not e for c in children[n].values() if room[c]}
        return frozenset(found | more)

    states = [frozenset(), frozenset({(0, 0)})]
    known, step, errors = {s: i for i, s in enumerate(states)}, [], []
    for state in states:
        row = np.zeros(256, np.int32)
        wrong = {(c, 1) for n, e in state if n and not e for c in children[n].values() if room[c]}
        wrong |= {(n, 1) for n, e in state if n and not e and room[n]}
        right: dict[int, set] = {}
        for n, e in state:
            for byte, c in children[n].items():
                if e <= room[c]:
                    right.setdefault(byte, set()).add((c, e))
        for byte in [None, *right]:
            target = closed(wrong | right.get(byte, set()))
            if target not in known:
                known[target] = len(states)
                states.append(target)
            row[slice(None) if byte is None else byte] = known[target]
        step.append(row)
        errors.append(min((e for n, e in state if accepts[n] is not None and e <= accepts[n]), default=9))
    return Automaton(np.array(step), np.array(errors, np.int8))


def match_words(a: Automaton, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that begin with an entry, and with how many errors; leading signs are passed over."""
    which = np.arange(len(start))
    letters = np.zeros(256, bool)
    letters[[*range(97, 123), *range(0xC3, 0xE2), *range(0xE3, 256)]] = True  # 0xE2 begins typographic signs
    at, waiting = start.copy(), which
    while len(waiting):
        waiting = waiting[~letters[text[at[waiting]]]]
        at[waiting] += 1
        waiting = waiting[at[waiting] < end[waiting]]
    errors = np.full(len(start), 9, np.int8)
    state = np.ones(len(start), np.int32)
    which = which[at < end]
    at, end, state = at[which], end[which], state[which]
    while len(which):
        state = a.step[state, text[at]]
        alive = state > 0
        which, at, end, state = which[alive], at[alive] + 1, end[alive], state[alive]
        errors[which] = np.minimum(errors[which], a.errors[state])
        going = (at < end) & (errors[which] > 0)
        which, at, end, state = which[going], at[going], end[going], state[going]
    found = np.flatnonzero(errors < 9)
    return found, errors[found]


def _with_sign(text: np.ndarray, at: np.ndarray, signs: tuple[str, ...], last: bool) -> np.ndarray:
    """Whether a quotation sign stands at (or, for ``last``, shortly before) each position."""
    found = np.zeros(len(at), bool)
    view = eight_bytes(text)
    for sign in map(str.encode, signs):
        mask, want = np.uint64(256 ** len(sign) - 1), np.uint64(int.from_bytes(sign, "little"))
        for back in (len(sign), len(sign) + 1) if last else (0,):
            found |= (view[np.maximum(at - back, 0)] & mask) == want
    return found


def features(a: Automaton, texts: pa.Array) -> np.ndarray:
    """Per text: log counts of open matches, of the misspelt ones among them, of those near another, and of quoted ones."""
    words = split_words(texts, WORDS)
    hit, errors = match_words(a, words.text, words.start, words.end)
    owner = np.searchsorted(words.first, hit, side="right") - 1
    opened, closed = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    for k in range(CONTEXT):
        before, after = np.maximum(hit - k, words.first[owner]), np.minimum(hit + k, words.first[owner + 1] - 1)
        opened |= _with_sign(words.text, words.start[before], OPENING, last=False)
        closed |= _with_sign(words.text, words.end[after], CLOSING, last=True)
    quoted = opened & closed
    near = np.zeros(len(hit), bool)
    near[1:] = (owner[1:] == owner[:-1]) & (np.diff(hit) <= CONTEXT)
    kinds = [~quoted, ~quoted & (errors > 0), ~quoted & near, quoted]
    return np.log1p(np.stack([np.bincount(owner[k], minlength=len(texts)) for k in kinds], axis=1))


class Model(NamedTuple):
    """Lexicon automaton, weights of the features and the constant term."""

    automaton: Automaton
    weights: np.ndarray
    bias: float


def learn_lexicon(sample: DataFrame, size: int, evidence: float) -> list[str]:
    """Word beginnings typical of toxic texts.

    A beginning counts once for each pair of neighbouring words, so copied
    passages count once. It enters if the log-likelihood ratio of its counts
    reaches ``evidence``; of nested beginnings the longest that is as frequent
    stays. At most ``size`` entries are kept, the most significant first.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")), " ")
    near = sample.select("toxic", words.alias("w")).selectExpr(
        "toxic", "explode(transform(w, (x, i) -> struct(x as word, xxhash64(get(w, i - 1), get(w, i + 1)) as near))) as s"
    )
    stems = (
        near.where("length(s.word) >= 4")
        .selectExpr("toxic", "s.near", "explode(transform(sequence(4, least(length(s.word), 12)), n -> left(s.word, n))) as stem")
        .distinct()
        .groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    total = near.agg(F.sum("toxic"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return []
    share = total[0] / total[1]
    n = F.col("bad") + F.col("good")
    ratio = 2 * (
        F.col("bad") * F.log(F.col("bad") / (n * share))
        + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0)
    )
    typical = stems.where((F.col("bad") > 0) & (F.col("good") <= 0.02 * n)).withColumn("ratio", ratio)
    rows = typical.where(F.col("ratio") >= evidence).orderBy(F.desc("ratio"), "stem").limit(size * 8).collect()
    count = {r.stem: r.bad for r in rows}
    grown = {s[:-1] for s, c in count.items() if c >= 0.7 * count.get(s[:-1], c + c)}
    kept: list[str] = []
    for stem in sorted(count.keys() - grown, key=len):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return sorted(kept, key=lambda s: -count[s])[:size]


def fit(x: np.ndarray, y: np.ndarray, strength: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method; ``strength`` draws weights to zero."""
    x = np.column_stack([x, np.ones(len(x))])
    w, pull = np.zeros(x.shape[1]), np.full(x.shape[1], strength)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + pull * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9), slope)
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample_rows: int = 8000,
    lexicon_size: int = 300,
    evidence: float = 35.0,
) -> Model:
    """Learn lexicon and weights from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id, a label of 0 or 1, or a text are not used. Without
    examples of both labels every score is the share of toxic ones (or 0).
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(sample_rows)
    )
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    sample = known.join(F.broadcast(chosen), "id")
    automaton = build_automaton(learn_lexicon(sample, lexicon_size, evidence))
    names = [f"f{i}" for i in range(4)]
    counts = map_texts(
        sample,
        F.col("toxic"),
        F.col("text"),
        ", ".join(f"{n} double" for n in names),
        lambda texts: [pa.array(c) for c in features(automaton, texts).T],
    )
    rows = np.array([tuple(r) for r in counts.collect()], float).reshape(-1, 5)
    weights, bias = fit(rows[:, 1:], rows[:, 0]) if len(rows) else (np.zeros(4), -20.0)
    return Model(automaton, weights, bias)


def score_texts(docs: DataFrame, key: Column, text: Column | str, model: Model) -> DataFrame:
    """Rows (key, score) with a score from 0 to 1 for every document; null and empty texts have no matches.

    ``text`` is a column, or the name of a field of ``key``.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(1 / (1 + np.exp(-(features(model.automaton, texts) @ model.weights + model.bias))))]

    return map_texts(docs, key, text, "score double", work)
