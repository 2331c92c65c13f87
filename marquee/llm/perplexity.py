"""Score texts with a hierarchical Pitman-Yor language model over words and letters.

Every context of up to DEPTH preceding bytes is a restaurant whose dishes are
the next bytes; the restaurant of the context without its farthest byte is its
parent, shared by all contexts that end alike. Counts come from all training
texts. Seatings are sampled by Gibbs steps that draw the number of tables of every
dish given all its customers; each table sends one customer to the parent.
Predictive probabilities are averaged over several samples. Restaurants whose
contexts end in the same NEAR bytes are seated together in one task, those of
shorter contexts on the driver: they have at most 256**NEAR dishes, however many
texts there are. A restaurant of whole words stands on top: a word comes from its
own count or is spelt by the letters' restaurants, which so give every word a
probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sketch import BLOCK_BYTES
from marquee.llm.text import blocks, byte_table, hash_words, split_words
from marquee.session import cut_lineage

WORDS = byte_table(lower=True, alphanumeric=False)
DEPTH = 5
NEAR = 3
#: Strings that a task seats at once, or all of one context if those are more.
SEATED = 1 << 19
END = 10
DISCOUNT, STRENGTH = 0.8, 1.0
#: Share of the probability that always goes to the letters.
SPELT = 0.9
#: Hash that stands for the end of a text among the words'.
END_WORD = np.uint64(1)


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts' words, spaces and ends with the DEPTH bytes before it, and where each text begins."""
    words = split_words(texts, WORDS)
    edges = np.concatenate([[0], words.end + 1])[words.first]
    data = np.insert(words.text[:-8], edges[1:], END).astype(np.uint64)
    first = edges + np.arange(len(edges))
    place = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    keys = data.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] |= np.where(place[back:] >= back, data[:-back], np.uint64(0)) << np.uint64(8 * back)
    return keys, first


class Level(NamedTuple):
    """Restaurants of one context length: dishes with their probability, and contexts with what they leave to the parent."""

    dishes: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def stirling(size: int) -> np.ndarray:
    """Log of the summed weights of all ways to seat c customers at t tables, at [c, t] up to ``size``."""
    found = np.full((size + 1, size + 1), -np.inf)
    found[1, 1] = 0.0
    for c in range(1, size):
        t = np.arange(1, c + 1)
        found[c + 1, t] = found[c, t] + np.log(c - DISCOUNT * t)
        found[c + 1, 1 : c + 2] = np.logaddexp(found[c + 1, 1 : c + 2], found[c, : c + 1])
    return found


#: Dishes of up to so many customers draw their tables from the exact distribution.
EXACT = 64
WAYS = stirling(EXACT)


def draw_tables(count: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Number of tables of dishes with ``count`` customers, where each table has the factor ``weight``.

    Above EXACT customers, a binomial number with the mean of the saddle point is drawn.
    """
    tables = np.minimum(count, 1)
    for low, high in ((1, 4), (4, 16), (16, EXACT)):
        at = np.flatnonzero((count > low) & (count <= high))
        logs = WAYS[count[at], 1 : high + 1] + np.log(weight[at])[:, None] * np.arange(1, high + 1)
        sums = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
        tables[at] = 1 + (sums < rng.random(len(at))[:, None] * sums[:, -1:]).sum(axis=1)
    at = np.flatnonzero(count > EXACT)
    size, factor, power = count[at], weight[at], 1 / (1 - DISCOUNT)
    ratio = factor / size
    root = np.minimum(ratio, 1.0)
    for _ in range(8):
        root -= (root + ratio * root**power - ratio) / (1 + ratio * power * root ** (power - 1))
    mean = factor * (1 - root ** (power * DISCOUNT)) / DISCOUNT
    tables[at] = 1 + rng.binomial(size - 1, np.clip(mean / size, 0, 1))
    return tables


def settle(count: np.ndarray, context: np.ndarray, base: np.ndarray) -> np.ndarray:
    """About the number of tables that each restaurant has in the long run, to start from."""
    low = np.zeros(context.max(initial=-1) + 1)
    high = np.log(STRENGTH / DISCOUNT + np.bincount(context, count))
    for _ in range(16):
        middle = (low + high) / 2
        drawn = np.exp(middle)[context] * base
        tables = 1 + (count - 1) * drawn / np.maximum(count - 1 + drawn, 1e-300)
        more = np.log(STRENGTH / DISCOUNT + np.bincount(context, tables)) > middle
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.exp(low) - np.minimum(STRENGTH / DISCOUNT, np.exp(low))


def seat(
    count: np.ndarray, context: np.ndarray, base: np.ndarray, sweeps: int, rng: np.random.Generator, before: np.ndarray | None = None
) -> np.ndarray:
    """Number of tables of every dish after Gibbs sweeps from the tables ``before``, each drawn given all its customers.

    A gamma variable for each restaurant makes its dishes independent of each other.
    """
    tables = settle(count, context, base) if before is None else np.bincount(context, before)
    for _ in range(sweeps):
        drawn = draw_tables(count, DISCOUNT * rng.gamma(STRENGTH / DISCOUNT + tables)[context] * base, rng)
        tables = np.bincount(context, drawn)
    return drawn


def fit(keys: np.ndarray, counts: np.ndarray, samples: int = 3, sweeps: int = 2, depth: int = DEPTH) -> list[Level]:
    """Levels from the empty context to ``depth`` bytes, averaged over ``samples`` seatings of all restaurants."""
    return fit_above([], keys, counts, samples, sweeps, depth)[0]


def fit_above(
    shallow: list[Level], keys: np.ndarray, counts: np.ndarray, samples: int = 3, sweeps: int = 2, depth: int = DEPTH
) -> tuple[list[Level], np.ndarray]:
    """Levels that follow the ``shallow`` ones, and the tables of each dish of the first of them.

    Each seating continues from the one before. As many as are averaged go
    before those, to settle.
    """
    rng, low = np.random.default_rng(3), len(shallow)
    masks = [np.uint64(256 ** (k + 1) - 1) for k in range(depth + 1)]
    dishes = [np.unique(keys & m) for m in masks[low:]]
    contexts, places = zip(*(np.unique(d >> np.uint64(8), return_inverse=True) for d in dishes))
    parents = [np.searchsorted(dishes[k - 1], dishes[k] & masks[low + k - 1]) for k in range(1, len(dishes))]
    ground = 10 ** log_probability(shallow, dishes[0] & masks[low - 1] if low else dishes[0])
    eaten = np.bincount(np.searchsorted(dishes[-1], keys), counts, len(dishes[-1])).astype(np.int64)
    total, rests = [np.zeros(len(d)) for d in dishes], [np.zeros(len(c)) for c in contexts]
    strings = [np.bincount(p, minlength=len(d)) for p, d in zip(parents, dishes)]
    seated = [(n, np.ones(len(n), np.int64)) for n in [*strings, eaten]]
    guess: list[np.ndarray] = []
    for turn in range(2 * samples + 1):
        if turn:
            count = eaten
            for k in range(len(dishes) - 1, -1, -1):
                base = guess[k - 1][parents[k - 1]] if k else ground
                seated[k] = count, seat(count, places[k], base, sweeps, rng, seated[k][1] if turn > 1 else None)
                if k:
                    count = np.bincount(parents[k - 1], seated[k][1], len(dishes[k - 1])).astype(np.int64)
        guess = []
        for k, (count, tables) in enumerate(seated):
            customers = STRENGTH + np.bincount(places[k], count)
            rest = (STRENGTH + DISCOUNT * np.bincount(places[k], tables)) / customers
            base = guess[k - 1][parents[k - 1]] if k else ground
            guess.append((count - DISCOUNT * tables) / customers[places[k]] + rest[places[k]] * base)
            if turn > samples:
                total[k] += guess[k] / samples
                rests[k] += rest / samples
    return [Level(*x) for x in zip(dishes, total, contexts, rests)], seated[0][1]


def log_probability(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 of each key's last byte given the bytes before it."""
    found = np.full(len(keys), 1 / 256)
    for k, level in enumerate(levels):
        own = keys & np.uint64(256 ** (k + 1) - 1)
        at = np.minimum(np.searchsorted(level.contexts, own >> np.uint64(8)), len(level.contexts) - 1)
        found = np.where(level.contexts[at] == own >> np.uint64(8), found * level.rest[at], found)
        at = np.minimum(np.searchsorted(level.dishes, own), len(level.dishes) - 1)
        found = np.where(level.dishes[at] == own, level.probability[at], found)
    return np.log10(found)


def tally(docs: DataFrame, keys) -> DataFrame:
    """Rows (key, n, used): how often ``keys`` gives each key over the training texts, and over all texts."""

    def run(batches):
        for batch in batches:
            for learnt in (True, False):
                texts = batch["text"].filter(pc.equal(batch["training"], learnt))
                for part in blocks(texts, BLOCK_BYTES):
                    found, n = np.unique(keys(texts[part]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n * learnt), pa.array(n)], ["key", "n", "used"])

    counted = docs.select("text", "training").mapInArrow(run, "key bigint, n bigint, used bigint")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("used").alias("used"))


def whole_contexts(batches):
    """Columns of the batches, which are sorted by the NEAR bytes before the last, in blocks that end with a context."""
    held, size = [], 0
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= SEATED:
            columns = [np.concatenate(c) for c in zip(*held)]
            near = columns[0] >> 8 & 256**NEAR - 1
            cut = np.searchsorted(near, near[-1])
            if cut:
                yield [c[:cut] for c in columns]
            held, size = [[c[cut:] for c in columns]], size - cut
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def letter_model(strings: DataFrame) -> DataFrame:
    """Rows (key, used, log): log10 of the last byte of every string of ``strings`` given the bytes before it."""
    near = F.shiftright("key", 8).bitwiseAND(F.lit(256**NEAR - 1))
    strings = cut_lineage(strings.repartition(near).sortWithinPartitions(near))
    spark = strings.sparkSession

    def send(shallow):
        def run(batches):
            for keys, n, _ in whole_contexts(batches):
                keys, n = keys[n > 0].view(np.uint64), n[n > 0]
                dishes = np.unique(keys & np.uint64(256 ** (NEAR + 1) - 1))
                tables = fit_above(shallow.value, keys, n)[1] if shallow.value and len(keys) else np.ones(len(dishes), np.int64)
                sent = (dishes & np.uint64(256**NEAR - 1)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(sent), pa.array(tables)], ["key", "n"])

        return run

    shallow = []
    for _ in range(2):
        sent = strings.mapInArrow(send(spark.sparkContext.broadcast(shallow)), "key bigint, n bigint")
        got = sent.groupBy("key").agg(F.sum("n").alias("n")).toArrow().sort_by("key")
        shallow = fit(got["key"].to_numpy().view(np.uint64), got["n"].to_numpy(), depth=NEAR - 1) if got.num_rows else []
    model = spark.sparkContext.broadcast(shallow)

    def run(batches):
        for keys, n, used in whole_contexts(batches):
            own = keys.view(np.uint64)
            deep = fit_above(model.value, own[n > 0], n[n > 0])[0] if n.any() else []
            yield pa.RecordBatch.from_arrays([*map(pa.array, [keys, used, log_probability([*model.value, *deep], own)])], ["key", "used", "log"])

    return cut_lineage(strings.mapInArrow(run, "key bigint, used bigint, log double"))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end, where each begins among the symbols, and where each text begins."""
    words = split_words(texts, WORDS)
    number = np.arange(len(words.first))
    ends = np.concatenate([[0], words.end + 1])[words.first[1:]] + number[:-1]
    starts = np.insert(words.start + words.owner(), words.first[1:], ends)
    return np.insert(hash_words(words), words.first[1:], END_WORD), starts, words.first + number


def score_texts(
    docs: DataFrame,
    key: Column,
    text: Column,
    training: Column,
    frequent_words: int = 1 << 18,
    model_size: int = 1 << 20,
) -> DataFrame:
    """Rows (key, n_tokens, n_known, train_tokens, base_score, score), one for every document.

    ``score`` is the model's log10 probability of the text: its lower-cased
    words and its end. ``base_score`` is that of the
    same tokens one by one, with one added to each count. Both learn from the
    rows where ``training`` holds; a null text is empty. Executors hold the
    counts of the most ``frequent_words`` and the probabilities of the
    ``model_size`` most frequent strings of DEPTH + 1 bytes; the others are joined.
    """
    rows = docs.select(key.alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    letters = letter_model(tally(rows, lambda t: symbols(t)[0]))
    strings = letters.orderBy(F.desc("used"), "key").limit(model_size).toArrow().sort_by("key")
    counts = cut_lineage(tally(rows.where("training"), lambda t: tokens(t)[0]).select("key", "n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "key").limit(frequent_words).toArrow().sort_by("key")
    held = [np.append(strings["key"].to_numpy(), np.iinfo(np.int64).max), np.append(strings["log"].to_numpy(), 0.0)]
    held += [np.append(top["key"].to_numpy(), np.iinfo(np.int64).max), np.append(top["n"].to_numpy(), 1)]
    model = docs.sparkSession.sparkContext.broadcast(held)
    room = total.n + total.v + 1
    own = (1 - SPELT) / max(total.n, 1)
    spelt = SPELT + own * DISCOUNT * total.v if total.n else 1.0

    def run(batches):
        for batch in batches:
            spellings, logs, common, often = model.value
            for part in blocks(batch["text"], BLOCK_BYTES >> 1):
                texts = batch["text"][part]
                found = symbols(texts)[0].view(np.int64)
                each, back = np.unique(found, return_inverse=True)
                at = np.searchsorted(spellings, each)
                held = spellings[at] == each
                words, start, first = tokens(texts)
                letters, words = np.add.reduceat(np.where(held, logs[at], 0.0)[back], start), words.view(np.int64)
                lacking = ~held[back]
                lacks = np.add.reduceat(lacking.astype(np.int64), start)
                at = np.searchsorted(common, words)
                known = common[at] == words
                done = known & (lacks == 0)
                score = np.where(done, np.log10(spelt * 10**letters + own * (often[at] - DISCOUNT)), 0.0)
                base = np.where(done, np.log10((often[at] + 1) / room), 0.0)
                per_text = [np.add.reduceat(x, first[:-1]) for x in (done.astype(np.int64), base, score)]
                edges = pa.array(np.concatenate([[0], np.cumsum(lacks[~done])]), pa.int32())
                rare = pa.StructArray.from_arrays(
                    [
                        pa.array(words[~done]),
                        pa.array(often[at][~done], mask=~known[~done]),
                        pa.array(letters[~done]),
                        pa.ListArray.from_arrays(edges, pa.array(found[lacking])),
                    ],
                    ["word", "n", "letters", "strings"],
                )
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~done)])[first], pa.int32()), rare)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][part], *map(pa.array, [np.diff(first), *per_text]), rest],
                    ["key", "n_tokens", "n_known", "base", "score", "rest"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    counted = "n_tokens bigint, n_known bigint, base double, score double"
    schema = f"key {kind}, {counted}, rest array<struct<word: bigint, n: bigint, letters: double, strings: array<bigint>>>"
    scored = rows.select("key", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored = cut_lineage(scored)
    # Rows that need no partner get their row number as key, so that they do not all meet in one task.
    parts = scored.select("row", F.posexplode("rest").alias("place", "token")).select("row", "place", "token.*")
    parts = parts.select("row", "place", "word", "n", "letters", F.explode_outer("strings").alias("string"))
    parts = parts.withColumn("key", F.coalesce("string", "row")).join(letters.select("key", "log"), "key", "left")
    more = F.coalesce(F.sum(F.when(F.col("string").isNotNull(), F.col("log"))), F.lit(0.0))
    rare = parts.groupBy("row", "place").agg(
        F.first("word").alias("word"), F.first("n").alias("often"), (F.first("letters") + more).alias("letters")
    )
    rare = rare.withColumn("key", F.when(F.col("often").isNull(), F.col("word")).otherwise(F.col("row"))).join(counts, "key", "left")
    seen = F.coalesce("often", "n", F.lit(0))
    by_letters = F.col("letters") + F.lit(float(np.log10(spelt)))
    likely = F.when(seen > 0, F.log10(F.pow(F.lit(10.0), by_letters) + own * (seen - DISCOUNT))).otherwise(by_letters)
    sums = rare.groupBy("row").agg(
        F.sum(F.log10((seen + 1) / F.lit(room))).alias("more"), F.sum((seen > 0).cast("bigint")).alias("also"), F.sum(likely).alias("rare")
    )
    return scored.join(sums, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare", F.lit(0.0))).alias("score"),
    )
