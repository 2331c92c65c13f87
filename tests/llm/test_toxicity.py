"""Lexicon automaton against edit distances, and held-out accuracy on invented texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm.text import split_words
from marquee.llm.toxicity import FUZZY_LENGTH, WORDS, build_automaton, features, match_words, score_texts, train


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next(row, i, x, b)
    return row[-1]


def _next(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
    return new


def plain_errors(word, lexicon):
    """Fewest errors with which a beginning of ``word`` matches an entry with the same first letter."""
    best = 9
    for entry in lexicon:
        for n in range(1, len(word) + 1):
            d = distance(word[1:n], entry[1:]) if word[0] == entry[0] else 9
            if d <= (len(entry) >= FUZZY_LENGTH):
                best = min(best, d)
    return best


def test_automaton_matches_edit_distance():
    rng = random.Random(2)
    lexicon = ["abcab", "abba", "caabbc", "bbbbb"]
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(600)]
    split = split_words(pa.array([" ".join(words)]), WORDS)
    found, errors = match_words(build_automaton(lexicon), split.text, split.start, split.end)
    got = np.full(len(words), 9)
    got[found] = errors
    assert got.tolist() == [plain_errors(w, lexicon) for w in words]


def test_quoted_matches_count_apart():
    a = build_automaton(["wretch"])
    x = features(a, pa.array(['you wretch', 'they said "you wretch" again', "„wretch“", "a wrutch", None, ""]))
    one = np.log(2)
    assert np.allclose(x, [[one, 0, 0, 0], [0, 0, 0, one], [0, 0, 0, one], [one, one, 0, 0], [0] * 4, [0] * 4])


def test_held_out_accuracy(spark):
    # Texts and insults are made up for this test.
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(400)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(60)]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["zogblat", "quimpfer"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(600, None, 0), (601, "", 1), (602, "zogblatt", None), (None, "zogblat", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.drop("toxic"), docs.where("doc_id % 4 != 2").drop("text"))
    scores = {r.key: r.score for r in score_texts(docs, F.col("doc_id"), F.col("text"), model).collect()}
    assert len(scores) == len(rows)
    assert all((scores[i] >= 0.3) == bool(t) for i, _, t in rows[:600] if i % 4 == 2)
    assert scores[600] < 0.3 and scores[601] < 0.3 and scores[602] >= 0.3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(docs, labels)
    assert score_texts(docs, F.col("doc_id"), F.col("text"), model).first().score < 0.3
    assert score_texts(docs.where("false"), F.col("doc_id"), F.col("text"), model).count() == 0
