"""Spelling variants against the edit distances of all pairs of words."""

import random
import re
from collections import Counter

from marquee.llm.spelling import count_words, group_variants, letter_runs

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 5 * n:
            form[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return found


def test_all_pairs_of_invented_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(400)} | {"ab" * 3000, "ab" * 3000 + "a"}
    counts = {w: 5 ** rng.randint(0, 6) + rng.randint(0, 2) for w in words}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == brute(counts)


def test_long_chain_of_forms(spark):
    counts = {"planet" + "s" * i: 5**i for i in range(12)}
    got = {r.word: r.root for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(got.values()) == {"planet" + "s" * 11}


def test_words_of_texts(spark):
    texts = ["Concert concerts CONCERT" * 2, None, "", "Élan-vital ÉLANVITAL élanvital, concerto2concert", "short words only"]
    frame = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    got = count_words(letter_runs(frame, "doc_id", "text", 6), least_count=1)
    assert {r.word: r.n for r in got.collect()} == want
    assert group_variants(count_words(letter_runs(frame.limit(0), "doc_id", "text", 6))).count() == 0
