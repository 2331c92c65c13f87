"""Passage removal against a plain scan over all windows."""

import random

from marquee.llm.substrings import remove_repeats


def plain(rows, window):
    first = {}
    order = lambda i: float("inf") if i is None else i
    for doc_id, text in rows:
        w = (text or "").split()
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, float("inf")), order(doc_id))
    out = []
    for doc_id, text in rows:
        w = (text or "").split()
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < order(doc_id):
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def test_matches_plain_scan(spark):
    rng = random.Random(7)
    make = lambda n: [rng.choice(["a", "bb", "É,", "long-word!"]) + rng.choice("012") for _ in range(n)]
    shared = [make(n) for n in (4, 5, 9, 30)]
    rows = []
    for i in range(150):
        words = make(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i * 3 % 150, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(150, None), (151, ""), (152, " ".join(make(4000))), (3, rows[0][1]), (3, rows[5][1]), (3, rows[5][1])]
    rows += [(None, " ".join(shared[3])), (None, " ".join(shared[3] + make(3))), (-4, " ".join(shared[2] * 2))]
    docs = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "doc_id long, text string, ord string, starts int")
    for cells in (1 << 28, 1 << 16):
        got = remove_repeats(docs.repartition(5), window=5, max_cells=cells).collect()
        assert sorted(map(tuple, got), key=repr) == plain(rows, 5)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
