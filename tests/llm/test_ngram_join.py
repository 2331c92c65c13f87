"""Similar documents against a comparison of all pairs."""

import random

from marquee.llm.ngram_join import join_similar


def shingle_set(text, n):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def plain(rows, n, percent):
    sets = [shingle_set(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    names = {}
    for (doc_id, _), g in zip(rows, group):
        names[g] = min(names.get(g, 10**9), doc_id)
    return sorted((d, len(s), names[g]) for (d, _), s, g in zip(rows, sets, group))


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("aBcdefgh") + rng.choice("xyzé")
    rows = []
    for length in (1, 2, 3, 8, 12, 14, 20, 25, 40, 90, 300):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for _ in range(rng.randrange(1, 8)):
                copy = list(base)
                for _ in range(rng.randrange(0, max(2, length // 30 + 2))):
                    copy[rng.choice([0, -1, rng.randrange(len(copy))])] = word()
                base = rng.choice([base, copy])
                rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, rows[0][1].upper().replace("É", "é"))]
    docs = spark.createDataFrame([(a, b, 0) for a, b in rows], "doc_id long, text string, component long")
    for percent in (90, 70):
        got = sorted(map(tuple, join_similar(docs, percent=percent).collect()))
        assert got == plain(rows, 3, percent)


def test_large_group_of_near_copies(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for doc_id in range(250):
        copy = list(base)
        for at in rng.sample(range(60), rng.choice([1, 1, 2, 3, 5, 8])):
            copy[at] = f"x{rng.randrange(10**6)}"
        base = copy if doc_id % 50 == 49 else base
        rows.append((doc_id, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (90, 80):
        assert sorted(map(tuple, join_similar(docs, percent=percent).collect())) == plain(rows, 3, percent)


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
