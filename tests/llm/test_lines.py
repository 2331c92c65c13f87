"""Similar lines against a comparison of all pairs."""

import random
import re

from marquee.llm.lines import dedup_lines


def shingles(line):
    s = " ".join(re.findall(r"[a-z0-9]+", line.lower()))
    return {s[i : i + 8] for i in range(max(1, len(s) - 7))} if s else set()


def plain(rows, percent):
    at = [(d, i, line) for d, text in rows for i, line in enumerate((text or "").split("\n")) if shingles(line)]
    sets = [shingles(line) for *_, line in at]
    group = list(range(len(at)))
    for i in range(len(at)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    keep = {}
    for (d, i, _), g in zip(at, group):
        keep[g] = min(keep.get(g, (10**9, 0)), (d, i))
    gone = {(d, i) for (d, i, _), g in zip(at, group) if keep[g] != (d, i)}
    return sorted(
        (d, None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone)) for d, t in rows
    )


def test_matches_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    lines = [" ".join(word() for _ in range(30)) for _ in range(60)] + ["Short!", "", "--", "ab"]
    rows = []
    for d in range(80):
        own = []
        for _ in range(rng.randrange(6)):
            w = rng.choice(lines).split(" ")
            if len(w) > 9 and rng.random() < 0.4:
                w[rng.randrange(len(w))] = word()
            own.append(" ".join(w).upper() if rng.random() < 0.2 else " ".join(w))
        rows.append((d, "\n".join(own)))
    rows += [(80, None), (81, ""), (82, "\n".join(lines))]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, place string")
    found = dedup_lines(docs)
    assert found.columns == ["doc_id", "text", "place", "n_removed_lines"]
    assert sorted((r.doc_id, r.text) for r in found.collect()) == plain(rows, 80)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "one line here"), (5, "one line here"), (None, "one line here\nother words stand"), (None, None)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "-", r.n_removed_lines) for r in got) == [
        ("-", 0), ("one line here", 0), ("one line here", 0), ("other words stand", 1),
    ]
    empty = dedup_lines(spark.createDataFrame([], "n_removed_lines string, doc_id long, text string"))
    assert empty.columns == ["doc_id", "text", "n_removed_lines"] and empty.count() == 0


def test_texts_that_keep_all_lines_are_not_shuffled(spark, capsys):
    rows = [(1, "a line that stands twice\nalone here"), (2, "a line that stands twice"), (3, "nothing else is like this")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found.explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "Exchange" not in plan[plan.rindex("0 AS n_removed_lines") :]
    assert sorted((r.doc_id, r.text, r.n_removed_lines) for r in found.collect()) == [(1, rows[0][1], 0), (2, "", 1), (3, rows[2][1], 0)]
