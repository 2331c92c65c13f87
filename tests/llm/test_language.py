"""Suffix automata, phrase counts and held-out accuracy on invented languages."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm.language import STRETCH, build_parser, identify, learn, phrases, step_table, suffix_automaton


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(1)
    text = [rng.randrange(3) for _ in range(60)]
    arcs = suffix_automaton(text)
    subs = {tuple(text[a:b]) for a in range(60) for b in range(a, min(61, a + 7))}
    for _ in range(3000):
        word, state = tuple(rng.randrange(3) for _ in range(rng.randrange(1, 7))), 0
        for s in word:
            state = arcs[state].get(s) if state is not None else None
        assert (state is not None) == (word in subs)


def plain_phrases(text, sample):
    count = 0
    for at in range(0, len(text), STRETCH):
        rest = text[at : at + STRETCH]
        while rest:
            n = max((n for n in range(len(rest) + 1) if rest[:n] in sample), default=0)
            rest, count = rest[max(n, 1) :], count + 1
    return count


def test_phrase_counts():
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(n))
    samples = {"xx": make("abc", 80), "yy": make("bcd", 80)}
    parser = build_parser(samples)
    texts = [make("abcd", n) for n in (1, 5, 40, 400)] + [None, ""]
    got = phrases(parser, step_table(parser), pa.array(texts))
    want = [[plain_phrases(t + " " if t else "", s + " ") for s in (samples["xx"], samples["yy"])] for t in texts]
    assert got.tolist() == want


def test_held_out_accuracy(spark):
    # Languages and texts are made up for this test.
    rng = random.Random(3)
    parts = {"aa": ["lo", "mi", "ta", "ren"], "bb": ["lo", "sch", "ung", "ta"], "cc": ["eux", "oi", "mi", "que"]}
    rows = []
    for i in range(300):
        lang = rng.choice("abc") * 2
        text = " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(12))
        rows.append((i, text, lang))
    rows += [(300, None, "aa"), (301, "12 :-)", "bb"), (302, "", None), (None, "loschung taung", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = learn(docs.where("doc_id % 4 != 2"), F.col("doc_id"))
    got = {r.key: r for r in identify(docs, F.col("doc_id"), F.col("text"), parser).collect()}
    assert len(got) == len(rows)
    right = [got[i].lang_pred == lang for i, _, lang in rows[:300] if i % 4 == 2]
    assert sum(right) >= 0.97 * len(right)
    assert [got[i].lang_pred for i in (300, 301, 302, None)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    parser = learn(docs, F.col("doc_id"))
    assert identify(docs, F.col("doc_id"), F.col("text"), parser).first().lang_pred == "und"


def test_every_language_is_learnt_from_many_texts(spark):
    # 230 made-up languages of one word each; one text of the first is very long and says something else.
    words = [f"{a}{b}{c}" for a in "bdfgklmnprs" for b in "aeiou" for c in "xyzwv"][:230]
    rows = [(7 * i + k, " ".join([w] * 40), f"l{i:03}") for i, w in enumerate(words) for k in range(3)]
    rows.append((5000, "other " * 50_000, "l000"))
    parser = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    assert len(parser.languages) == 230
    asked = spark.createDataFrame([(i, " ".join([words[i]] * 9)) for i in (0, 1, 201, 229)], "doc_id long, text string")
    got = {r.key: r.lang_pred for r in identify(asked, F.col("doc_id"), F.col("text"), parser).collect()}
    assert got == {i: f"l{i:03}" for i in (0, 1, 201, 229)}
