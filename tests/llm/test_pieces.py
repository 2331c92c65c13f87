"""Piece encoding: cheapest path against plain dynamic programming, and exact round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.pieces import compile_model, dense, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "   ", "a", "Hello  world\n\tagain ", "é漢字 𝒳 ▁ <s> </s>", "ab" * 3000, "x\x00y", "�"]


@pytest.fixture(scope="module")
def transducer():
    return compile_model(MODEL)


def cheapest(t, text):
    """Cost of the best segmentation of ``text``, by plain dynamic programming over its bytes."""
    spelled = {t.spelling[a:b].tobytes(): i for i, (a, b) in enumerate(zip(t.spelling_at, t.spelling_at[1:]))}
    cost = {int(i): float(c) for i, c in zip(t.accepts, t.costs) if i >= 0}
    data = (" " + text.replace("▁", " ")).encode()
    best = [0.0] + [float("inf")] * len(data)
    for end in range(1, len(data) + 1):
        best[end] = best[end - 1] + t.byte_cost
        for start in range(max(0, end - 48), end):
            piece = spelled.get(data[start:end])
            if piece in cost:
                best[end] = min(best[end], best[start] + cost[piece])
    return best[-1]


def test_cheapest_path_and_round_trip(spark, transducer):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("the ing é字\nTioné") for _ in range(rng.randrange(1, 90))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    rows = {r.key: r for r in encode_texts(docs, F.col("doc_id"), F.col("text"), MODEL).collect()}
    assert len(rows) == len(texts)
    cost = {int(i): float(c) for i, c in zip(transducer.accepts, transducer.costs) if i >= 0}
    for k, text in enumerate(texts):
        if text is None:
            assert rows[k].ids is None and rows[k].restored is None
            continue
        assert rows[k].restored
        if text:
            spent = sum(cost.get(i, transducer.byte_cost) for i in rows[k].ids)
            assert spent == pytest.approx(cheapest(transducer, text), rel=1e-6)
        else:
            assert rows[k].ids == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, F.col("doc_id"), F.col("text"), MODEL).count() == 0


def test_text_within_the_key_is_sent_once(spark, transducer):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (3, "")], "doc_id long, text string")
    whole = encode_texts(docs, F.struct("doc_id", "text"), "text", MODEL)
    plain = encode_texts(docs, F.col("doc_id"), F.col("text"), MODEL)
    assert [(r.key.doc_id, r.ids, r.restored) for r in whole.collect()] == [tuple(r) for r in plain.collect()]
    assert [r.key.text for r in whole.collect()] == ["one text", None, ""]
    assert dense(transducer).nbytes <= 2 * 256 * len(transducer.accepts)
