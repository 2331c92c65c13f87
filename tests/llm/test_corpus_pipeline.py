"""The whole pipeline over small invented tables."""

import random

import corpus_pipeline


def test_decisions_take_effect(spark, tmp_path):
    # Texts and insults are made up for this test.
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    make = lambda: "\n".join(" ".join(word() for _ in range(12)) for _ in range(6))
    texts = [make() for _ in range(120)]
    item = " ".join(word() for _ in range(14))
    rows = [(i, t + (" zogblat quimp zogblat" if i % 4 == 0 else ""), "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(200, texts[1], "en", "s", 0), (201, make() + "\n" + texts[2].split("\n")[0], None, None, None)]
    rows += [(202, make() + "\nsee " + item, "en", "s", 1), (203, None, "en", "s", 1), (204, "", "en", "s", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {i for i in range(120) if i % 4} | {201, 203, 204}
    assert texts[2].split("\n")[0] not in got[201].text and got[201].n_chars == len(got[201].text)
    assert got[5].text == texts[5] and got[5].restored and len(got[5].ids) > 10
