"""Units that share a key without being similar."""

import numpy as np
import pytest

from marquee.llm import components, similar
from marquee.llm.lines import line_ids, shingles


def groups_of(spark, lines):
    """Groups of the lines, all of which share one key."""

    def one_key(sets):
        return similar.Sets(np.full(len(sets.first) - 1, 7, np.uint64), np.arange(len(sets.first)))

    docs = spark.createDataFrame([(x,) for x in lines], "text string").repartition(3)
    found = similar.similar_groups(docs, lambda t: (line_ids(t), t), shingles, one_key, 80)
    members = {}
    for row in found.collect():
        members.setdefault(row.component, set()).add(row.id)
    return sorted(len(m) for m in members.values())


@pytest.mark.parametrize("extra, sizes", [([], []), (["b" * 9 + "cdefghijklmnopqrstuvwxyz0123456789 first", "b" * 9 + "cdefghijklmnopqrstuvwxyz0123456789 firsts"], [2])])
def test_few_units_of_a_key_are_settled_by_direct_comparison(spark, monkeypatch, extra, sizes):
    def unneeded(*_):
        raise AssertionError("compared by rarest elements")

    monkeypatch.setattr(similar, "_refined", unneeded)
    assert groups_of(spark, ["one line about the weather", "quite another sentence", *extra]) == sizes


def test_links_to_smallest_members_need_no_further_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df, cut=components.cut_lineage: written.append(1) or cut(df))
    stars = spark.createDataFrame([(1, 5), (1, 6), (9, 2), (None, 3), (4, 4)], "a long, b long")
    found = components.components(stars)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2), (5, 1), (6, 1), (9, 2)] and len(written) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (55, 60)], "a long, b long")
    found = dict(map(tuple, components.components(chain).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in (50, 55, 60)}
