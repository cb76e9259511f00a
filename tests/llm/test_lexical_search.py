"""Ranked search against scoring every pair, on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

from tests.llm import plain
from tests.llm.test_operators import TEXTS, prose
from voltwatch.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, score string, row int", "item_id string, text string, rank int"


def ranked(spark, docs, items, **settings):
    left = spark.createDataFrame([(*d, "other", 1) for d in docs], DOCS).repartition(3)
    right = spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    found = lexical_search.rank_documents(left, right, **settings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("group", [lexical_search.GROUP_IMPACTS, 300])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, group):
    monkeypatch.setattr(lexical_search, "GROUP_IMPACTS", group)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 40 if group == 300 else 500_000)
    monkeypatch.setattr(lexical_search, "STEPS", (4, 16))
    rng = random.Random(5)
    docs = list(enumerate(TEXTS)) + [(100 + i, prose(i % 90, rng.randrange(1, 200)) + f" rare{i % 40}") for i in range(300)]
    docs += [(None, prose(3, 50)), (None, None), (7, prose(3, 50)), (7, prose(3, 50))]
    items = [("a", "Rare3 RARE3 rare4 ash"), ("b", prose(7, 60)), ("b", "rare9"), (None, "oak"), ("c", None), ("d", "nowhere"), ("e", " ".join(w or "" for w in TEXTS[5:8]))]
    want = plain.best_documents(docs, items)
    assert ranked(spark, docs, items) == sorted(want, key=str)
    assert ranked(spark, docs, items, best=2) == sorted([w for w in want if w[1] <= 2], key=str)


def test_empty_tables(spark):
    some = [(1, "ash")]
    assert ranked(spark, [], [("a", "ash")]) == ranked(spark, some, []) == ranked(spark, [(1, None)], [("a", "ash")]) == []
