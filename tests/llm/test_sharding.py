"""Groups of equal texts in shards, where ranges are too full."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from voltwatch.llm import sharding


@pytest.mark.parametrize("range_bytes", [400, 1 << 25])
def test_equal_texts_stay_together(spark, range_bytes):
    # A third of the rows share one text.
    texts = ["the same text"] * 600 + [f"text {i % 300}" for i in range(1200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_evenly(docs, 6, F.lit(10).cast("long"), range_bytes=range_bytes).collect()
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: plain.checksum(t) for i, t in enumerate(texts)}
    shards, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r.shard].append(r.slot)
        groups[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 2
    # Only a group at the end of a shard is cut; the large one reaches over two ends or three.
    assert sum(len(g) - 1 for g in groups.values()) <= 5
