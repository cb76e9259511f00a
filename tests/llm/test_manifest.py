"""The Merkle manifest against sorted lists, with odd ids and groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from voltwatch.llm import manifest

SCHEMA = "doc_id long, source string, text string, leaf string, at long"


def proofs(df):
    found = manifest.build_manifest(df, manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text")),
                                    altered=manifest.digest(F.lit("altered")))
    rows = found.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("again"),
                        manifest.folded(F.col("altered"), F.col("path")).alias("wrong")).collect()
    assert all(r.again == r.root != r.wrong for r in rows)
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in rows), key=str)


@pytest.mark.parametrize("name,ids", {
    "dense": range(700), "one": [5], "sixteen": range(16), "seventeen": range(17),
    "wide": [random.Random(i).randrange(-2**63, 2**63) for i in range(400)],
    "ends": [-2**63, -1, 0, 63, 64, 2**63 - 1], "missing": [None] * 40 + [1, -2**63], "repeated": [7] * 300 + list(range(90)) * 2,
}.items())
def test_proofs_equal_those_of_sorted_lists(spark, name, ids):
    sources = [None, "", "a", "é", "z", "Z"]
    rows = [(i, "a" if n % 3 else sources[n % 6], None if n % 7 == 0 else f"text {n % 50}") for n, i in enumerate(ids)]
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(3)
    assert proofs(docs) == sorted(plain.manifest(rows), key=str)


def test_more_groups_than_a_run_holds_and_none(spark):
    rows = [(i, f"s{i % 300}", "x" * i) for i in range(330)]
    assert proofs(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)) == sorted(plain.manifest(rows), key=str)
    assert proofs(spark.createDataFrame([], SCHEMA)) == []
