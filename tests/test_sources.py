"""Readers of files delivered outside the warehouse."""

from __future__ import annotations

import os

from voltwatch.sources.tables import read_delimited, read_gazetteer


def test_gazetteer_csv_gets_place_ids_in_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "places.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Invented places for the test.
        f.write("Alpha,Beta ,Gamma,30.5,114.1,North\nDelta,Epsilon,Zeta,31.0,115.0,South\n")
    got = read_gazetteer(spark, path).orderBy("place_id").collect()
    assert [(r.city, r.lat, r.lon) for r in got] == [("Beta ", 30.5, 114.1), ("Epsilon", 31.0, 115.0)]
    assert got[0].place_id < got[1].place_id


def test_delimited_lines_split_into_named_text_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "people.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ann\t31\nbo\t\n")
    got = read_delimited(spark, path, ["name", "age"], sep="\t").collect()
    assert [(r.name, r.age) for r in got] == [("ann", "31"), ("bo", None)]
