"""Stages of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicate_stage_keeps_one_row_of_each_group_whatever_its_id(spark):
    first, second, third, fourth = (prose(i, 120) for i in range(40, 44))
    rows = [(None, first), (None, second), (7, third), (7, third), (7, third + " end"), (9, fourth), (8, fourth), (None, fourth)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)
    left = corpus_pipeline.near_duplicate_removal(spark, docs, "")
    assert left.columns == corpus_pipeline.COLUMNS
    got = [(r.doc_id, r.text.removesuffix(" end")) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(None, first), (None, second), (7, third), (8, fourth)], key=str)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def texts(df):
    assert df.columns == corpus_pipeline.COLUMNS
    assert all((r.n_chars or 0) == len(r.text or "") for r in df.collect())
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_stage_drops_lines_and_documents(spark):
    good = "\n".join(prose(i, 40).capitalize() + "." for i in range(8))
    rows = [(1, good), (None, good), (1, good), (2, good + "\nHome | About | Contact"), (3, None), (4, ""), (5, "too short")]
    left = texts(corpus_pipeline.quality_rules(spark, documents(spark, rows), ""))
    assert [i for i, _ in left] == [1, 1, 2, None]
    assert all("Contact" not in text for _, text in left)
    assert corpus_pipeline.quality_rules(spark, documents(spark, rows).limit(0), "").count() == 0


def test_decontamination_stage_cuts_benchmark_passages(spark, scratch_dir):
    item, own = prose(70, 30), prose(71, 200)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"{own} {item} {own}"), (None, own), (2, item), (2, None)]
    left = dict(texts(corpus_pipeline.benchmark_decontamination(spark, documents(spark, rows), scratch_dir)))
    assert set(left) == {1, None, 2} and left[None] == own and not left[2]
    assert item not in left[1] and len(left[1]) >= 2 * len(own)


def test_secret_stage_masks_and_keeps_every_row(spark):
    # The passwords are made up for the test.
    rows = [(1, "password: hunter2hunter2 and more"), (None, "password: hunter2hunter2"), (1, "plain"), (1, "plain"), (2, None)]
    left = texts(corpus_pipeline.secret_removal(spark, documents(spark, rows), ""))
    assert left == sorted([(1, "[secret] and more"), (None, "[secret]"), (1, "plain"), (1, "plain"), (2, None)], key=str)


def test_packing_stage_returns_all_tokens(spark):
    import os

    import pytest
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, prose(1, 3000)), (2, None), (None, ""), (3, "a" + " " * 1_200_000 + "\n" * 1_200_000 + "b")]
    got = {}
    for r in sorted(corpus_pipeline.sequence_packing(spark, documents(spark, rows), "").collect(), key=lambda r: r.piece):
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 1024
        got[r.doc_id] = got.get(r.doc_id, b"") + r.ids
    for i, text in rows:
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == b"".join(t.to_bytes(4, "little") for t in want)
