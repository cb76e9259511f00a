"""The corpus operators against direct versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from voltwatch.llm import (decontamination, license_scan, line_rules, near_duplicates, packing, personal_data,
                           quality_model, secret_scan, sharding, storage, toxicity)
from voltwatch.llm.spans import written

SCHEMA = "doc_id long, text string, spans string, id string, n long"
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "."]) for _ in range(n))


# Made-up texts: the personal data, keys and passwords in them belong to nobody.
TEXTS = [
    None, "", " \n ", "x", "é" * 40, prose(1, 300), prose(1, 300), prose(1, 300) + " new end", prose(2, 30000),
    "mail a.b@mail.example.com, or c@d.e%f@g.hh; call +1 (555) 010-0199 or +12 now", "hosts 10.0.0.1.5.6.7.8 and 256.1.1.1 and 001.2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112; IBAN GB82 WEST 1234 5698 7654 32", "ssn 078-05-1120 for social security",
    "Password: 'hunter2hunter2' token=abc api_key = \"ABCDEF123\" AKIA" + "Z" * 16 + " AKIAZZ " + "0a" * 15 + " é" + "f" * 24,
    "user: alice at https://host.example.com/login with Zx81aQ0pLmN4vB7cR2tY6uI", "Zx81aQ0pLmN4vB7cR2tY6uI alone " + prose(3, 60),
    "Released under the MIT License.\nmit  license mit-license limit license", "the GNU General Public License, version 3; Apache\nLicense",
    "Licensed under the Apache License, Version 2.0", "a b c a b c a b c", "line one here.\nline one here.\n\nline one here.\n" + prose(4, 80),
    "### $$$ %% && | < > " * 30, "THE!! " * 70, "nul \x00 byte\x0bword", "1 2 " * 4000 + "@" * 50, "a@" * 3000,
    "card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "card 4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", "column", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def of_kind(kind):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def rows_of(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_personal_data_equals_direct_search(docs, empty):
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(docs)
    counts = [of_kind(k) for k in base]
    text = F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256)
    assert rows_of(found, *counts, text) == {i: plain.personal_data(t) for i, t in enumerate(TEXTS)}
    kinds = {r.kind for r in found.select(F.explode("spans.kind").alias("kind")).collect()}
    assert {"iban", "ssn"} <= kinds
    assert personal_data.find_personal_data(empty).count() == 0


def test_bank_numbers_end_where_their_country_says(spark):
    # Made-up payment lines around the sample numbers of the standard.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    texts = [f"Pay to {n}{after}" for n in numbers for after in ("", " BIC COBADEFFXXX", " EUR", " 1500 EUR", ", or", f" {numbers[0]} A")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(personal_data.find_personal_data(docs), F.expr("transform(filter(spans, s -> s.kind = 'iban'), s -> s.text)"))
    assert got == {i: ([numbers[i // 6]] + [numbers[0]] * (i % 6 == 5),) for i in range(len(texts))}


def test_secrets_equal_direct_search_and_parts_need_each_other(docs, empty):
    found = secret_scan.find_secrets(docs)
    strong = list(secret_scan.STRONG)
    counts = [of_kind(k) for k in strong]
    text = F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(strong))), 256)
    assert rows_of(found, *counts, text) == {i: plain.secrets(t) for i, t in enumerate(TEXTS)}
    kinds = rows_of(found, "spans.kind")
    together, alone = (next(i for i, t in enumerate(TEXTS) if t and t.startswith(x)) for x in ("user: alice", "Zx81"))
    assert set(kinds[together][0]) == {"identifier", "endpoint", "opaque"} and kinds[alone][0] == []
    left = secret_scan.redacted(docs, found)
    assert left.columns == docs.columns and left.count() == len(TEXTS)
    assert not left.where(F.col("text").contains("hunter2")).count()
    assert secret_scan.find_secrets(empty).count() == 0


def test_licences_equal_direct_search(docs, empty):
    found = license_scan.find_licenses(docs)
    got = rows_of(found, "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ","))
    assert got == {i: plain.license_names(t) for i, t in enumerate(TEXTS)}
    labels = rows_of(found, "labels")
    assert labels[TEXTS.index("Licensed under the Apache License, Version 2.0")][0] == ["apache", "apache-2.0"]
    assert license_scan.find_licenses(empty).count() == 0


def test_licence_notices_need_their_name_and_stand_together(spark):
    apart = "It was released last year. " + prose(7, 12) + " under the bridge " + prose(8, 12) + " MIT students " + prose(9, 12) + " a license"
    gpl = "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version "
    expected = {
        "Released under the Apache License": (["apache"], 0.5), apart: ([], 0.0),
        f"{prose(7, 70)} Released under the MIT License. {prose(8, 70)}": (["mit", "mit-notice"], 1.0),
        "Licensed under the MIT License": (["mit", "mit-notice"], 0.8),
        "This work is licensed under the GNU General Public License, version 2": (["gpl"], 0.5),
        f"You can redistribute it and/or {gpl}3 of the License": (["gpl", "gpl-3.0"], 1.0),
        f"You can redistribute it and/or {gpl}2 of the License": (["gpl"], 0.5),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert rows_of(license_scan.find_licenses(docs), "labels", "score") == dict(enumerate(expected.values()))


def test_licence_notices_equal_search_over_all_runs(spark):
    def directly(text):
        words, found = text.lower().split(), set()
        for label, notices in license_scan.TEMPLATES.items():
            for notice in map(str.split, (re.sub("[^a-z0-9]+", " ", n.lower()) for n in notices)):
                runs = [set(words[i:i + len(notice)]) for i in range(max(len(words) - len(notice), 0) + 1)]
                if any(license_scan.NAMING & set(notice) <= run and len(run & set(notice)) >= 0.8 * len(set(notice)) for run in runs):
                    found.add(label)
        return found

    # Made-up texts: notices with words taken out, put in and moved.
    rng = random.Random(5)
    notices = [re.sub("[^A-Za-z0-9]+", " ", n) for label, texts in license_scan.TEMPLATES.items() if label[:3] != "cc-" for n in texts]
    texts = ["The MIT patents are under license"]
    for notice in notices * 12:
        words = notice.split()
        for _ in range(rng.randrange(len(words) // 2 + 1)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([[], [rng.choice(WORDS)], [rng.choice(words)]])
            words = words or ["license"]
        texts.append(f"{prose(1, 9).replace('.', '')} {' '.join(words)} elm" if rng.random() < 0.5 else " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(license_scan.find_licenses(docs), F.array_except("labels", F.array(*map(F.lit, license_scan.NAMES.values()))))
    expected = {i: directly(t) for i, t in enumerate(texts)}
    assert {i: set(x[0]) for i, x in got.items()} == expected
    assert not expected[0] and 20 < sum(map(bool, expected.values())) < len(texts) - 10


def test_licence_scan_reads_each_text_once(spark, scratch_dir):
    notice, commons = "Licensed under the MIT License", "A creative work, CC BY-SA 4.0"
    rows = [(1, notice), (1, "no word of it"), (None, notice), (None, notice), (None, commons), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/texts")
    found = license_scan.find_licenses(spark.read.parquet(f"{scratch_dir}/texts"))
    mit = ["mit", "mit-notice"]
    expected = [(1, 5, 1, mit, 0.8), (1, 4, 0, [], 0.0), *[(None, 5, 1, mit, 0.8)] * 2, (None, 8, 0, ["cc-by-sa"], 1.0), (2, 0, 0, [], 0.0), (3, 0, 0, [], 0.0)]
    got = [tuple(r) for r in found.select("doc_id", "n_words", "n_base", "labels", "score").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    # What joins names and notices starts from the stored words.
    assert not [file for file in found.inputFiles() if f"{scratch_dir}/texts" in file]


def test_creative_commons_notices_tell_their_conditions(spark):
    names = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
             "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivs"}
    notices = [(f"{prose(7, 40)} {notice}. {prose(8, 40)}", [f"cc-{code}"]) for code, name in names.items() for notice in (
        f"Licensed under CC {code.upper()} 4.0", f"Released under a CC-{code.upper()} license", f"© 2020 Example, CC {code.upper()} 3.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
        f"available under the Creative\nCommons {name.replace('-', ' ')} License",
        f"see https://creativecommons.org/licenses/{code}/4.0/")]
    notices += [("A cc by mail, under attribution of the commons", []), ("Code under CC BY 4.0, data under CC BY-SA 4.0", ["cc-by", "cc-by-sa"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(notices)], "doc_id long, text string")
    assert rows_of(license_scan.find_licenses(docs), "labels") == {i: (x,) for i, (_, x) in enumerate(notices)}


def test_line_rules_equal_direct_counts(docs, empty):
    found = line_rules.clean_lines(docs)
    got = rows_of(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain.line_counts(t) for i, t in enumerate(TEXTS)}
    kept = rows_of(found, "kept")
    assert kept[5][0] and not kept[TEXTS.index("THE!! " * 70)][0] and not kept[0][0]
    assert line_rules.clean_lines(empty).count() == 0


def test_boilerplate_fails_short_lines_and_not_long_ones_that_mention_it(spark):
    long = f"{prose(5, 90)} and the terms of use and the Privacy Policy say so {prose(6, 90)}."
    furniture = ["© 2020 Example. All rights reserved.", "Read our privacy policy and terms of use."]
    rows = spark.createDataFrame([(1, long), (2, "\n".join([furniture[0], long, furniture[1]]))], "doc_id long, text string")
    assert rows_of(line_rules.clean_lines(rows), "clean_text", "kept") == {1: (long, True), 2: (long, True)}


def test_near_duplicates_equal_full_comparison(spark, empty):
    rng = random.Random(7)
    texts = dict(enumerate(TEXTS[:20]))
    base = prose(9, 150).split()
    for i in range(100, 180):  # copies that are changed a little or too much
        copy = list(base)
        for _ in range(rng.randrange(25)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS) + str(rng.randrange(50))
        texts[i] = " ".join(copy)
    rows = spark.createDataFrame([(i, t, "", "", 0) for i, t in texts.items()], SCHEMA)
    for shingle in (2, 5):
        got = rows_of(near_duplicates.find_near_duplicates(rows, shingle), "n_shingles", "component_id")
        assert got == plain.near_groups(texts.items(), shingle)
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_whole_sets_are_moved_only_for_close_documents(spark, monkeypatch):
    sizes = {}

    def recorded(df, name):
        table = storage.stored(df, name)
        sizes.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "stored", recorded)
    # Made-up texts with 90 common words and 55 of their own: alike enough to meet in buckets, but not to be linked.
    texts = [" ".join([*(f"common{k}" for k in range(90)), *(f"own{i}x{k}" for k in range(55))]) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(rows, shingle=1).where("kept").count() == 40
    assert sizes["buckets"][0] > 40 and sizes["close"] == [0, 0]


def test_signatures_do_not_depend_on_how_many_hashes_are_made_at_once(spark, monkeypatch):
    rows = spark.createDataFrame(list(enumerate([*TEXTS[:9], "two words"])), "doc_id long, text string")
    found = []
    for at_once in (1, near_duplicates.HASHES, 1 << 24):
        monkeypatch.setattr(near_duplicates, "HASHES", at_once)
        signed = near_duplicates.signatures(rows, 2, "doc_id", "text", full=True)
        found.append({r.id: r.signature and bytes(r.signature) for r in signed.collect()})
    assert found[0] == found[1] == found[2] and {len(x) for x in found[0].values() if x} == {500}


def test_buckets_are_counted_once_before_their_nodes_are_compared(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        if name == "close":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return storage.stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", recorded)
    rows = spark.createDataFrame([(i, prose(300, 80) + f" end{i}") for i in range(4)], "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(rows).where("kept").count() == 1
    # Buckets with their counts, for either side of a comparison, and the signatures.
    assert sum("Join " in line for line in plans[1].splitlines()) == 3


def test_texts_of_documents_without_a_near_copy_are_not_moved(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        if name == "sets":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return storage.stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", recorded)
    texts = [*(prose(i, 80) for i in range(200, 220)), prose(200, 80) + " end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = near_duplicates.find_near_duplicates(rows)
        assert [r.doc_id for r in found.where("not kept").collect()] == [20]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plans[0].splitlines() if "Join " in line]
    assert joins and all("strategy=broadcast" in line for line in joins)


def test_benchmark_text_equals_direct_search(spark, docs, empty):
    passage = " ".join(TEXTS[8].split()[500:530])
    items = [(1, passage), (20, "yews"), (3, None), (4, ""), (5, passage.upper()), (6, prose(99, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_text(docs, benchmark, clean=True)
    got = rows_of(found, "n_words", "n_hit", F.size("items"), F.sha2(F.array_join("items", ","), 256))
    assert got == plain.benchmark_hits(enumerate(TEXTS), items)
    assert passage not in rows_of(found, "clean_text")[8][0]
    assert decontamination.find_benchmark_text(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_places_every_token_once(docs, empty):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, vocabulary, capacity=64, keep_ids=True).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64
    encoding = packing._encoding(vocabulary)
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = [int.from_bytes(b[j:j + 4], "little") for b in own.ids for j in range(0, len(b), 4)]
        assert ids.pop() == packing.END and encoding.decode(ids) == (TEXTS[i] or "")
        assert (own.length.iloc[1:] == 64).all()
    assert packing.pack(empty, vocabulary).count() == 0


def test_tokens_equal_those_of_the_tokenizer_file(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made-up texts with the mark that ends a text inside them.
    texts = ["one text<|endoftext|>another", "<|endoftext|>", "a  <|endoftext|>  \n b<|endoftext|><|endoftext|>", "<|endoftext|", *TEXTS[3:8]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), keep_ids=True).collect()
    got = {r.doc_id: [int.from_bytes(r.ids[j:j + 4], "little") for j in range(0, len(r.ids), 4)] for r in rows}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END] for i, t in enumerate(texts)}


def test_packing_plan_uses_every_length():
    plans = packing.plan({10: 3, 7: 4, 5: 2, 3: 9, 1: 1}, 10)
    used = [n for times, chosen in plans for n in chosen * times]
    assert sorted(used) == sorted([10] * 3 + [7] * 4 + [5] * 2 + [3] * 9 + [1])
    assert sum(times for times, _ in plans) == 10


def test_shards_are_even_and_gapless(spark, empty):
    texts = [(i, "same text" if i % 3 == 0 else prose(i, i % 40), "", "", 0) for i in range(900)] + [(None, None, "", "", 0)] * 2
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.shard_evenly(spark.createDataFrame(texts, SCHEMA), 6, size, range_bytes=4000).toPandas()
    assert len(placed) == len(texts)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * placed["size"].max()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.shard_evenly(empty, 6, size).count() == 0


def test_text_statistics_equal_direct_counts(docs):
    patterns = {
        "symbols": r"[#*$%&|<>@\\^~=_]", "shouts": r"!!|\?\?", "capitals": "[A-ZÀ-ÖØ-Þ]{2,}", "stops": "[.!?]", "commas": "[,;:]", "lines": "\n",
        "short_words": r"(?<!\S)\S{1,3}+(?=\s)", "repeats": r"(?<!\S)(\S++)\s++\1(?=\s)", "digits": "[0-9]+"}

    def directly(text):
        words = len(re.findall(r"\s+", text, re.ASCII)) + 1
        counts = [len(re.findall(pattern, text, re.ASCII)) for pattern in patterns.values()]
        return tuple(pytest.approx(math.log(x)) for x in (words + 1, (len(text) + 1) / words, *((n + 0.5) / (words + 1) for n in counts)))

    columns = quality_model.statistics(F.coalesce("text", F.lit("")))
    found = docs.select("doc_id", *[columns[k].alias(k) for k in ("length", "word_length", *patterns)])
    assert rows_of(found, *found.columns[1:]) == {i: directly(t or "") for i, t in enumerate(TEXTS)}
    # Seven patterns look at the marks only, not at all of the text.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(regexp_replace(") == 7


def test_scores_tell_held_out_classes_apart(spark, docs, empty):
    # Invented texts: every third one is junk, and every fourth one holds invented words of abuse.
    texts = [(i, prose(i, 80).replace(".", ".***" if i % 3 == 0 else ".") + (" grumblefoot snorkwit" * 3 if i % 4 == 0 else ""), "", "", 0)
             for i in range(240)]
    rows = spark.createDataFrame(texts, SCHEMA)
    labels = rows.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    for score, name in ((quality_model.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = score(rows, labels, F.col("doc_id") < 160).where("doc_id >= 160").join(labels, "doc_id")
        assert got.where(F.col("predicted") == F.col(name)).count() >= 72
        odd = score(docs, labels, F.col("doc_id") < 160)
        assert odd.where("score between 0 and 1").count() == len(TEXTS)
        assert score(empty, labels.limit(0), F.lit(True)).count() == 0
