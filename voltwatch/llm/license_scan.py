"""Licence notices in texts: an exact set-similarity join of text blocks with notice templates.

A block matches a template if it holds at least a given share of the template's
words, among them those that name the licence.  Each text is split into words
once; only one that holds enough of a template's words anywhere is looked at
again.  Words are ranked: names first, then by how many documents have them.  A
matching block must hold the name, or one of the template's rarest words (its
prefix) if it has none, and must have enough words left after the first shared
one; only blocks that pass these filters are compared in full.  Blocks lie
around such a word and are as long as the template on either side; in those
left, one run of the template's length must hold the share.  Short licence names
are counted in the same texts as exact phrases.
"""

from __future__ import annotations

from itertools import permutations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored

#: What lies between words: ASCII characters other than letters and digits, each by itself, as Java looks these up faster than ranges.
_BETWEEN = "".join(rf"\x{b:02X}" for b in range(128) if not chr(b).isalnum())
#: A character of a word, and one between words.
WORD, GAP = f"[^{_BETWEEN}]", f"[{_BETWEEN}]"
#: Licence names and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices as they stand in files and on pages, by label.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "mit-notice": ["Released under the MIT License",
                   "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                   "documentation files, to deal in the Software without restriction"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                "Free Software Foundation, either version 3 of the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
}
#: Conditions of Creative Commons licences, as written in short and long names, and the licences that combine them.
CONDITIONS = {"nc": f"(?:nc|non{GAP}?commercial)", "nd": f"(?:nd|no{GAP}?deriv(?:ative)?s)", "sa": f"(?:sa|share{GAP}?alike)"}
COMMONS = ["by-nc-sa", "by-nc-nd", "by-nc", "by-nd", "by-sa", "by"]
#: Words of which one begins each name of such a licence.
COMMONS_WORDS = ["cc", "creative", "creativecommons"]
#: Their notices; the licence's name counts as one word, such as ccbync, however it is written.
TEMPLATES |= {f"cc-{code}": [text.format("cc" + code.replace("-", "")) for text in [
    "This work is licensed under a {} 4.0 International License", "Licensed under {} 4.0", "under {}", "under a {}", "under the {}",
    *[f"{{}} {version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]]] for code in COMMONS}
#: Words that tell a licence from others; a block must hold all that its template has.
NAMING = {"apache", "mit", "gnu", "3", *["cc" + code.replace("-", "") for code in COMMONS]}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.8


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_words``, counts and places of names, ``labels`` and ``score``.

    ``n_base`` counts the places of licence names; ``first_word`` and ``last_word``
    are the smallest and largest number of their first words, from 0.
    ``base_labels`` come from names and ``labels`` from names and notices, both
    as sorted arrays.  ``score`` is the largest share of a template found, or
    0.5 for a text with only a name, else 0.  A null or empty text has no words.
    Null or repeated ids and repeated rows are treated like any other row;
    further columns are ignored.
    """
    templates = [(label, _words(text)) for label, texts in TEMPLATES.items() for text in texts]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = stored(_scanned(rows, templates, containment), "licence-words")
    matches = _matches(scanned, templates, containment)
    same = F.col("n.id").eqNullSafe(F.col("m.id")) & (F.col("n.text_key") == F.col("m.text_key"))
    none = F.expr("cast(array() as array<string>)")
    return scanned.alias("n").join(matches.alias("m"), same, "left").select(
        F.col("n.id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("found", none))).alias("labels"),
        F.coalesce("share", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"))


def _scanned(rows: DataFrame, templates: list[tuple[str, list[str]]], containment: float) -> DataFrame:
    """Counts and places of names, the template words ``held`` and, if these may make a notice, ``all`` words in order."""
    split = lambda text: F.split(F.lower(text), f"{GAP}++")
    rows = rows.select("id", F.xxhash64("text").alias("text_key"), "text", split(F.col("text")).alias("words"))
    commons = F.arrays_overlap("words", F.array(*map(F.lit, COMMONS_WORDS)))
    rows = rows.select("*", F.when(commons, split(_commons_named(F.col("text")))).otherwise(F.col("words")).alias("all"))
    known = sorted({w for _, words in templates for w in words})
    rows = _names(rows).withColumn("held", F.array_intersect("all", F.array(*map(F.lit, known))))
    literal = lambda words: F.array(*map(F.lit, words)).cast("array<string>")
    needs = F.array(*[F.struct(literal(sorted(NAMING & set(words))).alias("names"), literal(sorted(set(words))).alias("words"),
                               F.lit(_need(words, containment)).alias("need")) for _, words in templates])
    possible = F.exists(needs, lambda t: F.forall(t["names"], lambda name: F.array_contains("held", name))
                        & (F.size(F.array_intersect(t["words"], F.col("held"))) >= t["need"]))
    return rows.withColumn("all", F.when(possible, F.col("all")))


def _names(rows: DataFrame) -> DataFrame:
    """Counts of words and names; the words before the first and after the last name tell where these are."""
    pattern = f"(?<!{WORD})(?i:" + "|".join(n.replace(" ", f"{GAP}++") for n in NAMES) + f")(?!{WORD})"
    count = lambda words: F.size(F.array_remove(words, "")).cast("long")  # a gap at either end leaves an empty one
    words = lambda text: count(F.split(text, f"{GAP}++"))
    found = F.when(F.array_contains("words", "license"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = rows.select("id", "text_key", "text", "all", count(F.col("words")).alias("n_words"),
                       F.coalesce(found, F.expr("cast(array() as array<string>)")).alias("names"))
    around = F.when(F.size("names") > 0, F.split("text", pattern, -1))
    rows = rows.select("id", "text_key", "all", "n_words", "names", around.alias("around"))
    labels = F.transform("names", lambda n: F.coalesce(*[
        F.when(n.rlike(f"^(?i:{name.split()[0]})"), F.lit(label)) for name, label in NAMES.items()]))
    return rows.select(
        "id", "text_key", "all", "n_words", F.size("names").cast("long").alias("n_base"),
        words(F.get("around", F.lit(0))).alias("first_word"),
        (F.col("n_words") - words(F.element_at("around", -1)) - words(F.try_element_at("names", F.lit(-1)))).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base_labels"))


def _matches(scanned: DataFrame, templates: list[tuple[str, list[str]]], containment: float) -> DataFrame:
    """By id and text: labels of the templates found and the largest share of one."""
    known = sorted({w for _, words in templates for w in words})
    # How many documents have each template word: as many rows as the templates have words.
    often = {r["word"]: r["count"] for r in scanned.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    ranked = sorted(known, key=lambda w: (w not in NAMING, often.get(w, 0), w))
    index = []
    for label, text in templates:
        words = sorted(set(text), key=ranked.index)
        names = [w for w in words if w in NAMING]
        need = _need(text, containment)
        # A block without any of these words holds fewer than needed, or not the name, which comes first.
        index += [(w, label, words, names, need, len(text)) for w in words[:1 if names else len(words) - need + 1]]
    prefix = sorted({x[0] for x in index})
    table = scanned.sparkSession.createDataFrame(
        index, "word string, label string, words array<string>, names array<string>, need int, length int")
    places = scanned.where("all is not null").select("id", "text_key", "all", F.posexplode("all").alias("place", "word")).where(
        F.col("word").isin(prefix))
    # Every run of the template's length that holds the word lies in the block around it.
    block = F.expr("slice(all, greatest(place - length + 1, 0) + 1, least(place, length - 1) + length)")
    pairs = places.join(F.broadcast(table), "word").select(  # a few rows for each template
        "id", "text_key", "word", "label", "words", "names", "need", "length", block.alias("near")
    ).withColumn("block", F.array_intersect(F.array(*map(F.lit, ranked)), "near"))
    # Both sides are in the order of ranks: all that they share lies from the first shared word on.
    pairs = pairs.where((F.size("block") - F.array_position("block", F.col("word")) + 1 >= F.col("need"))
                        & (F.size(F.array_except("names", "block")) == 0))
    pairs = pairs.where(F.size(F.array_intersect("block", "words")) >= F.col("need"))
    # A notice stands in one run of its length; words scattered over the block don't make one.
    held = F.expr("""array_max(transform(sequence(1, greatest(size(near) - length, 0) + 1), start -> if(
        size(array_except(names, slice(near, start, length))) = 0, size(array_intersect(words, slice(near, start, length))), 0)))""")
    return (pairs.withColumn("held", held).where("held >= need").withColumn("share", F.col("held") / F.size("words"))
            .groupBy("id", "text_key").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))


def _commons_named(text: Column) -> Column:
    """The text with each name of a Creative Commons licence as one word."""
    commons = f"creative{GAP}?commons"
    any_case = f"(?i:(?:cc|{commons}(?:{GAP}org{GAP}licenses)?){GAP}++(?:by|attribution))"
    # Without a condition, "by" may be an ordinary word, as in "cc by mail".
    plain = f"(?:(?:CC|(?i:{commons})){GAP}++BY|(?i:cc-by|{commons}[.]org/licenses/by|(?:cc|{commons}){GAP}++attribution))"
    named = text
    for code in COMMONS:  # those with more conditions come first
        orders = [f"{GAP}++".join(["", *[CONDITIONS[c] for c in order]]) for order in permutations(code.split("-")[1:])]
        pattern = plain if code == "by" else f"{any_case}(?i:{'|'.join(orders)})"
        named = F.regexp_replace(named, f"(?<!{WORD}){pattern}(?!{WORD})", f"cc{code.replace('-', '')}")
    return F.when(text.rlike(f"(?<!{WORD}){any_case}(?!{WORD})"), named).otherwise(text)


def _need(words: list[str], containment: float) -> int:
    """How many of a template's distinct words a match holds at least."""
    return ceil(containment * len(set(words)) - 1e-9)


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()
