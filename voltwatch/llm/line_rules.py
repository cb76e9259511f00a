"""Quality rules that clean a document line by line before they judge it as a whole.

Punctuation, navigation and boilerplate rules are applied to each line.  Lines
that fail go; a document that loses too much of its text goes too.  Everything
is a column expression on the row itself, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A document needs so many words, and may repeat at most this share of them in three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A line fails with more symbols or marks like "!!" than this share of its words.
MOST_SYMBOLS = 0.3
#: A line fails if more than this share of its words is in capitals only, from SHOUT_WORDS words on.
MOST_CAPITALS, SHOUT_WORDS = 0.7, 4
#: Lines without an end mark fail if they are shorter than this many words, such as menu entries.
MENU_WORDS = 4
#: Phrases of pages' furniture, in any case.
BOILERPLATE = ["all rights reserved", "cookie policy", "accept cookies", "privacy policy", "terms of use",
               "terms of service", "javascript is disabled", "enable javascript", "subscribe to our",
               "sign up for our", "share on facebook", "share on twitter", "click here to", "skip to content",
               "skip to main content", "lorem ipsum"]
#: A line fails if such phrases make up at least this share of its words; longer lines only mention them.
LEAST_BOILERPLATE = 0.25
#: A document goes if less than this share of its characters is left.
LEAST_LEFT = 0.5


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``clean_text``, counts and ``kept``.

    ``clean_text`` holds the lines that pass; ``kept`` tells whether the document
    passes.  A null text counts as empty, and an empty one fails for lack of
    words.  Blank lines pass.  Repeated lines count from the second one on.
    Null or repeated ids and repeated rows are treated like any other row;
    further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The words are read twice below, so that they are split once and not within a lambda.
    rows = rows.select("id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                       F.split("text", "\n", -1).alias("lines"))
    rows = rows.select(
        "id", "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _symbols(F.col("text")).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("full"),
        F.filter("lines", _passes).alias("good"), _windows().alias("windows"))
    # Only texts in which a window returns are sorted to find which words it covers.
    ordered = F.expr("sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))")
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    repeats = F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(_covered())
    good = F.when(_mentions(F.col("text")), F.filter("good", lambda x: ~_furniture(x))).otherwise(F.col("good"))
    rows = rows.select(
        "id", "text", "n_words", "word_chars", "n_symbols",
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.array_join(good, "\n").alias("clean_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.char_length("clean_text") >= LEAST_LEFT * F.char_length("text")
    return rows.select(F.col("id").alias(id_col), "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", failed.alias("base_failed"), (~failed & left).alias("kept"))


def _symbols(text: Column) -> Column:
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
                  ).otherwise(0)


def _passes(line: Column) -> Column:
    """The rules for one line; quick looks decide whether anything must be counted."""
    words = F.size(F.split(F.trim(line), r"[\x20\x09-\x0D]+"))
    marks = _symbols(line) + F.size(F.split(line, "!!", -1)) - 1
    capitals = F.regexp_count(line, F.lit(r"(?<!\S)[^\p{Ll}\s]*+(?<=\p{Lu}\p{P}{0,3})(?!\S)"))
    menu = (line.rlike(rf"^\s*+(?:\S++\s++){{0,{MENU_WORDS - 2}}}\S*+\s*+$")
            & ~line.rlike(r"""[.!?…:;"')\]»”]\s*$"""))
    return (line.rlike(r"^\s*+$")
            | (~menu & (~line.rlike(f"[{SYMBOLS}]|!!") | (marks <= MOST_SYMBOLS * words))
               & (~line.rlike(r"\p{Lu}{2}") | (words < SHOUT_WORDS) | (capitals <= MOST_CAPITALS * words))))


def _mentions(text: Column) -> Column:
    text = F.lower(text)
    return reduce(or_, [text.contains(phrase) for phrase in BOILERPLATE])


def _furniture(line: Column) -> Column:
    """Whether boilerplate phrases, counted by their words, are a large share of the line."""
    by_length = {}
    for phrase in BOILERPLATE:
        by_length.setdefault(len(phrase.split()), []).append(phrase)
    covered = reduce(add, [n * F.regexp_count(F.lower(line), F.lit("|".join(phrases))) for n, phrases in by_length.items()])
    return _mentions(line) & (covered >= LEAST_BOILERPLATE * F.regexp_count(line, F.lit(WORD)))


def _windows() -> Column:
    """A 64-bit hash of each three-word window."""
    return F.expr("""if(size(words) < 3, cast(array() as array<bigint>), zip_with(
        zip_with(slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2), (a, b) -> xxhash64(a, b)),
        slice(words, 3, size(words) - 2), (ab, c) -> xxhash64(ab, c)))""")


def _covered() -> Column:
    """Words in windows that occur more than once: sorted by hash, these have an equal neighbour."""
    return F.expr("""size(array_distinct(flatten(transform(
        filter(zip_with(ordered, zip_with(array_insert(ordered, 1, null), array_append(slice(ordered, 2, size(ordered)), null),
                                          (p, n) -> struct(p.h as p, n.h as n)),
                        (x, y) -> struct(x.i as i, coalesce(x.h = y.p, false) or coalesce(x.h = y.n, false) as twice)),
               x -> x.twice),
        x -> array(x.i, x.i + 1, x.i + 2)))))""")
