"""Spans of pattern matches in a text, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches whose positions are added up in one go. Running sums append to an
#: array, which copies it, so long lists are summed block by block.
BLOCK = 256
#: Characters kept on either side of a match, for rules that read its context.
CONTEXT = 48

SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"


def with_spans(df: DataFrame, text: str, patterns: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add one array column for each pattern, holding its matches in ``text``.

    ``patterns`` maps the new column's name to a cheap condition that every
    text with a match fulfils, and a Java regular expression that never
    matches the empty string.  Matches are leftmost and don't overlap.
    ``start`` and ``end`` count code points from 0, ``end`` exclusive;
    ``before`` and ``after`` reach at most to the neighbouring matches.  A null
    text has no matches.
    """
    none = F.expr("cast(array() as array<struct<gap:string,hit:string,next:string>>)")
    rows, blocks, spans = {}, {}, {}
    for name, (guard, pattern) in patterns.items():
        gaps = F.split(F.col(text), pattern, -1)
        hits = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
        zipped = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(gaps) - 1).alias("gap"), hits.alias("hit"),
                              F.slice(gaps, F.lit(2), F.size(gaps) - 1).alias("next"))
        rows[f"__{name}_rows"] = F.when(guard, zipped).otherwise(none)
        blocks[f"__{name}_blocks"] = F.expr(f"""
            transform(sequence(0, int(greatest(size(`__{name}_rows`) - 1, 0) / {BLOCK})),
              b -> aggregate(slice(`__{name}_rows`, b * {BLOCK} + 1, {BLOCK}),
                named_struct('at', 0, 'out', cast(array() as array<{SPAN}>)),
                (a, x) -> named_struct(
                  'at', a.at + char_length(x.gap) + char_length(x.hit),
                  'out', array_append(a.out, named_struct(
                    'start', a.at + char_length(x.gap),
                    'end', a.at + char_length(x.gap) + char_length(x.hit), 'text', x.hit,
                    'before', right(x.gap, {CONTEXT}), 'after', left(x.next, {CONTEXT}))))))""")
        spans[name] = F.expr(f"""
            aggregate(`__{name}_blocks`,
              named_struct('at', 0, 'out', cast(array() as array<array<{SPAN}>>)),
              (a, b) -> named_struct('at', a.at + b.at, 'out', array_append(a.out,
                transform(b.out, s -> named_struct('start', s.start + a.at, 'end', s.end + a.at,
                  'text', s.text, 'before', s.before, 'after', s.after)))),
              a -> flatten(a.out))""")
    return (df.withColumns(rows).withColumns(blocks).withColumns(spans)
            .drop(*rows, *blocks))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
