"""Ordered per-vehicle windows that stay parallel when one vehicle is huge.

Most rules compare a frame with the frames before or after it, so the naive
plan is ``Window.partitionBy('vin').orderBy('ctime', 'seq')``.  That plan puts
a vehicle's whole history into one task: a test terminal or a replaying
gateway that sends a third of all frames would then sort a third of the data
on one core.

Here the history of a key that holds more than ``SKEW`` tasks' even share of
the rows is cut into *blocks* of about one share each.  The cuts are sampled
from the rows' whole order, so even frames that all carry the same time
spread over several tasks; every other key is a single block.  Windows then
run inside blocks, in parallel, and two small corrections make the results
exact:

* positions and running values (sums, last non-null value, ...) carry in
  from earlier blocks through a per-block summary, a table with one row per
  block;
* the few rows at block edges get their neighbours through an equi-join on
  (key, position), which is evenly spread because positions are unique.

When every key is a single block there is nothing to correct and the plan is
a plain per-key window.  Callers get plain columns (``rn``, lag/lead values,
running values) and never see the blocks.  All columns this module adds start
with ``_`` except the outputs the caller names.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.session import checkpoint_root

#: A key is cut when it holds more rows than this many tasks would with all rows spread evenly.
SKEW = 2
#: Rows sampled for each block when the cuts are chosen.
SAMPLED = 64

BLOCK = "_blk"
_IDX = "_i"
_CNT = "_c"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _cuts(df: DataFrame, key: list[str], order: Sequence[str], rows: int, tasks: int) -> DataFrame:
    """For each key to cut, the sorted ``_cuts`` at which its later blocks start.

    At most ``tasks / SKEW`` keys are cut, at fewer than 2 * ``tasks`` places
    in all, which bounds the result whatever the number of rows.
    """
    big = (df.where(F.expr(" and ".join(f"{k} is not null" for k in key))).groupBy(*key).count()
           .where(F.col("count") * tasks > SKEW * rows)
           .select(*key, F.ceil(F.col("count") * tasks / rows).cast("int").alias("_blocks")))
    one_in = max(1, rows // (tasks * SAMPLED))
    sampled = (df.where(F.pmod(F.xxhash64(*key, *order), F.lit(one_in)) == 0)
               .join(F.broadcast(big), key)
               .groupBy(*key, "_blocks").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_seen")))
    blocks = F.least("_blocks", F.size("_seen"))
    starts = F.transform(F.sequence(F.lit(1), blocks - 1), lambda i: F.get(
        F.col("_seen"), F.floor(i.cast("long") * F.size("_seen") / blocks).cast("int")))
    return sampled.where(blocks > 1).select(*key, F.array_distinct(starts).alias("_cuts"))


def _block_of(row: Column, tasks: int) -> Column:
    """How many of the key's ``_cuts`` lie at or before ``row``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(tasks.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.size("_cuts")) & (F.get(F.col("_cuts"), at + step - 1) <= row), at + step).otherwise(at))
    return F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(found)


def split(df: DataFrame, key: Sequence[str], order: Sequence[str], tasks: int | None = None,
          distinct: bool = True, checkpoint: bool = True) -> DataFrame:
    """Rows with the number of their block, ``_blk``, which ascends in ``order``.

    ``tasks`` is the number of tasks to spread the rows over, by default
    ``spark.sql.shuffle.partitions``.  With ``distinct``, rows repeated with
    the same key and order (re-loaded copies) are kept once; that happens
    inside the block shuffle, which the windows need anyway.  Rows without a
    key stay together in one block.

    With ``checkpoint`` the (already narrow) input is written to the shared
    checkpoint folder first, so that sizing, sampling and the windows don't
    repeat the rules that produced it and a lost executor doesn't send the
    job back to the raw frames.  Pass False for input that is stored already.
    """
    key = list(key)
    if checkpoint:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, largest = df.groupBy(*key).count().agg(F.sum("count"), F.max("count")).first()
    one_block = not rows or largest * tasks <= SKEW * rows
    if one_block:
        blocked = df.withColumn(BLOCK, F.lit(0))
    else:
        checkpoint_root(df.sparkSession)
        cuts = _cuts(df, key, order, rows, tasks).checkpoint(eager=True)
        blocked = (df.join(F.broadcast(cuts), key, "left")
                   .withColumn(BLOCK, _block_of(F.struct(*order), tasks)).drop("_cuts"))
    if distinct:
        blocked = (blocked.repartition(*_cols(key), F.col(BLOCK))
                   .dropDuplicates([*key, BLOCK, *order]))
    return _mark(blocked, one_block)


def arrange(df: DataFrame, key: Sequence[str], order: Sequence[str], tasks: int | None = None,
            distinct: bool = True, checkpoint: bool = True) -> DataFrame:
    """Assigns blocks (see ``split``) and global 1-based positions ``rn``
    within ``key``.  ``order`` must make rows unique within a key, so end it
    with ``seq``.
    """
    key = list(key)
    blocked = split(df, key, order, tasks, distinct, checkpoint)
    in_block = Window.partitionBy(*key, BLOCK).orderBy(*_cols(order))
    whole_block = Window.partitionBy(*key, BLOCK)
    numbered = blocked.withColumns({
        _IDX: F.row_number().over(in_block).cast("long"),
        _CNT: F.count(F.lit(1)).over(whole_block),
    })
    if is_one_block(blocked):
        return _mark(numbered.withColumn("rn", F.col(_IDX)), True)
    blocks = (numbered.where(F.col(_IDX) == 1).select(*key, BLOCK, _CNT)
              .withColumn("_before", F.sum(_CNT).over(
                  Window.partitionBy(*key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1))))
    # The edge patches and block summaries read the arranged rows several
    # times; written once, they need one block shuffle instead of one per reader.
    return (numbered.join(blocks.select(*key, BLOCK, "_before"), [*key, BLOCK], "left")
            .withColumn("rn", F.coalesce("_before", F.lit(0)) + F.col(_IDX))
            .drop("_before").checkpoint(eager=True))


# Arranged frames in which every key is a single block.  Windows over them
# need no edge patches or carries; the mark follows a frame through the
# functions of this module and ``derive``.
_ONE_BLOCK: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def _mark(df: DataFrame, one_block: bool) -> DataFrame:
    if one_block:
        _ONE_BLOCK.add(df)
    return df


def is_one_block(df: DataFrame) -> bool:
    return df in _ONE_BLOCK


def derive(arranged: DataFrame, columns: dict[str, Column], drop: Sequence[str] = ()) -> DataFrame:
    """``withColumns`` (then ``drop``) on an arranged frame, keeping what
    this module knows about its blocks."""
    out = arranged.withColumns(columns)
    if drop:
        out = out.drop(*drop)
    return _mark(out, is_one_block(arranged))


def with_neighbours(arranged: DataFrame, key: Sequence[str], order: Sequence[str],
                    specs: dict[str, tuple[str | Column, int]]) -> DataFrame:
    """Adds, for each ``name: (value, offset)``, the value of the row at
    ``rn + offset`` of the same key (null when there is none).

    Inside a block this is ``lag``/``lead``; rows within ``max|offset|`` of a
    block edge are then patched from an equi-join on (key, rn) whose result
    travels as one small array per block.
    """
    key = list(key)
    values = {name: (F.col(v) if isinstance(v, str) else v) for name, (v, _) in specs.items()}
    back = max([-o for _, o in specs.values() if o < 0], default=0)
    ahead = max([o for _, o in specs.values() if o > 0], default=0)
    reach = max(back, ahead)
    in_block = Window.partitionBy(*key, BLOCK).orderBy(*_cols(order))

    def shifted(col: Column, off: int) -> Column:
        return F.lag(col, -off).over(in_block) if off < 0 else F.lead(col, off).over(in_block)

    out = arranged.withColumns({name: shifted(values[name], off) for name, (_, off) in specs.items()})
    if reach == 0 or is_one_block(arranged):
        return _mark(out, is_one_block(arranged))

    near_edge = (F.col(_IDX) <= reach) | (F.col(_CNT) - F.col(_IDX) < reach)
    sources = arranged.where(near_edge).select(
        *_cols(key), F.col("rn").alias("_src_rn"),
        *[values[name].alias(f"_v_{name}") for name in specs])
    offsets = sorted({o for _, o in specs.values()})
    # Only (row, offset) pairs whose target lies outside the row's block are
    # looked up; a target outside lies within ``reach`` rows of its own
    # block's edge, so ``sources`` holds it.
    needs = (arranged.where((F.col(_IDX) <= back) | (F.col(_CNT) - F.col(_IDX) < ahead))
             .select(*_cols(key), BLOCK, _IDX, _CNT, "rn",
                     F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_off"))
             .where((F.col(_IDX) + F.col("_off") < 1)
                    | (F.col(_IDX) + F.col("_off") > F.col(_CNT))))
    matched = needs.join(
        sources, [*[needs[k] == sources[k] for k in key],
                  sources["_src_rn"] == needs["rn"] + needs["_off"]], "left"
    ).select(*[needs[k] for k in key], BLOCK, _IDX, "_off",
             *[F.col(f"_v_{name}") for name in specs])
    # One small array of (index, offset, values) per block, joined on
    # (key, block): the same keys as the window's exchange, so the arranged
    # rows are not shuffled again; only edge rows look into the array.
    patch = matched.groupBy(*key, BLOCK).agg(F.collect_list(F.struct(
        F.col(_IDX).alias("i"), F.col("_off").alias("o"),
        *[F.col(f"_v_{name}").alias(f"v_{name}") for name in specs])).alias("_patch"))
    patched = out.join(patch, [*key, BLOCK], "left")
    edge = (F.col(_IDX) <= back) | (F.col(_CNT) - F.col(_IDX) < ahead)
    def matches(off: int):
        return lambda p: (p["i"] == F.col(_IDX)) & (p["o"] == off)

    results = {}
    for name, (_, off) in specs.items():
        hit = F.get(F.filter(F.col("_patch"), matches(off)), 0)
        results[name] = F.when(edge & hit.isNotNull(), hit[f"v_{name}"]).otherwise(F.col(name))
    return patched.withColumns(results).drop("_patch")


_KINDS = {"last", "last_before", "first", "sum", "max"}


def with_running(arranged: DataFrame, key: Sequence[str], order: Sequence[str],
                 specs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Adds running values over the key's rows in order, for each
    ``name: (kind, expr)``:

    * ``last``: last non-null expr at or before this row;
    * ``last_before``: last non-null expr strictly before this row;
    * ``first``: first non-null expr at or after this row;
    * ``sum``: sum of expr up to and including this row (nulls as 0);
    * ``max``: largest expr up to and including this row.

    Each is a window inside the block combined with a carry from the other
    blocks, computed on a table with one row per block.
    """
    key = list(key)
    unknown = {kind for kind, _ in specs.values()} - _KINDS
    if unknown:
        raise ValueError(f"unknown running kinds: {sorted(unknown)}")
    w = Window.partitionBy(*key, BLOCK).orderBy(*_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Spark scans all later rows again for each row of a window that starts at it, so such a window runs backwards.
    onward = Window.partitionBy(*key, BLOCK).orderBy(F.col(_IDX).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = arranged.withColumns({f"_x_{n}": e for n, (_, e) in specs.items()})
    inner, summary, carry = {}, [], {}
    by_block = Window.partitionBy(*key).orderBy(BLOCK)
    prior = by_block.rowsBetween(Window.unboundedPreceding, -1)
    later = by_block.rowsBetween(1, Window.unboundedFollowing)
    for name, (kind, _) in specs.items():
        x = F.col(f"_x_{name}")
        s = F.col(f"_s_{name}")
        if kind in ("last", "last_before"):
            inner[name] = F.last(x, ignorenulls=True).over(upto if kind == "last" else before)
            summary.append(F.max_by(x, F.when(x.isNotNull(), F.col("rn"))).alias(f"_s_{name}"))
            carry[name] = F.last(s, ignorenulls=True).over(prior)
        elif kind == "first":
            inner[name] = F.last(x, ignorenulls=True).over(onward)
            summary.append(F.min_by(x, F.when(x.isNotNull(), F.col("rn"))).alias(f"_s_{name}"))
            carry[name] = F.first(s, ignorenulls=True).over(later)
        elif kind == "sum":
            inner[name] = F.sum(x).over(upto)
            summary.append(F.sum(x).alias(f"_s_{name}"))
            carry[name] = F.sum(s).over(prior)
        else:
            inner[name] = F.max(x).over(upto)
            summary.append(F.max(x).alias(f"_s_{name}"))
            carry[name] = F.max(s).over(prior)

    if is_one_block(arranged):
        # One block per key: nothing carries in from other blocks.
        single = staged.withColumns({
            name: (F.coalesce(e, F.lit(0)) if specs[name][0] == "sum" else e) for name, e in inner.items()})
        return _mark(single.drop(*[f"_x_{n}" for n in specs]), True)
    blocks = (staged.groupBy(*key, BLOCK).agg(*summary)
              .select(*_cols(key), F.col(BLOCK),
                      *[carry[n].alias(f"_k_{n}") for n in specs]))
    scanned = staged.withColumns({f"_in_{n}": e for n, e in inner.items()})
    joined = scanned.join(blocks, [*key, BLOCK], "left")
    results = {}
    for name, (kind, _) in specs.items():
        i, k = F.col(f"_in_{name}"), F.col(f"_k_{name}")
        if kind == "sum":
            results[name] = F.coalesce(i, F.lit(0)) + F.coalesce(k, F.lit(0))
        elif kind == "max":
            results[name] = F.greatest(i, k)
        else:
            results[name] = F.coalesce(i, k)
    return joined.withColumns(results).drop(
        *[f"_{p}_{n}" for n in specs for p in ("x", "in", "k")])


def drop_blocks(df: DataFrame) -> DataFrame:
    """Removes the block bookkeeping columns."""
    return df.drop(BLOCK, _IDX, _CNT)
