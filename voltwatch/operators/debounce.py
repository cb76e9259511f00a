"""Alarm confirmation: turning candidate rows into confirmed alarms.

Candidates of one vehicle and alarm type form *runs*: maximal sequences in
(ctime, seq) order whose consecutive candidates are less than ``gap``
seconds apart.  Pair types confirm every second candidate of a run;
accumulated types confirm when the levels since the run start (or since the
last confirmation) add up to exactly ``target``; immediate types confirm
every candidate.

A vehicle that floods one alarm type is spread over many tasks: its candidates
are cut into blocks, and each block is summed up in one row, from which follows
what the run that is open at its end carries into the next block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.functions.catalogue import ACCUMULATED_TYPES, IMMEDIATE_TYPES
from voltwatch.operators.sequence import BLOCK, is_one_block, split

KEY = ["vin", "alarm_type"]
ORDER = ["ctime", "seq"]
PAIR_GAP_SECONDS = 20
ACCUMULATE_TARGET = 5


def _skips(total: Column, target: int) -> Column:
    """Whether a row steps over a multiple of ``target`` without landing on
    it; ``total`` is the run's level sum up to the row."""
    return F.floor((total - 1) / target) > F.floor((total - F.col("_level")) / target)


def _carried(rows: DataFrame, gap: int, target: int) -> DataFrame:
    """For each block, what it takes over from the blocks before it: the last
    candidate's time and, if the block goes on with an open run, that run's
    length and level sum so far and whether it is silent.

    A block can't know the sum with which it is entered, so it says for each
    possible remainder whether its first run would step over a multiple.
    """
    opened = F.col("_n0").isNotNull()
    blocks = rows.groupBy(*KEY, BLOCK).agg(
        F.min("ctime").alias("first"), F.max("ctime").alias("last"),
        F.max("_n0").alias("n0"),
        (F.max("_n") - F.coalesce(F.max("_n0"), F.lit(0))).alias("n"),
        (F.max("_sum") - F.coalesce(F.max("_sum0"), F.lit(0))).alias("sum"),
        F.max(F.when(opened & _skips(F.col("_sum") - F.col("_sum0"), target), F.col("_n"))).alias("skip_n"),
        F.array(*[F.max(~opened & _skips(F.col("_sum") + entered, target)) for entered in range(target)]).alias("skips"))
    order = Window.partitionBy(*KEY).orderBy(BLOCK)
    joins = F.coalesce(F.col("first") - F.lag("last").over(order) < gap, F.lit(False))
    blocks = blocks.withColumns({"before": F.lag("last").over(order), "joins": joins})
    # Blocks that share the run open at their end; it starts in the first of them.
    blocks = blocks.withColumn("run", F.sum((F.col("n0").isNotNull() | ~F.col("joins")).cast("long")).over(order))
    run = Window.partitionBy(*KEY, "run").orderBy(BLOCK)
    blocks = blocks.withColumns({"n": F.sum("n").over(run), "sum": F.sum("sum").over(run)})

    def taken(column: str, otherwise) -> Column:
        return F.when(F.col("joins"), F.lag(column).over(order)).otherwise(otherwise)

    blocks = blocks.withColumns({"_run_n": taken("n", 0), "_run_sum": taken("sum", 0)})
    skipped = F.when(F.col("n0").isNotNull(), F.coalesce(F.col("skip_n") > F.col("n0"), F.lit(False))).otherwise(
        F.get("skips", (F.col("_run_sum") % target).cast("int")))
    blocks = blocks.withColumn("silent", F.max(skipped).over(run))
    return blocks.select(*KEY, BLOCK, F.col("before").alias("_before"), "_run_n", "_run_sum",
                         taken("silent", False).alias("_silent"))


def _runs(candidates: DataFrame, gap: int, target: int, checkpoint: bool = True,
          tasks: int | None = None) -> DataFrame:
    """Candidates with their place in the run (``_place``, from 1), the run's
    level sum up to them (``_total``), whether a multiple of ``target`` has
    been stepped over by then (``_silent``), and ``prev_ctime``.
    """
    blocks = split(candidates.where(F.col("ctime").isNotNull()), KEY, ORDER, tasks, checkpoint=checkpoint)
    order = Window.partitionBy(*KEY, BLOCK).orderBy(*ORDER)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = blocks.withColumn("_level", F.col("level").cast("long")).withColumns({
        "prev_ctime": F.lag("ctime").over(order), "_n": F.row_number().over(order).cast("long"),
        "_sum": F.sum("_level").over(upto)})
    # Rows and levels of the block before the run's first row; null in a run that was open when the block began.
    starts = F.col("ctime") - F.col("prev_ctime") >= gap
    rows = rows.withColumns({"_n0": F.last(F.when(starts, F.col("_n") - 1), True).over(upto),
                             "_sum0": F.last(F.when(starts, F.col("_sum") - F.col("_level")), True).over(upto)})
    if is_one_block(blocks):
        rows = rows.withColumns({"_before": F.lit(None).cast("long"), "_run_n": F.lit(0), "_run_sum": F.lit(0),
                                 "_silent": F.lit(False)})
    else:
        rows = rows.checkpoint(eager=True)  # read twice, so that the windows run once
        rows = rows.join(_carried(rows, gap, target), [*KEY, BLOCK], "left").fillna(
            {"_run_n": 0, "_run_sum": 0, "_silent": False})
    opened = F.col("_n0").isNotNull()
    rows = rows.withColumns({
        "_place": F.col("_n") - F.when(opened, F.col("_n0")).otherwise(-F.col("_run_n")),
        "_total": F.col("_sum") - F.when(opened, F.col("_sum0")).otherwise(-F.col("_run_sum")),
        "prev_ctime": F.coalesce("prev_ctime", "_before")})
    last_skip = F.max(F.when(_skips(F.col("_total"), target), F.col("_n"))).over(upto)
    return rows.withColumn("_silent", (~opened & F.col("_silent")) | F.coalesce(
        last_skip > F.coalesce("_n0", F.lit(0)), F.lit(False)))


_HELPERS = [BLOCK, "prev_ctime", "_level", "_n", "_sum", "_n0", "_sum0", "_before", "_run_n", "_run_sum",
            "_silent", "_place", "_total"]


def _pair_confirmed() -> Column:
    return F.col("_place") % 2 == 0


def _sum_confirmed(target: int) -> Column:
    return (F.col("_total") % target == 0) & ~F.col("_silent")


def debounce_pairs(candidates: DataFrame, gap: int = PAIR_GAP_SECONDS, tasks: int | None = None) -> DataFrame:
    """Every second candidate of a run, with ``last_alarm_time`` = the
    waiting candidate's ctime.  Candidates with a null ctime never confirm.
    All input columns are kept on the confirmed rows.
    """
    runs = _runs(candidates, gap, ACCUMULATE_TARGET, tasks=tasks)
    return runs.where(_pair_confirmed()).withColumn("last_alarm_time", F.col("prev_ctime")).drop(*_HELPERS)


def debounce_accumulate(candidates: DataFrame, gap: int = PAIR_GAP_SECONDS,
                        target: int = ACCUMULATE_TARGET, tasks: int | None = None) -> DataFrame:
    """Candidates on which the level sum of the run reaches exactly
    ``target`` (counting from the run start or the last confirmation).

    A run confirms at sums target, 2*target, ... as long as each is hit
    exactly; once one is stepped over the run stays silent.  So a candidate
    is confirmed when its run sum is a multiple of ``target`` and no
    earlier row of the run stepped over a multiple.  Levels must be
    positive.  Confirmed rows get level = ``target``.
    """
    runs = _runs(candidates, gap, target, tasks=tasks)
    return runs.where(_sum_confirmed(target)).withColumn("level", F.lit(target)).drop(*_HELPERS)


def immediate_alarms(candidates: DataFrame) -> DataFrame:
    """Types confirmed on their first candidate (null clocks excluded)."""
    return candidates.where(F.col("alarm_type").isin(*IMMEDIATE_TYPES) & F.col("ctime").isNotNull())


def confirm(candidates: DataFrame, gap: int = PAIR_GAP_SECONDS,
            target: int = ACCUMULATE_TARGET, checkpointed: bool = False) -> DataFrame:
    """Confirmed alarms of all types with ``start_time`` and ``last_alarm_time``.

    Pair and accumulated types share one run computation.  Pass
    ``checkpointed`` when ``candidates`` is already a checkpointed table.
    """
    typ = F.col("alarm_type")
    now = immediate_alarms(candidates).withColumn("last_alarm_time", F.col("ctime"))
    runs = _runs(candidates.where(~typ.isin(*IMMEDIATE_TYPES)), gap, target, checkpoint=not checkpointed)
    accumulated = typ.isin(*ACCUMULATED_TYPES)
    confirmed = runs.where(F.when(accumulated, _sum_confirmed(target)).otherwise(_pair_confirmed()))
    confirmed = confirmed.withColumns({
        "level": F.when(accumulated, F.lit(target)).otherwise(F.col("level")).cast("int"),
        "last_alarm_time": F.when(accumulated, F.col("ctime")).otherwise(F.col("prev_ctime")),
    })
    return now.unionByName(confirmed.drop(*_HELPERS)).withColumn("start_time", F.col("ctime"))
