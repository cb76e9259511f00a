"""Intermediate tables of this package, and joins that leave most texts where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.session import run_folder

#: Bits of the filter that tells which rows a join concerns: 16 MB at most, whatever the tables' size.
FILTER_BITS = 1 << 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    A later stage that needs the rows again, or a lost executor, reads the
    files instead of repeating the work behind them.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression="zstd")  # token ids and texts take far less room than with the default
    return df.sparkSession.read.schema(df.schema).parquet(path)


def divided(docs: DataFrame, key: Column, few: DataFrame, few_key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key may be in ``few``, and those whose key isn't.

    Only the first need a join with ``few``, so the others' texts are never
    shuffled.  A filter of fixed size decides; it lets all keys of ``few`` pass
    and, while these are fewer than its bits, hardly any others.
    """
    slot = lambda column: F.xxhash64(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = few.select(slot(F.col(few_key)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("__bits"))
    marked = docs.withColumn("__slot", slot(key)).withColumn("__word", F.shiftright("__slot", 6)).join(
        F.broadcast(bits), "__word", "left")
    passes = F.expr("coalesce(__bits & shiftleft(1L, cast(__slot & 63 as int)), 0) != 0")
    return marked.where(passes).select(docs.columns), marked.where(~passes).select(docs.columns)
