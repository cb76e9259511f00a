"""Shards of nearly equal size, cut from one global order of the records.

Splitters sampled by size divide the records into ranges that fit a task.  A
range that turns out too full, because many records share a key, is divided
again.  The ranges' totals then give each record its place in the whole order,
and the order is cut into shards at equal sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored

#: Bytes that a range should have, and how many splitters may be drawn at most: with
#: more data, ranges grow instead and are divided like any range that is too full.
RANGE_BYTES, MOST_SPLITTERS = 32 << 20, 1024
#: Sampled keys for each splitter.
SAMPLES = 40


def shard_evenly(docs: DataFrame, shards: int, size: Column, id_col: str = "doc_id",
                 text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each row of ``docs``: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are numbered from 0 and differ in total ``size`` (which must be above
    0) by about one record.  Slots count from 0 in each shard without gaps.
    Equal texts follow each other in the order of all records, so they share a
    shard unless its end cuts their group.  A null text has the checksum 0
    of an empty one.  Null or repeated ids are placed like any other; further
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), size.alias("size"))
    rows = stored(rows.select("id", "size", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
                              F.xxhash64("text").alias("key")), "shard-keys")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = min(MOST_SPLITTERS, 1 + total // range_bytes)
    rows = rows.withColumn("range", _range(F.col("key"), _splitters(rows, total, ranges)))
    # Ranges that are too full are divided by key, and a key that alone fills a range by a hash of the id.
    full = [r for r in rows.groupBy("range").agg(F.sum("size").alias("size")).collect() if r["size"] > 2 * range_bytes]
    parts = F.lit(1)
    for r in full:
        parts = F.when(F.col("range") == r["range"], r["size"] // range_bytes + 1).otherwise(parts)
    heavy = rows.where(F.col("range").isin([r["range"] for r in full])).groupBy("key").agg(F.sum("size").alias("weight")).where(
        F.col("weight") > range_bytes)
    rows = rows.join(heavy, "key", "left").withColumns({
        "part": F.pmod(F.xxhash64("key"), parts.cast("long")),
        "alone": F.when(F.col("weight").isNotNull(), F.col("key")).otherwise(F.lit(-2**63)),
        "piece": F.pmod(F.xxhash64("id"), F.coalesce(F.floor(F.col("weight") / range_bytes) + 1, F.lit(1)))}).drop("weight")
    group = ["range", "part", "alone", "piece"]
    order = Window.partitionBy(*group).orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("*", F.sum("size").over(order).alias("upto"), F.count("*").over(order).alias("nth"))
    offsets = rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(*group, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    # A record belongs to the shard in which its middle lies.
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = stored(placed.join(offsets, group).select(
        "id", "size", "text_crc32", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("n_before") + F.col("nth")).alias("place")), "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # a row for each shard
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that divide the records into ranges of about equal size, from a sample drawn in proportion to size."""
    if ranges < 2:
        return []
    chance = F.col("size") * (SAMPLES * ranges / total)
    drawn = rows.where(F.pmod(F.xxhash64("key", "id"), F.lit(1 << 30)) < chance * (1 << 30))
    cuts = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(cuts or []))


def _range(key: Column, splitters: list[int]) -> Column:
    """The number of splitters at or below the key, by halving."""
    if not splitters:
        return F.lit(0)

    def halved(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < splitters[middle], halved(low, middle)).otherwise(halved(middle + 1, high))

    return halved(0, len(splitters))
