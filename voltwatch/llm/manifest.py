"""A Merkle manifest of a dataset: one root digest, and for each row the siblings that prove it.

Rows are leaves of a tree for each group, and the groups' roots are leaves of
one more tree.  A leaf's place is the number of smaller ids in its group.  It
comes from bitmaps: each group has a 64-bit word for every 64 ids, with the
number of ids before it, so that a place takes one look-up and a bit count, and
no group is ever sorted.  Runs of 16 places then become the arrays of slots from
which the next level is hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored

#: Nodes hashed together are those whose places agree in all but the last RUN_BITS bits.
RUN_BITS = 4
#: Directory entries that are summed in one go agree in all but the last STEP_BITS bits.
STEP_BITS = 10
#: The word of rows without an id; it lies before the word of every id.
NO_ID = -(1 << 58)


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or as ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def build_manifest(docs: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id",
                   **carried: Column) -> DataFrame:
    """One row for each row of ``docs``: its id, ``leaf``, ``subroot``, ``root``, ``path`` and the ``carried`` columns.

    ``path`` holds, from the leaf's level up to the root's, the digests to the
    ``left`` and to the ``right`` in its run, each joined to one text; ``folded``
    recomputes the root from it.  Ids are whole numbers.  In each group leaves
    ascend by id; rows without an id come first, and rows that share an id
    follow each other by digest.  A null group is a group of its own and comes
    first.  Texts only enter through ``leaf`` and ``carried``, which say what a
    null means.  An empty table gives no rows; further columns are ignored.
    """
    # A mark before each name keeps the missing one apart and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(
        F.lit(0).alias("_"), *[c.alias(name) for name, c in carried.items()]).alias("carried"),
        F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    placed = _placed(leaves).select("tree", "at", "size", "digest", F.struct("id", "carried").alias("doc"))
    levels, subroots = _grown(placed, "manifest")

    names = _numbered(subroots, ["tree"])
    tops = names.select(F.lit("").alias("tree"), F.col("number").alias("at"), F.lit(names.count()).cast("long").alias("size"),
                        "digest", F.struct(F.col("tree").alias("id"), "level").alias("doc"))
    top_levels, root = _grown(tops, "manifest-roots")

    nothing = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    roots = _unfolded(top_levels, root.select("level", "tree", "doc", "digest", nothing.alias("path"), F.struct(
        F.col("digest").alias("root")).alias("above")))
    starts = roots.select(F.col("doc.level").alias("level"), F.col("doc.id").alias("tree"), "digest", "path",
                          F.struct(F.col("digest").alias("subroot"), "above.root").alias("above"))
    # A tree of one leaf has no level; its root is the leaf.
    starts = starts.join(subroots.select("tree", "doc"), "tree")
    found = _unfolded(levels, starts)
    return found.select(F.col("doc.id").alias(id_col), F.col("digest").alias("leaf"), "above.subroot", "above.root", "path",
                        *[F.col("doc.carried")[name].alias(name) for name in carried])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``path`` lead to."""
    return F.aggregate(path, leaf, lambda own, level: digest(level["left"], own, level["right"]))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place ``at`` in their tree, from 0, and the tree's ``size``."""
    word = F.coalesce(F.shiftright(F.col("id").cast("long"), 6), F.lit(NO_ID))
    bit = F.coalesce(F.col("id").cast("long").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    rows = leaves.withColumns({"word": word, "bit": bit})
    words = rows.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("n"))
    words = stored(words, "manifest-bitmaps")
    directory = words.join(_before(words.select("tree", "word", "n")).drop("n"), ["tree", "word"])
    rows = rows.join(directory, ["tree", "word"])
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    single = rows.where("n = bit_count(bits)").withColumn("at", F.col("before") + lower)
    # Words with more rows than bits hold ids that stand several times; their rows are numbered one by one.
    crowded = _numbered(rows.where("n > bit_count(bits)"), ["tree", "id", "digest", "row"])
    first = crowded.groupBy("tree", "word").agg(F.min("number").alias("first"))
    several = crowded.join(first, ["tree", "word"]).withColumn("at", F.col("before") + F.col("number") - F.col("first"))
    return single.unionByName(several.select(single.columns))


def _before(words: DataFrame) -> DataFrame:
    """Words with the number of ids ``before`` them in their tree and the tree's ``size``; no window has over 1024 rows."""
    low, high = words.agg(F.min("word"), F.max("word")).first()
    if low is None or high - low < 1 << STEP_BITS:
        tree = Window.partitionBy("tree")
        earlier = tree.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        return words.select("*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    words = words.withColumn("step", F.shiftright("word", STEP_BITS))
    steps = _before(words.groupBy("tree", F.col("step").alias("word")).agg(F.sum("n").alias("n")))
    earlier = Window.partitionBy("tree", "step").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("within", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return words.join(steps.select("tree", F.col("word").alias("step"), "before", "size"), ["tree", "step"]).select(
        "tree", "word", "n", (F.col("before") + F.col("within")).alias("before"), "size")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``number`` from 0 in this order, sorted in ranges rather than in one task."""
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    parts = rows.groupBy(part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    parts = parts.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn(
        "number", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")


def _grown(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level above ``nodes``, and each tree's root with its ``level``.

    A run has the place of the node that it becomes and ``slots``, its nodes in
    order.  Trees of one node are finished; ``doc`` stays with leaves only.
    """
    no_doc = F.lit(None).cast(nodes.schema["doc"].dataType).alias("doc")
    nodes = stored(nodes, f"{name}-0")
    roots = nodes.where("size = 1")
    roots = roots.select(F.lit(0).alias("level"), "tree", "digest", "doc")
    left, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while left > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.shiftright("at", RUN_BITS).alias("at"), "size").agg(
            F.sort_array(F.collect_list(F.struct("at", "digest", "doc"))).alias("slots"))  # at most 16
        runs = stored(runs.withColumn("slots", F.expr("transform(slots, s -> struct(s.digest, s.doc))")), f"{name}-{len(levels) + 1}")
        levels.append(runs)
        left = -(-left >> RUN_BITS)
        nodes = runs.select("tree", "at", F.ceil(F.col("size") / (1 << RUN_BITS)).alias("size"),
                            digest(F.array_join("slots.digest", "")).alias("digest"), no_doc)
        roots = roots.unionByName(nodes.where("size = 1").select(F.lit(len(levels)).alias("level"), "tree", "digest", "doc"))
    return levels, roots


def _unfolded(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """From roots (``level``, ``tree``, ``digest``, ``doc``, ``path``, ``above``) down to their leaves, with longer paths."""
    start = lambda level: roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("at"), "digest", "doc", "path", "above")
    nodes = start(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        runs = nodes.select("tree", "at", "path", "above").join(levels[level].select("tree", "at", "slots"), ["tree", "at"])
        slots = runs.select("tree", "at", "path", "above", "slots", F.posexplode("slots").alias("slot", "node"))
        side = lambda start, length: F.array_join(F.slice("slots.digest", start, length), "")
        own = F.struct(side(F.lit(1), F.col("slot")).alias("left"),
                       side(F.col("slot") + 2, F.size("slots") - F.col("slot") - 1).alias("right"))
        nodes = slots.select("tree", (F.shiftleft("at", RUN_BITS) + F.col("slot")).alias("at"), "node.digest", "node.doc",
                             F.concat(F.array(own), "path").alias("path"), "above").unionByName(start(level))
    return nodes
