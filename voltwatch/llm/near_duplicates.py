"""Groups of near-duplicate documents: MinHash bands propose, a sequential Bayesian test prunes, full sets decide.

Documents with equal shingle sets are one node.  Nodes that share a band of
their signatures meet in a bucket.  First every node is compared with the
smallest one of its buckets, which joins most copies without making pairs.
Only buckets whose other nodes still lie in different groups are looked at
again, comparing what lies outside the largest group with the rest.  Both rounds
work in blocks and move whole sets only for nodes whose signatures are close.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.storage import divided, stored
from voltwatch.llm.words import SPACED, hashed_words, in_slices, mixed
from voltwatch.session import ship_with_tasks

#: 25 bands of 5 values: a pair at a similarity of 0.8 shares none with a chance of 5 in 100,000.
BANDS, ROWS = 25, 5
#: Chance at which the test may drop a pair that is similar enough, and values compared before each look.
MISS, BATCH = 1e-4, 25
#: Nodes of a bucket that are compared in one task.
BLOCK = 1000
#: Hashes made in one go for a signature; they fit in a processor's cache.
HASHES = 1 << 14

_SEEDS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def signatures(docs: DataFrame, shingle: int, id_col: str, text_col: str, full: bool) -> DataFrame:
    """``id`` with ``signature`` and ``shingles`` if ``full``, else with what finds candidates.

    That is ``n`` (size of the set), ``mark`` (16 bytes that equal sets share) and ``bands``.
    """
    kinds = ({"signature": ("binary", pa.binary()), "shingles": ("array<long>", pa.list_(pa.int64()))} if full else
             {"n": ("long", pa.int64()), "mark": ("binary", pa.binary()), "bands": ("array<long>", pa.list_(pa.int64()))})
    ship_with_tasks()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = hashed_words(batch.column(1), SPACED)
            out = []
            for a, b in zip(words.first, words.first[1:], strict=False):
                own = words.hashes[a:b]
                k = min(shingle, len(own))
                whole = np.full(max(0, len(own) - k + 1) if k else 0, k, np.uint64)
                for i in range(k):
                    whole = mixed(whole + own[i:len(own) - k + 1 + i])
                whole = np.unique(whole)
                if not len(whole):
                    out.append((None, None) if full else (0, None, None))
                    continue
                short = (whole >> np.uint64(32)).astype(np.uint32)
                at_once = max(ROWS, HASHES // len(short))
                signature = np.concatenate([
                    ((short ^ _SEEDS[1, i:i + at_once]) * (_SEEDS[0, i:i + at_once] | np.uint32(1))).min(1)
                    for i in range(0, BANDS * ROWS, at_once)])
                if full:
                    out.append((signature.tobytes(), whole.view(np.int64)))
                    continue
                bands = np.full(BANDS, 7, np.uint64)
                for column in signature.reshape(BANDS, ROWS).T:
                    bands = mixed(bands + column)
                mark = np.array([whole.sum(), mixed(whole).sum()]).tobytes()
                out.append((len(whole), mark, bands.view(np.int64)))
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, (_, kind) in zip(columns, kinds.values(), strict=True)]], ["id", *kinds])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        signed, "id long, " + ", ".join(f"{name} {kind}" for name, (kind, _) in kinds.items()))


def _least_matches(similarity: float) -> list[tuple[int, int]]:
    """After how many values a pair needs how many matches, so that a similar one is dropped with a chance below ``MISS``.

    With a uniform prior, the chance that the similarity is at least s after m
    matches in n is that of at most m successes in n + 1 trials at s.
    """
    looks = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        looks.append((n, m))
    return looks


def _likely(a: np.ndarray, b: np.ndarray, looks: list[tuple[int, int]]) -> np.ndarray:
    """Numbers of the rows whose signatures match often enough at every look."""
    left, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, least in looks:
        matches = matches + (a[left, done:n] == b[left, done:n]).sum(1)
        left, matches, done = left[matches >= least], matches[matches >= least], n
    return left


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two whole sets are similar enough, in whole numbers."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id that links lead to: labels spread until none changes."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = nodes.select("id", F.col("id").alias("group"))
    touched = stored(both.select(F.col("a").alias("id")).distinct().withColumn("group", F.col("id")), "labels")
    while True:
        nearest = both.join(touched, both.b == touched.id).groupBy("a").agg(F.min("group").alias("near"))
        nearer = touched.join(nearest, touched.id == nearest.a).select("id", F.col("group").alias("old"), F.least("group", "near").alias("up"))
        # Go on to the label of the label, which halves long chains.
        jump = touched.select(F.col("id").alias("up"), F.col("group").alias("far"))
        spread = stored(nearer.join(jump, "up", "left").select(
            "id", F.least("up", F.coalesce("far", "up")).alias("group"), "old"), "labels")
        touched = spread.select("id", "group")
        if not spread.where("group < old").limit(1).count():
            return labels.withColumnRenamed("group", "own").join(touched, "id", "left").select(
                "id", F.coalesce("group", "own").alias("group"))


def find_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle``-word shingles have a
    similarity (Jaccard) of at least ``percent`` / 100, and ``component_id`` is the
    smallest id reachable by links.  ``kept`` holds for one id of each component.
    Words lie between white space, with A-Z in lower case; a text of fewer words
    is one shingle, and one without words (or null) has none and no links.  Ids
    are whole numbers; a null id is linked with nothing and kept.  Repeated ids
    share their component.  Further columns are ignored.
    """
    looks = _least_matches(percent / 100)
    signed = stored(signatures(docs, shingle, id_col, text_col, full=False), "signatures")
    sets = signed.where("n > 0 and id is not null").groupBy("mark", "n").agg(F.min("id").alias("node"))
    nodes = stored(signed.select("id", "n", "mark").join(sets, ["mark", "n"], "left").select("id", "n", "node"), "nodes")
    # Ids that stand for no set are few, so the bands of hardly any other are moved to leave them out.
    copies = stored(nodes.where("id != node").select("id").distinct().join(
        nodes.where("id = node").select("id"), "id", "left_anti"), "copies")
    some, others = divided(signed.where("n > 0 and id is not null").select("id", "bands"), F.col("id"), copies, "id")
    single = some.join(copies, "id", "left_anti").unionByName(others)
    buckets = single.select("id", F.posexplode("bands").alias("band", "value"))
    shared = stored(buckets.groupBy("band", "value").agg(F.min("id").alias("least"), F.count("*").alias("size")).where("size > 1"), "shared")
    met = stored(divided(buckets, F.col("value"), shared, "value")[0].join(shared, ["band", "value"]), "buckets")
    # Whole sets only of nodes that met another: they take more room than the texts.  The few others that pass do no harm.
    needed = divided(docs, F.col(id_col).cast("long"), met, "id")[0]
    content = stored(signatures(needed, shingle, id_col, text_col, full=True), "sets")

    # First round: each node with the smallest one of its buckets.
    near = met.select(F.lit(-1).alias("band"), F.col("least").alias("value"), "id").distinct()
    near = near.select("*", F.col("id").alias("group"), (F.col("id") == F.col("value")).alias("outside"))
    sizes = near.groupBy("band", "value").agg(F.count("*").alias("size"), F.count_if("outside").alias("n_outside"))
    links = stored(_within(near.join(sizes, ["band", "value"]), content, looks, percent), "first-links")
    grouped = _groups(met.select("id").distinct(), links)

    # Second round: buckets whose other nodes still lie in different groups.
    rest = stored(met.where("id > least").select("band", "value", "id").join(grouped, "id"), "open-buckets")
    most = rest.groupBy("band", "value", "group").agg(F.count("*").alias("n")).groupBy("band", "value").agg(
        F.count("*").alias("groups"), F.max_by("group", F.struct("n", "group")).alias("main"),
        F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("n_outside")).where("groups > 1")
    members = rest.join(most, ["band", "value"]).withColumn("outside", F.col("group") != F.col("main"))
    links = links.unionByName(_within(members, content, looks, percent))
    grouped = _groups(met.select("id").distinct(), links).select(F.col("id").alias("node"), "group")
    component = F.coalesce("group", "node", "id")
    return nodes.join(grouped, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))


def _within(rows: DataFrame, content: DataFrame, looks: list[tuple[int, int]], percent: int) -> DataFrame:
    """Links between nodes of different groups that share a bucket (``band``, ``value``).

    Each row has the ``size`` of its bucket and ``n_outside``, how many of its
    nodes are ``outside``.  These are compared with all nodes of the bucket, block
    by block, so that no task holds more than two blocks.  Signatures are compared
    first; whole sets are moved only for nodes that pass with some other one.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    number = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    columns = ["band", "value", "id", "group"]
    inner = rows.select(*columns, number("size").alias("block"), each("n_outside").alias("other"), F.lit(False).alias("outer"))
    outer = rows.where("outside").select(*columns, number("n_outside").alias("other"), each("size").alias("block"), F.lit(True).alias("outer"))
    both = inner.unionByName(outer)
    place, kept = ["band", "value", "block", "other"], both.columns

    def candidates(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each outer row with the inner ones of other groups whose signatures are close to its own."""
        signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(len(rows), -1)
        group, outer, band = rows["group"].to_numpy(), rows["outer"].to_numpy(), rows["band"][0].as_py()
        for i in np.flatnonzero(outer):
            others = np.flatnonzero(~outer & (group != group[i]))
            if len(others):
                others = others[_likely(np.broadcast_to(signature[i], (len(others), signature.shape[1])), signature[others], looks)]
            if len(others) and band > 0:  # nodes that share an earlier band too have met there
                same = signature[others, :band * ROWS] == signature[i, :band * ROWS]
                others = others[~same.reshape(len(others), band, ROWS).all(2).any(1)]
            if len(others):
                yield i, others

    def likely(rows: pa.Table) -> pa.Table:
        passed = np.zeros(len(rows), bool)
        for i, others in candidates(rows):
            passed[i] = passed[others] = True
        return rows.select(kept).filter(pa.array(passed))

    def compared(rows: pa.Table) -> pa.Table:
        ids, group, sets = rows["id"].to_numpy(), rows["group"].to_numpy(), rows["shingles"].combine_chunks()
        root = {g: g for g in group}

        def top(g: int) -> int:
            while root[g] != g:
                g = root[g]
            return g

        found = []
        for i, others in candidates(rows):
            for j in others:
                a, b = top(group[i]), top(group[j])
                if a != b and _similar(sets[i].values.to_numpy(), sets[j].values.to_numpy(), percent):
                    found.append((ids[i], ids[j]))
                    root[max(a, b)] = min(a, b)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    signed = both.join(content.select("id", "signature"), "id")
    close = stored(signed.groupBy(*place).applyInArrow(likely, both.schema), "close")
    return close.join(divided(content, F.col("id"), close, "id")[0], "id").groupBy(*place).applyInArrow(compared, "a long, b long")
