"""The best documents for each item by the words that they share, ranked exactly without scoring every pair.

A document is a vector of impacts, one for each word, and an item a vector of
weights; the score is their product.  Vectors are dealt into buckets by their
length.  The product of two lengths bounds every score in a bucket, so buckets
that can't reach the tenth best score so far are left out.  In the others, the
item's heaviest words give most of a score, the lengths of what remains bound
the rest, and only documents that may still get in are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored
from voltwatch.llm.words import ALPHANUMERIC, hashed_words, in_slices
from voltwatch.session import ship_with_tasks

#: Bits of the filter for words of items; it has this size whatever the number of items.
FILTER_BITS = 1 << 22
#: Buckets by vector length, impacts in a group that one task searches, and item words searched for at once.
BUCKETS, GROUP_IMPACTS, BLOCK_WORDS = 16, 2_000_000, 500_000
#: Documents of a group that are searched before the bounds are taken anew.
STEPS = (256, 2048, 16384)
#: Allowance for rounding in bounds.
SLACK = 1 + 1e-9

WORDS = "id {kind}, row long, n long, words array<long>, counts array<int>"


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id") -> DataFrame:
    """The ``best`` documents of each row of ``items`` (an id and ``text``): its id, ``rank`` from 1, the document's id, ``score``.

    Words are runs of ASCII letters and digits and all other characters, with
    A-Z in lower case; a null text has none.  Words weigh more the fewer
    documents have them, and count less for each repetition and in longer
    documents.  Documents that share no word with an item aren't listed.  Equal
    scores go by ascending id, a null id last.  Repeated rows are ranked one by
    one, as are repeated items; further columns are ignored.  Words are compared
    by 64-bit hashes.
    """
    ship_with_tasks()
    number = F.monotonically_increasing_id().alias("row")
    asked = stored(items.select(F.col(item_col).alias("id"), number, "text").mapInArrow(
        _counted(None), WORDS.format(kind=items.schema[item_col].dataType.simpleString())), "search-items")
    known = np.zeros(FILTER_BITS // 64, np.int64)
    slot = F.expr(f"word & {FILTER_BITS - 1}L")
    for place, bits in asked.select(F.explode("words").alias("word")).groupBy(F.shiftright(slot, 6)).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(word & 63 as int))"))).collect():  # as many as the filter has words, at most
        known[place] = bits
    kind = docs.schema[id_col].dataType.simpleString()
    found = stored(docs.select(F.col(id_col).alias("id"), number, F.col(text_col).alias("text")).mapInArrow(
        _counted(known.view(np.uint64)), WORDS.format(kind=kind)), "search-words")

    texts, total = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(texts) + 2) / (2 * F.col("df") + 1))).cast("long")
    questions = asked.select("row", F.arrays_zip("words", "counts").alias("word")).select("row", F.explode("word").alias("word")).select(
        "row", "word.words", "word.counts").join(holding.withColumnRenamed("word", "words"), "words").groupBy("row").agg(
        F.collect_list(F.struct(F.col("words").alias("word"), (F.col("counts") * weight).alias("weight"))).alias("weights"))
    questions = stored(questions.select(F.col("row").alias("item"), F.col("weights.word").alias("words"), F.col("weights.weight").alias("weights"),
                                        F.lit(0).cast("long").alias("floor")), "search-questions")
    blocks = 1 + (questions.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS

    vectors = found.where("size(words) > 0").withColumn("m", F.expr(f"25 + (75 * n * {texts}L) div {max(1, total)}L"))
    vectors = vectors.select("id", "row", "words", F.expr(
        "transform(counts, c -> cast((1000000000L * c) div (1000L * c + 8 * m) as int))").alias("impacts"))
    vectors = vectors.withColumn("length", F.sqrt(F.expr("aggregate(impacts, 0D, (sum, i) -> sum + double(i) * i)")))
    cuts = vectors.agg(F.percentile_approx("length", [i / BUCKETS for i in range(BUCKETS - 1, 0, -1)], 10_000)).first()[0] or []
    bucket = sum((F.when(F.col("length") < cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    vectors = vectors.withColumn("bucket", bucket)
    sizes = dict(vectors.groupBy("bucket").agg(F.sum(F.size("words"))).collect())  # one row for each bucket
    parts = {b: 1 + n // GROUP_IMPACTS for b, n in sizes.items()}

    def searched(buckets: list[int], questions: DataFrame) -> DataFrame:
        groups = [(b, p, k) for b in buckets for p in range(parts[b]) for k in range(blocks)]
        share = sum((F.when(F.col("bucket") == b, parts[b]).otherwise(0) for b in buckets), F.lit(0)).cast("long")
        left = vectors.where(F.col("bucket").isin(buckets)).withColumn("part", F.pmod(F.xxhash64("row"), share)).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        right = questions.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
        where = questions.sparkSession.createDataFrame(groups, "bucket int, part long, block int")
        right = right.join(where, "block")
        keys = ["bucket", "part", "block"]
        return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
            _searcher(best), f"item long, id {kind}, row long, score long")

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    # The longest vectors come first; the scores that they reach are the least that others need.
    first, rest = sorted(sizes)[:1], sorted(sizes)[1:]
    top = stored(ranked(searched(first, questions)), "search-first").drop("rank")
    if rest:
        floors = top.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == best)
        raised = questions.drop("floor").join(floors, "item", "left").withColumn("floor", F.coalesce("least", F.lit(0).cast("long")))
        top = top.unionByName(searched(rest, raised.drop("n", "least")))
    names = asked.select(F.col("row").alias("item"), F.col("id").alias("name"))
    return ranked(top).join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _counted(known: np.ndarray | None):
    """Number of words of each text, and how often it has each word that passes the filter ``known``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, column=2):
            words = hashed_words(batch.column(2), ALPHANUMERIC)
            n = np.diff(words.first)
            text, hashes = np.repeat(np.arange(len(n)), n), words.hashes
            if known is not None:
                place = hashes & np.uint64(FILTER_BITS - 1)
                wanted = (known[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0
                text, hashes = text[wanted], hashes[wanted]
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            fresh = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]) if len(text) else np.zeros(0, int)
            counts = np.diff(np.r_[fresh, len(text)])
            ends = pa.array(np.searchsorted(text[fresh], np.arange(len(n) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(hashes[fresh].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "row", "n", "words", "counts"])
    return count


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lengths)].astype(np.int64)


class Group:
    """Documents of one bucket, longest vector first, with the places of each word."""

    def __init__(self, vectors: pa.Table, vocabulary: np.ndarray) -> None:
        vectors = vectors.take(pc.sort_indices(vectors, [("length", "descending"), ("row", "ascending")]))
        self.rows, self.length = vectors, vectors["length"].to_numpy()
        by_id = pc.sort_indices(vectors, [("id", "ascending"), ("row", "ascending")]).to_numpy()
        self.turn = np.empty(len(by_id), np.int64)
        self.turn[by_id] = np.arange(len(by_id))
        words, starts = _flat(vectors["words"])
        impacts, _ = _flat(vectors["impacts"])
        doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        mine = vocabulary[at] == words
        self.word, self.impact, doc = at[mine], impacts[mine].astype(np.int64), doc[mine]
        self.starts = np.searchsorted(doc, np.arange(len(starts)))
        by_word = np.argsort(self.word, kind="stable")
        self.doc_of, self.impact_of = doc[by_word], self.impact[by_word].astype(float)
        self.begins = np.searchsorted(self.word[by_word], np.arange(len(vocabulary) + 1))

    def exact(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Scores of some documents, in integers."""
        n = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - (ends - n), n)
        return np.add.reduceat(weight_of[self.word[at]] * self.impact[at], ends - n)

    def best(self, words: np.ndarray, weights: np.ndarray, floor: int, weight_of: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for one item that score ``floor`` or more, and their scores."""
        order = np.argsort(-weights, kind="stable")
        words, heavy = words[order], weights[order].astype(float)
        # Length of the item's vector from each word on.
        beyond = np.r_[np.sqrt(np.cumsum(heavy[::-1] ** 2))[::-1], 0.0] * SLACK
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start = 0
        for end in [*(s for s in STEPS if s < len(self.length)), len(self.length)]:
            longest = self.length[start]
            if beyond[0] * longest < floor:
                break  # so are all that follow
            focus = int(np.argmax(beyond * longest < max(floor, 1)))
            part, used = np.zeros(end - start), np.zeros(end - start)
            for word, weight in zip(words[:focus], heavy[:focus], strict=True):
                a, b = self.begins[word], self.begins[word + 1]
                a, b = a + np.searchsorted(self.doc_of[a:b], [start, end])
                place = self.doc_of[a:b] - start
                part[place] += weight * self.impact_of[a:b]
                used[place] += self.impact_of[a:b] ** 2
            most = part + beyond[focus] * np.sqrt(np.maximum(self.length[start:end] ** 2 * SLACK - used, 0))
            likely = np.flatnonzero((part > 0) & (most * SLACK >= floor)) + start
            if len(likely):
                docs, scores = np.r_[docs, likely], np.r_[scores, self.exact(likely, weight_of)]
                kept = np.lexsort((self.turn[docs], -scores))[:k]
                docs, scores = docs[kept], scores[kept]
                if len(docs) == k:
                    floor = max(floor, int(scores[-1]))
            start = end
        good = (scores >= floor) & (scores > 0)
        return docs[good], scores[good]


def _searcher(k: int):
    def search(vectors: pa.Table, questions: pa.Table) -> pa.Table:
        out = []
        if len(vectors) and len(questions):
            words, starts = _flat(questions["words"])
            weights, _ = _flat(questions["weights"])
            vocabulary, at = np.unique(words, return_inverse=True)
            group, weight_of = Group(vectors, vocabulary), np.zeros(len(vocabulary), np.int64)
            for item, floor, a, b in zip(questions["item"].to_pylist(), questions["floor"].to_pylist(), starts[:-1], starts[1:], strict=True):
                weight_of[at[a:b]] = weights[a:b]
                docs, scores = group.best(at[a:b], weights[a:b], floor, weight_of, k)
                weight_of[at[a:b]] = 0
                found = group.rows.select(["id", "row"]).take(pa.array(docs))
                out.append(found.add_column(0, "item", pa.array(np.full(len(docs), item, np.int64))).append_column("score", pa.array(scores, pa.int64())))
        if not out:
            return pa.table({"item": pa.array([], pa.int64()), "id": pa.array([], vectors.schema.field("id").type),
                             "row": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        return pa.concat_tables(out)
    return search
