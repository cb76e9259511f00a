"""Passages of benchmark items in training texts, found with an FM-index of each shard.

A shard is a batch of whole documents.  Its index answers backward search for all
windows of the benchmark at once: ranks come from a wavelet matrix over the
Burrows-Wheeler transform, and places from sampled suffix positions.  Hits that
overlap are merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.words import ALPHANUMERIC, hashed_words, in_slices
from voltwatch.session import ship_with_tasks

WINDOW = 10
#: Benchmark text that is sent to the workers at once. More is searched for in further passes over the same rows.
BLOCK_BYTES = 16 << 20
#: Text that is indexed together.
SHARD_BYTES = 4 << 20
#: One in so many suffix positions is stored.
SAMPLED = 8


@dataclass
class Phrases:
    """Distinct windows as rows of symbols, padded with 0 in front, and the items that have each."""

    words: np.ndarray
    windows: np.ndarray
    items: list[list[str]]


def phrases(items: list[tuple[object, str | None]], window: int = WINDOW) -> Phrases:
    """All windows of ``window`` words; an item with fewer words is one window, one without any has none."""
    found = hashed_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    words = np.unique(found.hashes)
    symbols = np.searchsorted(words, found.hashes) + 1
    owners: dict[tuple[int, ...], set[str]] = {}
    for (item, _), a, b in zip(items, found.first, found.first[1:], strict=False):
        for i in range(a, max(a + (b > a), b - window + 1)):
            owners.setdefault(tuple(symbols[i:min(b, i + window)].tolist()), set()).add(str(item))
    rows = np.array([(0,) * (window - len(w)) + w for w in owners], np.int64).reshape(-1, window)
    return Phrases(words, rows, [sorted(x) for x in owners.values()])


class FMIndex:
    """Index of a sequence of symbols below ``alphabet``, in which 0 separates passages; it starts and ends with 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        n = len(symbols)
        suffixes = _suffixes(symbols)
        bwt = symbols[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        # Passages' first words are stored too, so that no walk has to pass a separator.
        kept = (suffixes % SAMPLED == 0) | (bwt == 0)
        self.kept, self.places, self.size = np.concatenate([[0], np.cumsum(kept)]), suffixes[kept], n
        self.bwt, self.levels = bwt, []
        for bit in reversed(range((alphabet - 1).bit_length())):
            ones = (bwt >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            bwt = np.concatenate([bwt[ones == 0], bwt[ones == 1]])

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that ``symbols`` put in front: C[c] + rank(c, row)."""
        low, high = np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            low, high = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, high))
        return self.first[symbols] + high - low

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the window and place in the sequence, for every occurrence."""
        alive = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size)
        for column in windows.T[::-1]:
            real = alive[column[alive] > 0]
            low[real], high[real] = self.step(column[real], low[real]), self.step(column[real], high[real])
            alive = alive[low[alive] < high[alive]]
        count = (high - low)[alive]
        which = np.repeat(alive, count)
        rows = np.repeat(low[alive], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places, steps = np.zeros(len(rows), np.int64), 0
        walking = np.arange(len(rows))
        while len(walking):
            here = rows[walking]
            stored = self.kept[here + 1] > self.kept[here]
            places[walking[stored]] = self.places[self.kept[here[stored]]] + steps
            walking = walking[~stored]
            rows[walking] = self.step(self.bwt[rows[walking]], rows[walking])
            steps += 1
        return which, places


def _suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling; each separator counts as a symbol of its own, so none is compared beyond it."""
    zero = np.flatnonzero(symbols == 0)
    rank = symbols + len(zero)
    rank[zero] = np.arange(len(zero))
    width = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:max(0, len(rank) - width)] = rank[width:] + 1
        key = rank * (int(following.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        width *= 2


def _search(texts: pa.Array, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]], object]:
    """For a batch: number of words of each text, which words are hit, items by text, and the words."""
    words = hashed_words(texts, ALPHANUMERIC)
    n = len(words.hashes)
    hit, items = np.zeros(n + 1, np.int64), {}
    if n and len(wanted.windows):
        at = np.minimum(np.searchsorted(wanted.words, words.hashes), len(wanted.words) - 1)
        symbols = np.where(wanted.words[at] == words.hashes, at + 1, 0)
        # Only unbroken runs of benchmark words, as long as the shortest window, can hold one.
        known = np.concatenate([[False], symbols > 0, [False]])
        texts_start = np.zeros(n + 1, bool)
        texts_start[words.first] = True
        opens = np.flatnonzero(known[1:-1] & (~known[:-2] | texts_start[:-1]))
        closes = np.flatnonzero(known[1:-1] & (~known[2:] | texts_start[1:])) + 1
        long = closes - opens >= (wanted.windows > 0).sum(1).min()
        opens, length = opens[long], (closes - opens)[long]
        if len(opens):
            # Each run follows a separator, and one more ends the sequence.
            ends = np.cumsum(length + 1)
            origin = np.repeat(opens - (ends - length), length + 1) + np.arange(ends[-1])
            sequence = np.where(np.isin(np.arange(ends[-1]), ends - length - 1), 0, symbols[np.maximum(origin, 0)])
            which, places = FMIndex(np.append(sequence, 0), len(wanted.words) + 1).find(wanted.windows)
            start = origin[places]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + (wanted.windows[which] > 0).sum(1), -1)
            text = np.searchsorted(words.first, start, side="right") - 1
            for t, w in set(zip(text.tolist(), which.tolist(), strict=True)):
                items.setdefault(t, set()).update(wanted.items[w])
    return np.diff(words.first), np.cumsum(hit)[:-1] > 0, items, words


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", window: int = WINDOW, clean: bool = False) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_words``, ``n_hit`` and ``items``, and with ``clean`` its ``clean_text``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    an item (or of all of them, if it has fewer).  ``items`` are the ids of such
    items as text, sorted.  ``clean_text`` is the text without the hit words and
    what lies between them.  Words are runs of ASCII letters and digits and all
    other characters, with A-Z in lower case.  Null and empty texts have no
    words.  Null or repeated ids and repeated rows are treated like any other;
    further columns are ignored.  The benchmark is read in blocks of bounded
    size, each of which is searched for in all rows.
    """
    ship_with_tasks()
    tests = benchmark.select(F.col(item_col).alias("item"), F.col("text")).where("text is not null")
    blocks = 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text string, n_words long, hits array<int>, items array<string>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<int>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        wanted = phrases([tuple(r) for r in part.collect()], window)  # of bounded size
        search = _pass(wanted, keep_text=clean or block < blocks - 1)
        if clean and block == blocks - 1:  # cut in the same pass, which needs half as many Python workers
            return rows.mapInArrow(lambda batches, search=search: _cut(search(batches)), f"id {kind}, n_words long, n_hit long, "
                                   "items array<string>, clean_text string").withColumnRenamed("id", id_col)
        rows = rows.mapInArrow(search, schema)
    return rows.select(F.col("id").alias(id_col), "n_words", F.size("hits").cast("long").alias("n_hit"),
                       F.array_sort("items").alias("items"))


def _pass(wanted: Phrases, keep_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=SHARD_BYTES):
            count, hit, items, words = _search(batch.column(1), wanted)
            hits, names = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for t, found in items.items():
                own = np.flatnonzero(hit[words.first[t]:words.first[t + 1]])
                hits[t], names[t] = sorted({*hits[t], *own.tolist()}), sorted({*names[t], *found})
            texts = batch.column(1) if keep_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(count, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(names, pa.list_(pa.string()))], ["id", "text", "n_words", "hits", "items"])
    return search


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove runs of hit words from each text."""
    for batch in batches:  # id, text, n_words, hits, items
        texts, hits = batch.column(1).to_pylist(), batch.column(3).to_pylist()
        for t, own in enumerate(hits):
            if own:
                words = hashed_words(pa.array([texts[t]]), ALPHANUMERIC)
                own, raw = np.array(own), texts[t].encode()
                breaks = np.flatnonzero(np.diff(own) > 1)
                first, last = own[np.concatenate([[0], breaks + 1])], own[np.concatenate([breaks, [len(own) - 1]])]
                kept, at = [], 0
                for a, b in zip(words.starts[first], words.ends[last], strict=True):
                    kept.append(raw[at:a])
                    at = b
                texts[t] = b"".join([*kept, raw[at:]]).decode()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(map(len, hits), pa.int64()), batch.column(4), pa.array(texts, pa.string())],
            ["id", "n_words", "n_hit", "items", "clean_text"])
