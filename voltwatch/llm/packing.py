"""Packing of tokenised documents into sequences of fixed length, with few left-over places.

Only the lengths of the pieces matter for what fits together, and there are no
more lengths than places in a sequence.  So the packing is planned on counts of
lengths: first combinations that no other can beat are fixed (dominance after
Martello and Toth), then the rest is packed best fit.  The plan says how often
each combination is used; Spark then gives every piece its place.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored
from voltwatch.llm.words import in_slices
from voltwatch.session import ship_with_tasks

END = 2
#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoding(path: str):
    """The encoding of a ranks file; tokens that stand for a whole text such as <|endoftext|> are in the .json file beside it."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def _encoder(path: str):
    """A function from text to token ids; the .json file serves texts whose white space runs so long that the encoding gives up."""
    encoding = _encoding(path)

    @functools.cache
    def whole():
        from tokenizers import Tokenizer
        return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # out of room for backtracking
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenised(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; only the first piece of a document may be shorter than that.

    Each task numbers its pieces of every length (``nth`` in ``part``) as it
    makes them, so that they need not be moved to be counted.
    """
    ship_with_tasks()
    kind = docs.schema[id_col].dataType
    schema = f"id {kind.simpleString()}, piece int, start long, length int, ids_crc32 long, part int, nth long" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, made = _encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in in_slices(batches):
            rows, at = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    raw = ids[start:end].tobytes()
                    rows.append((piece, start, end - start, zlib.crc32(raw), part, made[end - start], raw))
                    made[end - start] += 1
                    at.append(i)
                    start = end
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()][:6 + keep_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=False)]],
                ["id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"][:7 + keep_ids])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which combination of lengths, so that all ``counts`` are used up.

    The longest length left always comes first.  If one more piece fills the
    sequence, or no two pieces fit beside it, then the longest piece that fits
    dominates all other choices and is fixed.  Otherwise the places left are
    filled best fit: with the longest piece that fits, unless two of the lengths
    left fill them exactly.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths = sorted(left)
    plans = []

    def fitting(room: int, used: dict[int, int]) -> int:
        return next((n for n in reversed(lengths) if n <= room and left[n] > used.get(n, 0)), 0)

    while lengths:
        chosen = [lengths[-1]]
        used, room = {chosen[0]: 1}, capacity - chosen[0]
        while room and (best := fitting(room, used)):
            if best < room and 2 * lengths[0] <= room:  # two pieces could fit
                free = lambda n, k: left.get(n, 0) - used.get(n, 0) >= k
                pair = next((n for n in lengths if 2 * n >= room and n < room and free(n, 1 + (2 * n == room)) and free(room - n, 1)), 0)
                best = pair or best
            chosen.append(best)
            used[best] = used.get(best, 0) + 1
            room -= best
        times = min(left[n] // k for n, k in used.items())
        plans.append((times, tuple(chosen)))
        for n, k in used.items():
            left[n] -= times * k
        lengths = [n for n in lengths if left[n]]
    return plans


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """One row for each piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``vocabulary`` is a file of byte-pair ranks that each worker can read, with the
    tokenizer's .json file of the same name beside it.  Every document ends with
    token 2, so a null or empty text is one piece of one token.  With ``keep_ids`` the rows have the tokens too, as little-endian
    32-bit numbers.  Null or repeated ids and repeated rows are packed like any
    others; further columns are ignored.
    """
    pieces = stored(tokenised(docs, vocabulary, capacity, id_col, text_col, keep_ids), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Spark broadcasts this table if its files are small, and then moves no tokens.
    offsets = stored(sizes.select("length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "offsets")
    counts = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(offsets.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    # For each length: from which number on its pieces go to which combination, and where in it they lie.
    stretches, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan(counts, capacity):
        places = {}
        for i, n in enumerate(chosen):
            places.setdefault(n, []).append(sum(chosen[:i]))
        for n, at in places.items():
            stretches.append((n, taken[n], taken[n] + times * len(at), sequence, at))
            taken[n] += times * len(at)
        sequence += times
    table = pieces.sparkSession.createDataFrame(stretches, "length int, first long, last long, sequence long, places array<int>")
    rank = F.col("nth") - F.col("first")
    return (ranked.join(F.broadcast(table), "length")  # at most a few rows for each length, whatever the input
            .where((F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("last")))
            .select(F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("sequence") + F.floor(rank / F.size("places"))).alias("sequence_id"),
                    F.get("places", (rank % F.size("places")).cast("int")).cast("long").alias("offset"), *["ids"] * keep_ids))
