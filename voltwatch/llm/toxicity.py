"""Toxic texts by compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary text,
and one that also holds what sets toxic text apart.  A window of a document
that takes clearly fewer bytes with the second one resembles toxic text.  How
many bytes, and in how many windows, is weighed by thresholds calibrated on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.session import ship_with_tasks

#: Labelled texts of each class that are learned from at most, and the bytes that each of them may have.
TRAIN_TEXTS, TRAIN_BYTES = 3000, 20_000
#: Bytes of a window, and by how many it reaches into the next one, so that no word is always cut.
WINDOW, OVERLAP = 96, 12
ORDINARY_BYTES = 16_384
#: Sizes of the toxic part to choose from, by how well they predict texts put aside.
TOXIC_BYTES = (150, 400, 1000)
#: Evidence (log-likelihood ratio) and excess that a word of toxic texts needs.
EVIDENCE, EXCESS = 20.0, 4.0

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_PLAIN).split()


@dataclass
class CompressionModel:
    """The two dictionaries' content and the weights of the window statistics."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text: most, top-three and mean bytes saved, shares of windows over two thresholds, length."""
        import zstandard

        plain, other = (_compressor(zstandard, self.ordinary + extra) for extra in (b"", self.toxic))
        rows = []
        for text in texts:
            whole = b" " + b" ".join(_words(text)) + b" "
            parts = [whole[i:i + WINDOW + OVERLAP] for i in range(0, len(whole), WINDOW)]
            saved = np.sort([len(plain.compress(x)) - len(other.compress(x)) for x in parts])
            rows.append((saved[-1], saved[-3:].mean(), saved.mean(), (saved >= 4).mean(), (saved >= 6).mean(), np.log(len(saved))))
        return np.array(rows, float).reshape(-1, 6)

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre[0]) / self.centre[1]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -50, 50)))


def _compressor(zstandard, content: bytes):
    """A compressor that finds short matches anywhere in the dictionary and adds no header fields."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=14, search_log=3, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    learned.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=learned, compression_params=settings)


def _telling(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words that mark toxic texts, the most telling first, by the number of texts that have them."""
    mine, theirs = (Counter(w for text in texts for w in set(_words(text))) for texts in (toxic, ordinary))
    share = len(toxic) / (len(toxic) + len(ordinary))
    scores = {}
    for word, k in mine.items():
        n = k + theirs[word]
        evidence = 2 * (k * np.log(k / (n * share)) + ((n - k) * np.log((n - k) / (n * (1 - share))) if n > k else 0))
        if k >= 3 and evidence >= EVIDENCE and k * len(ordinary) > EXCESS * theirs[word] * len(toxic):
            scores[word] = evidence
    return sorted(scores, key=lambda w: (-scores[w], w))


def _calibrated(x: np.ndarray, y: np.ndarray, odds: float) -> tuple[np.ndarray, np.ndarray]:
    """Logistic weights for standardised statistics; ``odds`` moves them from the sample's classes to the table's."""
    centre = np.array([x.mean(0), x.std(0) + 1e-6])
    z = np.c_[np.ones(len(x)), (x - centre[0]) / centre[1]]
    weights, ridge = np.zeros(z.shape[1]), np.diag([1e-6] + [1.0] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        weights += np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ weights)
    weights[0] += odds
    return centre, weights


def fit(toxic: list[str], ordinary: list[str], odds: float) -> CompressionModel:
    """Dictionaries from two thirds of the texts, thresholds from the rest; ``odds`` is the log odds of toxic in the table."""
    constant = CompressionModel(b"", b"", np.array([[0.0] * 6, [1.0] * 6]), np.array([odds] + [0.0] * 6))
    if min(len(toxic), len(ordinary)) < 6:
        return constant
    learn = lambda texts: [t for i, t in enumerate(texts) if i % 3]
    aside = toxic[::3] + ordinary[::3]
    y = np.array([1.0] * len(toxic[::3]) + [0.0] * len(ordinary[::3]))
    # Some words of many texts rather than many words of a few.
    common = b" ".join(b" ".join(_words(t)[:40]) for t in learn(ordinary))[:ORDINARY_BYTES]
    telling = b"  ".join(_telling(learn(toxic), learn(ordinary)))
    best, least = constant, np.inf
    for size in TOXIC_BYTES:
        model = CompressionModel(common, b" " + telling[:size] + b" ", constant.centre, constant.weights)
        x = model.features(aside)
        half = np.arange(len(y)) % 2 == 0
        model.centre, model.weights = _calibrated(x[half], y[half], 0.0)
        p = np.clip(model.probability(x[~half]), 1e-6, 1 - 1e-6)
        loss = -(y[~half] * np.log(p) + (1 - y[~half]) * np.log(1 - p)).mean()
        if loss < least:
            model.centre, model.weights = _calibrated(x, y, odds - np.log(y.sum() / (len(y) - y.sum())))
            best, least = model, loss
    return best


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """One row for each row of ``docs``: its id, ``score`` from 0 to 1 and ``predicted`` (score >= 0.5).

    ``labels`` has the id and a label of 0 or 1, at most once for each id; other
    labels and null ids are ignored.  Only rows for which ``train`` (an
    expression on the id) holds are learned from: of each class up to
    ``TRAIN_TEXTS`` texts of up to ``TRAIN_BYTES`` bytes, drawn by a hash of the
    id.  Every text is scored whole.  A null text counts as empty.  With fewer
    than six texts of a class, all scores are the (smoothed) share of class 1.
    Repeated rows are scored alike; further columns are ignored.
    """
    labelled = labels.where(train & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    n = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.octet_length("text") <= TRAIN_BYTES)

    def sample(label: int) -> list[str]:
        chosen = labelled.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_TEXTS)
        # The sample is bounded by the two limits above.
        return [r["text"] for r in texts.join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_TEXTS).collect()]

    model = fit(sample(1), sample(0), float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1))))
    ship_with_tasks()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(model.features(list(texts))), dtype=float)

    return docs.select(id_col, score(F.col(text_col)).alias("score")).select(
        id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
