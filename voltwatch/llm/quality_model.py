"""Text quality by regularised quadratic discriminant analysis.

Each class has a mean and a covariance of transformed document statistics.  A
covariance is shrunk towards its diagonal, factored once (Cholesky), and a
document's score is the class probability that follows from the difference of
the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.storage import stored
from voltwatch.session import ship_with_tasks

#: Share of each covariance that is replaced by its diagonal, and what is added to that diagonal.
SHRINKAGE, RIDGE = 0.2, 1e-3
#: White space, and marks that are counted, for use between brackets of a pattern.
SPACE, MARKS = r" \t\n\x0B\f\r", r"#*$%&|<>@\\^~=_.!?,;:\n"


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, transformed so that they spread roughly evenly.

    Most count marks, digits or capitals, which are few.  They look at a copy in
    which a single space stands for whatever lies between those.
    """
    marks = F.regexp_replace(text, rf"[^{MARKS}0-9\p{{Lu}}]++", " ")
    after_space = F.concat(F.lit(" "), text)
    words = F.regexp_count(text, F.lit(f"[{SPACE}]++")) + 1
    share = lambda pattern, of=marks: F.log((F.regexp_count(of, F.lit(pattern)) + 0.5) / (words + 1.0))
    return {
        "length": F.log1p(words),
        "word_length": F.log((F.char_length(text) + 1.0) / words),
        "symbols": share(r"[#*$%&|<>@\\^~=_]"),
        "shouts": share(r"!!|\?\?"),
        "capitals": share(r"\p{Lu}{2,}+"),
        "stops": share(r"[.!?]"),
        "commas": share(r"[,;:]"),
        "lines": share("\n"),
        "short_words": share(f"[{SPACE}][^{SPACE}]{{1,3}}+(?=[{SPACE}])", after_space),
        "repeats": share(rf"[{SPACE}]([^{SPACE}]++)[{SPACE}]++\1(?=[{SPACE}])", after_space),
        "digits": share("[0-9]++"),
    }


@dataclass
class Discriminant:
    """Log prior odds, and for each class its mean, inverse Cholesky factor and log determinant."""

    odds: float
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = [-0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) - half for mean, inverse, half in self.classes]
        gap = self.odds + (logs[1] - logs[0] if logs else np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(gap, -50, 50)))


def fit(rows: DataFrame, features: list[str], label: str) -> Discriminant:
    """Fit on all rows whose label is 0 or 1, by counts, sums and products that Spark adds up.

    Unless both classes have two rows, every score is the (smoothed) share of class 1.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    got = {r[label]: r for r in rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n"), *[F.avg(f).alias(f) for f in features],
        *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]).collect()}
    n = [got[k]["n"] if k in got else 0 for k in (0, 1)]
    odds = float(np.log((n[1] + 1) / (n[0] + 1)))
    if min(n) < 2:
        return Discriminant(odds, [])
    classes = []
    for k in (0, 1):
        cov = np.zeros((len(features),) * 2)
        for a, b in pairs:
            i, j = features.index(a), features.index(b)
            cov[i, j] = cov[j, i] = got[k][f"{a}*{b}"]
        cov = (1 - SHRINKAGE) * cov + np.diag(SHRINKAGE * np.diag(cov) + RIDGE)
        factor = np.linalg.cholesky(cov)
        classes.append((np.array([got[k][f] for f in features]), np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return Discriminant(odds, classes)


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row for each row of ``docs``: its id, ``score`` from 0 to 1 and ``predicted`` (score >= 0.5).

    ``labels`` has the id and a label of 0 or 1, at most once for each id; other
    labels and null ids are ignored.  Rows for which ``train`` (an expression
    on the id) holds are learned from, and no others.  A null text counts as
    empty and is scored like any text.  Repeated rows count each time; further
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = stored(docs.select(id_col, *[c.cast("double").alias(k) for k, c in statistics(text).items()]), "text-statistics")
    features = known.columns[1:]
    model = fit(known.where(train).join(labels.select(id_col, label_col), id_col), features, label_col)
    ship_with_tasks()

    @F.pandas_udf("double")
    def probability(x: pd.DataFrame) -> pd.Series:
        return pd.Series(model.probability(x.to_numpy(float)))

    score = known.select(id_col, probability(F.struct(*features)).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
