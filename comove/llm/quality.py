"""Document quality by regularised quadratic discriminant analysis.

Each class of documents gets a normal distribution over transformed text
statistics.  Class covariances are estimated from few labels, so they shrink
towards the pooled covariance and that towards its diagonal.  A document's
score is the difference of the two log densities; each needs only a
triangular solve with a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read, stored

STATISTICS = (
    "length", "word_length", "upper", "digits", "symbols", "spaces", "lines", "sentence_ends", "non_ascii",
    "byte_entropy", "distinct_words", "distinct_lines", "short_words", "marked_words",
)

_BYTES = np.arange(256)
_GROUPS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "spaces": (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),
    "ends": np.isin(_BYTES, list(b".,;:?'")),
    "high": _BYTES >= 128,
}
_GROUPS["symbols"] = ~np.logical_or.reduce(list(_GROUPS.values()))
_GROUP_MATRIX = np.stack(list(_GROUPS.values()), axis=1).astype(float)


def text_statistics(texts: pd.Series) -> np.ndarray:
    """One row of STATISTICS per text, on scales where good texts are roughly normal.

    Shares enter as log odds, sizes as logarithms.  Null counts as empty.
    """
    rows = np.empty((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        text = text or ""
        raw = text.encode("utf-8", "replace")
        n = len(raw)
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        upper, lower, digits, spaces, ends, high, symbols = counts @ _GROUP_MATRIX
        present = counts[counts > 0] / max(n, 1)
        words, lines = text.split(), text.split("\n")
        w = len(words)
        distinct = set(words)
        plain = sum(map(str.isalpha, distinct))
        short = sum(len(x) < 4 for x in distinct)
        rows[i] = (
            np.log1p(n), np.log1p((n - spaces) / max(w, 1)), _log_odds(upper, upper + lower), _log_odds(digits, n),
            _log_odds(symbols, n), _log_odds(spaces, n), _log_odds(len(lines), w + 1), _log_odds(ends, n),
            _log_odds(high, n), -(present * np.log2(present)).sum(), _log_odds(len(distinct), w),
            _log_odds(len(set(lines)), len(lines)), _log_odds(short, len(distinct)),
            _log_odds(len(distinct) - plain, len(distinct)),
        )
    return rows


def _log_odds(part: float, whole: float) -> float:
    return np.log((part + 0.5) / (whole - part + 0.5))


@dataclass(frozen=True)
class ClassDensity:
    """A normal density: mean, inverse Cholesky factor of the covariance, and log weight."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum())

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        return self.log_weight - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity | None
    good: ClassDensity | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class; 0.5 when a class was never seen."""
        if self.bad is None or self.good is None:
            return np.full(len(rows), 0.5)
        difference = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -50, 50)))


def fit_quality(labelled: DataFrame, to_pooled: float = 0.3, to_diagonal: float = 0.2) -> QualityModel:
    """Fit both classes from columns STATISTICS and ``quality`` (0 or 1; others are ignored).

    Counts, means and products are summed where the rows are, so the driver
    receives one row per class.  ``to_pooled`` and ``to_diagonal`` are the
    shares by which covariances shrink.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.avg(s) for s in STATISTICS]).alias("mean"),
        F.array(*[F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs]).alias("covariance"))
    found = {}
    for row in sums.collect():
        covariance = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["covariance"]):
            covariance[i, j] = covariance[j, i] = value
        found[row["quality"]] = (row["n"], np.array(row["mean"]), covariance)
    total = sum(n for n, _, _ in found.values())
    if len(found) < 2:
        return QualityModel(None, None)
    pooled = sum(n * c for n, _, c in found.values()) / total
    spread = np.diag(np.diag(pooled) + 1e-3)
    densities = {}
    for label, (n, mean, covariance) in found.items():
        shrunk = (1 - to_pooled) * covariance + to_pooled * pooled
        densities[label] = ClassDensity.of(mean, (1 - to_diagonal) * shrunk + to_diagonal * spread, n / total)
    return QualityModel(densities[0], densities[1])


def statistics_of(text: Column | str) -> Column:
    """The statistics of each text as a struct of doubles."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(text_statistics(texts), columns=list(STATISTICS))

    return measure(text)


def quality_score(model: QualityModel) -> Column:
    """The score of rows that have the columns STATISTICS."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    return score(*STATISTICS)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them.

    Returns doc_id, held_out (not learned from), score and predicted.  The
    statistics are measured once and stored; repeated labels count once.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    measured = stored(read(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), statistics_of("text").alias("_s")).select("doc_id", "held_out", "_s.*"),
        "text_statistics")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    model = fit_quality(measured.where(~F.col("held_out")).join(labels, "doc_id"))
    score = quality_score(model)
    return (measured.select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
