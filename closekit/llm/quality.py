"""Quality scores by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.labelled import training_rows

_KINDS = np.full(256, 5)
_KINDS[97:123] = _KINDS[128:] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[[ord(c) for c in ".,;:'\"()-"]] = 4


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text, defined for the empty text too.

    Length; share of capitals, digits, usual and unusual punctuation; word length;
    share of distinct words, of the commonest word, of words equal to the one before;
    share of distinct lines; words ending in unusual signs. Shares enter as square
    roots and counts as logarithms, which brings them nearer to normal.
    """
    text = text or ""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    letters, capitals, digits, _, usual, odd = np.bincount(_KINDS[data], minlength=6) / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    places = pd.factorize(np.array(words, dtype=object))[0] if words else np.zeros(0, dtype=int)
    counts = np.bincount(places, minlength=1)
    again = np.count_nonzero(places[1:] == places[:-1]) if len(places) > 1 else 0
    lines = [x for x in text.split("\n") if x]
    stops = len(re.findall(r"[.!?](?=\s|$)", text))
    shares = (capitals, digits, usual, odd, np.count_nonzero(counts) / n, counts.max() / n, again / n, len(set(lines)) / max(1, len(lines)), stops / n)
    return np.array([math.log1p(len(data)), math.log1p(len(data) / n), *np.sqrt(shares)])


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance and half its log determinant."""

    middle: np.ndarray
    spread: np.ndarray
    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 from the difference of the log densities."""
        scaled = (rows - self.middle) / self.spread
        logs = [
            prior - half - 0.5 * (((scaled - mean) @ whiten.T) ** 2).sum(axis=1) for prior, mean, whiten, half in self.classes
        ]
        return 1 / (1 + np.exp(-np.clip(logs[1] - logs[0], -30, 30)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrink: float = 0.1) -> Discriminant:
    """Fit a quadratic discriminant.

    Each class covariance is drawn by ``shrink`` to that of all rows and then to its
    own mean variance, more so for a class with few rows, so it can be inverted.
    A class without rows has the mean and covariance of all rows.
    """
    middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    scaled = (rows - middle) / spread
    width = scaled.shape[1]
    pooled = np.cov(scaled.T, bias=True).reshape(width, width) + 1e-3 * np.eye(width)
    classes = []
    for label in (0, 1):
        own = scaled[labels == label]
        mean = own.mean(axis=0) if len(own) else np.zeros(width)
        cover = np.cov(own.T, bias=True).reshape(width, width) if len(own) > 1 else pooled
        part = max(shrink, width / (width + len(own)))
        cover = (1 - part) * cover + part * pooled
        cover = (1 - shrink) * cover + shrink * np.trace(cover) / width * np.eye(width)
        lower = np.linalg.cholesky(cover)
        prior = math.log((len(own) + 0.5) / (len(rows) + 1))
        classes.append((prior, mean, np.linalg.inv(lower), float(np.log(np.diag(lower)).sum())))
    return Discriminant(middle, spread, tuple(classes))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Discriminant:
    """Learn from at most ``most_rows`` documents with a ``labels.quality`` that are not held out.

    Without any labelled text every score is one half.
    """
    rows = training_rows(docs, labels, "quality", most_rows).select("label", _statistics(F.col("text")).alias("x")).toPandas()
    if rows.empty:
        return fit_discriminant(np.stack([text_statistics("")]), np.array([-1]))
    return fit_discriminant(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy())


def _statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return of(text)


def quality(text: Column, model: Discriminant) -> Column:
    """Score of each text, between 0 and 1; NULL and empty texts score too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=float)
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts])))

    return score(text)
