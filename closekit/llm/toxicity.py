"""Toxicity scores for texts whose insults may be disguised."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.deobfuscate import Restorer, letter_model
from closekit.llm.labelled import training_rows
from closekit.sources.staging import checkpointed

_FOLDS = 4
# Words share a term with all words that begin alike, which catches inflected forms.
_STEM = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (log odds) and the logistic curve over a text's strongest terms."""

    restorer: Restorer
    weights: dict[str, float]
    curve: tuple[float, ...]

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; a text without words has the base rate."""
        x = _strength(_terms(self.restorer, text), self.weights)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.curve, x))))))


def _terms(restorer: Restorer, text: str | None) -> set[str]:
    words = restorer.words(text or "")
    return words | {f"{w[:_STEM]}-" for w in words if len(w) > _STEM}


def _strength(terms: set[str], weights: dict[str, float]) -> tuple[float, float, float]:
    found = sorted((weights[t] for t in terms & weights.keys()), reverse=True)[:3]
    return 1.0, max(found, default=0.0), sum(found)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_texts: int = 4) -> ToxicityModel:
    """Learn which terms mark toxic texts.

    The letter model behind the restoring counts every text of ``docs``. Terms are
    learned from at most ``most_rows`` documents with a ``labels.toxic`` that are not
    held out; a term needs ``least_texts`` toxic ones. The curve is fitted on texts
    scored with terms learned from the others. Without toxic or without clean
    examples every score is the base rate.
    """
    restorer = Restorer(letter_model(docs))
    rows = checkpointed(training_rows(docs, labels, "toxic", most_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                key = (_fold(text), label)
                seen.update((t, *key) for t in _terms(restorer, text))
                seen["", *key] += 1
        if seen:
            (term, fold, label), n = zip(*seen), list(seen.values())
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array(term), "fold": pa.array(fold, pa.int32()), "label": pa.array(label, pa.int32()), "n": pa.array(n, pa.int64())}
            )

    counted = rows.mapInArrow(count, "term string, fold int, label int, n long")
    sums = [
        F.coalesce(F.sum(F.when((F.col("fold") == f) & (F.col("label") == k), F.col("n"))), F.lit(0)).alias(f"n{k}{f}")
        for k in (0, 1)
        for f in range(_FOLDS)
    ]
    toxic = sum(F.col(f"n1{f}") for f in range(_FOLDS))
    clean = sum(F.col(f"n0{f}") for f in range(_FOLDS))
    # The bounded sample bounds this table; only terms at least as often in toxic texts can weigh.
    table = counted.groupBy("term").agg(*sums).where((F.col("term") == "") | ((toxic >= least_texts) & (toxic >= clean))).toPandas()
    counts = table.drop(columns="term").to_numpy(dtype=float).reshape(len(table), 2, _FOLDS)
    base = counts[(table["term"] == "").to_numpy()].sum(axis=0) if len(table) else np.zeros((2, _FOLDS))
    terms = table["term"].to_numpy()

    def weights(without: int | None) -> dict[str, float]:
        folds = [f for f in range(_FOLDS) if f != without]
        n, total = counts[:, :, folds].sum(axis=2), base[:, folds].sum(axis=1)
        odds = _log_odds(n[:, 1], n[:, 0], total[1], total[0])
        return {t: float(o) for t, o, k in zip(terms, odds, n[:, 1]) if t and o > 2 and k >= least_texts * len(folds) / _FOLDS}

    if not base.sum(axis=1).all():
        return ToxicityModel(restorer, {}, (_logit(base[1].sum(), base.sum()), 0.0, 0.0))
    by_fold = [weights(f) for f in range(_FOLDS)]

    @F.pandas_udf("array<double>")
    def strengths(texts: pd.Series) -> pd.Series:
        return pd.Series([_strength(_terms(restorer, t), by_fold[_fold(t)]) for t in texts])

    fitted = rows.select("label", strengths("text").alias("x")).toPandas()
    curve = _logistic(np.stack(fitted["x"].to_numpy()), fitted["label"].to_numpy(dtype=float))
    return ToxicityModel(restorer, weights(None), tuple(curve))


def _fold(text: str | None) -> int:
    return zlib.crc32((text or "").encode()) % _FOLDS


def _logit(part: float, whole: float) -> float:
    return math.log((part + 0.5) / (whole - part + 0.5))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Penalised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """Score of each text, between 0 and 1; NULL and empty texts score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(text)
