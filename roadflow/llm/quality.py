"""Quality classifier for whole texts: a factorisation machine over words and structure.

A text becomes one vector: shares of its hashed words, and statistics of its
characters, words and lines. The model adds a weight per feature and, for every
pair of features, the product of their low-rank factors. The pair sum takes
linear time through half of (sum of v*x) squared minus the sum of (v*x) squared.

The model is fitted on a bounded random sample of labelled rows; scoring runs
over all texts inside the tasks that read them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shingles import word_hashes

WORD_BUCKETS = 512
RANK = 8
TRAINING_ROWS = 20_000
_STATS = 24
SIZE = WORD_BUCKETS + _STATS


def features(text: str | None, n_chars: float | None = None) -> np.ndarray:
    """The feature vector of one text; a null text counts as empty.

    ``n_chars`` is the length that the table's metadata states; without it the
    text's own length is used.
    """
    row = np.zeros(SIZE, np.float32)
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    length = max(len(raw), 1)
    of = np.bincount(raw, minlength=256)
    words = word_hashes(text)
    n_words = max(len(words), 1)
    stats = [np.log1p(n_chars if n_chars is not None and n_chars == n_chars and n_chars >= 0 else len(raw)) / 12]
    if len(words):
        counts = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
        row[:WORD_BUCKETS] = np.sqrt(counts / n_words)
        order = np.sort(words)
        edges = np.flatnonzero(np.concatenate(([True], order[1:] != order[:-1], [True])))
        stats += [np.log1p(n_words) / 10, (len(edges) - 1) / n_words, np.diff(edges).max() / n_words,
                  (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0]
    else:
        stats += [0.0] * 4
    upper, lower = of[65:91].sum(), of[97:123].sum()
    marks = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()
    stats += [upper / length, lower / length, upper / max(upper + lower, 1), of[48:58].sum() / length,
              marks / length, of[128:].sum() / length, of[32] / length, of[10] / length,
              min(length / n_words / 20, 2.0), min(marks / n_words, 4.0) / 4]
    # Marks that running prose seldom repeats: ! # $ % & * = ? | each against the number of words.
    stats += [min(of[ord(c)] / n_words, 3.0) / 3 for c in "!#$%&*=?|"]
    row[WORD_BUCKETS : WORD_BUCKETS + len(stats)] = stats
    return row


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature and ``RANK`` factors per feature, with the scaling of the inputs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        x = (rows - self.centre) * self.scale
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows).clip(-30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 128, seed: int = 3) -> FactorisationMachine:
    """Fit by mini-batch gradient steps (Adam) on the logistic loss with weight decay.

    Without rows, or with one label only, the score is that label's smoothed share everywhere.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(seed)
    spread = rows.std(0) if len(rows) else np.zeros(SIZE)
    scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0).astype(np.float32)
    # Words are many and each says little, so together they weigh about as much as the statistics.
    scale[:WORD_BUCKETS] *= (_STATS / WORD_BUCKETS) ** 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(SIZE, np.float32),
                                 rng.normal(0, 0.01, (SIZE, RANK)).astype(np.float32),
                                 (rows.mean(0) if len(rows) else np.zeros(SIZE)).astype(np.float32), scale)
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    parts = [np.array([model.bias], np.float32), model.weights, model.factors]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for low in range(0, len(rows), batch):
            pick = order[low : low + batch]
            x = ((rows[pick] - model.centre) * scale).clip(-8, 8)
            inner = x @ parts[2]
            margin = parts[0] + x @ parts[1] + (inner**2 - x**2 @ parts[2] ** 2).sum(1) / 2
            error = ((1 / (1 + np.exp(-margin.clip(-30, 30)))) - labels[pick]) / len(pick)
            slopes = [np.array([error.sum()]), x.T @ error + 1e-4 * parts[1],
                      x.T @ (error[:, None] * inner) - parts[2] * (x.T**2 @ error)[:, None] + 1e-3 * parts[2]]
            step += 1
            for p, g, m, v in zip(parts, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.bias = float(parts[0][0])
    return model


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                        max_rows: int = TRAINING_ROWS, chars_col: str | None = None) -> FactorisationMachine:
    """Fit on at most ``max_rows`` rows of ``labelled``, chosen by a hash of the text.

    Rows whose label is null are left out; any label above 0 counts as good.
    Features are computed in the tasks, so the driver gets short vectors only.
    """
    length = F.col(chars_col).cast("double") if chars_col else F.lit(None).cast("double")
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.xxhash64(F.col(text_col)).alias("draw"), (F.col(label_col) > 0).cast("int").alias("label"),
        F.col(text_col).alias("text"), length.alias("n_chars"))

    @F.pandas_udf("binary")
    def vector(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([features(t, n).tobytes() for t, n in zip(texts, lengths, strict=True)], dtype="object")

    total = rows.count()
    if total > max_rows:
        # Keep the hashes below a cut that leaves a few rows too many, then the smallest of them.
        share = min(1.0, 1.2 * max_rows / total)
        rows = rows.where(F.col("draw") < int(-(2**63) + share * (2**64 - 1)))
    found = (rows.select("draw", "label", vector("text", "n_chars").alias("x"))
             .orderBy("draw", "label", "x").limit(max_rows).select("label", "x").collect())
    x = np.array([np.frombuffer(r["x"], np.float32) for r in found], np.float32).reshape(-1, SIZE)
    return fit(x, np.array([r["label"] for r in found], np.float32))


def quality_score(text: Column, model: FactorisationMachine, n_chars: Column | None = None) -> Column:
    """Column of the probability (0 to 1) that a text is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        found = [np.empty(0)]
        for low in range(0, len(texts), 512):
            block = zip(texts.iloc[low : low + 512], lengths.iloc[low : low + 512], strict=True)
            found.append(model.score(np.array([features(t, n) for t, n in block])))
        return pd.Series(np.concatenate(found).astype(float))

    return score(text, (F.lit(None) if n_chars is None else n_chars).cast("double"))


def classify_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3,
                     text_col: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on, else 0).

    Null texts score as empty ones. Every row is kept; existing columns of these two names are replaced.
    """
    scored = docs.withColumn("score", quality_score(F.col(text_col), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
