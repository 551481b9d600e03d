"""Outlier days from a per-station one-class support vector model.

Each station's complete day vectors (24 z-scored hourly flow sums) are
scored by a one-class SVM fitted to that station's own days. The model is
the dual of Schölkopf et al. (2001) with LIBSVM's scaling: minimise
½ αᵀKα subject to 0 ≤ α_i ≤ 1 and Σα = νn; the score of a day is
Σ_j α_j K(x_j, x) − ρ. A day whose score is below ``-decision_dist`` is an
outlier.

Spark groups the day vectors by station (a group is bounded by the number
of days, not by readings) and a small NumPy SMO solver runs per group in
``applyInPandas``; this is the only Python that runs on executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_SCHEMA = "station_id long, day date, score double, alpha double, rho double, failure string"
MAX_STEPS = 100_000


def kernel_matrix(x: np.ndarray, y: np.ndarray, kernel: str, gamma: float,
                  coef0: float = 0.0, degree: int = 3) -> np.ndarray:
    dot = x @ y.T
    if kernel == "linear":
        return dot
    if kernel == "rbf":
        sq = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * dot
        return np.exp(-gamma * np.maximum(sq, 0.0))
    if kernel == "poly":
        return (gamma * dot + coef0) ** degree
    if kernel == "sigmoid":
        return np.tanh(gamma * dot + coef0)
    raise ValueError(f"unknown kernel {kernel!r}")


def fit_one_class(k: np.ndarray, nu: float, tol: float = 1e-6, max_iter: int = MAX_STEPS):
    """SMO for the one-class dual; returns ``(alpha, rho)``, or raises if ``max_iter`` steps do not solve it."""
    n = k.shape[0]
    total = nu * n
    alpha = np.zeros(n)
    full = int(np.floor(total))
    alpha[:full] = 1.0
    if full < n:
        alpha[full] = total - full
    grad = k @ alpha
    diag = np.diag(k)
    for step_no in range(max_iter + 1):
        up = alpha < 1.0 - 1e-12
        low = alpha > 1e-12
        if not up.any() or not low.any():
            break
        gi = np.where(up, grad, np.inf)
        gj = np.where(low, grad, -np.inf)
        i, j = int(np.argmin(gi)), int(np.argmax(gj))
        gap = grad[j] - grad[i]
        if gap < tol:
            break
        if step_no == max_iter:
            raise RuntimeError(f"no solution within {max_iter} steps; the gap is still {gap:.2g}")
        quad = max(diag[i] + diag[j] - 2.0 * k[i, j], 1e-12)
        step = min(gap / quad, 1.0 - alpha[i], alpha[j])
        alpha[i] += step
        alpha[j] -= step
        grad += step * (k[:, i] - k[:, j])
    free = (alpha > 1e-9) & (alpha < 1.0 - 1e-9)
    if free.any():
        rho = float(grad[free].mean())
    else:
        at_upper = grad[alpha >= 1.0 - 1e-9]
        at_lower = grad[alpha <= 1e-9]
        hi = at_lower.min() if at_lower.size else grad.max()
        lo = at_upper.max() if at_upper.size else grad.min()
        rho = float((hi + lo) / 2.0)
    return alpha, rho


def score_days(pdf: pd.DataFrame, nu: float, kernel: str, gamma: float | None,
               coef0: float = 0.0, degree: int = 3, max_steps: int = MAX_STEPS) -> pd.DataFrame:
    """Score one station's days (rows sorted by day so results repeat).

    If its model has no solution, the days have no scores and ``failure`` says why; other stations go on.
    """
    pdf = pdf.sort_values("day").reset_index(drop=True)
    x = np.vstack([np.asarray(v, dtype=float) for v in pdf["z"]])
    g = gamma if gamma is not None else 1.0 / x.shape[1]
    k = kernel_matrix(x, x, kernel, g, coef0, degree)
    found = {"station_id": pdf["station_id"].astype("int64"), "day": pdf["day"]}
    try:
        alpha, rho = fit_one_class(k, nu, max_iter=max_steps)
    except RuntimeError as e:
        return pd.DataFrame(found | {"score": None, "alpha": None, "rho": None, "failure": str(e)})
    return pd.DataFrame(found | {"score": k @ alpha - rho, "alpha": alpha, "rho": rho, "failure": None})


def outlier_day_scores(vectors: DataFrame, nu: float = 0.5, kernel: str = "rbf",
                       gamma: float | None = None, decision_dist: float = 4.0, max_steps: int = MAX_STEPS) -> DataFrame:
    """Per station and complete day: model score and outlier flag, or the reason why the station has none.

    ``vectors`` is the output of :func:`roadflow.operators.series.day_vectors`.
    ``gamma`` defaults to 1 / 24 (one over the number of features).
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return score_days(pdf, nu, kernel, gamma, max_steps=max_steps)

    scored = vectors.select("station_id", "day", "z").groupBy("station_id").applyInPandas(fit, SCORE_SCHEMA)
    return scored.withColumn("is_outlier", F.col("score") < -decision_dist)


def outlier_shares(scores: DataFrame) -> DataFrame:
    """Per station with complete days: ``n_days``, ``n_outlier_days``, ``outlier_share`` and ``failure``.

    The share is NULL where the station's model failed.
    """
    counts = scores.groupBy("station_id").agg(
        F.count("*").alias("n_days"), F.count_if("is_outlier").alias("n_outlier_days"), F.max("failure").alias("failure"))
    return counts.withColumn("outlier_share", F.when(F.col("failure").isNull(), F.col("n_outlier_days") / F.col("n_days")))


def screen_outlier_days(stations: DataFrame, scores: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Passes when the share of outlier days is at most ``threshold``; no complete days or a failed model gives NULL."""
    f = stations.join(outlier_shares(scores), "station_id", "left")
    return f.select("station_id", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                    F.coalesce("n_outlier_days", F.lit(0)).alias("n_outlier_days"),
                    (F.col("outlier_share") <= threshold).alias("passed"), "failure")
