"""Flow-weighted harmonic mean speed as decomposable aggregate parts.

Rollups combine readings with ``speed = sum(flow) / sum(flow / speed)``.
The parts below are plain sums and a boolean OR, so Spark can aggregate them
partially on the map side, merge them across micro-batches, and finish them
in one expression.

Rules, following the feed's own rollup formula:
- the numerator is the sum of every non-null flow in the bucket, including
  rows whose speed is missing (their flow stays in the numerator);
- denominator terms come from rows with positive flow and positive speed;
- a row with positive flow at speed 0 makes the mean 0 (an infinite term);
- with no denominator terms the mean is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_speed(c: str | Column = "avg_speed") -> Column:
    """NaN and infinite speeds become NULL."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(s) | (F.abs(s) == float("inf")), F.lit(None).cast("double")).otherwise(s)


def harmonic_parts(flow: str = "total_flow", speed: str = "avg_speed", paired: bool = False) -> list[Column]:
    """Aggregate columns ``hm_num``, ``hm_den``, ``hm_zero`` for a grouped DataFrame."""
    f, s = F.col(flow), clean_speed(speed)
    positive = (f > 0) & (s > 0)
    num = F.sum(F.when(positive, f)) if paired else F.sum(f)
    return [
        num.cast("double").alias("hm_num"),
        F.sum(F.when(positive, f / s)).alias("hm_den"),
        F.coalesce(F.max((f > 0) & (s == 0)), F.lit(False)).alias("hm_zero"),
    ]


def merge_harmonic_parts() -> list[Column]:
    """Re-aggregate parts produced by :func:`harmonic_parts` (e.g. across batches)."""
    return [
        F.sum("hm_num").alias("hm_num"),
        F.sum("hm_den").alias("hm_den"),
        F.coalesce(F.max("hm_zero"), F.lit(False)).alias("hm_zero"),
    ]


def harmonic_speed(paired: bool = False) -> Column:
    """Finish the mean from the part columns."""
    ratio = F.try_divide(F.col("hm_num"), F.col("hm_den"))
    if paired:
        return (F.when(F.col("hm_den").isNotNull(), ratio)
                .when(F.col("hm_zero"), F.lit(0.0)))
    return F.when(F.col("hm_zero"), F.lit(0.0)).when(F.col("hm_den").isNotNull(), ratio)
