"""Whether new applicants resemble the customers that the churn model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import MODEL_FEATURES
from .ranking import bucketed_positions


def _values(rows: DataFrame, side: str) -> DataFrame:
    """How often each feature takes each value; null and NaN are left out."""
    long = rows.select(*[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]).unpivot([], MODEL_FEATURES, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))


def feature_drift(applicants: DataFrame, customers: DataFrame) -> DataFrame:
    """Per model feature: values, means and the greatest gap between the two cumulative shares.

    The gap is the two-sample Kolmogorov-Smirnov statistic: 0 for equal
    distributions, 1 for ranges that do not overlap, null when a side has no
    values. Rows are first reduced to distinct values; these are summed up within
    ranges of one unit, so no feature has to pass through one task.
    """
    sides = ["applicants", "customers"]
    counts = _values(applicants, sides[0]).join(_values(customers, sides[1]), ["feature", "value"], "full").na.fill(0, sides)
    unit = F.floor("value")
    for side in sides:
        counts = bucketed_positions(counts, ["feature"], unit, [F.col("value")], F.col(side), f"{side}_below")
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_total") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s[:-1]}_mean") for s in sides])
    # one row per feature
    shares = [F.try_divide(F.col(f"{s}_below") + F.col(s), F.col(f"{s}_total")) for s in sides]
    gaps = counts.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("max_gap"))
    features = applicants.sparkSession.createDataFrame([(f,) for f in MODEL_FEATURES], "feature string")
    return features.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(f"{s}_total", F.lit(0)).cast("bigint").alias(s) for s in sides],
        "applicant_mean", "customer_mean", "max_gap")
