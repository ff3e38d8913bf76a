"""Exploratory churn statistics: rates by group, box-plot statistics, correlations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import LABEL, MODEL_FEATURES
from ..functions.numeric import round_half_even
from .joins import broadcast_if_bounded


def _rate_columns():
    return [
        F.count("Churn").cast("bigint").alias("customers"),
        round_half_even(F.avg("Churn") * 100.0, 2).alias("churn_pct"),
    ]


def churn_rate(engineered: DataFrame) -> DataFrame:
    return engineered.agg(*_rate_columns())


def churn_rate_by(engineered: DataFrame, column: str) -> DataFrame:
    """Churn rate per non-null value of ``column``."""
    return engineered.where(F.col(column).isNotNull()).groupBy(column).agg(*_rate_columns())


def churn_by_support_addon(engineered: DataFrame, addons=("OnlineSecurity", "TechSupport")) -> DataFrame:
    """Churn rate per add-on column and value; each customer counts once per add-on."""
    long_form = engineered.select(
        "Churn",
        F.explode(F.array(*[F.struct(F.lit(a).alias("addon"), F.col(a).alias("value")) for a in addons]))
        .alias("_addon"),
    ).select("Churn", "_addon.addon", "_addon.value")
    return long_form.where(F.col("value").isNotNull()).groupBy("addon", "value").agg(*_rate_columns())


def retention_curve(silver: DataFrame) -> DataFrame:
    """Per contract, the estimated share of customers retained after each month of tenure (Kaplan-Meier).

    The running sums are taken over one row per contract and tenure.
    """
    known = silver.where("Contract is not null and tenure is not null and Churn is not null")
    months = known.groupBy("Contract", "tenure").agg(F.count(F.lit(1)).alias("n"), F.sum("Churn").alias("churned"))
    longest_first = Window.partitionBy("Contract").orderBy(F.desc("tenure"))
    at_risk = months.withColumn("at_risk", F.sum("n").over(longest_first))
    retained = F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.partitionBy("Contract").orderBy("tenure"))
    return at_risk.select("Contract", "tenure", "at_risk", "churned", retained.alias("retained_share"))


def _whisker_stats(values: DataFrame, group: str, quartiles: DataFrame, group_bound: int | None) -> DataFrame:
    """Whiskers and outliers that follow from given quartiles, in one more pass."""
    bounds = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = values.join(broadcast_if_bounded(bounds, group_bound), group)
    x = F.col("_x")
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).cast("bigint").alias("_outside"),
    )
    return quartiles.join(whiskers, group).withColumnRenamed("_outside", "outliers")


def box_stats(df: DataFrame, value: str, group: str, approx_accuracy: int | None = None,
              group_bound: int | None = None) -> DataFrame:
    """Box-plot statistics of ``value`` per non-null ``group``.

    Exact quartiles interpolate between order statistics (``percentile``, which
    keeps a counter per distinct value); with ``approx_accuracy`` they come from
    a fixed-size sketch instead (``percentile_approx``), for groups with too many
    distinct values. Whiskers are the most extreme values within 1.5 IQR of the
    quartiles and outliers are the values beyond them, computed exactly either
    way. Only groups with at least one non-null value appear.
    """
    values = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("_x"))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approx_accuracy:
        q = F.percentile_approx(F.col("_x"), probs, F.lit(approx_accuracy))
    else:
        q = F.percentile(F.col("_x"), probs)
    quartiles = values.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _whisker_stats(values, group, quartiles, group_bound)


CORRELATION_VARIABLES = MODEL_FEATURES + [LABEL]


MOMENTS = ["n", "x", "y", "xx", "yy", "xy"]


def correlation_matrix(df: DataFrame, variables=None) -> DataFrame:
    """Pearson r for every ordered pair of variables, with pairwise deletion of nulls.

    Each task adds up one matrix per moment (the pairs' counts, sums, squares and
    products), and the shuffle brings one small row per pair and task. Values are
    taken from their column's mean, which keeps the sums exact enough to subtract.
    A constant variable or fewer than two complete rows gives null.
    """
    variables = list(variables or CORRELATION_VARIABLES)
    values = df.select(*[F.nullif(F.col(v).cast("double"), F.lit(float("nan"))).alias(v) for v in variables])
    means = [m or 0.0 for m in values.agg(*[F.avg(v) for v in variables]).first()]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(means)
        total = np.zeros((len(MOMENTS), size, size))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.float64) - means
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(np.float64)
            sums, squares = x.T @ there, (x * x).T @ there
            total += [there.T @ there, sums, sums.T, squares, squares.T, x.T @ x]
        i, j = (index.ravel() for index in np.indices((size, size)))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (i, j, *total.reshape(len(MOMENTS), -1))], names=["i", "j", *MOMENTS])

    summed = values.mapInArrow(moments, ", ".join(["i bigint", "j bigint", *[f"{m} double" for m in MOMENTS]])).groupBy("i", "j").agg(
        *[F.sum(m).alias(m) for m in MOMENTS])
    spread_x, spread_y = (F.col(s + s) - F.col(s) * F.col(s) / F.col("n") for s in "xy")
    # a constant's squares differ from its squared sum by rounding only
    varies = (F.col("n") > 1) & (spread_x > F.col("xx") * 1e-12) & (spread_y > F.col("yy") * 1e-12)
    raw = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread_x * spread_y)
    r = F.when(varies, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))))
    names = F.array(*[F.lit(v) for v in variables])
    return summed.select(names[F.col("i")].alias("x"), names[F.col("j")].alias("y"), r.alias("r"))
