"""Published churn scores turned into the churn rates that followed them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate_scores(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current scores with ``calibrated_probability``, fitted for each model to its scores' known outcomes.

    The fit is the non-decreasing function nearest to the outcomes by squared
    error, linear between scores that have one and level beyond them. It works on
    distinct scores, weighted by how many outcomes each has. Scores that are null,
    or whose model has no outcomes, get null.
    """
    known = outcomes.where(F.col("churned").isNotNull()).groupBy("model_name", "churn_probability").agg(
        F.avg("churned").alias("share"), F.count(F.lit(1)).cast("double").alias("pairs"))
    regression = IsotonicRegression(featuresCol="churn_probability", labelCol="share", weightCol="pairs",
                                    predictionCol="calibrated_probability")
    columns = ["customerID", "model_name", "churn_probability"]
    # a handful of scoring models
    names = [r["model_name"] for r in known.select("model_name").distinct().collect()]
    fitted = F.col("model_name").isin(names) & F.col("churn_probability").isNotNull()
    result = current.where(~F.coalesce(fitted, F.lit(False))).select(*columns, F.lit(None).cast("double").alias("calibrated_probability"))
    for name in names:
        own = F.col("model_name") == name
        scored = current.where(own & F.col("churn_probability").isNotNull()).select(*columns)
        result = result.unionByName(regression.fit(known.where(own)).transform(scored))
    return result
