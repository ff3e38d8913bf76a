"""Published churn scores: current score per customer and model, bands, joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import ENGINEERED_COLUMNS, SCORE_COLUMNS
from ..functions.bands import HIGH_RISK_FROM, recommended_action, risk_band
from ..functions.text import normalize_text, null_if_nan

RETENTION_VIEW = "v_gold_crm_retention"


def current_scores(scores: DataFrame) -> DataFrame:
    """The newest score (greatest ``scored_at``, then ``score_id``) per customer key and model.

    A late backfill with an older ``scored_at`` never wins. The choice is a
    ``max`` over a struct, combined within each task before the shuffle.
    """
    keyed = scores.withColumn("_key", normalize_text(F.col("customerID")))
    best = keyed.groupBy("_key", "model_name").agg(
        F.max(F.struct("scored_at", "score_id", "churn_probability")).alias("_best"))
    return best.select(
        F.col("_key").alias("customerID"),
        "model_name",
        null_if_nan(F.col("_best.churn_probability")).alias("churn_probability"),
        F.col("_best.scored_at").alias("scored_at"),
        F.col("_best.score_id").alias("score_id"),
    )


def with_risk_bands(current: DataFrame, probability: str = "churn_probability") -> DataFrame:
    band = risk_band(F.col(probability))
    return current.select(
        "customerID", "model_name", F.col(probability).alias("churn_probability"),
        band.alias("risk_band"), recommended_action(band).alias("recommended_action"),
    )


def scores_with_features(engineered: DataFrame, banded: DataFrame, model: str) -> DataFrame:
    """Every engineered customer with its current score of ``model`` (null when unscored)."""
    one_model = banded.where(F.col("model_name") == model).select("customerID", *SCORE_COLUMNS)
    return engineered.join(one_model, "customerID", "left").select(*ENGINEERED_COLUMNS, *SCORE_COLUMNS)


def scored_customers(banded: DataFrame, profile: DataFrame, billing: DataFrame, model: str) -> DataFrame:
    """Scores of ``model`` with gender, tenure, contract and charges."""
    base = banded.where(F.col("model_name") == model).select("customerID", *SCORE_COLUMNS)
    return (
        base.join(profile.select("customerID", "gender", "tenure"), "customerID", "left")
        .join(billing.select("customerID", "Contract", "MonthlyCharges"), "customerID", "left")
    )


def retention_view_sql(scores: str, profile: str, billing: str) -> str:
    """The retention list as a query of the named tables, so that a view over it shows their current rows.

    ``position`` numbers the customers by risk. Scores are numbered within ranges
    of a ten-thousandth, after the number of customers in the ranges above.
    """
    return f"""
WITH ranged AS (SELECT *, coalesce(CAST(floor(churn_probability * 10000) AS INT), -1) AS score_range FROM {scores}),
sizes AS (SELECT score_range, count(*) AS size FROM ranged GROUP BY score_range),
above AS (SELECT score_range, sum(size) OVER (ORDER BY score_range DESC) - size AS higher FROM sizes)
SELECT s.customerID, p.gender, p.tenure, b.Contract, b.MonthlyCharges, s.churn_probability, s.risk_band, s.recommended_action,
       higher + row_number() OVER (PARTITION BY s.score_range ORDER BY s.churn_probability DESC NULLS LAST, s.customerID) AS position
FROM ranged s JOIN above USING (score_range)
LEFT JOIN {profile} p ON s.customerID = p.customerID LEFT JOIN {billing} b ON s.customerID = b.customerID"""


def revenue_at_risk(customers: DataFrame) -> DataFrame:
    """Monthly charges and expected monthly loss by contract and risk band, with subtotals.

    ``level`` tells a subtotal's null column from a null contract or band. No
    customers give no rows.
    """
    levels = F.element_at(F.array(*[F.lit(x) for x in ("contract_band", "contract", "band", "total")]),
                          (F.grouping_id() + 1).cast("int"))
    return customers.cube("Contract", "risk_band").agg(
        levels.alias("level"), F.count(F.lit(1)).alias("customers"), F.sum("MonthlyCharges").alias("monthly_charges"),
        F.sum(F.col("churn_probability") * F.col("MonthlyCharges")).alias("expected_loss"),
    ).select("level", "Contract", "risk_band", "customers", "monthly_charges", "expected_loss")


def gold_scores(scored: DataFrame) -> DataFrame:
    """Gold rows from a frame holding ``customerID`` and ``churn_probability``."""
    band = risk_band(F.col("churn_probability"))
    return scored.select(
        "customerID",
        F.when(~F.isnan("churn_probability"), F.col("churn_probability")).alias("churn_probability"),
        band.alias("risk_band"),
        recommended_action(band).alias("recommended_action"),
    )


# Score drift: population stability of each model's published scores month over month.
DRIFT_BINS = 10           # equal-width probability bins over [0, 1]
DRIFT_SHARE_FLOOR = 1e-4  # share used for an empty bin so the log ratio stays finite
DRIFT_MODERATE_FROM = 0.10
DRIFT_MAJOR_FROM = 0.25


def score_drift(scores: DataFrame) -> DataFrame:
    """Per model and calendar month of ``scored_at``: how its score distribution moved.

    Every published score counts in the month it was made (re-scores too, since
    drift concerns what the model emitted); null and NaN probabilities are left
    out. The month is compared with the calendar month before it through the
    population stability index over ten equal-width bins, plus the change in
    mean score and in the share of High-risk scores. The first month of a model,
    or one after a month with no scores, has null comparisons.

    The bin counts are one grouped aggregate, combined within each task before
    the shuffle, so its output is models x months rows whatever the data size;
    the month-to-month comparison is a window over that small result.
    """
    p = null_if_nan(F.col("churn_probability"))
    binned = (scores
              .select("model_name", F.trunc(F.col("scored_at"), "month").alias("score_month"),
                      p.alias("_p"))
              .where(F.col("_p").isNotNull() & F.col("score_month").isNotNull())
              .withColumn("_bin", F.greatest(F.lit(0), F.least(F.floor(F.col("_p") * DRIFT_BINS),
                                                              F.lit(DRIFT_BINS - 1)))))
    monthly = binned.groupBy("model_name", "score_month").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg("_p").alias("mean_probability"),
        F.avg((F.col("_p") >= F.lit(HIGH_RISK_FROM)).cast("double")).alias("high_risk_share"),
        F.array(*[F.sum((F.col("_bin") == b).cast("long")) for b in range(DRIFT_BINS)]).alias("_bins"),
    )
    # Lag over the aggregate (models x months rows) reuses the one scan; the
    # previous row only counts when it is the calendar month right before.
    by_model = Window.partitionBy("model_name").orderBy("score_month")
    is_prev = F.lag("score_month").over(by_model) == F.add_months(F.col("score_month"), -1)

    def before(name):
        return F.when(is_prev, F.lag(name).over(by_model))

    both = monthly.select(
        "*",
        before("scores").alias("prev_scores"),
        before("mean_probability").alias("prev_mean_probability"),
        before("high_risk_share").alias("prev_high_risk_share"),
        before("_bins").alias("_prev_bins"),
    )

    def share(counts, total):
        return F.transform(counts, lambda c: F.greatest(c / total, F.lit(DRIFT_SHARE_FLOOR)))

    terms = F.zip_with(share(F.col("_bins"), F.col("scores")),
                       share(F.col("_prev_bins"), F.col("prev_scores")),
                       lambda cur, old: (cur - old) * F.log(cur / old))
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return both.select(
        "model_name", "score_month", "scores", "mean_probability", "high_risk_share",
        "prev_scores", "prev_mean_probability",
        (F.col("mean_probability") - F.col("prev_mean_probability")).alias("mean_change"),
        (F.col("high_risk_share") - F.col("prev_high_risk_share")).alias("high_risk_share_change"),
        psi.alias("psi"),
    ).withColumn(
        "drift_level",
        F.when(F.col("psi").isNull(), F.lit(None).cast("string"))
        .when(F.col("psi") >= F.lit(DRIFT_MAJOR_FROM), F.lit("major"))
        .when(F.col("psi") >= F.lit(DRIFT_MODERATE_FROM), F.lit("moderate"))
        .otherwise(F.lit("stable")),
    )
