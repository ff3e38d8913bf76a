"""Band and action labels.

Bands are open on the left and closed on the right; anything outside every band
(zero, above the last edge, null) gets the literal label ``nan``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure bands in months: (lower, upper] -> label.
TENURE_BANDS = [(0, 12, "0-12m"), (12, 24, "13-24m"), (24, 48, "25-48m"), (48, 72, "49-72m")]
# Monthly charge bands in USD: (lower, upper] -> label.
MONTHLY_CHARGE_BANDS = [(0, 35, "low"), (35, 65, "medium"), (65, 95, "high"), (95, 120, "very_high")]
OUTSIDE_BANDS = "nan"

# Risk thresholds on the unrounded churn probability.
HIGH_RISK_FROM = 0.70
MEDIUM_RISK_FROM = 0.40
RISK_BANDS = ["High", "Medium", "Low"]
# Retention action recommended for each risk band.
RECOMMENDED_ACTIONS = {
    "High": "Offer retention discount immediately",
    "Medium": "Send personalized engagement email",
    "Low": "No action required",
}


def banded(col: Column, bands) -> Column:
    expr = None
    for lower, upper, label in bands:
        cond = (col > F.lit(lower)) & (col <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OUTSIDE_BANDS))


def tenure_band(col: Column) -> Column:
    return banded(col, TENURE_BANDS)


def monthly_charge_band(col: Column) -> Column:
    return banded(col, MONTHLY_CHARGE_BANDS)


def risk_band(probability: Column) -> Column:
    """High from 0.70, Medium from 0.40, Low below; null for a null or NaN probability."""
    known = probability.isNotNull() & ~F.isnan(probability)
    return (
        F.when(~known, F.lit(None).cast("string"))
        .when(probability >= F.lit(HIGH_RISK_FROM), F.lit("High"))
        .when(probability >= F.lit(MEDIUM_RISK_FROM), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def recommended_action(band: Column) -> Column:
    expr = None
    for name in RISK_BANDS:
        cond = band == F.lit(name)
        action = F.lit(RECOMMENDED_ACTIONS[name])
        expr = F.when(cond, action) if expr is None else expr.when(cond, action)
    return expr
