"""Scoring of new-customer form submissions with the saved churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import recommended_action, risk_band
from .features import charge_per_tenure, senior_monthly_risk
from .model import predict

APPLICANT_OUTPUT = ["applicant_id", "total_charges_used", "charge_per_tenure", "senior_monthly_risk",
                    "churn_probability", "risk_band", "recommended_action"]


def applicant_features(applicants: DataFrame) -> DataFrame:
    """Derive the missing model inputs: totals default to monthly charges x tenure."""
    total = F.coalesce(F.col("TotalCharges"), F.col("MonthlyCharges") * F.col("tenure"))
    return (
        applicants.withColumn("total_charges_used", total)
        .withColumn("TotalCharges", F.col("total_charges_used"))
        .withColumn("charge_per_tenure", charge_per_tenure(F.col("total_charges_used"), F.col("tenure")))
        .withColumn("senior_monthly_risk",
                    senior_monthly_risk(F.col("SeniorCitizen"), F.col("is_monthly_contract")))
    )


def score_applicants(applicants: DataFrame, model) -> DataFrame:
    """One scored row per submission; values outside the form ranges are scored as given."""
    derived = applicant_features(applicants)
    scored = predict(model, derived, keep=("applicant_id", "total_charges_used", "charge_per_tenure",
                                           "senior_monthly_risk"))
    band = risk_band(F.col("churn_probability"))
    return scored.select(
        "applicant_id", "total_charges_used", "charge_per_tenure", "senior_monthly_risk",
        "churn_probability", band.alias("risk_band"), recommended_action(band).alias("recommended_action"),
    )
