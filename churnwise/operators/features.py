"""The seven engineered features and their validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import ADDON_SERVICES, ENGINEERED_COLUMNS
from ..functions.bands import monthly_charge_band, tenure_band
from ..functions.numeric import round_half_even

MAX_SERVICES = 7


def charge_per_tenure(total, tenure):
    return round_half_even(F.try_divide(total, tenure + F.lit(1)), 4)


def senior_monthly_risk(senior, monthly):
    return F.when((senior == 1) & (monthly == 1), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def engineer_features(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Append the seven features to the 21 Silver columns, and any columns in ``keep``."""
    active = [F.when(F.col("PhoneService") == 1, 1).otherwise(0)]
    active += [F.when(F.col(c) == "yes", 1).otherwise(0) for c in ADDON_SERVICES]
    service_count = active[0]
    for flag in active[1:]:
        service_count = service_count + flag
    monthly = F.when(F.col("Contract") == "month-to-month", 1).otherwise(0).cast("bigint")
    out = (
        silver.withColumn("tenure_band", tenure_band(F.col("tenure")))
        .withColumn("monthly_charge_band", monthly_charge_band(F.col("MonthlyCharges")))
        .withColumn("charge_per_tenure", charge_per_tenure(F.col("TotalCharges"), F.col("tenure")))
        .withColumn("service_count", service_count.cast("bigint"))
        .withColumn("is_electronic_check",
                    F.when(F.col("PaymentMethod") == "electronic check", 1).otherwise(0).cast("bigint"))
        .withColumn("is_monthly_contract", monthly)
        .withColumn("senior_monthly_risk", senior_monthly_risk(F.col("SeniorCitizen"), monthly))
    )
    return out.select(*ENGINEERED_COLUMNS, *keep)


def feature_checks(engineered: DataFrame) -> DataFrame:
    """One row per validation check with its failing-row count; a null fails."""
    def failing(ok):
        return F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint")

    counts = engineered.agg(
        failing(F.col("service_count").between(0, MAX_SERVICES)).alias("service_count_range"),
        failing(F.col("is_electronic_check").isin(0, 1)).alias("electronic_check_flag"),
        failing(F.col("is_monthly_contract").isin(0, 1)).alias("monthly_contract_flag"),
        failing(F.col("charge_per_tenure").isNotNull()).alias("charge_per_tenure_present"),
    )
    names = ["service_count_range", "electronic_check_flag", "monthly_contract_flag",
             "charge_per_tenure_present"]
    long_form = counts.unpivot([], names, "check_name", "failing_rows")
    return long_form.withColumn("passed", F.col("failing_rows") == 0)


class FeatureValidationError(ValueError):
    """Raised when engineered features fail a check; nothing is written."""
