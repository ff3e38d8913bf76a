"""Silver cleaning, the four entity tables and the joined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import (BILLING_COLUMNS, LABEL_COLUMNS, PROFILE_COLUMNS, SERVICE_COLUMNS,
                       SILVER_COLUMNS, SNAPSHOT_COLUMNS, YES_NO_COLUMNS)
from ..functions.text import encode_yes_no, normalize_text, parse_plain_decimal

ENTITY_TABLES = {
    "silver_customer_profile": PROFILE_COLUMNS,
    "silver_account_billing": BILLING_COLUMNS,
    "silver_service_subscription": SERVICE_COLUMNS,
    "silver_churn_label": LABEL_COLUMNS,
}
FEATURE_TABLE = "silver_feature_table"


def parsed_total_charges(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("TotalCharges", parse_plain_decimal(F.col("TotalCharges")))


def total_charges_median(snapshot: DataFrame) -> DataFrame:
    """Exact (interpolated) median of parsed totals, with parsed and imputed counts.

    ``percentile`` keeps one counter per distinct value; money in cents has few
    distinct values, so the final merge stays small however many rows there are.
    """
    parsed = parsed_total_charges(snapshot)
    return parsed.agg(
        F.percentile(F.col("TotalCharges"), F.lit(0.5)).alias("median_total"),
        F.count("TotalCharges").cast("bigint").alias("parsed"),
        F.count_if(F.col("TotalCharges").isNull()).cast("bigint").alias("imputed"),
    )


def approx_total_charges_median(snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median with rank error at most ``1/accuracy`` of the count, from a fixed-size sketch."""
    parsed = parsed_total_charges(snapshot)
    return parsed.agg(
        F.percentile_approx(F.col("TotalCharges"), F.lit(0.5), F.lit(accuracy)).alias("median_total"),
        F.count("TotalCharges").cast("bigint").alias("parsed"),
        F.count_if(F.col("TotalCharges").isNull()).cast("bigint").alias("imputed"),
    )


def clean_snapshot(snapshot: DataFrame, median_total: float | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean snapshot rows in the documented order; columns in ``keep``, named with ``_``, stay as they are.

    1. ``TotalCharges`` parsed as a plain decimal, unparseable values filled with
       ``median_total``. 2. Yes/No columns encoded exactly (so ``yes`` is null).
    3. Every remaining text column, the ID included, stripped and lower-cased.
    """
    fill = F.lit(median_total).cast("double")
    cleaned = snapshot.select(*SNAPSHOT_COLUMNS, *keep).withColumn(
        "TotalCharges", F.coalesce(parse_plain_decimal(F.col("TotalCharges")), fill))
    for name in YES_NO_COLUMNS:
        cleaned = cleaned.withColumn(name, encode_yes_no(F.col(name)))
    for field in cleaned.schema.fields:
        if field.dataType.simpleString() == "string" and not field.name.startswith("_"):
            cleaned = cleaned.withColumn(field.name, normalize_text(F.col(field.name)))
    return cleaned.select(*SILVER_COLUMNS, *keep)


def discarded_values(snapshot: DataFrame) -> DataFrame:
    """Raw values that cleaning turns into null or replaces by the median, with the customers holding each."""
    lost = [(c, encode_yes_no(F.col(c))) for c in YES_NO_COLUMNS]
    lost.append(("TotalCharges", parse_plain_decimal(F.col("TotalCharges"))))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(clean.isNull(), F.col(c)).alias("raw_value")) for c, clean in lost])
    return snapshot.select(F.inline(cells)).where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("customers"))


def split_entities(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Project the cleaned table into the four entity tables."""
    return {name: cleaned.select(*cols) for name, cols in ENTITY_TABLES.items()}


def join_entities(profile: DataFrame, billing: DataFrame, service: DataFrame,
                  label: DataFrame) -> DataFrame:
    """Profile left-joined to billing, services and label on the customer ID."""
    joined = (
        profile.join(billing, "customerID", "left")
        .join(service, "customerID", "left")
        .join(label, "customerID", "left")
    )
    return joined.select(*SILVER_COLUMNS)
