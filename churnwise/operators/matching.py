"""Customers behind extract lines that carry the placeholder ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import SERVICE_COLUMNS
from ..functions.text import customer_key, normalize_text
from ..session import stored
from .history import PLACEHOLDER

# What a line and a customer's record must agree in; tenure, totals and churn change with time.
MATCHED_TEXTS = ["gender", "Partner", "Dependents", *SERVICE_COLUMNS[1:], "Contract", "PaperlessBilling", "PaymentMethod"]
MATCHED_NUMBERS = ["SeniorCitizen", "MonthlyCharges"]


def match_unassigned(bronze: DataFrame) -> DataFrame:
    """Per unassigned line, how many customers agree with it, and the customer if it is the only one.

    A customer agrees through any one of its records. Lines that lack one of the
    compared values match nobody. Customers are first counted per combination of
    values, so lines are never paired with customers, and a combination that very
    many lines share stays one row on the other side.
    """
    # one column, stored: both sides read it, and planning a join on this many computed columns takes minutes
    values = F.array(*[normalize_text(F.col(c)) for c in MATCHED_TEXTS], *[F.col(c).cast("string") for c in MATCHED_NUMBERS])
    compared = stored(bronze.select("_source_file", "_row_id", customer_key(F.col("customerID")).alias("_key"), values.alias("_values")), "compared")
    complete = F.forall("_values", lambda v: v.isNotNull())
    known = compared.where((F.col("_key") != PLACEHOLDER) & complete).select("_key", "_values").distinct()
    owners = known.groupBy("_values").agg(F.count(F.lit(1)).alias("candidates"), F.min("_key").alias("_owner"))
    # a line that lacks a value gets a key of its own, so that such lines do not meet in one task
    lines = compared.where(F.col("_key") == PLACEHOLDER).withColumn(
        "_values", F.when(complete, F.col("_values")).otherwise(F.array("_source_file", F.col("_row_id").cast("string"))))
    return lines.join(owners, "_values", "left").select(
        "_source_file", "_row_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_owner")).alias("customerID"))
