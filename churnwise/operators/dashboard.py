"""Retention dashboard answers over scored, filtered customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import EXPLORER_COLUMNS, EXPORT_COLUMNS
from ..functions.bands import RISK_BANDS
from ..functions.numeric import round_half_even
from .ranking import global_positions


def distinct_contracts(engineered: DataFrame) -> DataFrame:
    return engineered.where(F.col("Contract").isNotNull()).select("Contract").distinct()


def filter_segments(scored: DataFrame, bands=None, contracts=None) -> DataFrame:
    """Rows whose band and contract are in the chosen lists; nulls never match.

    ``bands=None`` selects all three bands, ``contracts=None`` every contract
    present, which is the same as requiring a contract.
    """
    bands = list(RISK_BANDS) if bands is None else list(bands)
    cond = F.col("risk_band").isin(bands) if bands else F.lit(False)
    if contracts is None:
        cond = cond & F.col("Contract").isNotNull()
    else:
        contracts = list(contracts)
        cond = cond & (F.col("Contract").isin(contracts) if contracts else F.lit(False))
    return scored.where(cond)


def risk_kpis(filtered: DataFrame) -> DataFrame:
    """KPI cards in one aggregate pass."""
    counts = filtered.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        *[F.count_if(F.col("risk_band") == b).cast("bigint").alias(b.lower()) for b in RISK_BANDS],
        F.avg("churn_probability").alias("avg_probability"),
    )
    pct = [
        round_half_even(F.try_divide(F.col(b.lower()) * 100.0, F.col("total").cast("double")), 1)
        .alias(f"{b.lower()}_pct") for b in RISK_BANDS
    ]
    return counts.select("total", "high", "medium", "low", *pct, "avg_probability")


def _band_table(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("risk_band", T.StringType()), T.StructField("ordinal", T.LongType())])
    return spark.createDataFrame([(b, i + 1) for i, b in enumerate(RISK_BANDS)], schema)


def risk_distribution(spark: SparkSession, filtered: DataFrame) -> DataFrame:
    """Always three rows, High, Medium, Low; an absent band has a null count."""
    counts = filtered.where(F.col("risk_band").isNotNull()).groupBy("risk_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))
    # three fixed rows on both sides: a broadcast of bounded size
    joined = _band_table(spark).join(F.broadcast(counts), "risk_band", "left")
    everything = F.sum("customers").over(Window.partitionBy())
    return joined.select("risk_band", "ordinal", "customers",
                         (F.col("customers") / everything * 100.0).alias("pct"))


def export_summary(filtered: DataFrame) -> DataFrame:
    """Customers per band and in total; an absent band counts 0."""
    counts = filtered.agg(
        *[F.count_if(F.col("risk_band") == b).cast("bigint").alias(b) for b in RISK_BANDS],
        F.count(F.lit(1)).cast("bigint").alias("Total"),
    )
    return counts.unpivot([], [*RISK_BANDS, "Total"], "band", "customers")


def churn_by_contract(filtered: DataFrame) -> DataFrame:
    from .stats import churn_rate_by
    return churn_rate_by(filtered, "Contract")


def ranked_customers(filtered: DataFrame) -> DataFrame:
    """Every filtered customer numbered by probability (descending), then ID."""
    numbered = global_positions(
        filtered.select(*EXPLORER_COLUMNS),
        [F.col("churn_probability").desc_nulls_last(), F.col("customerID").asc()])
    return numbered.select(*EXPLORER_COLUMNS, "position")


def top_risk_customers(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most likely churners: a bounded top-k, then numbered."""
    order = [F.col("churn_probability").desc_nulls_last(), F.col("customerID").asc()]
    top = filtered.select(*EXPLORER_COLUMNS).orderBy(*order).limit(k)
    # at most k rows remain, so a window without partitions is cheap here
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def sample_customers(filtered: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) rows with the smallest seeded MD5 digests of their IDs."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customerID")))
    picked = filtered.select("customerID", "tenure", "churn_probability", "risk_band").orderBy(
        digest.asc(), F.col("customerID").asc()).limit(size)
    return picked


def search_customers(filtered: DataFrame, pattern: str = "^9[0-9]{2}1-a") -> DataFrame:
    """Rows whose ID matches ``pattern`` anywhere, ignoring case; an empty pattern keeps all.

    The pattern is a Java regular expression; an invalid one fails the query.
    """
    rows = filtered.select(*EXPLORER_COLUMNS)
    if not pattern:
        return rows
    return rows.where(F.col("customerID").rlike(f"(?iu){pattern}"))


def explorer_page(filtered: DataFrame, pattern: str = "") -> DataFrame:
    """The customer explorer: ``results`` for the search pattern, and the ten ``top`` customers of the filter.

    Without a pattern the results are all filtered customers, ranked.
    """
    found = (search_customers(filtered, pattern).withColumn("position", F.lit(None).cast("bigint")) if pattern
             else ranked_customers(filtered))
    columns = ["position", *EXPLORER_COLUMNS]
    return found.select(F.lit("results").alias("part"), *columns).unionByName(
        top_risk_customers(filtered).select(F.lit("top").alias("part"), *columns))


def export_rows(filtered: DataFrame, high_only: bool = False) -> DataFrame:
    rows = filtered.where(F.col("risk_band") == "High") if high_only else filtered
    return rows.select(*EXPORT_COLUMNS)
