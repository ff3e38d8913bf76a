"""Customers over time: their records at each extraction, periods of unchanged terms, later churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import CSV_COLUMNS, LABEL, MODEL_FEATURES, SNAPSHOT_COLUMNS
from ..functions.bands import risk_band
from ..functions.numeric import round_half_even
from ..functions.text import customer_key, encode_yes_no, normalize_text, null_if_nan
from .features import engineer_features
from .silver import clean_snapshot
from .snapshot import RECENCY

TERMS = ["Contract", "PaymentMethod", "InternetService", "MonthlyCharges", LABEL]
# Share of the examples, the latest ones, that a model of later churn is tested on.
TEST_SHARE = 0.2
PLACEHOLDER = "0000-unasg"  # on lines that are not yet assigned to a customer


def customer_records(records: DataFrame, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """One record per customer and extraction time, the last in snapshot order, with its key as ``_key``.

    Only ``columns`` of the extract, and the lineage, are kept.

    A customer then has at most one row per extraction, however often a key
    (such as the placeholder ID) was delivered.
    """
    keyed = records.select(*SNAPSHOT_COLUMNS, customer_key(F.col("customerID")).alias("_key")).where(F.col("_key").isNotNull())
    payload = [c for c in CSV_COLUMNS if c in columns]
    order = [c for c in RECENCY if c != "_extracted_at"]
    last = keyed.groupBy("_key", "_extracted_at").agg(F.max(F.struct(*order, *payload)).alias("_last"))
    return last.select("_key", "_extracted_at", "_last.*")


def customer_history(records: DataFrame) -> DataFrame:
    """One row per customer and period in which the terms stayed the same; the current period has no end."""
    terms = records.select(
        F.col("_key").alias("customerID"), "_extracted_at",
        *[normalize_text(F.col(c)).alias(c) for c in TERMS[:3]], "MonthlyCharges", encode_yes_no(F.col(LABEL)).alias(LABEL))
    by_time = Window.partitionBy("customerID").orderBy("_extracted_at")
    state = F.struct(*TERMS)
    changed = terms.withColumn("_new", (~state.eqNullSafe(F.lag(state).over(by_time))).cast("int"))
    periods = changed.withColumn("_period", F.sum("_new").over(by_time)).groupBy("customerID", "_period", *TERMS).agg(
        F.min("_extracted_at").alias("valid_from"), F.count(F.lit(1)).alias("extracts"))
    following = F.lead("valid_from").over(Window.partitionBy("customerID").orderBy("_period"))
    return periods.withColumn("valid_to", following).select("customerID", "valid_from", "valid_to", *TERMS, "extracts")


def outcomes_of_scores(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Every published score that is a number, with its risk band and outcome (``churned``, null when unknown).

    The outcome of a score is the customer's first known label extracted after it.
    Each customer's labels form one short array, so a score stays one row and a
    customer with very many scores can be split over tasks.
    """
    labels = records.select("_key", F.struct(F.col("_extracted_at").alias("at"), encode_yes_no(F.col(LABEL)).alias("churn")).alias("label"))
    known = labels.where("label.churn is not null").groupBy("_key").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    p = F.col("churn_probability")
    judged = scores.where(p.isNotNull() & ~F.isnan(p)).select(
        customer_key(F.col("customerID")).alias("_key"), "model_name", "scored_at", p, risk_band(p).alias("risk_band"))
    later = F.filter("labels", lambda x: x["at"] > F.col("scored_at"))
    return judged.join(known, "_key", "left").withColumn("churned", F.get(later, F.lit(0))["churn"])


def score_outcomes(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Per model and risk band, how many published scores were followed by churn."""
    p = F.col("churn_probability")
    return outcomes_of_scores(scores, records).groupBy("model_name", "risk_band").agg(
        F.count(F.lit(1)).alias("scores"), F.count("churned").alias("outcomes"),
        F.coalesce(F.sum("churned"), F.lit(0)).alias("churned"),
        round_half_even(F.avg("churned") * 100.0, 2).alias("churn_pct"),
        F.avg(F.when(F.col("churned").isNotNull(), p)).alias("avg_probability"))


def named_records(records: DataFrame) -> DataFrame:
    """Records without the placeholder ID, which stands for different people."""
    return records.where(F.col("_key") != PLACEHOLDER)


def score_features_as_of(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Every published score with the model features of its customer's newest record at that time.

    A record's features come from its own values alone, so a missing total stays
    null and later extracts change nothing. Each customer's records form one short
    array, so a score stays one row and a customer with very many scores can be
    split over tasks.
    """
    times = named_records(records).withColumn("_at", F.col("_extracted_at"))
    features = engineer_features(clean_snapshot(times, None, ("_key", "_at")), ("_key", "_at"))
    own = features.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct(F.col("_at").alias("extracted_at"), *MODEL_FEATURES))).alias("_records"))
    known = F.filter("_records", lambda x: x["extracted_at"] <= F.col("scored_at"))
    scored = scores.select("score_id", normalize_text(F.col("customerID")).alias("customerID"), "model_name", "scored_at",
                           null_if_nan(F.col("churn_probability")).alias("churn_probability"))
    found = scored.join(own, F.col("customerID") == F.col("_key"), "left").withColumn("_record", F.try_element_at(known, F.lit(-1)))
    return found.select(*scored.columns, "_record.extracted_at", *[F.col(f"_record.{c}").alias(c) for c in MODEL_FEATURES])


def churn_after_price_change(records: DataFrame) -> DataFrame:
    """Per contract and direction of the last price change, how many records of staying customers were followed by churn.

    The outcome is the customer's next known label. Records without a price, a
    record before them or a later label are not judged.
    """
    by_time = Window.partitionBy("_key").orderBy("_extracted_at")
    churn, price, before = encode_yes_no(F.col(LABEL)), F.col("MonthlyCharges"), F.lag("MonthlyCharges").over(by_time)
    compared = named_records(records).select(
        normalize_text(F.col("Contract")).alias("Contract"), churn.alias("_churn"),
        F.when(price > before, "rise").when(price < before, "fall").when(price == before, "same").alias("price_change"),
        F.first(churn, ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("_outcome"))
    judged = compared.where((F.col("_churn") == 0) & F.col("price_change").isNotNull() & F.col("_outcome").isNotNull())
    return judged.groupBy("Contract", "price_change").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_outcome").alias("churned"), round_half_even(F.avg("_outcome") * 100.0, 2).alias("churn_pct"))


def next_churn_examples(records: DataFrame) -> DataFrame:
    """Records of customers who had not churned, with the next known label and the time it was extracted.

    ``_label`` is that label and ``_label_time`` its time; records without a later
    label are left out.
    """
    churn = encode_yes_no(F.col(LABEL))
    later = Window.partitionBy("_key").orderBy("_extracted_at").rowsBetween(1, Window.unboundedFollowing)
    label = F.when(churn.isNotNull(), F.struct(churn.alias("churn"), F.col("_extracted_at").alias("at")))
    following = records.withColumn("_next", F.first(label, ignorenulls=True).over(later))
    return following.where((churn == 0) & F.col("_next").isNotNull()).select(
        *SNAPSHOT_COLUMNS, F.col("_next.churn").alias("_label"), F.col("_next.at").alias("_label_time"))


def test_cutoff(examples: DataFrame, share: float = TEST_SHARE):
    """The latest label time that at least ``share`` of the examples have or exceed; None without examples."""
    times = examples.groupBy("_label_time").agg(F.count(F.lit(1)).alias("n"))
    # one row per extraction time
    latest_first = Window.orderBy(F.desc("_label_time"))
    reached = times.select("_label_time", F.sum("n").over(latest_first).alias("seen"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    return reached.where(F.col("seen") >= F.col("total") * F.lit(share)).agg(F.max("_label_time")).first()[0]
