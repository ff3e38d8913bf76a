"""Ready-to-run answers: each function takes a session and the folder of landing tables.

The folder holds ``extract_files``, ``crm_extract_lines``, ``churn_scores`` and
``new_applicants`` as Parquet. Results that several answers share (Bronze, the
snapshot, the engineered table, current scores, the trained model) are built
once per session and folder and kept in the session's checkpoint folder.
Jobs write their tables to a fresh folder under that checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import LABEL
from .operators import bronze as bronze_ops
from .operators import applicants, calibration, dashboard, drift, history, matching, profile, sampling, scores, stats
from .operators import features as feature_ops
from .operators import silver as silver_ops
from .plans import jobs
from .plans.pipeline import DEFAULT_MODEL, ChurnPipeline
from .session import run_folder, stored
from .sources.tables import TableStore

_PIPELINES: dict = {}
_STORES: dict = {}
_DONE: dict = {}


def _key(spark: SparkSession, folder: str):
    return (spark.sparkContext.applicationId, os.path.abspath(folder))


def pipeline(spark: SparkSession, folder: str) -> ChurnPipeline:
    key = _key(spark, folder)
    if key not in _PIPELINES:
        _PIPELINES[key] = ChurnPipeline(spark, folder, materialize=True)
    return _PIPELINES[key]


def store(spark: SparkSession, folder: str) -> TableStore:
    key = _key(spark, folder)
    if key not in _STORES:
        _STORES[key] = TableStore(spark, run_folder(spark, "tables"))
    return _STORES[key]


def _once(spark, folder, label, build):
    key = (*_key(spark, folder), label)
    if key not in _DONE:
        _DONE[key] = build()
    return _DONE[key]


# Bronze

def bronze_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery into Bronze (replacing re-delivered files) and log each load."""
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "bronze", lambda: jobs.bronze_ingest_job(p, s))


def ingestion_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after one ingest run on an empty log."""
    bronze_ingest_job(spark, folder)
    return store(spark, folder).read(jobs.AUDIT_TABLE)


def bronze_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_ops.load_checks(pipeline(spark, folder).manifest)


def high_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.high_null_warnings(pipeline(spark, folder))


def file_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return bronze_ops.file_row_reconciliation(p.files, p.lines)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_ops.duplicate_deliveries(pipeline(spark, folder).manifest)


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_shape(pipeline(spark, folder).unnumbered)


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_types(spark, pipeline(spark, folder).unnumbered)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_nulls(pipeline(spark, folder).unnumbered)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_distribution(pipeline(spark, folder).unnumbered)


def ingestion_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return profile.time_range(pipeline(spark, folder).unnumbered)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview_rows(pipeline(spark, folder).bronze)


def bronze_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole Bronze profile as (section, item, value) text rows for a reader."""
    p = pipeline(spark, folder)
    b = p.bronze
    shape = profile.profile_shape(b).select(
        F.explode(F.array(
            F.struct(F.lit("shape").alias("section"), F.lit("rows").alias("item"),
                     F.col("rows").cast("string").alias("value")),
            F.struct(F.lit("shape").alias("section"), F.lit("columns").alias("item"),
                     F.col("columns").cast("string").alias("value")),
        )).alias("r")).select("r.*")
    types = profile.profile_types(spark, b).select(
        F.lit("types").alias("section"), F.col("column_name").alias("item"), F.col("data_type").alias("value"))
    nulls = profile.profile_nulls(b).select(
        F.lit("nulls").alias("section"), F.col("column_name").alias("item"), F.col("nulls").cast("string").alias("value"))
    labels = profile.label_distribution(b).select(
        F.lit("label").alias("section"), F.col("Churn").alias("item"),
        F.format_string("%d (%.2f%%)", F.col("rows"), F.col("pct")).alias("value"))
    first = profile.preview_rows(b).select(
        F.lit("preview").alias("section"), F.concat_ws(":", "_source_file", F.col("_row_id").cast("string")).alias("item"),
        F.to_json(F.struct(*b.columns)).alias("value"))
    span = profile.time_range(b).select(
        F.explode(F.array(
            F.struct(F.lit("ingested").alias("section"), F.lit("earliest").alias("item"),
                     F.col("earliest").cast("string").alias("value")),
            F.struct(F.lit("ingested").alias("section"), F.lit("latest").alias("item"),
                     F.col("latest").cast("string").alias("value")),
        )).alias("r")).select("r.*")
    return shape.unionByName(types).unionByName(nulls).unionByName(labels).unionByName(first).unionByName(span)


# snapshot, Silver, features

def customer_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the Bronze rows into the stored customer snapshot."""
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "snapshot", lambda: jobs.snapshot_merge_job(p, s))


def total_charges_median(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.total_charges_median(pipeline(spark, folder).customers)


def approx_total_charges_median(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.approx_total_charges_median(pipeline(spark, folder).customers)


def silver_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "silver", lambda: jobs.silver_feature_build_job(p, s))


def feature_engineering_job(spark: SparkSession, folder: str) -> DataFrame:
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "features", lambda: jobs.feature_engineering_job(p, s))


def feature_check_report(spark: SparkSession, folder: str) -> DataFrame:
    return feature_ops.feature_checks(pipeline(spark, folder).engineered)


def written_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    silver_feature_build(spark, folder)
    feature_engineering_job(spark, folder)
    return jobs.written_row_counts(store(spark, folder))


# exploratory statistics

def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.churn_rate(pipeline(spark, folder).engineered)


def churn_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    return stats.churn_rate_by(pipeline(spark, folder).engineered, "Contract")


def churn_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    return stats.churn_rate_by(pipeline(spark, folder).engineered, "tenure_band")


def churn_by_internet_service(spark: SparkSession, folder: str) -> DataFrame:
    return stats.churn_rate_by(pipeline(spark, folder).engineered, "InternetService")


def churn_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per payment method: the billing driver behind the electronic-check feature."""
    return stats.churn_rate_by(pipeline(spark, folder).engineered, "PaymentMethod")


def churn_by_support_addon(spark: SparkSession, folder: str) -> DataFrame:
    return stats.churn_by_support_addon(pipeline(spark, folder).engineered)


def charges_box_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_stats(pipeline(spark, folder).engineered, "MonthlyCharges", "Churn", group_bound=2)


def approx_charges_box_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_stats(pipeline(spark, folder).engineered, "MonthlyCharges", "Churn",
                           approx_accuracy=10_000, group_bound=2)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(pipeline(spark, folder).engineered)


def churn_eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """Label balance, churn by contract and tenure band, charges by churn and correlations,
    as (section, item, value) rows."""
    e = pipeline(spark, folder).engineered

    def rows(df, section, item, value):
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.col(value).cast("double").alias("value"))

    balance = e.where(F.col("Churn").isNotNull()).groupBy("Churn").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        rows(balance, "label_count", "Churn", "n"),
        rows(stats.churn_rate(e).withColumn("item", F.lit("all")), "churn_pct", "item", "churn_pct"),
        rows(stats.churn_rate_by(e, "Contract"), "churn_pct_by_contract", "Contract", "churn_pct"),
        rows(stats.churn_rate_by(e, "tenure_band"), "churn_pct_by_tenure_band", "tenure_band", "churn_pct"),
    ]
    box = stats.box_stats(e, "MonthlyCharges", "Churn", group_bound=2)
    marks = box.withColumn("outliers", F.col("outliers").cast("double")).unpivot(
        "Churn", ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"], "mark", "value")
    parts.append(marks.select(F.concat(F.lit("monthly_charges_"), "mark", F.lit("_by_churn")).alias("section"),
                              F.col("Churn").cast("string").alias("item"), "value"))
    corr = stats.correlation_matrix(e).select(
        F.lit("correlation").alias("section"), F.concat_ws("|", "x", "y").alias("item"), F.col("r").alias("value"))
    parts.append(corr)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return stats.retention_curve(pipeline(spark, folder).silver)


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that Silver cleaning discards, with the customers that each affects."""
    return silver_ops.discarded_values(pipeline(spark, folder).customers)


def customer_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's periods of unchanged contract, payment, internet service, charges and churn."""
    return history.customer_history(pipeline(spark, folder).records)


def unassigned_line_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The customers who may be behind each line that carries the placeholder ID."""
    return matching.match_unassigned(pipeline(spark, folder).bronze)


# scores and the retention dashboard

def current_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).current_scores


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month stability of each model's published scores (PSI, mean and High-share change)."""
    return scores.score_drift(pipeline(spark, folder).scores_raw)


def score_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).scored_bands


def scores_with_features(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).scored_features()


def retention_view(spark: SparkSession, folder: str) -> DataFrame:
    """The CRM retention list, registered as a view that follows its tables."""
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "retention_view", lambda: jobs.retention_view_job(p, s))


def retention_delta_export(spark: SparkSession, folder: str, until=("2025-10-01", "2025-11-01", "2025-12-01")) -> DataFrame:
    """Changes of the retention list at each of several refreshes, exported to the CRM as they occur.

    Each refresh takes the deliveries and scores from before one of the times in
    ``until``; the last takes everything.
    """
    whole = pipeline(spark, folder)

    def taken(time: str | None) -> ChurnPipeline:
        if time is None:
            return whole
        return whole.until(F.lit(time).cast("timestamp"))

    fresh = TableStore(spark, run_folder(spark, "retention-changes"))
    return _once(spark, folder, f"retention_changes {until}", lambda: jobs.retention_delta_job(map(taken, [*until, None]), fresh))


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly charges and expected loss of the scored customers, with subtotals."""
    p = pipeline(spark, folder)
    e = p.silver_entities
    return scores.revenue_at_risk(scores.scored_customers(
        p.scored_bands, e["silver_customer_profile"], e["silver_account_billing"], DEFAULT_MODEL))


def score_outcome_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Published scores against what the customers did afterwards."""
    p = pipeline(spark, folder)
    return history.score_outcomes(p.scores_raw, p.records_with([LABEL]))


def calibrated_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current scores as probabilities that match how often such customers really left."""
    p = pipeline(spark, folder)
    judged = history.outcomes_of_scores(p.scores_raw, p.records_with([LABEL]))
    outcomes = stored(judged.select("model_name", "churn_probability", "churned"), "outcomes")
    return calibration.calibrate_scores(p.current_scores, outcomes)


def score_features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every published score with its customer's model features as they were known then."""
    p = pipeline(spark, folder)
    return history.score_features_as_of(p.scores_raw, p.records)


def churn_after_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """How often customers left after their monthly charges rose, fell or stayed the same."""
    return history.churn_after_price_change(pipeline(spark, folder).records_with(["Contract", "MonthlyCharges", "Churn"]))


def filter_segments(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    """Scored customers of the chosen risk bands and contracts; None chooses all, here and on every page below."""
    return pipeline(spark, folder).filtered(bands, contracts)


def distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.distinct_contracts(pipeline(spark, folder).engineered)


def search_customers(spark: SparkSession, folder: str, pattern: str = "^9[0-9]{2}1-a", bands=None, contracts=None) -> DataFrame:
    return dashboard.search_customers(pipeline(spark, folder).filtered(bands, contracts), pattern)


def customer_explorer_page(spark: SparkSession, folder: str, bands=("High", "Medium"), contracts=("month-to-month",),
                           pattern: str = "-Q") -> DataFrame:
    """The customer explorer for a chosen filter and search text; None chooses every band or contract."""
    return dashboard.explorer_page(pipeline(spark, folder).filtered(bands, contracts), pattern)


def ranked_customers(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.ranked_customers(pipeline(spark, folder).filtered(bands, contracts))


def top_risk_customers(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.top_risk_customers(pipeline(spark, folder).filtered(bands, contracts))


def sample_customers(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.sample_customers(pipeline(spark, folder).filtered(bands, contracts))


def risk_kpis(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.risk_kpis(pipeline(spark, folder).filtered(bands, contracts))


def risk_distribution(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.risk_distribution(spark, pipeline(spark, folder).filtered(bands, contracts))


def export_summary(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.export_summary(pipeline(spark, folder).filtered(bands, contracts))


def dashboard_churn_by_contract(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return dashboard.churn_by_contract(pipeline(spark, folder).filtered(bands, contracts))


def charges_box_by_risk(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return _box_by_risk(pipeline(spark, folder).filtered(bands, contracts), None)


def approx_charges_box_by_risk(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    return _box_by_risk(pipeline(spark, folder).filtered(bands, contracts), 10_000)


def _box_by_risk(filtered: DataFrame, accuracy) -> DataFrame:
    box = stats.box_stats(filtered, "MonthlyCharges", "risk_band", approx_accuracy=accuracy, group_bound=3)
    ordinal = F.when(F.col("risk_band") == "High", 1).when(F.col("risk_band") == "Medium", 2).otherwise(3)
    return box.select("risk_band", ordinal.cast("bigint").alias("ordinal"), "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def _exports(spark: SparkSession, folder: str):
    p = pipeline(spark, folder)
    out = os.path.join(store(spark, folder).root, "exports")
    return _once(spark, folder, "exports", lambda: jobs.retention_export_job(p, out))


def export_retention_csv(spark: SparkSession, folder: str) -> DataFrame:
    _, full_path, _ = _exports(spark, folder)
    return jobs.read_export(pipeline(spark, folder), full_path)


def export_high_risk_csv(spark: SparkSession, folder: str) -> DataFrame:
    _, _, high_path = _exports(spark, folder)
    return jobs.read_export(pipeline(spark, folder), high_path)


def retention_export_job(spark: SparkSession, folder: str) -> DataFrame:
    summary, _, _ = _exports(spark, folder)
    return summary


def retention_overview_dashboard(spark: SparkSession, folder: str, bands=None, contracts=None) -> DataFrame:
    """The overview page as (panel, item, value) rows, for the chosen risk bands and contracts."""
    f = stored(pipeline(spark, folder).filtered(bands, contracts), "overview")  # every panel reads it
    kpis = dashboard.risk_kpis(f)
    values = kpis.select(*[F.col(c).cast("double").alias(c) for c in kpis.columns])
    panel = [values.unpivot([], kpis.columns, "item", "value").select(F.lit("kpi").alias("panel"), "item", "value")]
    dist = dashboard.risk_distribution(spark, f)
    panel.append(dist.select(F.lit("distribution").alias("panel"), F.col("risk_band").alias("item"),
                             F.col("customers").cast("double").alias("value")))
    by_contract = dashboard.churn_by_contract(f)
    panel.append(by_contract.select(F.lit("churn_by_contract").alias("panel"), F.col("Contract").alias("item"),
                                    F.col("churn_pct").alias("value")))
    box = _box_by_risk(f, None)
    marks = box.unpivot("risk_band", ["q1", "median", "q3", "lower_whisker", "upper_whisker"], "mark", "value")
    panel.append(marks.select(F.concat(F.lit("charges_"), "mark").alias("panel"), F.col("risk_band").alias("item"), "value"))
    sample = dashboard.sample_customers(f)
    panel.append(sample.select(F.lit("sample_tenure_vs_probability").alias("panel"),
                               F.concat_ws("|", "customerID", F.col("tenure").cast("string"), "risk_band").alias("item"),
                               F.col("churn_probability").alias("value")))
    out = panel[0]
    for part in panel[1:]:
        out = out.unionByName(part)
    return out


# evaluation of published scores


# modelling

def model_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.model_input_rows(pipeline(spark, folder).engineered)


def _assigned(spark, folder):
    return _once(spark, folder, "assigned", lambda: jobs.training_frames(pipeline(spark, folder)))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(spark, folder).select("customerID", "Churn", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(spark, folder).where(F.col("split") == "train").select("customerID", "Churn", "fold")


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    train = _assigned(spark, folder).where(F.col("split") == "train")
    sampling.class_weight_value(train)
    return sampling.class_weight(train)


def _model(spark, folder):
    """The tuned model as it was fitted; it is saved as well."""
    return _once(spark, folder, "model", lambda: jobs.tune_model(store(spark, folder), _assigned(spark, folder)))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    _model(spark, folder)
    return store(spark, folder).read("model_grid")


def next_extract_churn_training(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out metrics of a model that predicts each customer's next known churn label."""
    return _once(spark, folder, "next_churn", lambda: jobs.next_churn_training(pipeline(spark, folder), store(spark, folder)))


def gold_score_publish(spark: SparkSession, folder: str) -> DataFrame:
    p, s = pipeline(spark, folder), store(spark, folder)
    return _once(spark, folder, "gold", lambda: jobs.gold_score_publish(p, s, _model(spark, folder)))


def score_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return applicants.score_applicants(p.applicants, _model(spark, folder))


def applicant_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feature by feature, how far new applicants differ from the customers that the model learns from."""
    p = pipeline(spark, folder)
    return drift.feature_drift(applicants.applicant_features(p.applicants), sampling.model_input_rows(p.engineered))
