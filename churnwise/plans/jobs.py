"""Jobs that store the layer tables: Bronze, snapshot, Silver, features, Gold, exports.

Each job validates before it writes, writes before it logs, and replaces its
output tables so that a rerun leaves the same tables (the audit log, which is
append-only, gains one row per load).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import AUDIT_SCHEMA, BRONZE_SCHEMA, EXPORT_COLUMNS, SCORE_COLUMNS
from ..operators import bronze as bronze_ops
from ..operators import dashboard, history, metrics, sampling, scores
from ..operators import features as feature_ops
from ..operators import model as model_ops
from ..operators import silver as silver_ops
from ..operators import snapshot as snapshot_ops
from ..operators.joins import broadcast_if_bounded, text_table_bound
from ..session import stored
from ..sources.tables import TableStore, read_csv_export, write_single_csv
from .pipeline import DEFAULT_MODEL, ChurnPipeline

log = logging.getLogger(__name__)

AUDIT_TABLE = "bronze_ingestion_log"
SNAPSHOT_TABLE = "customer_snapshot"
ENGINEERED_TABLE = "silver_features_engineered"
GOLD_TABLE = "gold_churn_scores"
RETENTION_SCORES = "retention_scores"
LISTED_TABLE = "retention_listed"
CHANGES_TABLE = "retention_changes"
MODEL_FOLDER = "models/churn_gbt_tuned"
BASELINE_KW = dict(model_ops.BASELINE)
BASELINE_MODEL_FOLDER = "models/churn_gbt_baseline"
NEXT_CHURN_MODEL_FOLDER = "models/next_churn_gbt"


class LoadValidationError(ValueError):
    """Raised when no delivery passes the pre-write checks."""


def bronze_ingest_job(pipe: ChurnPipeline, store: TableStore) -> DataFrame:
    """Validate every delivery, replace Bronze with the kept loads, append audit rows.

    Both tables are declared first. Loads without lines are rejected and neither
    written nor logged. Columns that are more than half null in a load are logged
    as warnings (:func:`high_null_warnings` lists them by load) and never stop it.
    """
    store.create_if_absent(bronze_ops.BRONZE_TABLE, BRONZE_SCHEMA)
    store.create_if_absent(AUDIT_TABLE, AUDIT_SCHEMA)
    manifest = pipe.manifest
    if manifest.where("passed").isEmpty():
        raise LoadValidationError("no delivery has the required columns and at least one line")
    # at most one row per column
    for row in high_null_warnings(pipe).groupBy("column_name").agg(F.count(F.lit(1)).alias("loads")).collect():
        log.warning("column %s is more than half null in %d loads", row["column_name"], row["loads"])
    store.write_bronze(bronze_ops.BRONZE_TABLE, pipe.bronze)
    store.append(AUDIT_TABLE, bronze_ops.audit_rows(manifest))
    return store.read_bronze(bronze_ops.BRONZE_TABLE)


def csv_deliveries(lines: DataFrame, load_time) -> tuple[DataFrame, DataFrame]:
    """Turn lines read by ``read_extract_csv`` into a deliveries table and its lines.

    Each file is one delivery named by its path, landed and extracted at
    ``load_time`` (one value for the whole load); its id is a hash of the path.
    """
    file_id = F.xxhash64(F.col("_source_path"))
    ts = F.lit(load_time).cast("timestamp")
    files = lines.select("_source_path").distinct().select(
        file_id.alias("file_id"), F.col("_source_path").alias("file_name"),
        F.lit("csv").alias("source_system"), ts.alias("extracted_at"), ts.alias("landed_at"),
        F.lit(None).cast("bigint").alias("declared_rows"))
    return files, lines.withColumn("file_id", file_id).drop("_source_path")


def csv_ingest_job(spark, paths, store: TableStore, load_time) -> DataFrame:
    """Load CSV extract files into Bronze with lineage columns and log each file's load."""
    from ..sources.csv_extracts import read_extract_csv
    files, lines = csv_deliveries(read_extract_csv(spark, paths), load_time)
    pipe = ChurnPipeline.from_frames(spark, files, lines)
    return bronze_ingest_job(pipe, store)


def csv_delivery_job(spark, deliveries: DataFrame, store: TableStore) -> DataFrame:
    """Load the CSV files of known deliveries into Bronze and log each load.

    ``deliveries`` has the columns of ``extract_files`` and ``path``, the file's
    full address as Spark lists it. Cells may hold line breaks. A missing file or
    required column stops the job before it writes.
    """
    from ..sources.csv_extracts import read_extract_csv
    deliveries = stored(deliveries, "deliveries")
    # one path per delivery, as any file listing holds them
    paths = [unquote(r["path"]) for r in deliveries.select("path").collect()]
    local = (r"^file:/+", "/")  # a local address has one slash or three
    known = deliveries.select(F.regexp_replace("path", *local).alias("_path"), "file_id")
    # estimates by file size would send the lines to every task, not the deliveries
    placed = read_extract_csv(spark, paths, multiline=True).withColumn("_path", F.regexp_replace("_source_path", *local)).join(
        broadcast_if_bounded(known, text_table_bound(known, ["_path"])), "_path").drop("_path", "_source_path")
    return bronze_ingest_job(ChurnPipeline.from_frames(spark, deliveries.drop("path"), stored(placed, "csv-lines"), materialize=True), store)


def high_null_warnings(pipe: ChurnPipeline) -> DataFrame:
    return bronze_ops.high_null_columns(pipe.lines, pipe.manifest, files_bound=pipe.files_bound)


def snapshot_merge_job(pipe: ChurnPipeline, store: TableStore, bronze: DataFrame | None = None) -> DataFrame:
    """Merge Bronze rows, by default all of the pipeline's, into the stored customer snapshot by key.

    New customers are inserted and a stored record is replaced only by a newer
    one. The table holds one row per customer after every run.
    """
    current = store.read(SNAPSHOT_TABLE) if store.exists(SNAPSHOT_TABLE) else None
    incoming = pipe.snapshot if bronze is None else snapshot_ops.with_extracted_at(bronze, pipe.manifest, pipe.files_bound)
    # the pipeline's snapshot has one row per customer already
    merged = incoming if current is None and bronze is None else snapshot_ops.merge_snapshot(current, incoming)
    store.overwrite(SNAPSHOT_TABLE, merged)
    return store.read(SNAPSHOT_TABLE)


def _report_rows(name: str, table: DataFrame) -> None:
    log.info("%s: %d rows written", name, table.count())


def silver_feature_build_job(pipe: ChurnPipeline, store: TableStore, buckets: int | None = None) -> DataFrame:
    """Replace the four entity tables and the joined Silver feature table.

    The entity tables are bucketed by customer ID, so joining them back reads
    matching buckets side by side instead of shuffling each table.
    """
    buckets = buckets or int(pipe.spark.conf.get("spark.sql.shuffle.partitions"))
    for name, table in pipe.silver_entities.items():
        store.save_bucketed(name, table, "customerID", buckets)
    e = {name: store.read_bucketed(name) for name in silver_ops.ENTITY_TABLES}
    joined = silver_ops.join_entities(
        e["silver_customer_profile"], e["silver_account_billing"],
        e["silver_service_subscription"], e["silver_churn_label"])
    store.save_bucketed(silver_ops.FEATURE_TABLE, joined, "customerID", buckets)
    written = store.read_bucketed(silver_ops.FEATURE_TABLE)
    _report_rows(silver_ops.FEATURE_TABLE, written)
    return written


def feature_engineering_job(pipe: ChurnPipeline, store: TableStore) -> DataFrame:
    """Validate the engineered table and replace it; a failed check writes nothing."""
    engineered = pipe.engineered
    failed = [r["check_name"] for r in feature_ops.feature_checks(engineered).collect() if not r["passed"]]
    if failed:
        raise feature_ops.FeatureValidationError("failed feature checks: " + ", ".join(failed))
    store.overwrite(ENGINEERED_TABLE, engineered)
    written = store.read(ENGINEERED_TABLE)
    _report_rows(ENGINEERED_TABLE, written)
    return written


def written_row_counts(store: TableStore) -> DataFrame:
    """Row count of each stored Silver table, read back from storage."""
    names = [*silver_ops.ENTITY_TABLES, silver_ops.FEATURE_TABLE, ENGINEERED_TABLE]
    counts = None
    for name in names:
        one = store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# model training and scoring

def training_frames(pipe: ChurnPipeline):
    """Model rows with split and fold, checkpointed once for the many fits that read them."""
    rows = sampling.model_input_rows(pipe.engineered)
    assigned = sampling.split_and_folds(rows).checkpoint(eager=True)
    return assigned


def tune_model(store: TableStore, assigned: DataFrame, settings=None):
    """Choose the booster's setting, fit it on all train rows, and save the model and the grid."""
    train = assigned.where(F.col("split") == "train")
    grid_rows, _, tuned = model_ops.grid_search(train, sampling.class_weight_value(train), settings=settings)
    tuned.write().overwrite().save(store.path(MODEL_FOLDER))
    grid_schema = T.StructType([
        T.StructField("n_trees", T.LongType()), T.StructField("max_depth", T.LongType()),
        T.StructField("learning_rate", T.DoubleType()), T.StructField("mean_auc", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ])
    store.overwrite("model_grid", store.spark.createDataFrame(grid_rows, grid_schema))
    return tuned


def churn_model_training(store: TableStore, assigned: DataFrame, baseline, tuned) -> DataFrame:
    """Save the baseline beside the tuned model and report the hold-out metrics of both."""
    baseline.write().overwrite().save(store.path(BASELINE_MODEL_FOLDER))
    test = assigned.where(F.col("split") == "test")
    pairs = None
    for name, fitted in (("baseline", baseline), ("tuned", tuned)):
        scored = model_ops.predict(fitted, test, keep=("customerID", "Churn")).withColumn("model", F.lit(name))
        pairs = scored if pairs is None else pairs.unionByName(scored)
    return metrics.model_comparison(pairs, group="model")


def next_churn_training(pipe: ChurnPipeline, store: TableStore) -> DataFrame:
    """Train on what was known at earlier extracts who churns next, and test on the latest outcomes.

    Scaling, class weight and the median that fills missing totals come from the
    training examples only. The fitted model is saved.
    """
    examples = stored(history.next_churn_examples(pipe.records), "next-churn")
    cutoff = history.test_cutoff(examples)
    median = silver_ops.total_charges_median(examples.where(F.col("_label_time") < F.lit(cutoff))).first()["median_total"]
    kept = ("_label", "_label_time")
    features = feature_ops.engineer_features(silver_ops.clean_snapshot(examples, median, kept), kept)
    rows = stored(sampling.model_input_rows(features.withColumn(model_ops.LABEL, F.col("_label")), ("_label_time",)), "next-churn-rows")
    is_test = F.col("_label_time") >= F.lit(cutoff)
    train = rows.where(~is_test)
    fitted = model_ops.fit_model(train, sampling.class_weight_value(train), **BASELINE_KW)
    fitted.write().overwrite().save(store.path(NEXT_CHURN_MODEL_FOLDER))
    label, name = F.col(model_ops.LABEL), F.lit("next_churn").alias("model_name")
    pairs = model_ops.predict(fitted, rows.where(is_test), keep=(model_ops.LABEL,)).select("*", name)
    sizes = rows.agg(
        F.count_if(~is_test).alias("train_rows"), F.count_if(~is_test & (label == 1)).alias("train_churners"),
        F.count_if(is_test).alias("test_rows"), F.count_if(is_test & (label == 1)).alias("test_churners")).select("*", name)
    measured = sizes.join(metrics.roc_auc(pairs), "model_name", "left").join(metrics.precision_recall_f1(pairs), "model_name", "left")
    return measured.select(F.lit(cutoff).alias("cutoff"), "train_rows", "train_churners", "test_rows", "test_churners",
                           "roc_auc", "precision", "recall", "f1")


def load_model(store: TableStore, folder: str = MODEL_FOLDER):
    from pyspark.ml import PipelineModel
    return PipelineModel.load(store.path(folder))


def register_retention_view(store: TableStore, scores_table: str) -> DataFrame:
    """Register the retention list over a stored table of scores and the Silver entity tables.

    The view is read anew each time, in every session of the application: it
    shows whatever its tables hold then.
    """
    tables = [store.publish(name) for name in (scores_table, "silver_customer_profile", "silver_account_billing")]
    store.spark.sql(f"CREATE OR REPLACE VIEW {scores.RETENTION_VIEW} AS {scores.retention_view_sql(*tables)}")
    return store.spark.table(scores.RETENTION_VIEW)


def store_entities(pipe: ChurnPipeline, store: TableStore) -> None:
    """Store the Silver entity tables that the retention view reads."""
    for name in ("silver_customer_profile", "silver_account_billing"):
        store.overwrite(name, pipe.silver_entities[name])


def gold_score_publish(pipe: ChurnPipeline, store: TableStore, model) -> DataFrame:
    """Score every engineered customer, replace Gold and register the retention view.

    Customers with a null feature get a null probability, band and action.
    """
    store.overwrite(GOLD_TABLE, scores.gold_scores(model_ops.predict(model, pipe.engineered, keep=("customerID",))))
    store_entities(pipe, store)
    register_retention_view(store, GOLD_TABLE)
    return store.read(GOLD_TABLE)


def retention_view_job(pipe: ChurnPipeline, store: TableStore, model: str = DEFAULT_MODEL) -> DataFrame:
    """Store the current scores of ``model`` with the entity tables, and register the retention view over them."""
    refresh_retention(pipe, store, model)
    return register_retention_view(store, RETENTION_SCORES)


def refresh_retention(pipe: ChurnPipeline, store: TableStore, model: str = DEFAULT_MODEL) -> None:
    """Replace the tables behind the retention view; the view follows."""
    banded = pipe.scored_bands.where(F.col("model_name") == model).select("customerID", *SCORE_COLUMNS)
    store.overwrite(RETENTION_SCORES, banded)
    store_entities(pipe, store)


CRM_COLUMNS = EXPORT_COLUMNS[1:]  # after the customer ID


def retention_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """``change, customerID`` and the listed columns of every customer whose row differs between two lists.

    ``added`` and ``changed`` rows hold the new values, ``removed`` ones the last listed.
    """
    def listed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("customerID", F.struct(*CRM_COLUMNS).alias(name))

    both = listed(before, "old").join(listed(now, "new"), "customerID", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(change.alias("change"), "customerID", F.coalesce("new", "old").alias("row")).select("change", "customerID", "row.*")


def retention_delta_job(pipes: Iterable[ChurnPipeline], store: TableStore) -> DataFrame:
    """Refresh the retention list from each pipeline in turn and export what changed since the refresh before.

    The view is declared once and follows its tables. Changes are written as CSV
    with a header line, in a folder per refresh, and returned together with the
    number of their refresh.
    """
    view = None
    for number, pipe in enumerate(pipes, 1):
        if number == 1:
            retention_view_job(pipe, store)
        else:
            refresh_retention(pipe, store)
        view = store.spark.table(scores.RETENTION_VIEW)
        listed = view.where(F.col("risk_band").isNotNull() & F.col("Contract").isNotNull()).select("customerID", *CRM_COLUMNS)
        before = store.read(LISTED_TABLE) if number > 1 else listed.limit(0)
        store.overwrite(LISTED_TABLE, listed)
        changes = retention_changes(before, store.read(LISTED_TABLE)).select(F.lit(number).cast("bigint").alias("refresh"), "*")
        store.append(CHANGES_TABLE, changes)
        exported = store.read(CHANGES_TABLE).where(F.col("refresh") == number).drop("refresh")
        exported.write.option("header", True).option("escape", '"').csv(store.path(f"exports/retention_changes_{number}"))
    return store.read(CHANGES_TABLE)


def retention_export_job(pipe: ChurnPipeline, folder: str, bands=None, contracts=None,
                         model: str = DEFAULT_MODEL) -> tuple[DataFrame, str, str]:
    """Write the filtered retention list and its High-risk subset as one CSV file each.

    Returns the export summary and the two file paths.
    """
    filtered = pipe.filtered(bands, contracts, model)
    order = [F.col("churn_probability").desc_nulls_last(), F.col("customerID").asc()]
    everything = dashboard.export_rows(filtered).orderBy(*order).checkpoint(eager=True)
    full_path = write_single_csv(everything, os.path.join(folder, "retention_list"))
    high = everything.where(F.col("risk_band") == "High")
    high_path = write_single_csv(high, os.path.join(folder, "high_risk_list"))
    return dashboard.export_summary(filtered), full_path, high_path


EXPORT_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()), T.StructField("tenure", T.LongType()),
    T.StructField("Contract", T.StringType()), T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("churn_probability", T.DoubleType()), T.StructField("risk_band", T.StringType()),
    T.StructField("recommended_action", T.StringType()),
])


def read_export(pipe: ChurnPipeline, path: str) -> DataFrame:
    return read_csv_export(pipe.spark, path, EXPORT_SCHEMA).select("position", *EXPORT_COLUMNS)
