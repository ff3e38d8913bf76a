"""Jobs run again on one store, late lines, interrupted writes and filtered reports, on invented rows."""

import datetime
import logging
import os

import pytest
from pyspark.sql import functions as F

from churnwise import queries
from churnwise.columns import CSV_COLUMNS, EXTRACT_LINE_SCHEMA
from churnwise.operators import history
from churnwise.operators.snapshot import merge_snapshot, newest_lines, with_extracted_at
from churnwise.plans import jobs
from churnwise.plans.pipeline import ChurnPipeline
from churnwise.sources.tables import TableStore

FILES = ("file_id bigint, file_name string, source_system string, extracted_at timestamp, landed_at timestamp, "
         "declared_rows bigint")


def deliveries(spark, *ids):
    start = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, f"f{i}.csv", "crm_core", start, start + datetime.timedelta(days=i), None) for i in ids], FILES)


def lines(spark, *ids, count=3):
    """Made-up lines: customers of their own in every file, and no gender."""
    numbers = {"SeniorCitizen": 0, "tenure": 5, "MonthlyCharges": 20.5, "gender": None, "TotalCharges": "102.50"}
    rows = [(i, n, *[f"ID-{i}-{n}" if c == "customerID" else numbers.get(c, "Yes") for c in CSV_COLUMNS])
            for i in ids for n in range(1, count + 1)]
    order = ["file_id", "line_no", *CSV_COLUMNS]
    return spark.createDataFrame(rows, "struct<" + ",".join(
        f"{c}:{EXTRACT_LINE_SCHEMA[c].dataType.simpleString()}" for c in order) + ">")


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_bronze_and_snapshot_jobs_run_twice(spark, tmp_path, caplog):
    pipe = ChurnPipeline.from_frames(spark, deliveries(spark, 1, 2), lines(spark, 1, 2))
    store = TableStore(spark, str(tmp_path))
    for run in (1, 2):
        with caplog.at_level(logging.WARNING):
            bronze = jobs.bronze_ingest_job(pipe, store)
        assert bronze.count() == 6 and store.read(jobs.AUDIT_TABLE).count() == 2 * run
        assert jobs.snapshot_merge_job(pipe, store, bronze).count() == 6
    assert "column gender is more than half null in 2 loads" in caplog.text


def test_tables_are_declared_before_a_load_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(jobs.LoadValidationError):
        jobs.bronze_ingest_job(ChurnPipeline.from_frames(spark, deliveries(spark, 1), lines(spark, 2)), store)
    assert store.read_bronze("bronze_raw_telco").count() == 0 and store.read(jobs.AUDIT_TABLE).count() == 0


def test_feature_jobs_report_the_rows_they_wrote(spark, tmp_path, caplog):
    pipe = ChurnPipeline.from_frames(spark, deliveries(spark, 1), lines(spark, 1))
    with caplog.at_level(logging.INFO):
        jobs.silver_feature_build_job(pipe, TableStore(spark, str(tmp_path)))
        jobs.feature_engineering_job(pipe, TableStore(spark, str(tmp_path)))
    assert "silver_feature_table: 3 rows written" in caplog.text
    assert "silver_features_engineered: 3 rows written" in caplog.text


def newest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def test_overview_follows_the_chosen_band_and_contract(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole, part = ({(r["panel"], r["item"]): r["value"] for r in queries.retention_overview_dashboard(spark, folder, *chosen).collect()}
                   for chosen in ((), (["High"], ["one year"])))
    assert {panel for panel, _ in whole} == {panel for panel, _ in part}
    assert {item for panel, item in part if panel == "churn_by_contract"} == {"one year"}
    assert {item for panel, item in part if panel == "charges_median"} == {"High"}
    for panel in {panel for panel, _ in whole}:
        assert {k: v for k, v in whole.items() if k[0] == panel} != {k: v for k, v in part.items() if k[0] == panel}


def test_bronze_without_row_numbers_is_read_without_a_sort(spark):
    pipe = ChurnPipeline.from_frames(spark, deliveries(spark, 1, 2), lines(spark, 1, 2).unionByName(lines(spark, 2, count=1)))
    assert "Sort" not in pipe.unnumbered._jdf.queryExecution().optimizedPlan().toString()
    assert same_rows(pipe.unnumbered.drop("_row_id"), pipe.bronze.drop("_row_id"))
    assert same_rows(pipe.customers.drop("_row_id"), pipe.snapshot.drop("_row_id"))
    some = ["Contract", "Churn"]
    assert same_rows(pipe.records_with(some), pipe.records.select("_key", "_extracted_at", "_ingested_at", "_source_file", "_row_id", *some))


def test_outcomes_of_scores_carry_only_the_label(spark, tmp_path, monkeypatch):
    # made-up scores of the made-up customers
    at = datetime.datetime(2024, 12, 1)
    scores = spark.createDataFrame([(n, f"ID-1-{n}", "m", at, n / 10) for n in (1, 2, 3)],
                                   "score_id bigint, customerID string, model_name string, scored_at timestamp, churn_probability double")
    for name, table in (("extract_files", deliveries(spark, 1)), ("crm_extract_lines", lines(spark, 1)), ("churn_scores", scores)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    carried, outcomes = [], history.outcomes_of_scores
    monkeypatch.setattr(history, "outcomes_of_scores", lambda s, records: carried.append(records.columns) or outcomes(s, records))
    assert sum(r["scores"] for r in queries.score_outcome_backtest(spark, str(tmp_path)).collect()) == 3
    assert queries.calibrated_churn_scores(spark, str(tmp_path)).count() == 3
    assert [set(columns) & set(CSV_COLUMNS) for columns in carried] == [{"Churn"}] * 2


def test_customers_come_from_their_newest_lines_alone(spark):
    """A captured line stands twice, line numbers go beyond one bitmap, and IDs differ in case and spaces."""
    cells = [(1, 1, " A-1"), (1, 2, "b-2"), (2, 1, "c-3"), (2, 9, "a-1"), (2, 40_000, "A-1"), (2, 40_000, "A-1"), (2, 41_000, "NA"), (2, 41_001, None)]
    landed = spark.createDataFrame([(*cell, *[None] * (len(CSV_COLUMNS) - 1)) for cell in cells], EXTRACT_LINE_SCHEMA)
    pipe = ChurnPipeline.from_frames(spark, deliveries(spark, 1, 2, 3), landed, materialize=True)
    newest = newest_lines(landed, pipe.manifest, pipe.files_bound).select("file_id", "line_no").collect()
    assert sorted(map(tuple, newest)) == [(1, 2), (2, 1), (2, 40_000), (2, 40_000)]
    assert same_rows(pipe.customers.drop("_row_id"), pipe.snapshot.drop("_row_id"))


def test_snapshot_numbers_its_rows_without_bronze(spark, tmp_path, monkeypatch):
    """Made-up lines with gaps, copies and more than one range of numbers; the second delivery replaces the first."""
    cells = [(1, 1, "A-1"), (2, 3, "a-1"), (2, 3, "a-1"), (2, 7, "B-2"), (2, 40_000, "C-3"), (2, 40_000, "C-3"), (2, 40_001, "d-4"), (3, 2, " D-4")]
    landed = spark.createDataFrame([(*cell, *[None] * (len(CSV_COLUMNS) - 1)) for cell in cells], EXTRACT_LINE_SCHEMA)
    files = deliveries(spark, 1, 2, 3).withColumn("file_name", F.when(F.col("file_id") < 3, "a.csv").otherwise("b.csv"))
    pipe = ChurnPipeline.from_frames(spark, files, landed, materialize=True)
    expected = merge_snapshot(None, with_extracted_at(pipe.bronze, pipe.manifest, pipe.files_bound)).collect()
    monkeypatch.setitem(pipe.__dict__, "bronze", None)
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        found = jobs.snapshot_merge_job(pipe, store).collect()
        assert sorted(map(str, found)) == sorted(map(str, expected))
        assert {r["customerID"]: r["_row_id"] for r in found} == {"a-1": 2, "B-2": 3, "C-3": 5, " D-4": 1}


def test_silver_entities_join_back_without_a_shuffle(spark):
    pipe = ChurnPipeline.from_frames(spark, deliveries(spark, 1, 2), lines(spark, 1, 2), materialize=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = pipe.silver._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
