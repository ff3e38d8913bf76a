"""Customers over time, alerts and later churn, on rows made up for the tests."""

import datetime
import random

import pytest

from churnwise.columns import CSV_COLUMNS, LABEL
from churnwise.operators import history
from churnwise.plans import jobs
from churnwise.sources.csv_extracts import MissingColumnsError
from churnwise.sources.tables import TableStore

from .test_jobs import FILES
from .test_operators import snapshot_rows


def day(n):
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)


def records(spark, rows):
    """Rows of (customer, day, contract, churn)."""
    return history.customer_records(snapshot_rows(spark, [
        {"customerID": c, "_extracted_at": day(n), "Contract": contract, "Churn": churn} for c, n, contract, churn in rows]))


def test_periods_end_where_terms_change(spark):
    rows = records(spark, [("A", 1, "One year", "No"), (" a ", 2, "one year ", "No"), ("a", 3, None, "No"), ("a", 4, None, "no"),
                           ("a", 5, "One year", "No"), ("a", 5, "Two year", "No"), ("", 1, "x", "No"), (None, 1, "x", "No")])
    periods = history.customer_history(rows).orderBy("valid_from").collect()
    assert [(p["valid_from"], p["valid_to"], p["Contract"], p["Churn"], p["extracts"]) for p in periods] == [
        (day(1), day(3), "one year", 0, 2), (day(3), day(4), None, 0, 1), (day(4), day(5), None, None, 1), (day(5), None, "two year", 0, 1)]


def test_next_label_and_cutoff(spark):
    rows = records(spark, [("a", 1, "x", "No"), ("a", 2, "x", "?"), ("a", 3, "x", "Yes"), ("a", 4, "x", "No"), ("b", 1, "x", "No"),
                           *[("c", n, "x", "No") for n in range(1, 5)]])
    examples = history.next_churn_examples(rows)
    found = {(r["customerID"], r["_extracted_at"]): (r["_label"], r["_label_time"]) for r in examples.collect()}
    assert found == {("a", day(1)): (1, day(3)), **{("c", day(n)): (0, day(n + 1)) for n in range(1, 4)}}
    assert history.test_cutoff(examples, 0.25) == day(4) and history.test_cutoff(examples, 0.26) == day(3)
    assert history.test_cutoff(examples.limit(0)) is None


def expected_alerts(scores):
    newest, bands, alerts = {}, {}, []
    for number, customer, at, p in scores:
        if at < newest.get(customer, at):
            continue
        band = None if p is None else "High" if p >= 0.7 else "Medium" if p >= 0.4 else "Low"
        if band == "High" and bands.get(customer) != "High":
            alerts.append((number, bands.get(customer)))
        newest[customer], bands[customer] = at, band
    return alerts


def test_csv_deliveries_with_other_column_orders_and_line_breaks(spark, tmp_path):
    cells = {c: "1" if c in ("SeniorCitizen", "tenure", "MonthlyCharges") else "v" for c in CSV_COLUMNS} | {"gender": '"a ""b"",\nc"', "Partner": " "}
    paths = []
    for name, order in (("a", CSV_COLUMNS), ("b", CSV_COLUMNS[::-1])):
        path = tmp_path / f"{name}.csv"
        path.write_text("\n".join([",".join(order), *[",".join((cells | {"customerID": f"{name}{k}"})[c] for c in order) for k in (1, 2)]]) + "\n")
        paths.append(f"file://{path}")

    def deliveries(*given):
        return spark.createDataFrame([(i, f"crm/{i}.csv", "crm", day(0), day(i), None, p) for i, p in enumerate(given)], FILES + ", path string")

    store = TableStore(spark, str(tmp_path / "tables"))
    rows = jobs.csv_delivery_job(spark, deliveries(*paths), store).collect()
    assert {(r["customerID"], r["_source_file"], r["_row_id"], r["gender"], r["Partner"]) for r in rows} == {
        (f"{name}{k}", f"crm/{i}.csv", k, 'a "b",\nc', " ") for i, name in enumerate("ab") for k in (1, 2)}
    (tmp_path / "c.csv").write_text("gender,Partner\nx,y\n")
    with pytest.raises(MissingColumnsError):
        jobs.csv_delivery_job(spark, deliveries(f"file://{tmp_path}/c.csv"), store)


def test_csv_lines_stay_on_the_executors(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(",".join(CSV_COLUMNS) + "\n" + ",".join("1" for _ in CSV_COLUMNS) + "\n")
    now = datetime.datetime(2025, 1, 1)
    files = spark.createDataFrame([(1, "a.csv", "crm_core", now, now, None, f"file://{tmp_path}/a.csv")], FILES + ", path string")
    plans, stored = {}, jobs.stored

    def seen(rows, label):
        plans[label] = rows._jdf.queryExecution().optimizedPlan().toString()
        return stored(rows, label)

    monkeypatch.setattr(jobs, "stored", seen)
    assert jobs.csv_delivery_job(spark, files, TableStore(spark, str(tmp_path / "store"))).count() == 1
    assert "rightHint=(strategy=broadcast)" in plans["csv-lines"]
