"""Tables replaced while they are read, the retention view over them, and the export of its changes. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from churnwise import queries
from churnwise.columns import EXPORT_COLUMNS
from churnwise.functions.bands import RISK_BANDS
from churnwise.operators import dashboard, scores
from churnwise.plans import jobs
from churnwise.sources.tables import TableStore


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def stop_midway(row):
    raise RuntimeError("executor lost")


@pytest.mark.parametrize("bucketed", [False, True])
def test_a_write_that_stops_midway_keeps_the_old_rows(spark, tmp_path, bucketed):
    store = TableStore(spark, str(tmp_path))

    def replace(df):
        if bucketed:
            store.save_bucketed("t", df, "n", 2)
        else:
            store.overwrite("t", df)

    replace(numbers(spark, 1, 2))
    reading = store.read("t")
    failing = numbers(spark, 3, 4).select(F.udf(stop_midway, "int")("n").alias("n"))
    with pytest.raises(Exception, match="executor lost"):
        replace(failing)
    assert sorted(r["n"] for r in TableStore(spark, str(tmp_path)).read("t").collect()) == [1, 2]
    replace(numbers(spark, 5))
    assert [r["n"] for r in store.read("t").collect()] == [5]
    assert sorted(r["n"] for r in reading.collect()) == [1, 2]
    store.append("t", numbers(spark, 6))
    assert sorted(r["n"] for r in store.read("t").collect()) == [5, 6]


SCORED = "customerID string, churn_probability double, risk_band string, recommended_action string"


def test_the_view_follows_its_tables_in_every_session(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("a", 0.2, "Low", "x"), ("b", 0.9, "High", "y"), ("c", None, None, None), ("d", 0.9, "High", "y"), ("e", 0.90001, "High", "y")]
    store.overwrite("gold", spark.createDataFrame(rows, SCORED))
    store.overwrite("silver_customer_profile", spark.createDataFrame([("a", "Male", 3)], "customerID string, gender string, tenure bigint"))
    store.overwrite("silver_account_billing", spark.createDataFrame([("b", "one year", 9.5)], "customerID string, Contract string, MonthlyCharges double"))
    view = jobs.register_retention_view(store, "gold")
    assert [r["customerID"] for r in view.orderBy("position").collect()] == ["e", "b", "d", "a", "c"]
    assert sorted(r["position"] for r in view.collect()) == [1, 2, 3, 4, 5]
    store.overwrite("gold", spark.createDataFrame([("a", 0.5, "Medium", "z")], SCORED))
    for session in (spark, spark.newSession()):
        assert [tuple(r) for r in session.table(scores.RETENTION_VIEW).collect()] == [("a", "Male", 3, None, None, 0.5, "Medium", "z", 1)]


def test_changes_lead_from_one_list_to_the_next(spark):
    kinds = "customerID string, tenure bigint, Contract string, MonthlyCharges double, churn_probability double, risk_band string, recommended_action string"
    old = {"a": (1, "x", None, 0.1, "Low", "n"), "b": (2, "x", 1.0, 0.1, "Low", "n"), "c": (3, "x", 1.0, 0.1, "Low", "n")}
    new = {"a": (1, "x", None, 0.1, "Low", "n"), "b": (2, "x", None, 0.1, "Low", "n"), "d": (4, "x", 1.0, 0.1, "Low", "n")}
    before, now = (spark.createDataFrame([(k, *v) for k, v in rows.items()], kinds) for rows in (old, new))
    found = {r["customerID"]: (r["change"], tuple(r)[2:]) for r in jobs.retention_changes(before, now).collect()}
    assert found == {"b": ("changed", new["b"]), "c": ("removed", old["c"]), "d": ("added", new["d"])}


def test_exported_changes_add_up_to_the_list(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    changes = queries.retention_delta_export(spark, folder).orderBy("refresh").collect()
    listed = {}
    for row in changes:
        values = tuple(row)[3:]
        assert (row["change"] == "added") == (row["customerID"] not in listed)
        if row["change"] == "removed":
            assert listed.pop(row["customerID"]) == values
        else:
            assert listed.get(row["customerID"]) != values
            listed[row["customerID"]] = values
    whole = dashboard.export_rows(queries.filter_segments(spark, folder)).select(*EXPORT_COLUMNS)
    assert listed == {r[0]: tuple(r)[1:] for r in whole.collect()} and {r["refresh"] for r in changes} == {1, 2, 3, 4}


def test_pages_follow_the_chosen_filter_and_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")

    def page(**chosen):
        rows = queries.customer_explorer_page(spark, folder, **chosen).collect()
        return [[tuple(r)[1:] for r in rows if r["part"] == part] for part in ("results", "top")]

    results, top = page(bands=None, contracts=None, pattern="")
    assert sorted(results) == sorted(tuple(r[-1:] + r[:-1]) for r in queries.ranked_customers(spark, folder).collect())
    assert sorted(top) == sorted(results)[:10]
    found, same_top = page(bands=None, contracts=None, pattern="-q")
    assert same_top == top and {r[1] for r in found} == {r[1] for r in results if "-q" in r[1].lower()} and {r[0] for r in found} == {None}
    assert page(bands=[]) == [[], []] and page(contracts=[]) == [[], []]
    for band in RISK_BANDS:
        chosen = {"bands": [band], "contracts": ["one year"]}
        count = sum(r[-2] == band and r[3] == "one year" for r in results)
        assert queries.risk_kpis(spark, folder, **chosen).first()["total"] == count
        assert queries.ranked_customers(spark, folder, **chosen).count() == count
        assert queries.search_customers(spark, folder, "", **chosen).count() == count
