"""Operator edge cases on small frames built here."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.columns import CSV_COLUMNS, SNAPSHOT_COLUMNS
from churnwise.functions.bands import recommended_action, risk_band
from churnwise.functions.text import encode_yes_no, normalize_text, parse_plain_decimal
from churnwise.operators import dashboard, features, sampling, silver, stats
from churnwise.operators.joins import text_table_bound
from churnwise.operators.ranking import bucketed_positions, global_positions

EXAMPLE_PAIRS = [(1, 0.9), (1, 0.7), (0, 0.7), (0, 0.695), (1, 0.5), (0, 0.4), (0, 0.399), (0, 0.1)]


def snapshot_rows(spark, rows):
    """Snapshot-shaped rows: every column null except the given ones."""
    full = []
    for i, given in enumerate(rows):
        record = {c: None for c in SNAPSHOT_COLUMNS}
        record.update(customerID=f"C{i:03d}", _row_id=i + 1, _source_file="f.csv")
        record.update(given)
        full.append(record)
    schema = T.StructType([
        T.StructField(c, T.LongType() if c in ("SeniorCitizen", "tenure", "_row_id") else
                      T.DoubleType() if c == "MonthlyCharges" else
                      T.TimestampType() if c in ("_ingested_at", "_extracted_at") else T.StringType())
        for c in SNAPSHOT_COLUMNS])
    return spark.createDataFrame([tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in full], schema)


def test_cleaning_bands_and_rounding(spark):
    cases = [
        (0, 0.0, " ", 1007.565, "nan", "nan", 1007.565),
        (12, 35.0, "420", 420.0, "0-12m", "low", 32.3077),
        (13, 35.01, "455.13", 455.13, "13-24m", "medium", 32.5093),
        (24, 65.0, "1560", 1560.0, "13-24m", "medium", 62.4),
        (48, 95.0, "4560", 4560.0, "25-48m", "high", 93.0612),
        (72, 120.0, "8640", 8640.0, "49-72m", "very_high", 118.3562),
        (73, 120.01, "junk", 1007.565, "nan", "nan", 13.6157),
        (31, None, "1", 1.0, "25-48m", "nan", 0.0312),
    ]
    snap = snapshot_rows(spark, [{"tenure": t, "MonthlyCharges": m, "TotalCharges": raw}
                                 for t, m, raw, *_ in cases])
    median = silver.total_charges_median(snap).first()
    assert median["median_total"] == pytest.approx(1007.565)
    assert (median["parsed"], median["imputed"]) == (6, 2)
    engineered = features.engineer_features(silver.clean_snapshot(snap, median["median_total"]))
    got = {r["customerID"]: r for r in engineered.collect()}
    for i, (_, _, _, total, tband, cband, cpt) in enumerate(cases):
        row = got[f"c{i:03d}"]
        assert row["TotalCharges"] == pytest.approx(total)
        assert (row["tenure_band"], row["monthly_charge_band"]) == (tband, cband)
        assert row["charge_per_tenure"] == pytest.approx(cpt, abs=1e-9)


def test_median_interpolates(spark):
    snap = snapshot_rows(spark, [{"TotalCharges": v} for v in ("1", "2", "3", "10")])
    assert silver.total_charges_median(snap).first()["median_total"] == 2.5


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("\tAB-1\t", "1e3", "yes"), (" ab-1 ", "12d", "Yes"), ("x", "1,000", "No"),
         ("y", "0x1p3", "Yes "), ("z", "inf", None), ("w", " ", "N")],
        "id string, total string, flag string")
    rows = df.select(normalize_text(F.col("id")).alias("id"), parse_plain_decimal(F.col("total")).alias("t"),
                     encode_yes_no(F.col("flag")).alias("f")).collect()
    assert [r["id"] for r in rows[:2]] == ["ab-1", "ab-1"]
    assert [r["t"] for r in rows] == [1000.0, None, None, None, None, None]
    assert [r["f"] for r in rows] == [None, 1, 0, None, None, None]


def test_null_and_nan_probability_get_no_band(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.7,), (0.4,), (0.39999,)], "p double")
    rows = df.select(risk_band(F.col("p")).alias("b")).select("b", recommended_action(F.col("b")).alias("a")).collect()
    assert [r["b"] for r in rows] == [None, None, "High", "Medium", "Low"]
    assert rows[0]["a"] is None and rows[2]["a"] == "Offer retention discount immediately"


def test_box_statistics(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 100)], "g bigint, v double")
    row = stats.box_stats(df, "v", "g").first()
    assert (row["q1"], row["median"], row["q3"]) == (2.25, 3.5, 4.75)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"], row["n"]) == (1.0, 5.0, 1, 6)


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0 * i, i % 2) for i in range(10)], "a double, b double, Churn bigint")
    cells = {(r["x"], r["y"]): r["r"] for r in stats.correlation_matrix(df, ["a", "b", "Churn"]).collect()}
    assert cells[("a", "b")] is None and cells[("a", "a")] is None
    assert cells[("b", "b")] == 1.0 and cells[("b", "Churn")] == cells[("Churn", "b")]


def test_split_quotas_and_class_weight(spark):
    assert sampling.test_quotas({0: 1110, 1: 390}) == {0: 222, 1: 78}
    assert sampling.test_quotas({0: 3, 1: 3}) == {0: 1, 1: 1}
    assert sampling.test_quotas({0: 1, 1: 1}) == {0: 1, 1: 0}
    train = spark.createDataFrame([(i, 1 if i < 312 else 0) for i in range(1200)], "customerID bigint, Churn bigint")
    assert sampling.class_weight(train).first()["weight"] == 2.85
    with pytest.raises(sampling.EmptyClassError):
        sampling.class_weight_value(train.where("Churn = 0"))


def test_split_and_folds_are_stratified_and_complete(spark):
    rows = spark.createDataFrame([(f"{i:04d}-abcde", i % 4 == 0) for i in range(400)],
                                 "customerID string, churn boolean").select(
        "customerID", F.col("churn").cast("bigint").alias("Churn"))
    assigned = sampling.split_and_folds(rows).collect()
    test = [r for r in assigned if r["split"] == "test"]
    assert len(assigned) == 400 and len(test) == 80 and sum(r["Churn"] for r in test) == 20
    for label in (0, 1):
        sizes = [sum(1 for r in assigned if r["split"] == "train" and r["Churn"] == label and r["fold"] == f)
                 for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert all(r["fold"] is None for r in test)


def test_top_risk_breaks_ties_by_id(spark):
    rows = [(f"id-{i:02d}", 0.9, 1, "m", 1.0, 1, "High", "a") for i in range(12, 0, -1)]
    df = spark.createDataFrame(rows, "customerID string, churn_probability double, tenure bigint, "
                                     "Contract string, MonthlyCharges double, service_count bigint, "
                                     "risk_band string, recommended_action string")
    top = dashboard.top_risk_customers(df).orderBy("position").collect()
    assert [r["customerID"] for r in top] == [f"id-{i:02d}" for i in range(1, 11)]


def test_search_is_case_insensitive_regex(spark):
    df = spark.createDataFrame([("ab-1", 1, "m", 1.0, 1, 0.5, "Medium", "x"), (None, 1, "m", 1.0, 1, 0.5, "Medium", "x")],
                               "customerID string, tenure bigint, Contract string, MonthlyCharges double, "
                               "service_count bigint, churn_probability double, risk_band string, "
                               "recommended_action string")
    assert dashboard.search_customers(df, "^AB.1").count() == 1
    assert dashboard.search_customers(df, "").count() == 2


def test_absent_bands(spark):
    df = spark.createDataFrame([("a", "Low", "one year", 0.1)],
                               "customerID string, risk_band string, Contract string, churn_probability double")
    dist = {r["risk_band"]: r["customers"] for r in dashboard.risk_distribution(spark, df).collect()}
    assert dist == {"High": None, "Medium": None, "Low": 1}
    summary = {r["band"]: r["customers"] for r in dashboard.export_summary(df).collect()}
    assert summary == {"High": 0, "Medium": 0, "Low": 1, "Total": 1}
    empty = dashboard.risk_kpis(df.where("false")).first()
    assert empty["total"] == 0 and empty["high_pct"] is None and empty["avg_probability"] is None
    assert dashboard.filter_segments(df, bands=[]).count() == 0


def test_broadcast_bound_counts_rows_and_text_width(spark):
    names = spark.createDataFrame([("a.csv",), ("b" * 300 + ".csv",), (None,)], "file_name string")
    assert text_table_bound(names, ["file_name"]) == 3
    # three rows of at most 304 bytes plus the per-row allowance exceed a 1 KB limit
    assert text_table_bound(names, ["file_name"], byte_limit=1024) is None
    assert text_table_bound(names.where("false"), ["file_name"]) == 0


def test_positions_match_a_single_window(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 101).alias("score"),
                                     (F.col("id") % 3).alias("grp")).repartition(7)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_positions(df, order).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want
    bucketed = bucketed_positions(df, ["grp"], F.col("score") / 10, [F.col("score"), F.col("id")])
    got = {r["id"]: r["_pos"] for r in bucketed.collect()}
    w = Window.partitionBy("grp").orderBy("score", "id")
    want = {r["id"]: r["p"] - 1 for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_bronze_row_ids_across_partitions_and_copies(spark):
    from churnwise.operators import bronze
    ts = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame([(1, "a.csv", "crm_core", ts, ts, None), (2, "b.csv", "crm_core", ts, ts, None)],
                                  "file_id bigint, file_name string, source_system string, extracted_at timestamp, "
                                  "landed_at timestamp, declared_rows bigint")
    line_nos = [1, 2, 2, 3, 5, 8, 9, 9, 9, 13]
    cols = ", ".join(f"{c} {'bigint' if c in ('SeniorCitizen', 'tenure') else 'double' if c == 'MonthlyCharges' else 'string'}"
                     for c in CSV_COLUMNS)
    lines = spark.createDataFrame(
        [(1, n, *[f"v{n}" if c == "customerID" else None for c in CSV_COLUMNS]) for n in line_nos]
        + [(2, 1, *[None] * len(CSV_COLUMNS))],
        "file_id bigint, line_no bigint, " + cols)
    rows = bronze.bronze_rows(files, lines).where("_source_file = 'a.csv'").orderBy("_row_id").collect()
    assert [r["_row_id"] for r in rows] == list(range(1, 11))
    assert [r["customerID"] for r in rows] == [f"v{n}" for n in line_nos]


def test_a_line_captured_often_is_numbered_by_many_tasks(spark):
    from churnwise.operators import bronze
    ts = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame([(1, "a.csv", "crm_core", ts, ts, None), (2, "b.csv", "crm_core", ts, ts, None)],
                                  "file_id bigint, file_name string, source_system string, extracted_at timestamp, "
                                  "landed_at timestamp, declared_rows bigint")
    numbers = spark.range(0, 6000).select((F.col("id") % 2 + 1).alias("file_id"), F.when(F.col("id") < 4000, 2).otherwise(F.col("id")).alias("line_no"))
    empty = [F.lit(None).cast("bigint" if c in ("SeniorCitizen", "tenure") else "double" if c == "MonthlyCharges" else "string").alias(c)
             for c in CSV_COLUMNS if c != "customerID"]
    lines = numbers.repartition(5).select("file_id", "line_no", F.concat(F.lit("v"), "line_no").alias("customerID"), *empty)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart
    try:
        rows = bronze.bronze_rows(files, lines)
        found = sorted((r["_source_file"], r["_row_id"], r["customerID"]) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    w = Window.partitionBy("file_id").orderBy("line_no")
    want = lines.select("file_id", "customerID", F.row_number().over(w).alias("rid")).collect()
    assert found == sorted((f"{'ab'[r['file_id'] - 1]}.csv", r["rid"], r["customerID"]) for r in want)


def brute_force_drift(rows):
    """Score drift computed in plain Python from (model, month, probability) rows."""
    import math
    months = {}
    for model, ts, p in rows:
        if p is None or p != p or ts is None:
            continue
        months.setdefault((model, datetime.date(ts.year, ts.month, 1)), []).append(p)

    def summary(ps):
        counts = [0] * 10
        for p in ps:
            counts[max(0, min(math.floor(p * 10), 9))] += 1
        shares = [max(c / len(ps), 1e-4) for c in counts]
        return len(ps), sum(ps) / len(ps), sum(p >= 0.7 for p in ps) / len(ps), shares

    out = {}
    for (model, month), ps in months.items():
        n, mean, high, shares = summary(ps)
        prev_month = datetime.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
        prev = months.get((model, prev_month))
        psi = None
        if prev:
            _, _, _, old = summary(prev)
            psi = sum((c - o) * math.log(c / o) for c, o in zip(shares, old))
        out[(model, month)] = (n, mean, high, psi)
    return out


def test_score_drift_matches_brute_force(spark):
    from churnwise.operators.scores import score_drift
    ts = datetime.datetime
    rows = [
        ("m1", ts(2025, 12, 3), 0.05), ("m1", ts(2025, 12, 9), 0.75), ("m1", ts(2025, 12, 31, 23, 59), 1.0),
        ("m1", ts(2026, 1, 1), 0.05), ("m1", ts(2026, 1, 2), 0.05), ("m1", ts(2026, 1, 2), float("nan")),
        ("m1", ts(2026, 1, 5), None), ("m1", None, 0.3),
        # a month with no scores breaks the comparison for the month after it
        ("m1", ts(2026, 3, 1), 0.69999), ("m1", ts(2026, 3, 1), 0.7),
        ("m2", ts(2026, 1, 10), 0.0), ("m2", ts(2026, 2, 10), 0.99), ("m2", ts(2026, 2, 11), 0.99),
        (None, ts(2026, 1, 1), 0.4), (None, ts(2026, 2, 1), 0.41),
    ]
    schema = "model_name string, scored_at timestamp, churn_probability double"
    got = {(r.model_name, r.score_month): r for r in score_drift(spark.createDataFrame(rows, schema)).collect()}
    want = brute_force_drift(rows)
    assert set(got) == set(want)
    for key, (n, mean, high, psi) in want.items():
        r = got[key]
        assert (r.scores, r.mean_probability, r.high_risk_share) == (n, pytest.approx(mean), pytest.approx(high))
        if psi is None:
            assert r.psi is None and r.drift_level is None and r.prev_scores is None
        else:
            assert r.psi == pytest.approx(psi)
            assert r.drift_level == ("major" if psi >= 0.25 else "moderate" if psi >= 0.10 else "stable")


def test_global_positions_number_every_row_that_is_read(spark):
    from churnwise.operators.ranking import global_positions
    rows = spark.range(200_000).select("id", F.rand(5).alias("score"), *[F.repeat(F.lit("x"), 200).alias(f"wide{i}") for i in range(3)])
    found = global_positions(rows, [F.desc("score"), F.col("id")]).select("position", "score", "wide0").toPandas()
    found = found.sort_values("position")
    assert found["position"].tolist() == list(range(1, 200_001))
    assert found["score"].is_monotonic_decreasing
