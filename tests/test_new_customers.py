"""Drift of applicants, calibrated scores, matched lines and erased customers, on rows made up for the tests."""

import pytest

from churnwise.columns import MODEL_FEATURES, SERVICE_COLUMNS
from churnwise.operators import calibration, drift, matching

from .test_operators import snapshot_rows


def test_drift_is_the_greatest_gap_of_cumulative_shares(spark):
    def side(values):
        return spark.createDataFrame([(v, *[None] * 11) for v in values], ", ".join(f"{f} double" for f in MODEL_FEATURES))

    found = {r["feature"]: r for r in drift.feature_drift(side([0.0, 0.0, 5.0, None, float("nan")]), side([0.0, 5.0, 5.0, 9.0])).collect()}
    first = found[MODEL_FEATURES[0]]
    assert (first["applicants"], first["customers"], round(first["max_gap"], 4)) == (3, 4, 0.4167) and len(found) == 12
    assert all(found[f]["max_gap"] is None and found[f]["applicants"] == 0 for f in MODEL_FEATURES[1:])


def test_calibrated_scores_never_fall(spark):
    pairs = spark.createDataFrame([("m", p, y) for p, y in ((0.2, 0), (0.4, 1), (0.5, 0), (0.8, 1), (0.9, None))],
                                  "model_name string, churn_probability double, churned bigint")
    asked = {0.1: 0.0, 0.2: 0.0, 0.3: 0.25, 0.4: 0.5, 0.5: 0.5, 0.8: 1.0, 0.95: 1.0}
    current = spark.createDataFrame([(str(p), "m", p) for p in asked] + [("none", "m", None), ("other", "n", 0.5)],
                                    "customerID string, model_name string, churn_probability double")
    found = {r["customerID"]: r["calibrated_probability"] for r in calibration.calibrate_scores(current, pairs).collect()}
    assert found.pop("none") is None and found.pop("other") is None
    assert found == pytest.approx({str(p): f for p, f in asked.items()})


def test_lines_match_customers_that_agree_in_everything(spark):
    same = {c: "Yes" for c in [*matching.MATCHED_TEXTS, *SERVICE_COLUMNS[1:]]} | {"SeniorCitizen": 0, "MonthlyCharges": 20.0}
    rows = [("A", {}), (" a ", {}), ("b", {"gender": "x"}), ("c", {"gender": "x"}), ("d", {"Partner": None}), ("", {}), (None, {}),
            ("0000-UNASG", {"Contract": " yes"}), ("0000-unasg", {"gender": "X "}), ("0000-unasg", {"Partner": None}),
            ("0000-unasg", {"MonthlyCharges": 20.01})]
    bronze = snapshot_rows(spark, [same | {"customerID": c} | other for c, other in rows])
    found = matching.match_unassigned(bronze).orderBy("_row_id").collect()
    assert [(r["_row_id"], r["candidates"], r["customerID"]) for r in found] == [(8, 1, "a"), (9, 2, None), (10, 0, None), (11, 0, None)]
