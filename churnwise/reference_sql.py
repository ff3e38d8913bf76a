"""Reference SQL (DuckDB dialect) for the deterministic queries, used to cross-check them.

Each query's SQL runs over the landing tables registered as views under their
own names (``extract_files``, ``crm_extract_lines``, ``churn_scores``). The
layers are common table expressions that restate, in plain SQL, what the Spark
operators compute: Bronze, the customer snapshot, Silver and the engineered
features, current scores and the default dashboard filter.
"""

from __future__ import annotations

from .columns import CSV_COLUMNS, MODEL_FEATURES, TEXT_CSV_COLUMNS

# Unicode white space at either end of a text (RE2 syntax).
_EDGE = r"'^[\s\pZ\x{0085}\x{000B}]+|[\s\pZ\x{0085}\x{000B}]+$'"
MISSING = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '')"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE}, '', 'g')"


def _norm(expr: str) -> str:
    return f"lower({_trim(expr)})"


def _bronze_cell(name: str) -> str:
    if name in TEXT_CSV_COLUMNS:
        return f"CASE WHEN l.{name} IN {MISSING} THEN NULL ELSE l.{name} END AS {name}"
    if name == "MonthlyCharges":
        return f"CASE WHEN isnan(l.{name}) THEN NULL ELSE l.{name} END AS {name}"
    return f"l.{name}"


_BRONZE_SELECT = ",\n    ".join(_bronze_cell(c) for c in CSV_COLUMNS)

# Deliveries, their line counts, and the kept (latest successful) load per file name.
LOADS_CTE = """
line_counts AS (SELECT file_id, count(*) AS n FROM crm_extract_lines GROUP BY file_id),
loads AS (
  SELECT f.file_id, f.file_name, timezone('UTC', f.extracted_at) AS extracted_at,
         timezone('UTC', f.landed_at) AS landed_at, f.declared_rows,
         CAST(coalesce(c.n, 0) AS BIGINT) AS lines
  FROM extract_files f LEFT JOIN line_counts c USING (file_id)
),
kept_loads AS (
  SELECT * FROM loads WHERE lines > 0
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
)"""

# Bronze: lines of kept loads with missing-value tokens nulled and lineage columns.
BRONZE_CTE = LOADS_CTE + f""",
bronze AS (
  SELECT
    {_BRONZE_SELECT},
    k.landed_at AS _ingested_at, k.file_name AS _source_file,
    CAST(row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) AS BIGINT) AS _row_id
  FROM crm_extract_lines l JOIN kept_loads k USING (file_id)
)"""

# Customer snapshot: newest record per trimmed, lower-cased customer ID.
SNAPSHOT_CTE = BRONZE_CTE + f""",
snapshot AS (
  SELECT b.*, k.extracted_at AS _extracted_at
  FROM bronze b JOIN kept_loads k ON b._source_file = k.file_name
  WHERE {_norm('b.customerID')} IS NOT NULL AND {_norm('b.customerID')} <> ''
  QUALIFY row_number() OVER (PARTITION BY {_norm('b.customerID')}
                             ORDER BY k.extracted_at DESC, b._ingested_at DESC,
                                      b._source_file DESC, b._row_id DESC) = 1
)"""

_PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
PARSED_CTE = SNAPSHOT_CTE + f""",
parsed AS (
  SELECT *, CASE WHEN regexp_full_match({_trim('TotalCharges')}, {_PLAIN_DECIMAL})
                 THEN TRY_CAST({_trim('TotalCharges')} AS DOUBLE) END AS _tc
  FROM snapshot
),
median_total AS (SELECT quantile_cont(_tc, 0.5) AS m, count(_tc) AS parsed,
                        count(*) - count(_tc) AS imputed FROM parsed)"""


def _yes_no(name: str) -> str:
    return f"CAST(CASE WHEN {name} = 'Yes' THEN 1 WHEN {name} = 'No' THEN 0 END AS BIGINT) AS {name}"


_SERVICES = ["MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
             "TechSupport", "StreamingTV", "StreamingMovies"]

# Silver feature table: cleaned snapshot in Silver column order.
SILVER_CTE = PARSED_CTE + f""",
silver AS (
  SELECT {_norm('customerID')} AS customerID, {_norm('gender')} AS gender, SeniorCitizen,
         {_yes_no('Partner')}, {_yes_no('Dependents')}, tenure,
         {_norm('Contract')} AS Contract, {_yes_no('PaperlessBilling')}, {_norm('PaymentMethod')} AS PaymentMethod,
         MonthlyCharges, coalesce(_tc, m) AS TotalCharges, {_yes_no('PhoneService')},
         {", ".join(f"{_norm(s)} AS {s}" for s in _SERVICES)},
         {_yes_no('Churn')}
  FROM parsed, median_total
)"""


def _band(col: str, edges) -> str:
    parts = " ".join(f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{label}'" for lo, hi, label in edges)
    return f"CASE {parts} ELSE 'nan' END"


_TENURE = [(0, 12, "0-12m"), (12, 24, "13-24m"), (24, 48, "25-48m"), (48, 72, "49-72m")]
_CHARGE = [(0, 35, "low"), (35, 65, "medium"), (65, 95, "high"), (95, 120, "very_high")]
_ADDONS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
_SERVICE_COUNT = " + ".join(
    ["CASE WHEN PhoneService = 1 THEN 1 ELSE 0 END"] + [f"CASE WHEN {a} = 'yes' THEN 1 ELSE 0 END" for a in _ADDONS])

# Engineered features appended to Silver.
ENGINEERED_CTE = SILVER_CTE + f""",
engineered AS (
  SELECT *,
    {_band('tenure', _TENURE)} AS tenure_band,
    {_band('MonthlyCharges', _CHARGE)} AS monthly_charge_band,
    round_even(TotalCharges / (tenure + 1) * 10000.0, 0) / 10000.0 AS charge_per_tenure,
    CAST({_SERVICE_COUNT} AS BIGINT) AS service_count,
    CAST(CASE WHEN PaymentMethod = 'electronic check' THEN 1 ELSE 0 END AS BIGINT) AS is_electronic_check,
    CAST(CASE WHEN Contract = 'month-to-month' THEN 1 ELSE 0 END AS BIGINT) AS is_monthly_contract,
    CAST(CASE WHEN SeniorCitizen = 1 AND Contract = 'month-to-month' THEN 1 ELSE 0 END AS BIGINT)
      AS senior_monthly_risk
  FROM silver
)"""

# Current score per customer and model, with band and action.
SCORES_CTE = f"""
current_scores AS (
  SELECT {_norm('customerID')} AS customerID, model_name,
         CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS churn_probability,
         timezone('UTC', scored_at) AS scored_at, score_id
  FROM churn_scores
  QUALIFY row_number() OVER (PARTITION BY {_norm('customerID')}, model_name
                             ORDER BY scored_at DESC, score_id DESC) = 1
),
banded AS (
  SELECT customerID, model_name, churn_probability,
    CASE WHEN churn_probability IS NULL THEN NULL WHEN churn_probability >= 0.7 THEN 'High'
         WHEN churn_probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM current_scores
),
bands AS (
  SELECT *, CASE risk_band WHEN 'High' THEN 'Offer retention discount immediately'
                           WHEN 'Medium' THEN 'Send personalized engagement email'
                           WHEN 'Low' THEN 'No action required' END AS recommended_action
  FROM banded
)"""

FILTERED_CTE = ENGINEERED_CTE + "," + SCORES_CTE + """,
scored_features AS (
  SELECT e.*, b.churn_probability, b.risk_band, b.recommended_action
  FROM engineered e LEFT JOIN (SELECT * FROM bands WHERE model_name = 'gbt_tuned') b USING (customerID)
),
filtered AS (
  SELECT * FROM scored_features WHERE risk_band IN ('High', 'Medium', 'Low') AND Contract IS NOT NULL
)"""

PAIRS_CTE = ENGINEERED_CTE + "," + SCORES_CTE + """,
pairs AS (
  SELECT s.model_name, e.Churn, s.churn_probability,
         CAST(CASE WHEN s.churn_probability > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS pred
  FROM current_scores s JOIN engineered e USING (customerID)
  WHERE e.Churn IS NOT NULL AND s.churn_probability IS NOT NULL
),
cm AS (
  SELECT model_name,
    CAST(count_if(Churn = 0 AND pred = 0) AS BIGINT) AS tn, CAST(count_if(Churn = 0 AND pred = 1) AS BIGINT) AS fp,
    CAST(count_if(Churn = 1 AND pred = 0) AS BIGINT) AS fn, CAST(count_if(Churn = 1 AND pred = 1) AS BIGINT) AS tp
  FROM pairs GROUP BY model_name
),
prf AS (
  SELECT model_name,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM cm
),
prf1 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM prf),
per_score AS (
  SELECT model_name, churn_probability AS p, count_if(Churn = 1) AS pos, count_if(Churn = 0) AS neg
  FROM pairs GROUP BY ALL
),
auc AS (
  SELECT model_name,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
      sum(pos * (coalesce(neg_below, 0) + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_name ORDER BY p
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
        FROM per_score)
  GROUP BY model_name
)"""

MODEL_ROWS_CTE = ENGINEERED_CTE + f""",
model_rows AS (
  SELECT customerID, {", ".join(MODEL_FEATURES)}, CAST(Churn AS BIGINT) AS Churn FROM engineered
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES + ["Churn"])}
),
class_sizes AS (SELECT Churn, count(*) AS nc FROM model_rows GROUP BY Churn),
split_total AS (SELECT sum(nc) AS n, CAST(ceil(0.2 * sum(nc)) AS BIGINT) AS t FROM class_sizes),
quota_base AS (SELECT Churn, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM class_sizes, split_total),
quotas AS (
  SELECT Churn, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, Churn)
                              <= max(t) OVER () - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM quota_base
),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.Churn ORDER BY md5('42:' || m.customerID), m.customerID) - 1 AS rk,
         q.quota
  FROM model_rows m JOIN quotas q USING (Churn)
),
assigned AS (
  SELECT *, CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split,
         CASE WHEN rk >= quota THEN CAST((rk - quota) % 5 AS BIGINT) END AS fold
  FROM ranked
)"""


def _with(cte: str, select: str) -> str:
    return "WITH " + cte.strip() + "\n" + select.strip()


_BRONZE_COLS = ", ".join(CSV_COLUMNS + ["_ingested_at", "_source_file", "_row_id"])
_RATE = "CAST(count(Churn) AS BIGINT) AS customers, round_even(avg(Churn) * 100 * 100, 0) / 100 AS churn_pct"
_ENGINEERED_COLS = ("customerID, gender, SeniorCitizen, Partner, Dependents, tenure, Contract, PaperlessBilling, "
                    "PaymentMethod, MonthlyCharges, TotalCharges, PhoneService, MultipleLines, InternetService, "
                    "OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, "
                    "Churn, tenure_band, monthly_charge_band, charge_per_tenure, service_count, is_electronic_check, "
                    "is_monthly_contract, senior_monthly_risk")
_EXPLORER = "customerID, tenure, Contract, MonthlyCharges, service_count, churn_probability, risk_band, recommended_action"
_EXPORT = "customerID, tenure, Contract, MonthlyCharges, churn_probability, risk_band, recommended_action"


def _box(source_cte: str, group: str, extra: str = "") -> str:
    return _with(source_cte + f""",
vals AS (SELECT {group} AS g, MonthlyCharges AS x FROM {'filtered' if group == 'risk_band' else 'engineered'}
         WHERE {group} IS NOT NULL AND MonthlyCharges IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM vals GROUP BY g),
w AS (SELECT v.g, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
             CAST(count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
      FROM vals v JOIN q USING (g) GROUP BY v.g)""", f"""
SELECT g AS {group}{extra}, CAST(n AS BIGINT) AS n, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM q JOIN w USING (g)""")


def _correlation() -> str:
    names = MODEL_FEATURES + ["Churn"]
    parts = []
    for x in names:
        for y in names:
            r = (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
                 + ("1.0" if x == y else
                    f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))")
                 + " END")
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM engineered")
    return _with(ENGINEERED_CTE, "\nUNION ALL\n".join(parts))


def _null_counts_per_load() -> str:
    counts = ", ".join(f"count_if({c} IS NULL) AS {c}" for c in CSV_COLUMNS)
    cells = ",\n    ".join(_bronze_cell(c) for c in CSV_COLUMNS)
    unpivot_cols = ", ".join(CSV_COLUMNS)
    return _with(LOADS_CTE + f""",
cleaned AS (SELECT l.file_id, {cells} FROM crm_extract_lines l),
per_load AS (SELECT file_id, count(*) AS _lines, {counts} FROM cleaned GROUP BY file_id),
long_form AS (UNPIVOT per_load ON {unpivot_cols} INTO NAME column_name VALUE nulls)""", """
SELECT k.file_name AS source_file, k.landed_at AS ingested_at, column_name, nulls / _lines * 100.0 AS null_pct
FROM long_form JOIN loads k USING (file_id)
WHERE k.lines > 0 AND nulls / _lines * 100.0 > 50""")


# Month-over-month population stability of each model's scores: ten equal-width
# bins, empty bins floored at a 1e-4 share, levels at 0.10 (moderate) and 0.25 (major).
_SCORE_DRIFT = """
WITH s AS (
  SELECT model_name, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS score_month,
         churn_probability AS p
  FROM churn_scores
  WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND scored_at IS NOT NULL
), m AS (
  SELECT model_name, score_month, CAST(count(*) AS BIGINT) AS scores, avg(p) AS mean_probability,
         avg(CASE WHEN p >= 0.7 THEN 1.0 ELSE 0.0 END) AS high_risk_share
  FROM s GROUP BY model_name, score_month
), b AS (
  SELECT model_name, score_month, greatest(0, least(CAST(floor(p * 10) AS BIGINT), 9)) AS bin, count(*) AS n
  FROM s GROUP BY ALL
), grid AS (
  SELECT model_name, score_month, scores, unnest(range(10)) AS bin FROM m
), shares AS (
  SELECT g.model_name, g.score_month, g.bin, greatest(coalesce(b.n, 0) / g.scores, 1e-4) AS share
  FROM grid g LEFT JOIN b
    ON b.model_name IS NOT DISTINCT FROM g.model_name AND b.score_month = g.score_month AND b.bin = g.bin
), psi AS (
  SELECT c.model_name, c.score_month, sum((c.share - o.share) * ln(c.share / o.share)) AS psi
  FROM shares c JOIN shares o
    ON o.model_name IS NOT DISTINCT FROM c.model_name AND o.bin = c.bin
   AND o.score_month = CAST(c.score_month - INTERVAL 1 MONTH AS DATE)
  GROUP BY c.model_name, c.score_month
)
SELECT m.model_name, m.score_month, m.scores, m.mean_probability, m.high_risk_share,
       o.scores AS prev_scores, o.mean_probability AS prev_mean_probability,
       m.mean_probability - o.mean_probability AS mean_change,
       m.high_risk_share - o.high_risk_share AS high_risk_share_change,
       psi.psi,
       CASE WHEN psi.psi IS NULL THEN NULL WHEN psi.psi >= 0.25 THEN 'major'
            WHEN psi.psi >= 0.10 THEN 'moderate' ELSE 'stable' END AS drift_level
FROM m
LEFT JOIN m o ON o.model_name IS NOT DISTINCT FROM m.model_name AND o.score_month = CAST(m.score_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN psi ON psi.model_name IS NOT DISTINCT FROM m.model_name AND psi.score_month = m.score_month
"""

QUERY_SQL = {
    "bronze_ingest_job": _with(BRONZE_CTE, f"SELECT {_BRONZE_COLS} FROM bronze"),
    "ingestion_audit_log": _with(LOADS_CTE, """
SELECT 'bronze_raw_telco' AS table_name, lines AS row_count, CAST(24 AS BIGINT) AS column_count,
       landed_at AS ingested_at, file_name AS source_file, 'success' AS status
FROM loads WHERE lines > 0"""),
    "bronze_load_checks": _with(LOADS_CTE, """
SELECT file_id, file_name AS source_file, true AS has_customer_id, true AS has_churn, lines, lines > 0 AS passed
FROM loads"""),
    "high_null_columns": _null_counts_per_load(),
    "file_row_reconciliation": """
WITH per_file AS (
  SELECT file_id, count(DISTINCT line_no) AS distinct_lines, count(*) AS captured_lines
  FROM crm_extract_lines GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_rows,
       CAST(coalesce(distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(captured_lines, 0) AS BIGINT) AS captured_lines,
       CASE WHEN coalesce(distinct_lines, 0) = f.declared_rows THEN 'ok'
            WHEN coalesce(distinct_lines, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status
FROM extract_files f LEFT JOIN per_file USING (file_id)
WHERE f.declared_rows IS NOT NULL""",
    "duplicate_deliveries": _with(LOADS_CTE, """
SELECT l.file_name, CAST(count(*) AS BIGINT) AS deliveries, min(l.landed_at) AS first_landed_at,
       max(l.landed_at) AS last_landed_at, any_value(k.file_id) AS kept_file_id
FROM loads l LEFT JOIN kept_loads k USING (file_name)
GROUP BY l.file_name HAVING count(*) >= 2"""),
    "profile_shape": _with(BRONZE_CTE, "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(24 AS BIGINT) AS columns FROM bronze"),
    "profile_nulls": _with(BRONZE_CTE + """,
counts AS (SELECT """ + ", ".join(f"count_if({c} IS NULL) AS {c}"
                                  for c in CSV_COLUMNS + ["_ingested_at", "_source_file", "_row_id"]) + """ FROM bronze)""",
                           "SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (UNPIVOT counts ON "
                           + ", ".join(CSV_COLUMNS + ["_ingested_at", "_source_file", "_row_id"])
                           + " INTO NAME column_name VALUE nulls)"),
    "label_distribution": _with(BRONZE_CTE + """,
counts AS (SELECT Churn, CAST(count(*) AS BIGINT) AS rows FROM bronze WHERE Churn IS NOT NULL GROUP BY Churn)""", """
SELECT Churn, rows, rows / sum(rows) OVER () * 100.0 AS pct,
       CAST(row_number() OVER (ORDER BY rows DESC, Churn) AS BIGINT) AS position
FROM counts"""),
    "ingestion_time_range": _with(BRONZE_CTE, "SELECT min(_ingested_at) AS earliest, max(_ingested_at) AS latest FROM bronze"),
    "preview_rows": _with(BRONZE_CTE, f"SELECT {_BRONZE_COLS} FROM bronze ORDER BY _source_file, _row_id LIMIT 3"),
    "customer_snapshot_merge": _with(SNAPSHOT_CTE, f"SELECT {_BRONZE_COLS}, _extracted_at FROM snapshot"),
    "total_charges_median": _with(PARSED_CTE, """
SELECT m AS median_total, CAST(parsed AS BIGINT) AS parsed, CAST(imputed AS BIGINT) AS imputed FROM median_total"""),
    "silver_feature_build": _with(SILVER_CTE, "SELECT * FROM silver"),
    "feature_engineering_job": _with(ENGINEERED_CTE, f"SELECT {_ENGINEERED_COLS} FROM engineered"),
    "feature_check_report": _with(ENGINEERED_CTE + """,
checks AS (
  SELECT 'service_count_range' AS check_name, count_if(NOT coalesce(service_count BETWEEN 0 AND 7, false)) AS f FROM engineered
  UNION ALL SELECT 'electronic_check_flag', count_if(NOT coalesce(is_electronic_check IN (0, 1), false)) FROM engineered
  UNION ALL SELECT 'monthly_contract_flag', count_if(NOT coalesce(is_monthly_contract IN (0, 1), false)) FROM engineered
  UNION ALL SELECT 'charge_per_tenure_present', count_if(charge_per_tenure IS NULL) FROM engineered
)""", "SELECT check_name, CAST(f AS BIGINT) AS failing_rows, f = 0 AS passed FROM checks"),
    "written_row_counts": _with(ENGINEERED_CTE, """
SELECT t.table_name, CAST(count(*) AS BIGINT) AS rows FROM engineered,
  (VALUES ('silver_customer_profile'), ('silver_account_billing'), ('silver_service_subscription'),
          ('silver_churn_label'), ('silver_feature_table'), ('silver_features_engineered')) AS t(table_name)
GROUP BY t.table_name"""),
    "churn_rate": _with(ENGINEERED_CTE, f"SELECT {_RATE} FROM engineered"),
    "churn_by_contract": _with(ENGINEERED_CTE, f"SELECT Contract, {_RATE} FROM engineered WHERE Contract IS NOT NULL GROUP BY Contract"),
    "churn_by_tenure_band": _with(ENGINEERED_CTE, f"SELECT tenure_band, {_RATE} FROM engineered GROUP BY tenure_band"),
    "churn_by_internet_service": _with(ENGINEERED_CTE, f"""
SELECT InternetService, {_RATE} FROM engineered WHERE InternetService IS NOT NULL GROUP BY InternetService"""),
    "churn_by_payment_method": _with(ENGINEERED_CTE, f"""
SELECT PaymentMethod, {_RATE} FROM engineered WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod"""),
    "churn_by_support_addon": _with(ENGINEERED_CTE, f"""
SELECT 'OnlineSecurity' AS addon, OnlineSecurity AS value, {_RATE} FROM engineered WHERE OnlineSecurity IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'TechSupport' AS addon, TechSupport AS value, {_RATE} FROM engineered WHERE TechSupport IS NOT NULL GROUP BY 2"""),
    "charges_box_by_churn": _box(ENGINEERED_CTE, "Churn"),
    "correlation_matrix": _correlation(),
    "current_churn_scores": _with(SCORES_CTE, "SELECT * FROM current_scores"),
    "score_drift": _SCORE_DRIFT,
    "score_risk_bands": _with(SCORES_CTE, "SELECT customerID, model_name, churn_probability, risk_band, recommended_action FROM bands"),
    "scores_with_features": _with(FILTERED_CTE, "SELECT * FROM scored_features"),
    "retention_view": _with(FILTERED_CTE, """
SELECT b.customerID, s.gender, s.tenure, s.Contract, s.MonthlyCharges, b.churn_probability, b.risk_band,
       b.recommended_action,
       CAST(row_number() OVER (ORDER BY b.churn_probability DESC NULLS LAST, b.customerID) AS BIGINT) AS position
FROM (SELECT * FROM bands WHERE model_name = 'gbt_tuned') b LEFT JOIN silver s USING (customerID)"""),
    "filter_segments": _with(FILTERED_CTE, "SELECT * FROM filtered"),
    "distinct_contracts": _with(ENGINEERED_CTE, "SELECT DISTINCT Contract FROM engineered WHERE Contract IS NOT NULL"),
    "search_customers": _with(FILTERED_CTE, f"""
SELECT {_EXPLORER} FROM filtered WHERE regexp_matches(customerID, '^9[0-9]{{2}}1-a', 'i')"""),
    "ranked_customers": _with(FILTERED_CTE, f"""
SELECT {_EXPLORER}, CAST(row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, customerID) AS BIGINT) AS position
FROM filtered"""),
    "top_risk_customers": _with(FILTERED_CTE, f"""
SELECT {_EXPLORER}, CAST(row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, customerID) AS BIGINT) AS position
FROM filtered ORDER BY position LIMIT 10"""),
    "sample_customers": _with(FILTERED_CTE, """
SELECT customerID, tenure, churn_probability, risk_band FROM filtered
ORDER BY md5('42:' || customerID), customerID LIMIT 1000"""),
    "risk_kpis": _with(FILTERED_CTE + """,
k AS (SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(risk_band = 'High') AS BIGINT) AS high,
             CAST(count_if(risk_band = 'Medium') AS BIGINT) AS medium, CAST(count_if(risk_band = 'Low') AS BIGINT) AS low,
             avg(churn_probability) AS avg_probability FROM filtered)""", """
SELECT total, high, medium, low,
       round_even(high * 100.0 / nullif(total, 0) * 10, 0) / 10 AS high_pct,
       round_even(medium * 100.0 / nullif(total, 0) * 10, 0) / 10 AS medium_pct,
       round_even(low * 100.0 / nullif(total, 0) * 10, 0) / 10 AS low_pct,
       avg_probability
FROM k"""),
    "risk_distribution": _with(FILTERED_CTE + """,
c AS (SELECT risk_band, CAST(count(*) AS BIGINT) AS customers FROM filtered GROUP BY risk_band)""", """
SELECT b.risk_band, CAST(b.ordinal AS BIGINT) AS ordinal, c.customers, c.customers / sum(c.customers) OVER () * 100.0 AS pct
FROM (VALUES ('High', 1), ('Medium', 2), ('Low', 3)) AS b(risk_band, ordinal) LEFT JOIN c USING (risk_band)"""),
    "export_summary": _with(FILTERED_CTE, """
SELECT b.band, CAST(count(f.customerID) AS BIGINT) AS customers
FROM (VALUES ('High'), ('Medium'), ('Low')) AS b(band) LEFT JOIN filtered f ON f.risk_band = b.band GROUP BY b.band
UNION ALL SELECT 'Total', CAST(count(*) AS BIGINT) FROM filtered"""),
    "dashboard_churn_by_contract": _with(FILTERED_CTE, f"SELECT Contract, {_RATE} FROM filtered GROUP BY Contract"),
    "charges_box_by_risk": _box(FILTERED_CTE, "risk_band",
                                ", CAST(CASE g WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS BIGINT) AS ordinal"),
    "export_retention_csv": _with(FILTERED_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, customerID) AS BIGINT) AS position, {_EXPORT}
FROM filtered"""),
    "export_high_risk_csv": _with(FILTERED_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, customerID) AS BIGINT) AS position, {_EXPORT}
FROM filtered WHERE risk_band = 'High'"""),
    "model_input_rows": _with(MODEL_ROWS_CTE, "SELECT * FROM model_rows"),
    "stratified_split": _with(MODEL_ROWS_CTE, "SELECT customerID, Churn, split FROM assigned"),
    "stratified_folds": _with(MODEL_ROWS_CTE, "SELECT customerID, Churn, fold FROM assigned WHERE split = 'train'"),
    "class_weight": _with(MODEL_ROWS_CTE, """
SELECT CAST(count_if(Churn = 0) AS BIGINT) AS negatives, CAST(count_if(Churn = 1) AS BIGINT) AS positives,
       round_even(count_if(Churn = 0) / count_if(Churn = 1) * 100, 0) / 100 AS weight
FROM assigned WHERE split = 'train'"""),
}
_STATS = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in MODEL_FEATURES)
_SCALED = ", ".join(
    f"({f} - m_{f}) / CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 1 ELSE s_{f} END AS {f}" for f in MODEL_FEATURES)
_TYPES = ", ".join(
    f"({i + 1}, '{name}', '{kind}')" for i, (name, kind) in enumerate(
        [(c, "bigint" if c in ("SeniorCitizen", "tenure") else "double" if c == "MonthlyCharges" else "string")
         for c in CSV_COLUMNS] + [("_ingested_at", "timestamp"), ("_source_file", "string"), ("_row_id", "bigint")]))
QUERY_SQL["profile_types"] = f"""
SELECT CAST(ordinal AS BIGINT) AS ordinal, column_name, data_type
FROM (VALUES {_TYPES}) AS t(ordinal, column_name, data_type)"""
# One record per customer and extraction time.
RECORDS_CTE = BRONZE_CTE + f""",
records AS (
  SELECT {_norm('b.customerID')} AS key, k.extracted_at, {_norm('Contract')} AS Contract, {_norm('PaymentMethod')} AS PaymentMethod,
         {_norm('InternetService')} AS InternetService, MonthlyCharges, {_yes_no('Churn')}
  FROM bronze b JOIN kept_loads k ON b._source_file = k.file_name
  WHERE {_norm('b.customerID')} <> ''
  QUALIFY row_number() OVER (PARTITION BY {_norm('b.customerID')}, k.extracted_at
                             ORDER BY b._ingested_at DESC, b._source_file DESC, b._row_id DESC) = 1
)"""
_TERMS = ["Contract", "PaymentMethod", "InternetService", "MonthlyCharges", "Churn"]
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TERMS)
QUERY_SQL["customer_history_build"] = _with(RECORDS_CTE + f""",
marked AS (
  SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS starts FROM records WINDOW w AS (PARTITION BY key ORDER BY extracted_at)
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY key ORDER BY extracted_at) AS period FROM marked),
periods AS (
  SELECT key, period, min(extracted_at) AS valid_from, count(*) AS extracts, {", ".join(f"any_value({c}) AS {c}" for c in _TERMS)}
  FROM numbered GROUP BY key, period
)""", f"""
SELECT key AS customerID, valid_from, lead(valid_from) OVER (PARTITION BY key ORDER BY period) AS valid_to,
       {", ".join(_TERMS)}, extracts FROM periods""")
QUERY_SQL["score_outcome_backtest"] = _with(RECORDS_CTE + f""",
judged AS (
  SELECT score_id, model_name, churn_probability AS p, {_norm('customerID')} AS key, timezone('UTC', scored_at) AS scored_at,
         CASE WHEN churn_probability >= 0.7 THEN 'High' WHEN churn_probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM churn_scores WHERE NOT isnan(churn_probability)
),
outcomes AS (
  SELECT j.score_id, arg_min(r.Churn, r.extracted_at) AS churned
  FROM judged j JOIN records r ON r.key = j.key AND r.extracted_at > j.scored_at AND r.Churn IS NOT NULL GROUP BY j.score_id
)""", """
SELECT model_name, risk_band, count(*) AS scores, count(churned) AS outcomes, CAST(coalesce(sum(churned), 0) AS BIGINT) AS churned,
       round_even(avg(churned) * 100 * 100, 0) / 100 AS churn_pct, avg(p) FILTER (churned IS NOT NULL) AS avg_probability
FROM judged LEFT JOIN outcomes USING (score_id) GROUP BY model_name, risk_band""")
QUERY_SQL["score_features_as_of"] = _with(BRONZE_CTE + f""",
silver AS (
  SELECT {_norm('b.customerID')} AS key, k.extracted_at, SeniorCitizen, {_yes_no('Partner')}, {_yes_no('Dependents')}, tenure,
         {_yes_no('PaperlessBilling')}, {_yes_no('PhoneService')}, MonthlyCharges, {_norm('Contract')} AS Contract,
         {_norm('PaymentMethod')} AS PaymentMethod, {", ".join(f"{_norm(a)} AS {a}" for a in _ADDONS)},
         CASE WHEN regexp_full_match({_trim('TotalCharges')}, {_PLAIN_DECIMAL}) THEN TRY_CAST({_trim('TotalCharges')} AS DOUBLE) END AS TotalCharges
  FROM bronze b JOIN kept_loads k ON b._source_file = k.file_name
  WHERE {_norm('b.customerID')} NOT IN ('', '0000-unasg')
  QUALIFY row_number() OVER (PARTITION BY {_norm('b.customerID')}, k.extracted_at
                             ORDER BY b._ingested_at DESC, b._source_file DESC, b._row_id DESC) = 1
)""" + ENGINEERED_CTE.removeprefix(SILVER_CTE) + f""",
scores AS (
  SELECT score_id, {_norm('customerID')} AS customerID, model_name, timezone('UTC', scored_at) AS scored_at,
         CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS churn_probability
  FROM churn_scores
)""", f"""
SELECT s.*, e.extracted_at, {", ".join("e." + c for c in MODEL_FEATURES)}
FROM scores s LEFT JOIN engineered e ON e.key = s.customerID AND e.extracted_at <= s.scored_at
QUALIFY row_number() OVER (PARTITION BY s.score_id ORDER BY e.extracted_at DESC NULLS LAST) = 1""")
QUERY_SQL["churn_after_price_change"] = _with(RECORDS_CTE + """,
before AS (
  SELECT *, lag(MonthlyCharges) OVER (PARTITION BY key ORDER BY extracted_at) AS earlier FROM records WHERE key <> '0000-unasg'
),
judged AS (
  SELECT b.key, b.extracted_at, b.Contract, CASE sign(b.MonthlyCharges - b.earlier) WHEN 1 THEN 'rise' WHEN -1 THEN 'fall' ELSE 'same' END AS price_change,
         arg_min(r.Churn, r.extracted_at) AS outcome
  FROM before b JOIN records r ON r.key = b.key AND r.extracted_at > b.extracted_at AND r.Churn IS NOT NULL
  WHERE b.Churn = 0 AND b.MonthlyCharges IS NOT NULL AND b.earlier IS NOT NULL GROUP BY ALL
)""", """
SELECT Contract, price_change, count(*) AS records, CAST(sum(outcome) AS BIGINT) AS churned,
       round_even(avg(outcome) * 100 * 100, 0) / 100 AS churn_pct FROM judged GROUP BY Contract, price_change""")
_EXPLORED = FILTERED_CTE + """,
chosen AS (SELECT * FROM filtered WHERE risk_band IN ('High', 'Medium') AND Contract = 'month-to-month')"""
QUERY_SQL["customer_explorer_page"] = _with(_EXPLORED, f"""
SELECT 'results' AS part, CAST(NULL AS BIGINT) AS position, {_EXPLORER} FROM chosen WHERE regexp_matches(customerID, '-Q', 'i')
UNION ALL
SELECT 'top', row_number() OVER (ORDER BY churn_probability DESC, customerID), {_EXPLORER} FROM chosen
QUALIFY row_number() OVER (ORDER BY churn_probability DESC, customerID) <= 10""")
QUERY_SQL["retention_curve"] = _with(SILVER_CTE + """,
known AS (SELECT * FROM silver WHERE Contract IS NOT NULL AND tenure IS NOT NULL AND Churn IS NOT NULL),
months AS (
  SELECT m.Contract, m.tenure, count(*) AS at_risk, count_if(k.tenure = m.tenure AND k.Churn = 1) AS churned
  FROM (SELECT DISTINCT Contract, tenure FROM known) m JOIN known k ON k.Contract = m.Contract AND k.tenure >= m.tenure
  GROUP BY m.Contract, m.tenure
)""", """
SELECT a.Contract, a.tenure, a.at_risk, CAST(a.churned AS BIGINT) AS churned, product(1 - b.churned / b.at_risk) AS retained_share
FROM months a JOIN months b ON a.Contract = b.Contract AND b.tenure <= a.tenure GROUP BY ALL""")
_LOST = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value FROM parsed WHERE {c} NOT IN ('Yes', 'No')"
    for c in ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"])
QUERY_SQL["cleaning_loss_report"] = _with(PARSED_CTE, f"""
SELECT column_name, raw_value, count(*) AS customers
FROM ({_LOST} UNION ALL SELECT 'TotalCharges', TotalCharges FROM parsed WHERE TotalCharges IS NOT NULL AND _tc IS NULL)
GROUP BY column_name, raw_value""")
QUERY_SQL["revenue_at_risk"] = _with(FILTERED_CTE, """
SELECT CASE grouping(s.Contract, b.risk_band) WHEN 0 THEN 'contract_band' WHEN 1 THEN 'contract' WHEN 2 THEN 'band' ELSE 'total' END AS level,
       s.Contract, b.risk_band, count(*) AS customers, sum(s.MonthlyCharges) AS monthly_charges,
       sum(b.churn_probability * s.MonthlyCharges) AS expected_loss
FROM (SELECT * FROM bands WHERE model_name = 'gbt_tuned') b LEFT JOIN silver s USING (customerID)
GROUP BY CUBE (s.Contract, b.risk_band)""")
_SAME_TEXTS = ["gender", "Partner", "Dependents", "PhoneService", *_SERVICES, "Contract", "PaperlessBilling", "PaymentMethod"]
_AGREE = " AND ".join(f"u.{c} = k.{c}" for c in [*_SAME_TEXTS, "SeniorCitizen", "MonthlyCharges"])
QUERY_SQL["unassigned_line_matching"] = _with(BRONZE_CTE + f""",
compared AS (
  SELECT _source_file, _row_id, {_norm('customerID')} AS key, {", ".join(f"{_norm(c)} AS {c}" for c in _SAME_TEXTS)},
         SeniorCitizen, MonthlyCharges FROM bronze
)""", f"""
SELECT u._source_file, u._row_id, count(DISTINCT k.key) AS candidates, CASE WHEN count(DISTINCT k.key) = 1 THEN min(k.key) END AS customerID
FROM compared u LEFT JOIN (SELECT * FROM compared WHERE key NOT IN ('', '0000-unasg')) k ON {_AGREE}
WHERE u.key = '0000-unasg' GROUP BY u._source_file, u._row_id""")
_APPLICANT = {"TotalCharges": "total", "charge_per_tenure": "round_even(total / (tenure + 1) * 10000.0, 0) / 10000.0",
              "senior_monthly_risk": "CASE WHEN SeniorCitizen = 1 AND is_monthly_contract = 1 THEN 1 ELSE 0 END"}
QUERY_SQL["applicant_drift_report"] = _with(MODEL_ROWS_CTE + f""",
applicants AS (SELECT *, coalesce(TotalCharges, MonthlyCharges * tenure) AS total FROM new_applicants),
both_sides AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, true AS applied, CAST({_APPLICANT.get(c, c)} AS DOUBLE) AS v FROM applicants"
                      f" UNION ALL SELECT '{c}', false, CAST({c} AS DOUBLE) FROM model_rows" for c in MODEL_FEATURES)}
),
usable AS (SELECT * FROM both_sides WHERE v IS NOT NULL AND NOT isnan(v)),
shares AS (
  SELECT feature, count(*) FILTER (applied) OVER upto / nullif(count(*) FILTER (applied) OVER whole, 0) AS a,
         count(*) FILTER (NOT applied) OVER upto / nullif(count(*) FILTER (NOT applied) OVER whole, 0) AS c
  FROM usable WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
),
gaps AS (SELECT feature, max(abs(a - c)) AS max_gap FROM shares GROUP BY feature)""", """
SELECT feature, count(u.v) FILTER (applied) AS applicants, count(u.v) FILTER (NOT applied) AS customers,
       avg(u.v) FILTER (applied) AS applicant_mean, avg(u.v) FILTER (NOT applied) AS customer_mean, any_value(max_gap) AS max_gap
FROM (SELECT DISTINCT feature FROM both_sides) LEFT JOIN usable u USING (feature) LEFT JOIN gaps USING (feature) GROUP BY feature""")
# The best non-decreasing fit at a score is the greatest, over starts at or before it, of the least mean up to an end at or after it.
QUERY_SQL["calibrated_churn_scores"] = QUERY_SQL["score_outcome_backtest"].rpartition("\nSELECT model_name, risk_band")[0] + "," + SCORES_CTE + """,
points AS (
  SELECT model_name, p, count(*) AS n, sum(churned) AS left_after, row_number() OVER (PARTITION BY model_name ORDER BY p) AS i
  FROM judged JOIN outcomes USING (score_id) GROUP BY model_name, p
),
sums AS (SELECT *, sum(n) OVER w AS n_to, sum(left_after) OVER w AS left_to FROM points WINDOW w AS (PARTITION BY model_name ORDER BY i)),
means AS (
  SELECT a.model_name, a.i AS first, b.i AS last, (b.left_to - a.left_to + a.left_after) / (b.n_to - a.n_to + a.n) AS mean
  FROM sums a JOIN sums b ON a.model_name = b.model_name AND a.i <= b.i
),
least AS (SELECT model_name, last AS i, min(mean) OVER (PARTITION BY model_name, first ORDER BY last DESC) AS mean FROM means),
fitted AS (SELECT model_name, p, max(mean) AS f FROM least JOIN points USING (model_name, i) GROUP BY model_name, p)
SELECT c.customerID, c.model_name, c.churn_probability,
       CASE WHEN lo.p IS NULL THEN hi.f WHEN hi.p IS NULL OR hi.p = lo.p THEN lo.f
            ELSE lo.f + (hi.f - lo.f) * (c.churn_probability - lo.p) / (hi.p - lo.p) END AS calibrated_probability
FROM current_scores c
ASOF LEFT JOIN fitted lo ON lo.model_name = c.model_name AND c.churn_probability >= lo.p
ASOF LEFT JOIN fitted hi ON hi.model_name = c.model_name AND c.churn_probability <= hi.p"""
QUERY_SQL["retention_export_job"] = QUERY_SQL["export_summary"]
