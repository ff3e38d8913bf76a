"""Column names and types shared by every layer."""

from pyspark.sql import types as T

# The 21 columns of a CRM customer extract, in file order.
CSV_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
LONG_CSV_COLUMNS = ["SeniorCitizen", "tenure"]
DOUBLE_CSV_COLUMNS = ["MonthlyCharges"]
TEXT_CSV_COLUMNS = [c for c in CSV_COLUMNS if c not in LONG_CSV_COLUMNS + DOUBLE_CSV_COLUMNS]

LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_row_id"]
BRONZE_COLUMNS = CSV_COLUMNS + LINEAGE_COLUMNS


def _csv_field(name):
    if name in LONG_CSV_COLUMNS:
        return T.StructField(name, T.LongType())
    if name in DOUBLE_CSV_COLUMNS:
        return T.StructField(name, T.DoubleType())
    return T.StructField(name, T.StringType())


CSV_SCHEMA = T.StructType([_csv_field(c) for c in CSV_COLUMNS])
BRONZE_SCHEMA = T.StructType(
    list(CSV_SCHEMA.fields)
    + [
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_row_id", T.LongType()),
    ]
)
SNAPSHOT_COLUMNS = BRONZE_COLUMNS + ["_extracted_at"]

# A delivered line as it lands: its delivery, its place there and the cells.
EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    *[f for f in BRONZE_SCHEMA if f.name in CSV_COLUMNS],
])

# Columns of the audit log appended once per successful Bronze load.
AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Yes/No columns that Silver encodes as 1/0.
YES_NO_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]

# Silver entity tables and their columns.
PROFILE_COLUMNS = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure"]
BILLING_COLUMNS = ["customerID", "Contract", "PaperlessBilling", "PaymentMethod",
                   "MonthlyCharges", "TotalCharges"]
SERVICE_COLUMNS = ["customerID", "PhoneService", "MultipleLines", "InternetService",
                   "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                   "StreamingTV", "StreamingMovies"]
LABEL_COLUMNS = ["customerID", "Churn"]
SILVER_COLUMNS = (PROFILE_COLUMNS + BILLING_COLUMNS[1:] + SERVICE_COLUMNS[1:] + LABEL_COLUMNS[1:])

# Services counted by service_count; PhoneService is already 0/1, the rest are text.
ADDON_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                  "StreamingTV", "StreamingMovies"]

ENGINEERED_EXTRA = ["tenure_band", "monthly_charge_band", "charge_per_tenure", "service_count",
                    "is_electronic_check", "is_monthly_contract", "senior_monthly_risk"]
ENGINEERED_COLUMNS = SILVER_COLUMNS + ENGINEERED_EXTRA

# The 12 model features, in model order.
MODEL_FEATURES = [
    "SeniorCitizen", "Partner", "Dependents", "tenure", "PaperlessBilling",
    "MonthlyCharges", "TotalCharges", "service_count", "is_electronic_check",
    "is_monthly_contract", "charge_per_tenure", "senior_monthly_risk",
]
LABEL = "Churn"

SCORE_COLUMNS = ["churn_probability", "risk_band", "recommended_action"]
EXPORT_COLUMNS = ["customerID", "tenure", "Contract", "MonthlyCharges", "churn_probability",
                  "risk_band", "recommended_action"]
EXPLORER_COLUMNS = ["customerID", "tenure", "Contract", "MonthlyCharges", "service_count",
                    "churn_probability", "risk_band", "recommended_action"]
