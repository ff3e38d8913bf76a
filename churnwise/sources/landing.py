"""Raw inputs as they land: extract deliveries, their lines, scores and form entries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "extract_files")


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "crm_extract_lines")


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "churn_scores")


def new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "new_applicants")
