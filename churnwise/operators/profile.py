"""Profiles of a table for a person to read: shape, types, nulls, labels, time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
    )


def profile_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and Spark type names, in table order (read from the schema only)."""
    schema = T.StructType([
        T.StructField("ordinal", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, schema)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Null count per column, from one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


def label_distribution(df: DataFrame, column: str = "Churn") -> DataFrame:
    """Count, share and rank of each non-null label value, compared exactly."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    # a label column has few distinct values, so windows over the counts are cheap
    everything = F.sum("rows").over(Window.partitionBy())
    order = Window.orderBy(F.col("rows").desc(), F.col(column).asc())
    return counts.select(
        column,
        "rows",
        (F.col("rows") / everything * 100.0).alias("pct"),
        F.row_number().over(order).cast("bigint").alias("position"),
    )


def time_range(df: DataFrame, column: str = "_ingested_at") -> DataFrame:
    return df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))


def preview_rows(df: DataFrame, n: int = 3, order=("_source_file", "_row_id")) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
