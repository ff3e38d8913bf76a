"""Bronze landing: one row per delivered CSV line, with lineage columns.

A *load* is one delivery of an extract file (a row of ``extract_files``) with its
lines. A load without lines fails validation. For every file name Bronze keeps
the lines of its latest successful load; a re-delivered file replaces the
earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import BRONZE_COLUMNS, CSV_COLUMNS, DOUBLE_CSV_COLUMNS, TEXT_CSV_COLUMNS
from ..functions.text import null_if_missing, null_if_nan
from ..session import stored
from .joins import broadcast_if_bounded
from .ranking import bucketed_positions

BRONZE_TABLE = "bronze_raw_telco"
REQUIRED_COLUMNS = ("customerID", "Churn")
# Line numbers of this many lines are counted together in one task.
LINES_PER_RANGE = 1 << 14


def clean_missing(lines: DataFrame) -> DataFrame:
    """Turn missing-value tokens in text cells, and NaN charges, into nulls."""
    cols = []
    for name in lines.columns:
        if name in TEXT_CSV_COLUMNS:
            cols.append(null_if_missing(F.col(name)).alias(name))
        elif name in DOUBLE_CSV_COLUMNS:
            cols.append(null_if_nan(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return lines.select(*cols)


def load_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivery: its metadata, line count, validation and whether Bronze keeps it.

    ``kept`` marks, per file name, the passed delivery with the greatest
    ``landed_at`` (then ``file_id``). Line counts are a partial aggregate per
    file, so only one small row per delivery crosses the network.
    """
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    has_id = F.lit("customerID" in lines.columns)
    has_churn = F.lit("Churn" in lines.columns)
    manifest = (
        files.join(counts, "file_id", "left")
        .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint"))
        .withColumn("has_customer_id", has_id)
        .withColumn("has_churn", has_churn)
        .withColumn("passed", has_id & has_churn & (F.col("lines") > 0))
    )
    latest = (
        manifest.where("passed")
        .groupBy("file_name")
        .agg(F.max(F.struct("landed_at", "file_id")).alias("_latest"))
        .select(F.col("_latest.file_id").alias("file_id"), F.lit(True).alias("kept"))
    )
    return manifest.join(latest, "file_id", "left").withColumn(
        "kept", F.coalesce(F.col("kept"), F.lit(False)))


def landed_rows(lines: DataFrame, manifest: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Kept loads' lines with their ``file_id``, ``line_no``, ``_ingested_at`` and ``_source_file``."""
    kept = manifest.where("kept").select(
        "file_id",
        F.col("file_name").alias("_source_file"),
        F.col("landed_at").alias("_ingested_at"),
    )
    return clean_missing(lines).join(broadcast_if_bounded(kept, files_bound), "file_id")


def unnumbered_rows(lines: DataFrame, manifest: DataFrame, files_bound: int | None = None) -> DataFrame:
    """The Bronze rows without a sort: ``_row_id`` is the line number, which copies of a line share.

    It keeps the order of rows in a file, and is enough wherever row numbers are not shown.
    """
    return landed_rows(lines, manifest, files_bound).withColumn("_row_id", F.col("line_no")).select(*BRONZE_COLUMNS)


def bronze_rows(files: DataFrame, lines: DataFrame, manifest: DataFrame | None = None,
                files_bound: int | None = None) -> DataFrame:
    """The Bronze table: kept loads' lines with ``_ingested_at``, ``_source_file``, ``_row_id``.

    ``_row_id`` numbers a load's lines 1..n in line order; copies of a captured
    line take consecutive numbers. All lines are sorted once and stored with their
    place in their partition. How many lines of a file the partitions before hold,
    one small row per file and partition, turns places into numbers. Copies may
    stand in any order, so a line that was captured often is spread over partitions.
    """
    manifest = manifest if manifest is not None else load_manifest(files, lines)
    landed = landed_rows(lines, manifest, files_bound)
    order = ["file_id", "line_no", F.xxhash64(*CSV_COLUMNS), F.monotonically_increasing_id()]
    placed = stored(landed.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "bronze-lines")
    part = F.shiftright("_place", 33)
    held = placed.groupBy("file_id", part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("file_id").orderBy("_part")
    starts = held.select("file_id", "_part", (F.sum("_size").over(earlier) - F.col("_size") - F.col("_first") + 1).alias("_shift"))
    return placed.withColumn("_part", part).join(broadcast_if_bounded(starts, files_bound), ["file_id", "_part"]).withColumn(
        "_row_id", F.col("_place") + F.col("_shift")).select(*BRONZE_COLUMNS)


def last_row_ids(lines: DataFrame) -> DataFrame:
    """``file_id``, ``line_no`` and the ``_row_id`` that Bronze gives to the last captured copy of each line.

    It is the number of lines up to there, so only file and line numbers are shuffled.
    """
    captured = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    placed = bucketed_positions(captured, ["file_id"], F.expr(f"line_no div {LINES_PER_RANGE}"), [F.col("line_no")],
                                weight=F.col("_copies"))
    return placed.select("file_id", "line_no", (F.col("_pos") + F.col("_copies")).alias("_row_id"))


def audit_rows(manifest: DataFrame) -> DataFrame:
    """One audit row per successful load, replaced loads included."""
    return manifest.where("passed").select(
        F.lit(BRONZE_TABLE).alias("table_name"),
        F.col("lines").cast("bigint").alias("row_count"),
        F.lit(len(BRONZE_COLUMNS)).cast("bigint").alias("column_count"),
        F.col("landed_at").alias("ingested_at"),
        F.col("file_name").alias("source_file"),
        F.lit("success").alias("status"),
    )


def load_checks(manifest: DataFrame) -> DataFrame:
    """Pre-write validation of every delivery."""
    return manifest.select(
        "file_id",
        F.col("file_name").alias("source_file"),
        "has_customer_id",
        "has_churn",
        "lines",
        "passed",
    )


def high_null_columns(lines: DataFrame, manifest: DataFrame, threshold_pct: float = 50.0,
                      files_bound: int | None = None) -> DataFrame:
    """Columns more than ``threshold_pct`` percent null within a successful load.

    Null counts are one partial aggregate per delivery; the lineage columns of a
    load are never null.
    """
    cleaned = clean_missing(lines)
    null_counts = cleaned.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in CSV_COLUMNS],
    )
    loads = manifest.where("passed").select("file_id", "file_name", "landed_at")
    per_load = null_counts.join(broadcast_if_bounded(loads, files_bound), "file_id")
    for name in ("_ingested_at", "_source_file", "_row_id"):
        per_load = per_load.withColumn(name, F.lit(0).cast("bigint"))
    long_form = per_load.unpivot(
        ["file_name", "landed_at", "_lines"], BRONZE_COLUMNS, "column_name", "nulls")
    return (
        long_form.withColumn("null_pct", F.col("nulls") / F.col("_lines") * 100.0)
        .where(F.col("null_pct") > F.lit(threshold_pct))
        .select(
            F.col("file_name").alias("source_file"),
            F.col("landed_at").alias("ingested_at"),
            "column_name",
            "null_pct",
        )
    )


def file_row_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared trailer counts against distinct and captured line counts."""
    per_file = (
        lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("distinct_lines"), F.sum("_copies").alias("captured_lines"))
    )
    declared = files.where(F.col("declared_rows").isNotNull()).select(
        "file_id", "file_name", "declared_rows")
    out = declared.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        "declared_rows",
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce("captured_lines", F.lit(0)).cast("bigint").alias("captured_lines"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("distinct_lines") == F.col("declared_rows"), "ok")
        .when(F.col("distinct_lines") < F.col("declared_rows"), "short")
        .otherwise("over"),
    )


def duplicate_deliveries(manifest: DataFrame) -> DataFrame:
    """File names delivered more than once and the delivery Bronze keeps."""
    return (
        manifest.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(F.when(F.col("kept"), F.col("file_id"))).alias("kept_file_id"),
        )
        .where(F.col("deliveries") >= 2)
    )
