"""Reading CRM extract files delivered as CSV.

Columns are bound by the header of each file, not by position, so files with
reordered columns read the same. Every cell is read as text; missing-value tokens become
null while a lone space stays data; quotes are doubled inside quoted fields.
Numeric columns are then cast by name, and a cell that is not a number fails the
read instead of silently turning the column into text.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..columns import CSV_COLUMNS, DOUBLE_CSV_COLUMNS, LONG_CSV_COLUMNS
from ..functions.text import null_if_missing
from ..operators.ranking import bucketed_positions

REQUIRED = ("customerID", "Churn")


class MissingColumnsError(ValueError):
    """Raised when a file lacks a required column."""


def files_by_header(spark: SparkSession, paths) -> list[list[str]]:
    """The files of ``paths`` in groups with the same header line; files without lines are left out.

    The headers are found in one pass over the text, of which only the first line
    of each file is kept. The driver receives the paths, as any listing gives it.
    """
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0 and trim(value) != ''")
    placed = lines.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"))
    first = placed.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect()
    # listed paths are encoded, and the reader takes some characters for patterns
    return [[re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(p)) for p in g["paths"]] for g in groups]


def read_extract_csv(spark: SparkSession, paths, multiline: bool = False) -> DataFrame:
    """Read extract CSV files into ``_source_path``, ``line_no`` and the 21 extract columns.

    ``line_no`` is the 1-based data line of a row within its file. It is taken
    from the file block a row was read from and the row's order inside its scan
    partition, then numbered per block range, so a large file is numbered by many
    tasks. Set ``multiline`` for files with line breaks inside quoted fields
    (such files are read whole by one task each).
    """
    scanned = None
    for group in files_by_header(spark, paths) or [paths]:
        raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
               .option("multiLine", multiline).option("mode", "FAILFAST").csv(group))
        missing = [c for c in REQUIRED if c not in raw.columns]
        if missing:
            raise MissingColumnsError("extract lacks required columns: " + ", ".join(missing))
        part = raw.select(
            *[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in CSV_COLUMNS],
            F.col("_metadata.file_path").alias("_source_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_scan_order"),
        )
        scanned = part if scanned is None else scanned.unionByName(part)
    numbered = bucketed_positions(scanned, ["_source_path"], F.col("_block"), [F.col("_scan_order")], out="_pos")
    cols = []
    for name in CSV_COLUMNS:
        cell = null_if_missing(F.col(name))
        if name in LONG_CSV_COLUMNS:
            cell = cell.cast(T.LongType())
        elif name in DOUBLE_CSV_COLUMNS:
            cell = cell.cast(T.DoubleType())
        cols.append(cell.alias(name))
    return numbered.select("_source_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), *cols)
