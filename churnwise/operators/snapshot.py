"""The current customer snapshot: the most recently extracted record of each customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import SNAPSHOT_COLUMNS
from ..functions.text import customer_key
from ..session import stored
from .bronze import clean_missing, last_row_ids
from .joins import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, ROW_OVERHEAD_BYTES, broadcast_if_bounded
from .ranking import global_positions

# Record order: a later extraction wins, then a later landing, file name, line.
RECENCY = ["_extracted_at", "_ingested_at", "_source_file", "_row_id"]


def with_extracted_at(bronze: DataFrame, manifest: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Attach the extraction time of each Bronze row's load."""
    loads = manifest.where("kept").select(
        F.col("file_name").alias("_source_file"),
        F.col("landed_at").alias("_ingested_at"),
        F.col("extracted_at").alias("_extracted_at"),
    )
    return bronze.join(broadcast_if_bounded(loads, files_bound), ["_source_file", "_ingested_at"])


def latest_per_customer(records: DataFrame, per: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Keep the newest record per customer key, and per value of the columns ``per``.

    The newest record is a ``max`` over a struct that leads with the recency
    columns. It is an ordinary aggregate, combined within each task before the
    shuffle, so a key that holds a large share of all rows (such as the
    placeholder ID) never lands in one task as a whole. Columns named in ``keep``
    stay beside those of the snapshot; ``_key`` among them is the customer key.
    """
    keyed = records.withColumn("_key", customer_key(F.col("customerID"))).where(
        F.col("_key").isNotNull())
    payload = [c for c in [*SNAPSHOT_COLUMNS, *keep] if c not in [*RECENCY, "_key"]]
    best = keyed.groupBy("_key", *[F.col(c).alias(f"_per_{c}") for c in per]).agg(F.max(F.struct(*RECENCY, *payload)).alias("_best"))
    return best.select(*[F.col("_key" if c == "_key" else f"_best.{c}").alias(c) for c in [*SNAPSHOT_COLUMNS, *keep]])


def merge_snapshot(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: insert new customers, replace a record only with a newer one."""
    combined = incoming.select(*SNAPSHOT_COLUMNS)
    if current is not None:
        combined = current.select(*SNAPSHOT_COLUMNS).unionByName(combined)
    return latest_per_customer(combined)


def with_row_ids(customers: DataFrame, lines: DataFrame, manifest: DataFrame, files_bound: int | None = None) -> DataFrame:
    """The snapshot with Bronze row numbers, from one whose ``_row_id`` is the line number and that has ``_key``.

    Lines are matched by numbers and customers by key; whole records stay where they are if stored in buckets of ``_key``.
    """
    loads = manifest.where("kept").select("file_id", F.col("file_name").alias("_source_file"))
    taken = customers.select("_key", "_source_file", F.col("_row_id").alias("line_no")).join(
        broadcast_if_bounded(loads, files_bound), "_source_file")
    numbers = taken.select("_key", "file_id", "line_no").join(last_row_ids(lines), ["file_id", "line_no"]).select("_key", "_row_id")
    return customers.drop("_row_id").join(numbers, "_key").select(*SNAPSHOT_COLUMNS)


def newest_lines(lines: DataFrame, manifest: DataFrame, files_bound: int | None = None) -> DataFrame:
    """The lines that hold each customer's newest record, with their captured copies; all others are left out.

    Only IDs and numbers are compared: a delivery's place in recency order and the
    line number make one number, whose maximum per customer is combined within each
    task without a sort. The lines found are marked in a bitmap per delivery, about
    one bit a line, so whole lines are filtered where they are read.
    """
    kept = manifest.where("kept").select("file_id", "extracted_at", "landed_at", "file_name")
    ranked = global_positions(kept, [F.col(c) for c in ("extracted_at", "landed_at", "file_name")], out="_rank").select("file_id", "_rank")
    span = F.expr(str(1 << 64))  # a decimal: no line number is as large
    numbered = clean_missing(lines.select("file_id", "line_no", "customerID")).join(broadcast_if_bounded(ranked, files_bound), "file_id")
    newest = numbered.groupBy(customer_key(F.col("customerID")).alias("_key")).agg(
        F.max(F.col("_rank").cast("decimal(18,0)") * span + F.col("line_no")).alias("_newest")).where(F.col("_key").isNotNull())
    found = newest.select(F.expr(f"_newest div {1 << 64}").alias("_rank"), (F.col("_newest") % span).cast("bigint").alias("line_no"))
    bucket, bit = F.bitmap_bucket_number("line_no"), F.bitmap_bit_position("line_no")
    marked = found.groupBy("_rank", bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"), F.max(bit).alias("_last"))
    marks = stored(marked.join(broadcast_if_bounded(ranked, files_bound), "_rank").select(
        "file_id", "_bucket", F.expr("substring(_marks, 1, CAST(_last div 8 AS INT) + 1)").alias("_marks")), "newest-lines")
    size = marks.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("_marks") + ROW_OVERHEAD_BYTES).alias("bytes")).first()
    small = size["rows"] <= BROADCAST_ROW_LIMIT and (size["bytes"] or 0) <= BROADCAST_BYTE_LIMIT
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return lines.withColumn("_bucket", bucket).join(F.broadcast(marks) if small else marks, ["file_id", "_bucket"]).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*lines.columns)
