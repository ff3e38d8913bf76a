"""Exact positions without funnelling a whole group or table into one task.

A window ``row_number()`` over a large partition (or over no partition at all)
runs in a single task. These helpers split the order into buckets, number rows
inside each bucket in parallel and add the running total of the earlier buckets,
which is computed on a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def bucketed_positions(df: DataFrame, partition_cols: list[str], bucket: Column,
                       order_cols: list[Column], weight: Column | None = None,
                       out: str = "_pos") -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``partition_cols``.

    The order is ``bucket`` then ``order_cols``; ``bucket`` must be a coarse,
    order-preserving function of the order (a range of line numbers, a hash
    prefix, ...). With ``weight`` a row counts as that many rows, and the
    position is the total weight of the rows before it.
    """
    w = weight if weight is not None else F.lit(1).cast("bigint")
    tagged = df.withColumn("_bucket", bucket).withColumn("_weight", w.cast("bigint"))
    totals = tagged.groupBy(*partition_cols, "_bucket").agg(F.sum("_weight").alias("_bucket_total"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_cols, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_bucket_offset"),
    )
    inside = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
    joined = local.join(offsets, [*partition_cols, "_bucket"])
    return joined.withColumn(out, (F.col("_bucket_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_weight", "_bucket_offset", "_local")


def global_positions(df: DataFrame, order_cols: list[Column], out: str = "position",
                     keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """Add ``out``: 1-based position of each row in a total order over the whole frame.

    The frame is range-partitioned and sorted by ``order_cols`` (which must break
    every tie), and each row gets its partition and its place there. That frame is
    stored before anything reads it: range bounds are sampled again whenever a sort
    runs again, so sizes and rows taken from two runs would not fit together. The
    sizes of the earlier partitions, one row per partition, give the offset.
    ``keep`` stores the frame; wide rows take less room as Parquet.
    """
    checkpoint_root(df.sparkSession)
    tagged = keep(df.orderBy(*order_cols).withColumn("_mono", F.monotonically_increasing_id()))
    part = F.shiftright("_mono", 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # one row per partition of the sorted frame: always small enough to broadcast
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    in_part = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    return numbered.withColumn(out, (F.col("_offset") + in_part + 1).cast("bigint")).drop(
        "_part", "_mono", "_offset")
