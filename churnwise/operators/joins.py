"""Join helpers that broadcast only sides with a proven row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a broadcast side may hold.
BROADCAST_ROW_LIMIT = 1_000_000
# Largest estimated size of a broadcast side, and the per-row allowance for its
# fixed-width columns and hash-table entry.
BROADCAST_BYTE_LIMIT = 64 << 20
ROW_OVERHEAD_BYTES = 64


def broadcast_if_bounded(df: DataFrame, row_bound: int | None,
                         limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (an upper bound on ``df``'s rows) is small.

    Beyond the limit the side is left to the planner, which shuffles both sides
    (and adaptive execution may still switch to a broadcast at run time).
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def text_table_bound(df: DataFrame, text_columns, byte_limit: int = BROADCAST_BYTE_LIMIT) -> int | None:
    """Row count of ``df`` when a broadcast of it is provably small, else None.

    One aggregate reads the row count and the longest value of each text
    column; the size bound is rows x (longest values + fixed allowance). Use it
    for side tables whose derived tables never have more rows or wider text.
    """
    widths = [F.max(F.octet_length(F.col(c))).alias(c) for c in text_columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *widths).first()
    rows = int(row["_rows"])
    width = sum(int(row[c] or 0) for c in text_columns) + ROW_OVERHEAD_BYTES
    return rows if rows <= BROADCAST_ROW_LIMIT and rows * width <= byte_limit else None
