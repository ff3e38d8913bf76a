"""Shards along a Hilbert curve, so that files hold small ranges of several columns at once.

Each chosen column is cut into cells at its own quantiles: numbers at those of
the rows, texts at those of their distinct values. The cells of a row
are a point on a grid, the Hilbert curve visits the grid so that neighbours on
the curve are neighbours in every column, and rows sorted by their place on the
curve are cut into runs of equal length. A filter on any of the columns then
skips most shards by their minimum and maximum.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import global_positions
from ..session import stored

QUANTILE_ACCURACY = 1000
GRID_BITS = 16  # at most 2**16 grid points, whose order is a small constant


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid point on the Hilbert curve (Skilling's transform)."""
    axes = list(point)
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            if axes[axis] & half:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[axis]) & below
                axes[0] ^= swap
                axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            turn ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in axes:
            index = index << 1 | (value ^ turn) >> level & 1
    return index


def text_cuts(df: DataFrame, name: str, parts: int) -> list:
    """At most ``parts`` - 1 values that cut a column's distinct texts, compared as a whole, into even runs."""
    values = df.select(F.col(name).alias("value")).where(F.col("value").isNotNull()).distinct()
    ranked = global_positions(values, [F.col("value")], "place")
    count = ranked.count()
    places = {-(-count * i // parts) for i in range(1, parts)}
    return [row["value"] for row in ranked.where(F.col("place").isin(places)).collect()]


def curve_place(df: DataFrame, columns: list[str], bits: int) -> Column:
    """The place on the curve of each row of ``df``; nulls count as the smallest values."""
    parts, kinds = 1 << bits, dict(df.dtypes)
    texts = [name for name in columns if kinds[name] in ("string", "binary")]
    numbers = [name for name in columns if name not in texts]
    cuts = {name: text_cuts(df, name, parts) for name in texts}
    if numbers:
        shares = [i / parts for i in range(1, parts)]
        found = df.agg(*[F.percentile_approx(F.col(n).cast("double"), shares, QUANTILE_ACCURACY) for n in numbers]).first()
        cuts |= dict(zip(numbers, found))
    cell = F.lit(0)
    for name in columns:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        above = sum((F.coalesce(value > F.lit(cut), F.lit(False)).cast("int") for cut in sorted(set(cuts[name] or []))), F.lit(0))
        cell = cell * parts + above
    places = [hilbert_index(point, bits) for point in product(range(parts), repeat=len(columns))]
    return F.split(F.lit(",".join(map(str, places))), ",")[cell].cast("int")


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int = 16, bits: int = 4,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` runs along the curve over ``columns``.

    Returns all columns of ``docs`` with ``curve``, ``shard`` and ``slot``, the
    place in the shard from 0; input columns of these names are replaced. Shards
    differ by one row at most. Equal places are ordered by the text's checksum and
    the id, so that copies meet. A null text counts as empty; null ids and repeated
    rows are rows like any other. An empty table gives an empty result.
    """
    if bits * len(columns) > GRID_BITS:
        raise ValueError(f"bits times columns must be at most {GRID_BITS}")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        curve_place(docs, columns, bits).alias("curve"),
        F.crc32(text).alias("text_crc32"), F.col(id_col).cast("bigint").alias("id"), F.octet_length(text).alias("size"))
    total = docs.count()
    placed = global_positions(rows, [F.col("curve"), F.col("text_crc32"), F.col("id"), F.col("size")], "place", stored)
    before = F.col("place") - 1
    shard = F.floor(before * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("curve", "shard", "slot")]
    return (placed.withColumn("shard", shard).withColumn("slot", (before - first).cast("bigint"))
            .select(*own, "curve", "shard", "slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of ``hilbert_shards`` as Parquet files in one folder ``shard=N`` per shard.

    Every file holds a run of slots in order, so its column ranges are narrow.
    ``path`` must not exist yet.
    """
    placed.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
