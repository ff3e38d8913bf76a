"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, scale back, as NumPy's ``round`` does on doubles."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
