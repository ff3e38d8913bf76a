"""Text cleaning expressions that stay inside Spark's generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as missing values.
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "",
]

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def null_if_missing(col: Column) -> Column:
    """The cell, or null when it is one of the missing-value tokens (exact match)."""
    return F.when(col.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def null_if_nan(col: Column) -> Column:
    """The double, or null when it is NaN."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_text(col: Column) -> Column:
    """Strip Unicode white space and lower-case."""
    return F.lower(strip_unicode(col))


def customer_key(col: Column) -> Column:
    """Matching key of a customer ID: trimmed, lower-cased; null when empty."""
    key = normalize_text(col)
    return F.when(key != "", key)


def parse_plain_decimal(col: Column) -> Column:
    """Parse trimmed text that is a plain decimal number into a double, else null.

    A bare cast would also accept forms such as ``12d``, ``0x1p3`` or ``inf``.
    """
    text = strip_unicode(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def encode_yes_no(col: Column) -> Column:
    """Exactly ``Yes`` -> 1, exactly ``No`` -> 0, anything else -> null."""
    return F.when(col == "Yes", F.lit(1)).when(col == "No", F.lit(0)).cast("bigint")
