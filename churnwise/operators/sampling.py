"""Reproducible stratified hold-out split, cross-validation folds and class weight.

Rows are ordered within each class by the MD5 digest of ``"<seed>:<customerID>"``
(then the ID). That order does not depend on partitioning, and positions in it
are computed per range of digest prefixes, so neither class is ever numbered in
a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import LABEL, MODEL_FEATURES
from ..functions.numeric import round_half_even
from .ranking import bucketed_positions

# Digest prefixes of this many hexadecimal characters form one ranking bucket.
DIGEST_BUCKET_CHARS = 3


class EmptyClassError(ValueError):
    """Raised when a class needed for training has no rows."""


def model_input_rows(engineered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """ID, the 12 features, the label and any columns in ``keep``; rows with a null feature or label are dropped."""
    cols = ["customerID", *MODEL_FEATURES, LABEL, *keep]
    return engineered.select(*cols).dropna(subset=[*MODEL_FEATURES, LABEL]).withColumn(
        LABEL, F.col(LABEL).cast("bigint"))


def seeded_digest(seed: int, id_col: str = "customerID"):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))


def class_counts(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class: a tiny aggregate, read on the driver."""
    return {int(r[label]): int(r["n"]) for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in total, shared by largest remainder.

    Ties in the remainder go to the lower label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(round(test_share * n, 9))
    quotas = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _class_value(mapping: dict[int, int], label: str):
    expr = None
    for c, v in mapping.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr if expr is not None else F.lit(0)


def ranked_in_class(rows: DataFrame, seed: int = 42, label: str = LABEL) -> DataFrame:
    digest = seeded_digest(seed)
    with_digest = rows.withColumn("_digest", digest)
    bucket = F.conv(F.substring("_digest", 1, DIGEST_BUCKET_CHARS), 16, 10).cast("bigint")
    return bucketed_positions(with_digest, [label], bucket,
                              [F.col("_digest"), F.col("customerID")], out="_rank").drop("_digest")


def stratified_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = LABEL) -> DataFrame:
    """Add ``split`` (train or test): the first quota rows of each class in digest order are test."""
    quotas = test_quotas(class_counts(rows, label), test_share)
    ranked = ranked_in_class(rows, seed, label)
    quota = _class_value(quotas, label)
    return ranked.withColumn("split", F.when(F.col("_rank") < quota, "test").otherwise("train")).drop("_rank")


def split_and_folds(rows: DataFrame, test_share: float = 0.2, folds: int = 5, seed: int = 42,
                    label: str = LABEL) -> DataFrame:
    """Add ``split`` and, for train rows, ``fold``: position among the class's train rows mod ``folds``."""
    quotas = test_quotas(class_counts(rows, label), test_share)
    ranked = ranked_in_class(rows, seed, label)
    quota = _class_value(quotas, label)
    is_test = F.col("_rank") < quota
    return (
        ranked.withColumn("split", F.when(is_test, "test").otherwise("train"))
        .withColumn("fold", F.when(~is_test, F.pmod(F.col("_rank") - quota, F.lit(folds))).cast("bigint"))
        .drop("_rank")
    )


def class_weight(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Negatives, positives and their ratio rounded half to even at 2 decimals."""
    counts = train.agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    )
    return counts.withColumn(
        "weight", round_half_even(F.try_divide(F.col("negatives").cast("double"), F.col("positives")), 2))


def class_weight_value(train: DataFrame, label: str = LABEL) -> float:
    row = class_weight(train, label).first()
    if row is None or not row["negatives"] or not row["positives"]:
        raise EmptyClassError("both churn classes need training rows")
    return float(row["weight"])
