"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept. All but the last return documents with
the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import boilerplate, bpe, packing, quality, secret_scan, similar
from churnwise.llm.queries import QUALITY_THRESHOLD, held_out, table
from churnwise.session import run_folder, stored


def with_length(before: DataFrame, docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again, and the columns of ``before``."""
    if "n_chars" in before.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))
    return docs.select(*before.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    field = quality.fit_quality(table(spark, folder, "documents"), labels)
    return quality.keep_good(docs, field, QUALITY_THRESHOLD)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    return with_length(docs, boilerplate.drop_boilerplate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    Rows are told apart by a key of their own, so rows without an id or with a
    repeated one are judged by their text like any other. Blank texts are not
    copies of each other and stay.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # stored, since the keys could differ if they were drawn again
    rows = stored(docs.select(columns.alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed-rows")
    groups = similar.near_duplicates(rows, id_col="row", text_col="doc.text").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return with_length(docs, secret_scan.hide_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in pieces, with their places in training sequences."""
    return packing.pack_sequences(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_site_lines),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs, root = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
