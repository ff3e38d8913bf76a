"""The operators applied to a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Every function takes the session and the folder and returns one row per document,
piece or neighbour, with checksums in place of long texts. Vocabulary files are
read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import share_package
from . import boilerplate, bpe, exact, neighbours, packing, phrases, quality, repeats, secret_scan, sharding, similar, toxicity

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, for operators whose tasks run this package's functions."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """16 shards of all documents along a Hilbert curve over source, language and length."""
    docs = table(spark, folder, "documents")
    placed = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"])
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth id."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's tokens."""
    packed = packing.pack_sequences(table(spark, folder, "documents"), bpe.read_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document's label is kept from training, to measure a classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a field fitted to three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    field = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score_quality(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its pages."""
    cleaned = boilerplate.drop_boilerplate(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "lines_dropped", F.length("text").alias("n_chars"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return exact.exact_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word windows that earlier documents hold."""
    cleaned = repeats.drop_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more on four-word shingles."""
    return similar.near_duplicates(table(spark, folder, "documents"), words=4)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's tokens and of the text decoded from them."""
    coded = bpe.encode_texts(table(spark, folder, "documents"), bpe.read_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a classifier fitted to four fifths of the labels."""
    docs, labels, kept = table(spark, folder, "documents"), table(spark, folder, "labels"), held_out(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs, labels.where(~kept))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", kept.alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together most closely in each language."""
    return phrases.collocations(table(spark, folder, "documents"), top=2000)
