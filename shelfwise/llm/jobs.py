"""Runnable corpus jobs: each reads ``<folder>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import scan_table
from . import infill, mixing, pieces, quality, secret_scan, sharding, simhash, text_classifier, toxicity, vectors


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-first cleaning of all documents: figures and whether each is kept."""
    return quality.judge(scan_table(spark, root, "documents")).drop("clean_text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts per base kind, a hash of the base spans, and all spans."""
    found = secret_scan.findings(scan_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    return simhash.near_duplicate_groups(scan_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded in pieces, with the next best segmentations and whether the pieces decode to the text."""
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    encoded = pieces.encode(scan_table(spark, root, "documents"), vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score", "others", "reads_back")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources takes, and for which shards, with its source's size and target."""
    return mixing.mix(scan_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_duplicate_vectors(scan_table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(scan_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of all documents, learned from the labelled ones."""
    return toxicity.toxicity(scan_table(spark, root, "documents"), scan_table(spark, root, "labels"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of all documents, learned from the labelled ones."""
    return text_classifier.classify(scan_table(spark, root, "documents"), scan_table(spark, root, "labels"))


def document_infill(spark: SparkSession, root: str) -> DataFrame:
    """Form and lengths of all documents as fill-in-the-middle texts, with hashes of the new and the restored text."""
    texts = infill.fill_in_middle(scan_table(spark, root, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(), 256).alias("restored_sha256"))
