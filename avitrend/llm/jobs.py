"""One job for each text operator: (spark, folder) to a table.

``folder`` holds the tables documents, pages, labels and benchmark as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avitrend.llm import language_model, mixing, packing, quality, repeats, search, shards, simhash, spotsigs, toxicity, warc
from avitrend.llm.common import read_table
from avitrend.session import materialize, scratch_path


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SpotSigs fingerprints of all documents and their edited texts, and how alike they are."""
    return spotsigs.edited_fingerprints(read_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list their records."""
    path = scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path, with_data=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; labels of every fifth document by checksum are held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = toxicity.score(documents, toxicity.train(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages that start earlier too."""
    return repeats.repeat_summary(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents and the verdict of the learned quality rules."""
    judged = quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"stats.{name}" for name in statistics), "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    placed = shards.balanced_shards(read_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents"), 2048)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that sound, rough and toxic text meet their shares."""
    return mixing.document_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = materialize(search.build_index(read_table(spark, folder, "documents")), "search-index")
    return search.search(index, read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents; every seventh by checksum is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
