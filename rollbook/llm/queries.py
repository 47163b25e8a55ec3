"""Run the corpus operators with production settings on full tables at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.documents import read_documents
from rollbook.llm.exact_duplicates import DigestIndex, digest_documents
from rollbook.llm.language_id import fit_language_models, identify_languages
from rollbook.llm.language_model import fit_ngram_model, score_documents
from rollbook.llm.mixing import plan_mix
from rollbook.llm.near_duplicates import find_near_duplicates
from rollbook.llm.sharding import assign_shards
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from rollbook.llm.warc import get_header_field
from rollbook.llm.web_archive import WebArchive
from rollbook.sources.scratch import create_workspace
from rollbook.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 3}
MIX_OPTIONS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
NUM_SHARDS = 16
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Texts with at least this many code points go in the first of the two batches loaded into the digest index.
_LONG_TEXT_THRESHOLD = 2_000


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(read_documents(spark, data_dir), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), **SIMHASH_OPTIONS
    )
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS).usage()


def exact_copies(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace.

    The index keeps the first copy it sees. The table is ingested in two batches, long texts before
    short ones, so that the first copy is also the longest.
    """
    index = DigestIndex(
        spark, index_folder or create_workspace(spark, "digests", until_exit=True)
    )
    digests = digest_documents(read_table(spark, data_dir, "documents"))
    is_long = F.col("code_points") >= _LONG_TEXT_THRESHOLD
    for batch_filter in (is_long, ~is_long):
        index.admit(digests.filter(batch_filter))
    return index.resolve(digests).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts. Shard sizes differ by at most one row."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (F.col("n_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_folder: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then rebuild the records and return their metadata."""
    archive = WebArchive(
        spark, archive_folder or create_workspace(spark, "archive", until_exit=True)
    )
    archive.add_pages(read_table(spark, data_dir, "pages"), datetime.now(timezone.utc))
    record = F.col("record")
    return archive.records().select(
        get_header_field(record, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(
            get_header_field(record, "WARC-Payload-Digest"), ":", -1
        ).alias("payload_digest"),
        get_header_field(record, "WARC-Type").alias("record_type"),
        get_header_field(record, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest similarity and matched benchmark item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model, holding one seventh out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = fit_ngram_model(docs.filter(~held_out))
    train_tokens = (
        F.lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    )
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _is_held_out(folds: int) -> Column:
    """Flag documents in the third of ``folds`` folds, assigned by CRC32 of the id. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
