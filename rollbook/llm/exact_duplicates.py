"""Exact deduplication against a persistent index of previously seen texts, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.digest_table import DigestTable
from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    ASCII_WHITESPACE,
    fetch_documents,
    doc_key_columns,
    text_or_empty,
)
from rollbook.operators.skew import skew_aware_join
from rollbook.sources.scratch import materialize


def digest_documents(docs: DataFrame) -> DataFrame:
    """Materialize one row per document with `DOC_KEY_COLUMNS`, ``code_points``, ``digest`` and its row count, ``rows``.

    The digest is the SHA-256 of the full text with ASCII whitespace removed; null is treated as empty.
    """
    digest = F.sha2(
        F.regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", ""), 256
    ).alias("digest")
    digests = docs.select(
        *doc_key_columns(), F.length(text_or_empty()).alias("code_points"), digest
    )
    return materialize(
        digests.groupBy(*digests.columns).agg(F.count("*").alias("rows"))
    )


class DigestIndex:
    """An index from each ingested digest to its canonical document, persisted across batches and sessions.

    A document from an earlier batch takes precedence. Within a batch, the document with the most code points
    is kept, with ties broken by smallest id, nulls last. Reprocessing a batch, e.g. after a failure, is
    idempotent: it returns the same result and adds nothing.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self.table = DigestTable(
            spark, location, "keep_id long, keep_hash long", buckets
        )

    def admit(self, digests: DataFrame) -> None:
        """Append the canonical document for each new digest. Duplicates are aggregated map-side before the shuffle."""
        sort_key = F.struct(
            -F.col("code_points"), F.col("doc_id").isNull(), *DOC_KEY_COLUMNS
        )
        canonical = digests.groupBy("digest").agg(F.min(sort_key).alias("best"))
        self.table.add(
            canonical.selectExpr(
                "digest", "best.doc_id AS keep_id", "best.text_hash AS keep_hash"
            )
        )

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``kept`` and ``group_size`` (the batch's row count per digest) to already indexed ``digests``."""
        group_sizes = digests.groupBy("digest").agg(F.sum("rows").alias("group_size"))
        groups = materialize(
            group_sizes.join(self.table.read().hint("merge"), "digest")
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
            F.col("text_hash") == F.col("keep_hash")
        )
        return (
            skew_aware_join(digests, groups, "digest")
            .withColumn("kept", is_canonical)
            .drop("keep_hash")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return one unchanged row for each of its canonical documents.

        Null, empty and blank texts are duplicates of each other, so one is kept. Long texts are hashed in full.
        Empty input produces an empty result, and other columns do not affect matching.
        """
        digests = digest_documents(docs)
        self.admit(digests)
        return fetch_documents(
            docs, self.resolve(digests).filter("kept").select(*DOC_KEY_COLUMNS)
        )
