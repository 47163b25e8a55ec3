"""A content-addressed WARC archive that deduplicates payloads across records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.digest_table import DigestTable
from rollbook.llm.warc import BLANK_LINE, build_record_head
from rollbook.operators.skew import HotKeys, skew_aware_join, salted_join
from rollbook.sources.scratch import materialize, release


class WebArchive:
    """Two tables under ``location``: payloads keyed by SHA-256, and record heads stored verbatim.

    Payloads are written before the heads that reference them, and existing rows are skipped. Loads are
    therefore idempotent and safe to retry, and byte-identical records are stored once.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self.payloads = DigestTable(
            spark, f"{location}/payloads", "payload binary", buckets
        )
        self.heads = DigestTable(
            spark,
            f"{location}/heads",
            "head binary, address string, carried boolean",
            buckets,
        )

    def add_records(self, records: DataFrame) -> None:
        """Store ``head`` and ``payload`` rows, as returned by `read_warc_files`. The input is scanned twice."""
        address = F.sha2("payload", 256).alias("address")
        self._add(
            records.select("head", address, F.lit(True).alias("carried")),
            records.select("payload"),
        )

    def add_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Store a record for each ``page_id``, ``url`` and ``html``, using the UTF-8 encoded HTML as the payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID, then
        URL, becomes the response record and the rest become revisit records. Null HTML gives an empty payload,
        a null URL is written as ``about:blank``, null IDs sort first, and duplicate rows produce one record.
        Pages are never truncated, empty input adds nothing, and other columns are ignored.
        """
        page = F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.col("url").cast("string").alias("url"),
        )
        payloads = pages.select(
            page.alias("page"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        metadata_cols = {
            "address": F.sha2("payload", 256),
            "sha1": F.sha1("payload"),
            "size": F.length("payload"),
        }
        metadata = materialize(payloads.withColumns(metadata_cols).drop("payload"))

        groups = metadata.filter(F.col("size") >= min_revisit_bytes).groupBy("address")
        duplicates = groups.agg(
            F.max("page").alias("response"), F.count("*").alias("pages")
        ).filter(F.col("pages") > 1)
        original = F.when(F.col("page") != F.col("response"), F.col("response"))
        head = build_record_head(
            F.col("page"), original, F.col("sha1"), F.col("size"), captured_at
        )
        heads = skew_aware_join(metadata, materialize(duplicates), "address", "left")
        self._add(
            heads.select(
                head.alias("head"), "address", original.isNull().alias("carried")
            ),
            payloads,
        )
        release(metadata)

    def records(self) -> DataFrame:
        """Return each ``record`` byte for byte with its full ``payload``, which revisit records only reference.

        Each payload is verified against its digest, and a corrupt or missing payload fails the job. Only
        the heads are shuffled, except that payloads for hot keys are replicated across several tasks.
        """
        heads = self.heads.read().select(
            F.col("address").alias("digest"), "head", "carried"
        )
        valid_payload = F.when(
            F.sha2("payload", 256) == F.col("digest"), F.col("payload")
        )
        payloads = self.payloads.read().withColumn("payload", valid_payload)
        hot_keys = HotKeys.find(heads, "digest")
        joined = heads.filter(~hot_keys.matches()).join(
            payloads.hint("merge"), "digest", "left"
        )
        if hot_keys.rows:
            hot_joined = salted_join(
                heads.filter(hot_keys.matches()),
                payloads.filter(hot_keys.matches()),
                ["digest"],
                hot_keys,
                "left",
            )
            joined = joined.unionByName(hot_joined)

        integrity_error = F.raise_error(
            F.concat(F.lit("payload damaged or missing: "), "digest")
        )
        verified = joined.withColumn("payload", F.coalesce("payload", integrity_error))
        body = F.when(F.col("carried"), F.col("payload")).otherwise(F.lit(b""))
        return verified.select(
            F.concat("head", body, F.lit(BLANK_LINE.encode())).alias("record"),
            "payload",
        )

    def _add(self, heads: DataFrame, payloads: DataFrame) -> None:
        keyed_payloads = payloads.select(
            F.sha2("payload", 256).alias("digest"), "payload"
        )
        self.payloads.add(keyed_payloads.dropDuplicates(["digest"]))
        record_digest = F.sha2(F.concat("head", F.unhex("address")), 256)
        self.heads.add(
            heads.withColumn("digest", record_digest).dropDuplicates(["digest"])
        )
