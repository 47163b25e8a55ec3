"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, frame, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "repeat",
    "text_hash",
    "term",
    "count",
    "score",
    "prediction",
    "fingerprint",
    "digest",
    "size",
    "flow",
    "target",
    "node",
    "shard",
    "slot",
    "leaks",
    "host",
    "verdict",
    "payload",
    "page",
    "a.b",
    "c d",
)


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 6))) for _ in range(count)
    ]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", None),
    (3, " \t\r\n\x0b\x0c ", None, "web"),
    (4, "One", "en", "web"),
    (5, "two  Words", "en", ""),
    (6, "the same row twice over", "en", "books"),
    (6, "the same row twice over", "en", "books"),
    (7, "an id with two texts", "en", "books"),
    (7, "the other text of that id", "en", "books"),
    (None, "a text without an id", "en", "web"),
    (None, "another text without one", None, None),
    (None, None, None, None),
    (
        8,
        "ΟΔΟΣ İstanbul cafe\u0301 ÉTÉ\u00a0x\u2003y \x1c z\x00 \U0001f393 中文字 ﬁ",
        "fr",
        "\U0001f393",
    ),
    (9, "12 345 !!! ---", "en", "web"),
    (10, generate_text(0, 30_000), "fr", "books"),
    (11, "x" * 5_000, "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame, padding short rows with nulls and adding conflicting columns."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, padded_rows).repartition(2)
    )


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{data_dir('sf0.001')}/{table_name}.parquet", columns=list(columns)
        )
    )


def deduplicate_documents(rows: Iterable[tuple]) -> list[tuple[int | None, str]]:
    return list(dict.fromkeys((doc_id, text or "") for doc_id, text, *_ in rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
