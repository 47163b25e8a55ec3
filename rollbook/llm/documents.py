"""Helpers for building document keys, processing text in chunks, and fetching documents by key."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import quoted
from rollbook.llm.arrays import slice_by_size
from rollbook.operators.skew import HotKeys, salted_join
from rollbook.sources.tables import read_table

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"
ROW_HASH = "row_hash"
# ASCII whitespace, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
# Bytes of text a task processes at a time, to bound its memory use. Individual texts are never split.
CHUNK_BYTES = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table for expensive per-text work, repartitioning it if it is too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        len(docs.inputFiles()) < parallelism
        and docs.rdd.getNumPartitions() <= parallelism
    )
    return docs.repartition(parallelism) if is_small else docs


def doc_key_columns() -> list[Column]:
    """Return the `DOC_KEY_COLUMNS` expressions, which identify documents even when ids are null or duplicated."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_hash(docs: DataFrame) -> Column:
    """Return `ROW_HASH`, which distinguishes rows of a document that differ in any column, including null vs. empty text."""
    values = F.struct(
        F.col("text").isNull().alias("text"), *map(quoted, docs.drop("text").columns)
    )
    # Both encodings are needed: JSON rounds timestamps, and a string cast conflates null with "null".
    return F.xxhash64(F.to_json(values), values.cast("string")).alias(ROW_HASH)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def is_sampled(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of the documents."""
    return F.pmod(F.xxhash64(*doc_key_columns()), F.lit(1 << 40)) < fraction * (1 << 40)


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a bare file name against the ``TOKENIZER_DIR`` directory; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `CHUNK_BYTES` in their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _chunk_slices(batch["text"])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int | None = None,
) -> Column:
    """Apply ``func`` to the full text as an Arrow UDF, one chunk of documents at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk_slice])
                for chunk_slice in _chunk_slices(texts, chunk_bytes)
            ]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text_or_empty())


def fetch_documents(
    docs: DataFrame, selection: DataFrame, *, skewed: bool = False
) -> DataFrame:
    """Return the row of ``docs`` that matches each row of ``selection`` on `DOC_KEY_COLUMNS`.

    Extra columns of ``selection`` are appended and replace any of the same name. Duplicate rows of a document
    are reduced to the first, ordered by its other columns, unless ``selection`` identifies specific rows by
    `ROW_HASH`. Set ``skewed`` if a few documents may dominate ``selection``; it is then read twice, to spread
    those hot keys across all tasks.
    """
    key_columns = dict(zip(DOC_KEY_COLUMNS, doc_key_columns())) | (
        {ROW_HASH: row_hash(docs)} if ROW_HASH in selection.columns else {}
    )
    # Identical key types let the window and the join share one shuffle of the texts.
    key_type = f"struct<{', '.join(f'{name} long' for name in key_columns)}>"
    extra_columns = [name for name in selection.columns if name not in key_columns]
    doc_struct = F.struct(*map(quoted, docs.drop(*extra_columns).columns))
    # The key must come last: Spark doubles its constraints for each later alias of a column that the key uses.
    keyed_docs = docs.select(
        doc_struct.alias("row"),
        F.struct(*key_columns.values()).cast(key_type).alias("key"),
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    unique_docs = keyed_docs.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter(F.col("repeat") == 1)
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    keyed_selection = selection.select(
        F.struct(*key_columns).cast(key_type).alias("key"), *extra_columns
    )
    joined = (
        _skew_join(keyed_selection, unique_docs)
        if skewed
        else unique_docs.join(keyed_selection, "key")
    )
    return joined.select(row.alias("row")).select("row.*")


def _skew_join(selection: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Join on ``key``, salting hot keys. The texts are shuffled a second time only if ``selection`` has hot keys."""
    hashed_selection, hashed_docs = (
        df.withColumn("key_hash", F.xxhash64("key")) for df in (selection, unique_docs)
    )
    hot_keys = HotKeys.find(hashed_selection, "key_hash")
    if not hot_keys.rows:
        return unique_docs.join(selection, "key")
    return salted_join(hashed_selection, hashed_docs, ["key", "key_hash"], hot_keys)


def _chunk_slices(texts: pa.Array, chunk_bytes: int | None = None) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes or CHUNK_BYTES)
