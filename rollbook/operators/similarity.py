"""Exact string similarity join at edit distance 1, using deletion neighbourhoods (FastSS, Bocek et al. 2007)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_LENGTH = 256


def find_one_edit_pairs(
    texts: DataFrame, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Find pairs ``a``, ``b`` in a one-column DataFrame that differ by one inserted, deleted or substituted code point.

    Two strings differ by a substitution if deleting the same position from both gives the same variant, and by an
    insertion if one is a deletion variant of the other. Both are equi-joins in which every match is a result,
    barring hash collisions, so there are no candidate buckets to filter. These joins shuffle only hashes.

    Strings are never truncated. Long strings are edited one block at a time, with the prefix and suffix hashed
    once per block, to avoid copying the whole string once per code point.
    """
    text = F.col("text")
    start = F.col("start")
    position = F.col("place")
    distinct_texts = texts.toDF("text").distinct().withColumn("id", F.xxhash64("text"))
    blocks = distinct_texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length(text), F.lit(block_length)))
    )

    def extract_block(length: int) -> list[Column]:
        context_hash = F.xxhash64(
            start, F.left(text, start), F.substr(text, start + length + 1)
        )
        return [
            context_hash.alias("context"),
            F.substring(text, start + 1, length).alias("block"),
        ]

    edited_block = F.overlay("block", F.lit(""), position, 1)
    variants = (
        blocks.filter(start < F.length(text))
        .select("id", *extract_block(block_length))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("block"))))
        .select("id", position, F.xxhash64("context", edited_block).alias("rest"))
        # Force a sort-merge join: Spark's size estimate misses that the variants are many times larger than the input.
        .hint("merge")
    )
    unedited = blocks.select("id", *extract_block(block_length - 1)).select(
        "id", F.xxhash64("context", "block").alias("rest")
    )
    substitutions = variants.join(
        variants.withColumnRenamed("id", "other"), ["rest", "place"]
    ).filter(F.col("id") < F.col("other"))
    insertions = variants.join(unedited.withColumnRenamed("id", "other"), "rest")
    return (
        substitutions.select("id", "other")
        .union(insertions.select("id", "other"))
        .distinct()
        .join(distinct_texts.toDF("a", "id"), "id")
        .join(distinct_texts.toDF("b", "other"), "other")
        .filter(F.levenshtein("a", "b", 1) == 1)
        .select("a", "b")
    )
