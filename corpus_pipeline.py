"""From raw documents to training shards: filter by language, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and preserves all input columns, regardless of their names.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.documents import read_documents
from rollbook.llm.language_id import fit_language_models, filter_by_language
from rollbook.llm.mixing import plan_mix
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.queries import MIX_OPTIONS, NUM_SHARDS, SIMHASH_OPTIONS
from rollbook.llm.sharding import shard_documents, write_shards
from rollbook.session import build_session
from rollbook.sources.scratch import materialize, release
from rollbook.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the labelled rows, then drop texts with no letters or no confident language match.

    Unlabelled rows are filtered by the same criteria, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **SIMHASH_OPTIONS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Texts with no words are dropped."""
    return plan_mix(docs, **MIX_OPTIONS).rows(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, keeping all copies of a document in the same shard."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    checkpoints: list[DataFrame] = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*checkpoints)
        checkpoints = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of the tables documents and benchmark",
    )
    parser.add_argument("--output", required=True, help="the new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
