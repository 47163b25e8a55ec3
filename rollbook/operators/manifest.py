"""Select files to load from a listing (``path``, ``modified_at``, ``size_bytes``) and a ledger of processed files.

No files are opened here. Per-folder aggregates combine map-side, so a folder with
very many files costs no more than its share of the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.entities import ENTITY_NAMES
from rollbook.functions.file_names import extract_entity, extract_folder

# Bitmask with one bit set for each entity.
ALL_ENTITIES_MASK = (1 << len(ENTITY_NAMES)) - 1


def entity_files(listing: DataFrame) -> DataFrame:
    """Return the snapshot files in a listing, with their ``folder`` and ``entity``."""
    return listing.withColumns(
        {"folder": extract_folder(), "entity": extract_entity()}
    ).filter(F.col("entity").isNotNull())


def filter_loadable_files(listing: DataFrame) -> DataFrame:
    """Return the non-empty snapshot files; a zero-byte file is an incomplete upload."""
    return entity_files(listing).filter(F.col("size_bytes") > 0)


def get_latest_files(listing: DataFrame) -> DataFrame:
    """Return four rows per folder: each entity's last modified file, if any, and its ``candidate_files`` count."""
    files = listing.withColumns(
        {
            "folder": extract_folder(),
            "entity": F.when(F.col("size_bytes") > 0, extract_entity()),
        }
    )

    def select_latest_file(entity: str) -> Column:
        is_candidate = F.col("entity") == entity
        latest = F.max(F.when(is_candidate, F.struct("modified_at", "path")))
        return F.struct(
            F.lit(entity).alias("entity"),
            latest["path"].alias("path"),
            latest["modified_at"].alias("modified_at"),
            F.count_if(is_candidate).alias("candidate_files"),
        )

    return (
        files.groupBy("folder")
        .agg(build_entity_array(select_latest_file).alias("choices"))
        .select("folder", F.inline("choices"))
    )


def with_processed_flag(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``processed`` flag that is true if the row's ``path`` is in the ledger."""
    processed_paths = (
        ledger.select(F.col("filename").alias("path"))
        .distinct()
        .withColumn("processed", F.lit(True))
    )
    return files.join(processed_paths, "path", "left").fillna(False, "processed")


def check_batch_readiness(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check whether each folder contains a complete batch of unprocessed files.

    The first entity with no file ('missing') or an already processed one ('skip') sets the ``decision``,
    which is otherwise 'load'. Also returns that ``entity``, ``new_files`` and the ``<entity>_path`` columns.
    """
    # Use the folder name as the join key for missing files to avoid null-key skew.
    latest_files = get_latest_files(listing).select(
        "folder",
        "entity",
        F.col("path").alias("chosen"),
        F.coalesce("path", "folder").alias("path"),
    )
    blocker = F.when(F.col("chosen").isNull(), "missing").when(
        F.col("processed"), "skip"
    )
    first_blocker = F.min(
        F.when(
            blocker.isNotNull(),
            F.struct(entity_rank(), "entity", blocker.alias("decision")),
        )
    )
    return (
        with_processed_flag(latest_files, ledger)
        .groupBy("folder")
        .agg(
            F.coalesce(first_blocker["decision"], F.lit("load")).alias("decision"),
            first_blocker["entity"].alias("entity"),
            F.count_if(blocker.isNull()).alias("new_files"),
            *(
                F.max(F.when(F.col("entity") == name, F.col("chosen"))).alias(
                    f"{name}_path"
                )
                for name in ENTITY_NAMES
            ),
        )
    )


def unpivot_batch_files(batches: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Unpivot the ``<entity>_path`` columns of each batch into four rows of ``entity`` and ``path``."""
    files = build_entity_array(
        lambda name: F.struct(
            F.lit(name).alias("entity"), F.col(f"{name}_path").alias("path")
        )
    )
    return batches.select(*scope, F.inline(files))


def build_entity_array(build_element: Callable[[str], Column]) -> Column:
    """Build an array with one element per entity name, in the order entities are checked."""
    return F.array(*map(build_element, ENTITY_NAMES))


def entity_rank() -> Column:
    """Return the zero-based index of the row's ``entity`` in the order entities are checked."""
    return (
        (F.array_position(build_entity_array(F.lit), F.col("entity")) - 1)
        .cast("int")
        .alias("entity_rank")
    )


def entity_bit() -> Column:
    """Encode the row's ``entity`` as one bit; the bits of a complete batch sum to `ALL_ENTITIES_MASK`."""
    return F.call_function("shiftleft", F.lit(1), entity_rank())
