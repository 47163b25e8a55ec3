"""Read CSV files in parallel: a single file as a typed DataFrame, or multiple files as raw records."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import COLUMN_TYPES, TEXT_COLUMNS
from rollbook.functions import csv_text
from rollbook.operators.frames import union_all
from rollbook.sources.csv_lines import (
    RecordAssembler,
    read_lines,
    parse_whole_file_records,
    strip_carriage_return,
)
from rollbook.sources.listing import expand_hidden_folders
from rollbook.sources.mounted_files import (
    read_file_lines,
    get_split_size,
    read_file_splits,
    walk_files,
)
from rollbook.sources.scratch import materialize, release
from rollbook.sources.storage import Storage

# Limit the number of files per scan, because Spark holds the file listing in driver memory.
_FILES_PER_SCAN = 200_000
# Number of leading lines to check for multiline fields. If any are found, line-by-line parsing is skipped.
_FIRST_LINES = 2_000


class UnreadableCsv(ValueError):
    """Raised when a file has no header, is not UTF-8, or has records with invalid quoting or too many fields."""


@dataclass(frozen=True)
class ParsedCsv:
    """A parsed ``table`` with the row count (``rows``) and per-column null counts (``nulls``) computed during parsing."""

    table: DataFrame
    rows: int
    nulls: Mapping[str, int]


def parse_csv(
    spark: SparkSession, path: str, text_columns: Collection[str] = TEXT_COLUMNS
) -> ParsedCsv:
    """Parse a CSV file with a header row, inferring each column's type from all of its values.

    The parsed values are materialized in shared storage, so validation and writes see the same rows even
    if the file is overwritten in between. A file with one record per line is scanned once, without a shuffle.
    """
    lines_df = read_lines(spark, [path])
    if not any(
        in_quotes
        for (in_quotes,) in lines_df.select(
            csv_text.ends_inside_quotes(F.col("line"))
        ).take(_FIRST_LINES)
    ):
        with suppress(UnreadableCsv):
            return _parse_records(
                lines_df.select(
                    "line_no", strip_carriage_return(F.col("line")), F.lit(False)
                ),
                path,
                text_columns,
            )
    records_df = (
        RecordAssembler(lines_df)
        .records()
        .select("first_line", "record_text", "broken")
    )
    return _parse_records(records_df, path, text_columns, in_file_order=False)


def read_csv(
    spark: SparkSession, path: str, text_columns: Collection[str] = TEXT_COLUMNS
) -> DataFrame:
    """Parse a CSV file with `parse_csv` and return only the DataFrame."""
    return parse_csv(spark, path, text_columns).table


def read_lines_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file, or of all CSV files under a folder, including hidden subfolders."""
    if mounted_path := _resolve_mounted_folder(spark, path):
        return read_file_lines(walk_files(spark, mounted_path))
    return read_lines(
        spark,
        expand_hidden_folders(spark, path),
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )


def read_records(spark: SparkSession, path: str, verbatim: bool = False) -> DataFrame:
    """Read the raw records of a CSV file, or of all CSV files under a folder.

    The result has the columns ``path``, ``record_no``, ``first_line``, ``record_text`` and ``broken``.
    Each line of a malformed record becomes a separate row. Byte order marks and CRLF line endings
    are preserved only if ``verbatim`` is true.
    """
    if not (mounted_path := _resolve_mounted_folder(spark, path)):
        return RecordAssembler(
            read_lines_recursive(spark, path), verbatim
        ).numbered_records()
    files_df = walk_files(spark, mounted_path)
    exceeds_split_size = F.col("size_bytes") > get_split_size(spark)
    records_df = parse_whole_file_records(
        read_file_splits(files_df.filter(~exceeds_split_size)), verbatim
    )
    if files_df.filter(exceeds_split_size).isEmpty():
        return records_df
    return records_df.union(
        RecordAssembler(
            read_file_lines(files_df.filter(exceeds_split_size)), verbatim
        ).numbered_records()
    )


def read_listed_records(files_df: DataFrame) -> DataFrame:
    """Read records as in `read_records` and materialize them, opening only the files in the ``path`` column."""
    paths = (row.path for row in files_df.select("path").toLocalIterator())
    batch_dfs = []
    while (batch_paths := list(islice(paths, _FILES_PER_SCAN))) or not batch_dfs:
        batch_dfs.append(
            materialize(
                RecordAssembler(
                    read_lines(files_df.sparkSession, batch_paths)
                ).numbered_records()
            )
        )
    return union_all(batch_dfs)


def column_names(header: Sequence[str]) -> list[str]:
    """Return valid table column names: non-empty and unique, ignoring case.

    The first occurrence of a required name is unchanged; other conflicting names are suffixed with their column number.
    """
    required_indices = {header.index(name) for name in COLUMN_TYPES if name in header}
    used_names = {header[index] for index in required_indices}
    names = []
    for index, name in enumerate(header):
        while index not in required_indices and (
            not name or name.lower() in used_names
        ):
            name = f"{name or 'column'}_{index + 1}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _resolve_mounted_folder(spark: SparkSession, path: str) -> str | None:
    storage = Storage(spark, path)
    mounted_path = storage.mounted_path(path)
    return mounted_path if mounted_path and storage.is_folder(path) else None


def _parse_records(
    records_df: DataFrame,
    path: str,
    text_columns: Collection[str],
    in_file_order: bool = True,
) -> ParsedCsv:
    def split(df: DataFrame, keep_quotes: bool = False) -> DataFrame:
        fields = F.when(
            ~F.col("broken"), csv_text.split_fields(F.col("text"), keep_quotes)
        ).alias("fields")
        return df.select("place", fields)

    non_empty_df = records_df.toDF("place", "text", "broken").filter(
        F.col("text") != ""
    )
    header = split(
        non_empty_df if in_file_order else non_empty_df.orderBy("place")
    ).first()
    if header is None or header.fields is None:
        raise UnreadableCsv(f"{path} has no readable header")

    field_cols = [f"field_{index}" for index in range(len(header.fields))]
    values_df = (
        split(non_empty_df, keep_quotes=True)
        .filter(F.col("place") != header.place)
        .select(
            csv_text.is_malformed(F.col("fields"), len(field_cols)).alias("malformed"),
            *(
                csv_text.get_field_value(
                    F.col("fields"), index, kept_quotes=True
                ).alias(field_col)
                for index, field_col in enumerate(field_cols)
            ),
        )
    )
    type_exprs = {
        field_col: csv_text.narrowest_type(
            F.bit_and(csv_text.compatible_type_mask(F.col(field_col)))
        )
        for field_col, name in zip(field_cols, header.fields)
        if name not in text_columns
    }
    count_exprs = {
        f"filled_{field_col}": F.count(field_col) for field_col in field_cols
    }
    agg_exprs = {
        "rows": F.count("*"),
        "faults": F.count_if("malformed"),
        **type_exprs,
        **count_exprs,
    }
    # Aggregating the materialized columns is cheaper than observing per-row metrics during the write.
    materialized_df = materialize(values_df)
    stats = (
        materialized_df.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .first()
        .asDict()
    )
    if stats["faults"]:
        release(materialized_df)
        raise UnreadableCsv(
            f"{path} has {stats['faults']} records that are malformed or not UTF-8"
        )
    names = column_names(header.fields)
    typed_df = materialized_df.select(
        *(
            F.col(field_col).cast(stats.get(field_col, "string"))
            for field_col in field_cols
        )
    ).toDF(*names)
    return ParsedCsv(
        typed_df,
        stats["rows"],
        {
            name: stats["rows"] - stats[count_col]
            for name, count_col in zip(names, count_exprs)
        },
    )
