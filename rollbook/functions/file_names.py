"""Column expressions for extracting metadata from delivered file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.entities import ENTITY_NAMES

# Matches <entity>_<yyyyMMdd>_<HHmmss>.csv. Rejects year 0 and second 60, which make_timestamp would accept.
_TIMESTAMPED_NAME_PATTERN = r"\A[a-z]+_((?!0000)[0-9]{8}_[0-9]{4}[0-5][0-9])\.csv\z"
# Start position and length of the year, month, day, hour, minute and second in the timestamp string.
_TIMESTAMP_PARTS = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))


def file_name(path_col: str = "path") -> Column:
    return F.substring_index(path_col, "/", -1)


def extract_folder(path_col: str = "path") -> Column:
    """Return the parent folder, or an empty string if the path has no slash."""
    return F.left(
        F.col(path_col), F.length(path_col) - F.length(file_name(path_col)) - 1
    )


def extract_entity(path_col: str = "path") -> Column:
    """Extract the entity from a file named ``<entity>_*.csv``; return null for any other file."""
    prefix = F.substring_index(file_name(path_col), "_", 1)
    return F.when(F.col(path_col).endswith(".csv") & prefix.isin(*ENTITY_NAMES), prefix)


def named_at(path_col: str = "path") -> Column:
    """Parse the UTC timestamp in a file name; return null if it is missing or invalid."""
    timestamp_str = F.nullif(
        F.regexp_extract(file_name(path_col), _TIMESTAMPED_NAME_PATTERN, 1), F.lit("")
    )
    parts = [
        F.substring(timestamp_str, start, length).cast("int")
        for start, length in _TIMESTAMP_PARTS
    ]
    return F.try_make_timestamp(*parts, F.lit("UTC"))
