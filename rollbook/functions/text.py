"""String helpers for normalizing names and IDs so that formatting variants compare equal."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(name: Column) -> Column:
    """Normalize to Unicode NFC, lowercase, and collapse and trim whitespace. Preserve accents and punctuation."""
    # Spark has no NFC function but bundles ICU for collations; calling it directly avoids a Python UDF.
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    nfc = F.when(F.octet_length(name) > F.length(name), composed).otherwise(name)
    return F.trim(F.regexp_replace(F.lower(nfc), r"[ \t\r\n]+", " "))


def normalize_id(value: Column) -> Column:
    """Trim surrounding spaces from an ID and uppercase its ASCII letters."""
    return F.translate(F.trim(value), string.ascii_lowercase, string.ascii_uppercase)


def format_sorted_list(names: Column) -> Column:
    """Join an array of names into a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(names), ",")


def quoted(column_name: str) -> str:
    """Quote a column name so that Spark resolves it literally; file headers may contain dots or backticks."""
    return "`" + column_name.replace("`", "``") + "`"
