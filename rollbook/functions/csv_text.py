"""Column expressions for parsing and formatting the snapshots' CSV dialect.

Spark's CSV reader applies one schema to all files, resolves columns by position and silently repairs
invalid quoting. Column layouts vary between delivered files and malformed records must be reported,
so records are split with built-in string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens parsed as null in a data record, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Accepted boolean literals.
BOOLEAN_TOKENS = ("true", "True", "TRUE", "false", "False", "FALSE")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_OPEN_QUOTED_FIELD}"|(?!")[^,\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNFINISHED_RECORD = (
    rf'\A(?:(?>{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
_TEXT_AFTER_QUOTE = (
    rf'\A(?:(?>{_OPEN_QUOTED_FIELD}"|(?!")[^,]*+),)*+{_OPEN_QUOTED_FIELD}"[^,]'
)
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?+)?+[^,\n]*+'
_NEXT_RECORD = rf"\n({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)"
_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"

_FITS_BIGINT = 1
_FITS_DOUBLE = 2
_FITS_BOOLEAN = 4


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_records(text: Column) -> Column:
    """Split text on line feeds outside quoted fields. An unterminated quote consumes the remaining text."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_NEXT_RECORD), 1)


def split_fields(record: Column, keep_quotes: bool = False) -> Column:
    """Split a record into unquoted fields; return null for invalid quoting or invalid UTF-8.

    Most records contain no quotes or line breaks and skip the regular expressions. Spark has no codegen for
    `transform`, so when the field count is known it is faster to set ``keep_quotes`` and let
    `get_field_value` unquote each field.
    """
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fields = fields if keep_quotes else F.transform(fields, _unquote)
    parsed_fields = F.when(is_plain, F.split(record, ",")).when(
        record.rlike(_RECORD), fields
    )
    return F.when(F.is_valid_utf8(record), parsed_fields)


def parse_header(record: Column) -> Column:
    """Parse a header into column names; return an empty array if it is malformed."""
    return F.coalesce(split_fields(record), F.array())


def is_malformed(fields: Column, header_width: Column | int) -> Column:
    """Check whether a record failed to parse or has more fields than the header. Fewer fields are allowed."""
    return ~(F.array_size(fields) <= header_width).eqNullSafe(True)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record prefix ends inside a quoted field, meaning that the record continues."""
    return text.contains('"') & text.rlike(_UNFINISHED_RECORD)


def has_text_after_quote(text: Column) -> Column:
    """Check whether a quoted field in a record prefix is followed by a character other than a comma."""
    return text.contains('"') & text.rlike(_TEXT_AFTER_QUOTE)


def get_field_value(
    fields: Column, index: Column | int, kept_quotes: bool = False
) -> Column:
    """Return the value at a zero-based index, or null for a null token or an out-of-bounds index."""
    field = _unquote(F.get(fields, index)) if kept_quotes else F.get(fields, index)
    return F.when(~field.isin(*NULL_TOKENS), field)


def is_number(value: Column) -> Column:
    """Check whether a value is a 64-bit integer, optionally followed by a decimal point and digits."""
    return (
        value.rlike(_NUMBER)
        & F.substring_index(value, ".", 1).try_cast("long").isNotNull()
    )


def _is_digit(character: Column) -> Column:
    return (character >= "0") & (character <= "9")


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with a value; aggregate with `bit_and` for a whole column.

    One- and two-digit numbers, typical of weeks and flags, take a fast path that skips the regex and the cast.
    """
    numeric_mask = F.when(value.contains("."), _FITS_DOUBLE).otherwise(
        _FITS_BIGINT | _FITS_DOUBLE
    )
    is_two_digits = (
        (F.octet_length(value) == 2)
        & _is_digit(value.substr(1, 1))
        & _is_digit(value.substr(2, 1))
    )
    is_short_integer = ((F.octet_length(value) == 1) & _is_digit(value)) | is_two_digits
    return (
        F.when(is_short_integer, _FITS_BIGINT | _FITS_DOUBLE)
        .when(is_number(value), numeric_mask)
        .when(value.isin(*BOOLEAN_TOKENS), _FITS_BOOLEAN)
        .when(value.isNotNull(), 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask` bitmask, or double for an all-null column."""
    return (
        F.when(type_mask.isNull(), "double")
        .when(type_mask.bitwiseAND(_FITS_BIGINT) != 0, "bigint")
        .when(type_mask.bitwiseAND(_FITS_DOUBLE) != 0, "double")
        .when(type_mask.bitwiseAND(_FITS_BOOLEAN) != 0, "boolean")
        .otherwise("string")
    )


def canonicalize_value(value: Column, column_type: Column) -> Column:
    """Return a typed value's canonical string, so that "01" and "+1" in a bigint column compare equal."""
    return (
        F.when(column_type == "bigint", value.try_cast("long").cast("string"))
        # Adding zero turns -0.0 into 0.0.
        .when(column_type == "double", (value.try_cast("double") + 0.0).cast("string"))
        .when(column_type == "boolean", value.try_cast("boolean").cast("string"))
        .otherwise(value)
    )


def format_record(*values: Column) -> Column:
    """Format values as a CSV record with minimal quoting and no trimming. Nulls become empty fields."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = (
            text.contains('"')
            | text.contains(",")
            | text.contains("\r")
            | text.contains("\n")
        )
        return F.when(needs_quotes, quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))
