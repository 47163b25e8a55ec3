"""Column expressions for attendance marks: presence flags, periods and the published percentage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

TEACHING_WEEKS = range(1, 14)


def present(flag_col: str = "is_present") -> Column:
    """Convert a numeric flag to a boolean. Only 0 means absent, so null counts as present."""
    return ~F.col(flag_col).eqNullSafe(0)


def parse_typed_presence_flag(
    flag_type: DataType, flag_col: str = "is_present"
) -> Column:
    """Convert a flag of any type to a boolean. Every value in a string column counts as present, even "no"."""
    if isinstance(flag_type, NumericType):
        return present(flag_col)
    if isinstance(flag_type, BooleanType):
        return F.coalesce(flag_col, F.lit(True))
    return F.lit(True)


def parse_text_presence_flag(flag_text: Column, column_type: Column) -> Column:
    """Apply the `parse_typed_presence_flag` rules to raw flags whose inferred column type varies by file."""
    is_absent = F.when(
        column_type.isin("bigint", "double"), flag_text.try_cast("double") == 0
    ).when(column_type == "boolean", ~flag_text.try_cast("boolean"))
    return ~is_absent.eqNullSafe(True)


def period(name: str) -> Column:
    """Normalize a semester or week for reporting: null becomes 0 and fractions truncate toward zero."""
    return F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name)


def basis_points(
    numerator_col: str = "present_marks", denominator_col: str = "marks"
) -> Column:
    """Return a ratio in whole basis points (hundredths of a percent), rounding half to even.

    Published figures depend on this order of floating-point operations: `round` turns 1/32 into 3.13
    percent instead of 3.12, and `bround` turns 23/4000 into 0.58 percent instead of 0.57.
    """
    return F.rint(100.0 * F.col(numerator_col) / F.col(denominator_col) * 100)


def attendance_pct(
    numerator_col: str = "present_marks", denominator_col: str = "marks"
) -> Column:
    """Return the published attendance percentage, rounded to two decimal places."""
    return (basis_points(numerator_col, denominator_col) / 100).alias("attendance_pct")


def in_teaching_weeks(week_col: str = "week_id") -> Column:
    return F.col(week_col).between(TEACHING_WEEKS[0], TEACHING_WEEKS[-1])


def week_bit(week_col: str = "week_id") -> Column:
    """Encode a week as one bit of a 64-bit mask. Masks can be aggregated map-side with `bit_or`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(week_col, F.lit(64)).cast("int")
    )


def has_week(mask_col: str, week: Column | int) -> Column:
    """Check whether a bitmask built from `week_bit` contains the given week."""
    return F.bit_get(mask_col, F.lit(week)) == 1
