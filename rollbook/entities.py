"""Schemas and table names for the four entities in a batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Entity:
    """A snapshot type with its required columns and their declared types. The first column is the key."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def ods_table(self) -> str:
        return f"ods_{self.name}"


STUDENTS = Entity("students", {"student_id": "string", "student_name": "string"})
COURSES = Entity("courses", {"course_id": "string", "course_name": "string"})
ENROLLMENTS = Entity(
    "enrollments",
    {"enrollment_id": "string", "student_id": "string", "course_id": "string"},
)
ATTENDANCE = Entity(
    "attendance",
    {
        "attendance_id": "string",
        "enrollment_id": "string",
        "semester_id": "bigint",
        "week_id": "bigint",
        "is_present": "boolean",
    },
)

# Readiness and validation checks evaluate entities in this order; the first failure determines the result.
ENTITIES = (STUDENTS, COURSES, ENROLLMENTS, ATTENDANCE)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)

COLUMN_TYPES = {
    column: dtype for entity in ENTITIES for column, dtype in entity.types.items()
}
# IDs and names are always strings, even if they look numeric, so that "007" and "7" remain distinct IDs.
TEXT_COLUMNS = tuple(
    column for column, dtype in COLUMN_TYPES.items() if dtype == "string"
)
PERIOD_COLUMNS = ("semester_id", "week_id")

REPORT_TABLE = "report_weekly_attendance_pct"
REPORT_KEYS = (*PERIOD_COLUMNS, "course_name")

# One DataFrame per entity name.
Batch = Mapping[str, DataFrame]
