"""Contact tracing through shared class sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.marks import present, week_bit
from rollbook.operators.enrollments import with_enrollments
from rollbook.operators.frames import filled, union_all
from rollbook.operators.skew import HotKeys, repeated_join
from rollbook.sources.scratch import materialize, materialize_with_count
from rollbook.sources.tables import read_tables

_STUDENT_KEYS = ["semester_id", "student_id"]
_CLASS_KEYS = ["semester_id", "course_id", "week_block"]


def build_presence_bitmasks(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Encode the weeks attended per student and class as a ``weeks`` bitmask, in blocks of 64 weeks.

    One row covers a semester of sessions, which makes the search graph about ten times smaller.
    """
    enrollment_masks = (
        filled(attendance, "semester_id", "week_id")
        .filter(present())
        .groupBy(
            "enrollment_id",
            "semester_id",
            F.shiftright("week_id", 6).alias("week_block"),
        )
        .agg(F.bit_or(week_bit()).alias("weeks"))
    )
    joined = with_enrollments(
        enrollment_masks, filled(enrollments, "student_id", "course_id")
    )
    return joined.groupBy("student_id", *_CLASS_KEYS).agg(
        F.bit_or("weeks").alias("weeks")
    )


def find_top_attendees(presence: DataFrame) -> DataFrame:
    """Return the student who attended the most sessions in each semester, breaking ties by smallest id."""
    session_counts = presence.groupBy(*_STUDENT_KEYS).agg(
        F.sum(F.bit_count("weeks")).alias("sessions")
    )
    top_attendee = F.min(F.struct(-F.col("sessions"), "student_id"))
    return session_counts.groupBy("semester_id").agg(
        top_attendee["student_id"].alias("student_id")
    )


def trace_contacts(
    attendance: DataFrame,
    enrollments: DataFrame,
    index_students: DataFrame | None = None,
) -> DataFrame:
    """Compute the minimum hops via shared sessions from each semester's index student to every reachable student.

    ``index_students`` has one ``student_id`` per ``semester_id`` and defaults to `find_top_attendees`.
    The breadth-first search alternates between students and sessions, which avoids generating student
    pairs within a session. All semesters are traversed together until the frontier is empty.
    """
    presence = materialize(build_presence_bitmasks(attendance, enrollments))
    seeds = (
        find_top_attendees(presence)
        if index_students is None
        else index_students.select(*_STUDENT_KEYS)
    )
    frontier, frontier_size = materialize_with_count(
        seeds.withColumn("index_student_id", F.col("student_id"))
    )
    levels = [frontier]
    with (
        repeated_join(
            presence, _STUDENT_KEYS, HotKeys.find(presence, "student_id")
        ) as join_on_student,
        repeated_join(
            presence, _CLASS_KEYS, HotKeys.find(presence, "course_id")
        ) as join_on_class,
    ):
        while frontier_size:
            by_class = join_on_student(frontier).groupBy(
                *_CLASS_KEYS, "index_student_id"
            )
            candidates = join_on_class(
                by_class.agg(F.bit_or("weeks").alias("exposed_weeks"))
            )
            contacts = candidates.filter(
                F.col("weeks").bitwiseAND(F.col("exposed_weeks")) != 0
            )
            # The graph is undirected, so any previously visited contact is in one of the last two levels.
            unvisited = (
                contacts.select(*frontier.columns)
                .distinct()
                .join(union_all(levels[-2:]), _STUDENT_KEYS, "left_anti")
            )
            frontier, frontier_size = materialize_with_count(unvisited)
            levels.append(frontier)
    return union_all(
        level.withColumn("hops", F.lit(hops).cast("long"))
        for hops, level in enumerate(levels)
    )


def contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable student's hop count from the semester's top attendee via shared sessions."""
    return trace_contacts(*read_tables(spark, data_dir, "attendance", "enrollments"))
