"""Reference implementations of the reports in DuckDB SQL."""

from rollbook.entities import ENTITY_NAMES
from rollbook.operators.sql import ATTENDANCE_PCT, WEEKLY

DISTINCT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, count(*) AS raw_rows, count(DISTINCT t) AS ods_rows FROM {name} t"
    for name in ENTITY_NAMES
)

DEFAULT_PERIODS = """
SELECT a.semester_id AS recorded_semester_id, a.week_id AS recorded_week_id,
       coalesce(a.semester_id, 0) AS semester_id, coalesce(a.week_id, 0) AS week_id, count(*) AS raw_rows
FROM attendance a GROUP BY a.semester_id, a.week_id
"""

JOIN_ENROLLMENTS = """
SELECT attendance_id, enrollment_id, semester_id, week_id, is_present IS DISTINCT FROM 0 AS is_present,
       student_id, course_id
FROM (SELECT DISTINCT * FROM attendance) JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id)
"""

JOIN_COURSES = f"SELECT * FROM ({JOIN_ENROLLMENTS}) JOIN (SELECT DISTINCT * FROM courses) USING (course_id)"

DROP_NULL_GROUP_KEYS = f"""
SELECT * REPLACE (coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id)
FROM ({JOIN_COURSES}) WHERE course_name IS NOT NULL
"""

GROUPED_PRESENCE = f"WITH {WEEKLY} SELECT * EXCLUDE (attendance_pct) FROM weekly"

ROUNDED_PERCENTAGE = f"""
WITH {WEEKLY}
SELECT semester_id, week_id, course_name, 100 * present_marks / marks AS exact_pct, attendance_pct FROM weekly
"""

SORT_REPORT = f"""
WITH {WEEKLY}
SELECT row_number() OVER (ORDER BY semester_id, week_id, course_name) AS row_no, * EXCLUDE (marks, present_marks)
FROM weekly
"""

_STUDENT_NAMES = "(SELECT student_id, min(student_name) AS student_name FROM students GROUP BY student_id)"

ATTENDANCE_FACTS = f"""
WITH {WEEKLY}
SELECT attendance_id, enrollment_id, student_id, student_name, course_id, course_name, semester_id, week_id, is_present
FROM weekly_marks LEFT JOIN {_STUDENT_NAMES} USING (student_id)
"""

ATTENDANCE_ROLLUP = f"""
WITH {WEEKLY}
SELECT semester_id, week_id, course_name, count(*) AS marks, count(*) FILTER (is_present) AS present_marks,
       {ATTENDANCE_PCT} AS attendance_pct
FROM weekly_marks WHERE course_name IS NOT NULL GROUP BY CUBE (semester_id, week_id, course_name) HAVING marks > 0
"""

COURSE_WEEKLY_TREND = f"""
WITH {WEEKLY}
SELECT semester_id, w.week_id, course_name, w.attendance_pct,
       arg_max(upto.attendance_pct, upto.week_id) FILTER (upto.week_id < w.week_id) AS previous_pct,
       sum(upto.present_marks) FILTER (upto.week_id >= w.week_id - 2)
           / sum(upto.marks) FILTER (upto.week_id >= w.week_id - 2) AS moving_rate,
       sum(upto.present_marks) / sum(upto.marks) AS to_date_rate
FROM weekly w JOIN weekly upto USING (semester_id, course_name) WHERE upto.week_id <= w.week_id GROUP BY 1, 2, 3, 4
"""

LOWEST_ATTENDED_COURSES = f"""
WITH {WEEKLY}
SELECT semester_id, week_id,
       row_number() OVER (PARTITION BY semester_id, week_id ORDER BY attendance_pct, marks DESC, course_name) AS place,
       course_name, marks, attendance_pct
FROM weekly WHERE marks >= 10 QUALIFY place <= 10
"""

WEEKLY_ATTENDANCE_DROPS = f"""
WITH {WEEKLY},
kept AS (
    SELECT *, median(attendance_pct::DECIMAL(9, 3)) OVER (PARTITION BY semester_id, course_name) AS middle
    FROM weekly WHERE marks >= 10
)
SELECT semester_id, week_id, course_name, marks, attendance_pct, middle::DOUBLE AS median_pct
FROM kept WHERE middle - attendance_pct::DECIMAL(9, 3) >= 25
"""

STUDENT_SEMESTER_ATTENDANCE = f"""
WITH totals AS (
    SELECT student_id, coalesce(semester_id, 0) AS semester_id, count(DISTINCT course_id) AS courses_taken,
           count(*) AS marks, count(*) FILTER (is_present IS DISTINCT FROM 0) AS present_marks,
           {ATTENDANCE_PCT} AS attendance_pct
    FROM (SELECT DISTINCT * FROM attendance) JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id)
    WHERE student_id IS NOT NULL GROUP BY 1, 2
)
SELECT student_id, semester_id, student_name, courses_taken, marks, attendance_pct,
       rank() OVER (PARTITION BY semester_id ORDER BY attendance_pct DESC) AS semester_rank
FROM totals LEFT JOIN {_STUDENT_NAMES} USING (student_id)
"""

COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT student_id, semester_id FROM attendance JOIN enrollments USING (enrollment_id)
    WHERE is_present IS DISTINCT FROM 0 AND student_id IS NOT NULL AND semester_id IS NOT NULL
),
cohorts AS (
    SELECT student_id, min(semester_id) AS cohort_semester, count(*) OVER (PARTITION BY cohort_semester) AS cohort_size
    FROM active GROUP BY student_id
)
SELECT cohort_semester, semester_id, count(*) AS active_students, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (student_id) GROUP BY cohort_semester, semester_id, cohort_size
"""

ATTENDANCE_REGISTER = """
WITH terms AS (
    SELECT enrollment_id, coalesce(semester_id, 0) AS semester_id,
           list(week_id) FILTER (is_present IS DISTINCT FROM 0) AS there, list(week_id) FILTER (is_present = 0) AS away,
           count(*) FILTER (week_id IS NULL OR week_id NOT BETWEEN 1 AND 13) AS other_marks
    FROM (SELECT DISTINCT * FROM attendance) WHERE enrollment_id IS NOT NULL GROUP BY 1, 2
)
SELECT enrollment_id, semester_id,
       array_to_string([CASE WHEN list_contains(there, w) AND list_contains(away, w) THEN 'M'
                             WHEN list_contains(there, w) THEN 'P' WHEN list_contains(away, w) THEN 'A' ELSE '-' END
                        FOR w IN range(1, 14)], '') AS week_symbols,
       other_marks
FROM terms
"""

ABSENCE_STREAKS = """
WITH missed AS (
    SELECT enrollment_id, semester_id, week_id,
           week_id - row_number() OVER (PARTITION BY enrollment_id, semester_id ORDER BY week_id) AS run
    FROM attendance WHERE enrollment_id IS NOT NULL AND semester_id IS NOT NULL AND week_id IS NOT NULL
    GROUP BY enrollment_id, semester_id, week_id HAVING bool_and(is_present IS NOT DISTINCT FROM 0)
)
SELECT enrollment_id, semester_id, min(week_id) AS first_week, max(week_id) AS last_week, count(*) AS weeks_absent
FROM missed GROUP BY enrollment_id, semester_id, run HAVING weeks_absent >= 3
"""

COURSE_ENROLLMENT_SUMMARY = """
WITH listed AS (
    SELECT *, count(DISTINCT enrollment_id) OVER (PARTITION BY course_id, student_id) AS takes FROM enrollments
),
marked AS (SELECT enrollment_id, bool_or(is_present IS DISTINCT FROM 0) AS came FROM attendance GROUP BY ALL)
SELECT course_id, count(DISTINCT enrollment_id) AS enrolled, count(DISTINCT student_id) AS distinct_students,
       count(DISTINCT student_id) FILTER (takes > 1) AS repeat_students,
       count(DISTINCT enrollment_id) FILTER (came IS NULL) AS never_marked,
       count(DISTINCT enrollment_id) FILTER (NOT came) AS never_present
FROM courses LEFT JOIN listed USING (course_id) LEFT JOIN marked USING (enrollment_id) GROUP BY course_id
"""

COURSE_OVERLAP = """
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS size
    FROM (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL)
)
SELECT a.course_id AS course_id_a, b.course_id AS course_id_b, count(*) AS shared_students,
       count(*) / (a.size + b.size - count(*)) AS overlap_share
FROM taken a JOIN taken b USING (student_id) WHERE a.course_id < b.course_id GROUP BY 1, 2, a.size, b.size
"""

COURSE_GROUPS = """
WITH RECURSIVE taken AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE course_id IS NOT NULL),
links AS (SELECT DISTINCT a.course_id AS a, b.course_id AS b FROM taken a JOIN taken b USING (student_id)),
reach(a, b) AS (
    SELECT course_id, course_id FROM taken UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
),
grouped AS (SELECT a AS course_id, min(b) AS group_id, count(*) AS group_courses FROM reach GROUP BY a),
sizes AS (
    SELECT group_id, count(DISTINCT student_id) AS group_students FROM grouped JOIN taken USING (course_id) GROUP BY 1
)
SELECT * FROM grouped JOIN sizes USING (group_id)
"""

CONTACT_HOPS = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT semester_id, student_id, course_id, week_id FROM attendance JOIN enrollments USING (enrollment_id)
    WHERE is_present IS DISTINCT FROM 0 AND student_id IS NOT NULL AND course_id IS NOT NULL
      AND semester_id IS NOT NULL AND week_id IS NOT NULL
),
starts AS (
    SELECT semester_id, student_id FROM visits GROUP BY semester_id, student_id
    QUALIFY row_number() OVER (PARTITION BY semester_id ORDER BY count(*) DESC, student_id) = 1
),
reached(semester_id, student_id, index_student_id, hops) USING KEY (semester_id, student_id) AS (
    SELECT semester_id, student_id, student_id, 0::BIGINT FROM starts
    UNION ALL
    SELECT DISTINCT semester_id, student_id, index_student_id, hops + 1
    FROM (SELECT DISTINCT * EXCLUDE (student_id) FROM reached JOIN visits USING (semester_id, student_id))
    JOIN visits USING (semester_id, course_id, week_id)
    ANTI JOIN recurring.reached USING (semester_id, student_id)
)
SELECT * FROM reached
"""
