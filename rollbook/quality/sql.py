"""Reference implementations of the data quality queries in DuckDB SQL."""

from rollbook.entities import ENTITIES, Entity
from rollbook.operators.sql import WEEKLY


def _key_conflicts_sql(entity: Entity) -> str:
    diff_exprs = [
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in sorted(entity.columns)
    ]
    return f"""
SELECT '{entity.name}' AS entity, {entity.key} AS key_value, count(*) AS raw_rows, count(DISTINCT t) AS versions,
       concat_ws(',', {", ".join(diff_exprs)}) AS differing_columns
FROM {entity.name} t GROUP BY {entity.key} HAVING count(*) > 1
"""


KEY_CONFLICTS = "UNION ALL".join(map(_key_conflicts_sql, ENTITIES))


def _orphan_keys_sql(child_table: str, parent_table: str, key: str) -> str:
    normalize_template = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"""
SELECT '{child_table}.{key}' AS source_column, missing_value, orphan_rows,
       (SELECT min({key}) FROM {parent_table} WHERE {normalize_template.format(key)} = {normalize_template.format("missing_value")}) AS suggested_key
FROM (
    SELECT {key} AS missing_value, count(*) AS orphan_rows
    FROM (SELECT DISTINCT * FROM {child_table}) ANTI JOIN {parent_table} USING ({key}) GROUP BY {key}
)
"""


ORPHAN_REFERENCES = "UNION ALL".join(
    [
        _orphan_keys_sql("attendance", "enrollments", "enrollment_id"),
        _orphan_keys_sql("enrollments", "students", "student_id"),
        _orphan_keys_sql("enrollments", "courses", "course_id"),
    ]
)


def _column_profile_sql(table: str, column: str) -> str:
    top_value_clause = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_values, count(DISTINCT {column}) AS distinct_values,
       min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
       max(length({column}::VARCHAR)) AS max_length,
       (SELECT {column} {top_value_clause})::VARCHAR AS top_value, (SELECT count(*) {top_value_clause}) AS top_rows
FROM {table}
"""


COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(entity.name, column)
    for entity in ENTITIES
    for column in entity.columns
)

REPORT_ROW_RECONCILIATION = """
WITH marks AS (SELECT *, count(*) AS copies FROM attendance GROUP BY ALL),
followed AS (
    SELECT m.*, count(e.enrollment_id) AS enrolled, count(c.course_id) AS matched, count(c.course_name) AS named
    FROM marks m LEFT JOIN (SELECT DISTINCT * FROM enrollments) e ON e.enrollment_id = m.enrollment_id
    LEFT JOIN (SELECT DISTINCT * FROM courses) c ON c.course_id = e.course_id GROUP BY ALL
)
SELECT coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id,
       sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (enrolled = 0) AS no_enrollment, count(*) FILTER (enrolled > 0 AND matched = 0) AS no_course,
       count(*) FILTER (matched > 0 AND named = 0) AS no_name, count(*) FILTER (named > 0) AS counted_rows,
       sum(named)::BIGINT AS report_rows
FROM followed GROUP BY 1, 2
"""

NULL_FLAG_IMPACT = f"""
WITH {WEEKLY}
SELECT semester_id, week_id, course_name, count(*) AS marks, count(*) - count(flag) AS null_flags,
       avg(is_present::INT) AS reported_rate, avg((flag <> 0)::INT) AS known_rate,
       avg(coalesce(flag <> 0, false)::INT) AS lowest_rate
FROM weekly_marks WHERE course_name IS NOT NULL GROUP BY ALL HAVING null_flags > 0
"""

CONTRADICTORY_MARKS = """
SELECT enrollment_id, semester_id, week_id, count(*) AS marks, count(DISTINCT attendance_id) AS attendance_ids,
       count(*) FILTER (is_present = 0) AS absent_marks, absent_marks NOT IN (0, marks) AS contradictory
FROM (SELECT DISTINCT * FROM attendance)
WHERE enrollment_id IS NOT NULL AND semester_id IS NOT NULL AND week_id IS NOT NULL
GROUP BY enrollment_id, semester_id, week_id HAVING marks > 1
"""

MISSING_MARKS = """
WITH marks AS (
    SELECT DISTINCT course_id, semester_id, week_id, enrollment_id
    FROM attendance JOIN enrollments USING (enrollment_id)
    WHERE course_id IS NOT NULL AND semester_id IS NOT NULL AND week_id IS NOT NULL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY course_id, semester_id) AS class_size
    FROM (SELECT DISTINCT course_id, semester_id, enrollment_id FROM marks)
),
weeks AS (SELECT course_id, semester_id, week_id, count(*) AS marked FROM marks GROUP BY ALL)
SELECT course_id, semester_id, week_id, enrollment_id, class_size, marked
FROM members JOIN weeks USING (course_id, semester_id)
ANTI JOIN marks USING (course_id, semester_id, week_id, enrollment_id)
WHERE 2 * marked >= class_size
"""


def _normalize_name_sql(column: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t\r\n]+', ' ', 'g'), ' ')"


COURSE_NAME_VARIANTS = f"""
SELECT {_normalize_name_sql("course_name")} AS normalized_name, count(DISTINCT course_id) AS course_ids,
       count(DISTINCT course_name) AS spellings, first(course_name ORDER BY uses DESC, course_name) AS usual_spelling
FROM (SELECT *, count(DISTINCT course_id) OVER (PARTITION BY course_name) AS uses FROM courses)
WHERE course_name IS NOT NULL GROUP BY 1 HAVING course_ids > 1 OR spellings > 1
"""

# DuckDB's levenshtein counts bytes, so a single edit is expressed as an equal prefix and suffix around one position.
_NAME_MATCHES = f"""
names AS (SELECT DISTINCT student_id, {_normalize_name_sql("student_name")} AS name FROM students WHERE name <> ''),
places AS (SELECT *, unnest(range(1, length(name) + 2)) AS i FROM names),
gaps AS (
    SELECT student_id, name, left(name, i - 1) AS head, substr(name, i + 1) AS tail FROM places WHERE i <= length(name)
    UNION ALL SELECT student_id, name, left(name, i - 1), substr(name, i) FROM places
),
matches AS (
    SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, min((a.name <> b.name)::BIGINT) AS distance
    FROM gaps a JOIN gaps b USING (head, tail) WHERE a.student_id < b.student_id GROUP BY ALL
)"""

STUDENT_NAME_MATCHES = f"WITH {_NAME_MATCHES} SELECT * FROM matches"

STUDENT_NAME_CLUSTERS = f"""
WITH RECURSIVE {_NAME_MATCHES},
links(a, b) AS (SELECT student_id_a, student_id_b FROM matches UNION SELECT student_id_b, student_id_a FROM matches),
reach(a, b) AS (SELECT * FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS student_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
"""


def _snapshot_diff_sql(entity: Entity) -> str:
    table, key = entity.name, entity.key
    return f"""
SELECT '{table}' AS entity, {key} AS key_value,
       CASE WHEN {key} NOT IN (SELECT {key} FROM prior_{table}) THEN 'inserted'
            WHEN {key} NOT IN (SELECT {key} FROM {table}) THEN 'deleted' ELSE 'changed' END AS change_type,
       count(*) FILTER (added) AS versions_added, count(*) FILTER (NOT added) AS versions_removed
FROM (
    SELECT {key}, true AS added FROM (FROM {table} EXCEPT FROM prior_{table})
    UNION ALL SELECT {key}, false FROM (FROM prior_{table} EXCEPT FROM {table})
) GROUP BY {key}
"""


SNAPSHOT_DIFF = "UNION ALL".join(map(_snapshot_diff_sql, ENTITIES))

_PRESENCE_BY_ID = """SELECT coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id, attendance_id,
    bool_or(is_present IS DISTINCT FROM 0) AS present"""

LATE_ATTENDANCE = f"""
WITH earlier AS ({_PRESENCE_BY_ID} FROM prior_attendance GROUP BY 1, 2, 3),
later AS ({_PRESENCE_BY_ID} FROM attendance GROUP BY 1, 2, 3)
SELECT semester_id, week_id, count(earlier.present = later.present) AS kept_ids,
       count(*) FILTER (earlier.present IS NULL) AS late_ids, count(*) FILTER (later.present IS NULL) AS removed_ids,
       count(*) FILTER (earlier.present <> later.present) AS corrected_ids,
       kept_ids / nullif(kept_ids + late_ids, 0) AS settled_share
FROM earlier FULL JOIN later USING (semester_id, week_id, attendance_id) GROUP BY 1, 2
"""
