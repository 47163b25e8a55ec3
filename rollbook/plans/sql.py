"""DuckDB reference queries that define the expected results of the jobs."""

from rollbook.operators.sql import (
    ATTENDANCE_PCT,
    ENTITIES,
    FILE_CHECKS,
    FILES,
    BATCH_READINESS,
    RECORDS,
    WEEKLY,
    weekly_counts_sql,
)

_STACKED_COLUMNS = """table_name, student_id, student_name, course_id, course_name, enrollment_id, attendance_id,
       semester_id, week_id, is_present"""

RAW_LAYER = f"""
SELECT {_STACKED_COLUMNS} FROM (
    SELECT 'raw_students' AS table_name, * FROM students
    UNION ALL BY NAME SELECT 'raw_courses' AS table_name, * FROM courses
    UNION ALL BY NAME SELECT 'raw_enrollments' AS table_name, * FROM enrollments
    UNION ALL BY NAME SELECT 'raw_attendance' AS table_name, * FROM attendance
)
"""

WAREHOUSE_LAYERS = f"""
SELECT * REPLACE (replace(table_name, 'raw_', 'ods_') AS table_name,
                  CASE WHEN table_name = 'raw_attendance' THEN is_present IS DISTINCT FROM 0 END AS is_present)
FROM (SELECT DISTINCT * FROM ({RAW_LAYER}))
"""

WEEKLY_ATTENDANCE = f"WITH {WEEKLY} SELECT semester_id, week_id, course_name, attendance_pct FROM weekly"

EXPORT_REPORT_CSV = rf"""
WITH {WEEKLY}
SELECT 0::BIGINT AS record_no, 'semester_id,week_id,course_name,attendance_pct' AS record_text
UNION ALL
SELECT row_number() OVER (ORDER BY semester_id, week_id, course_name),
       concat_ws(',', semester_id, week_id,
                 CASE WHEN regexp_matches(course_name, '[",\r\n]') THEN '"' || replace(course_name, '"', '""') || '"'
                      ELSE course_name END,
                 attendance_pct)
FROM weekly
"""

DATABASE_LOAD = f"""
WITH stored AS (
    SELECT * REPLACE (is_present::VARCHAR AS is_present) FROM ({RAW_LAYER})
    UNION ALL SELECT * FROM ({WAREHOUSE_LAYERS})
    UNION ALL BY NAME SELECT 'report_weekly_attendance_pct' AS table_name, * FROM ({WEEKLY_ATTENDANCE})
),
measured AS (
    SELECT table_name, [student_id, student_name, course_id, course_name, enrollment_id, attendance_id] AS texts,
           list_count(texts) + list_count([semester_id, week_id, length(is_present), attendance_pct]) AS filled
    FROM stored
),
widths(table_name, width) AS (VALUES
    ('raw_students', 2), ('raw_courses', 2), ('raw_enrollments', 3), ('raw_attendance', 5),
    ('ods_students', 2), ('ods_courses', 2), ('ods_enrollments', 3), ('ods_attendance', 5),
    ('report_weekly_attendance_pct', 4)
)
SELECT table_name, count(filled) AS row_count, coalesce(sum(width - filled), 0)::BIGINT AS null_cells,
       coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_chars
FROM widths LEFT JOIN measured USING (table_name) GROUP BY table_name
"""

# `_OUTCOMES` and `_REPORTS` both require a preceding batch_files(folder, batch_no, path) CTE.
_OUTCOMES = """
judged AS (
    SELECT *, CASE WHEN verdict <> 'ok' THEN verdict WHEN bad_periods > 0 THEN 'bad_period' END AS failure,
           CASE verdict WHEN 'unreadable' THEN 0 WHEN 'ok' THEN 20 ELSE 10 END + entity_rank AS turn
    FROM batch_files JOIN file_checks USING (path)
),
outcomes AS (
    SELECT folder, batch_no, coalesce(arg_min(failure, turn), 'loaded') AS status,
           arg_min(entity, turn) FILTER (failure IS NOT NULL) AS entity,
           CASE WHEN count(failure) = 0 THEN sum(data_records) ELSE 0 END::BIGINT AS raw_rows
    FROM judged GROUP BY folder, batch_no
)"""


def _to_bigint_sql(expr: str) -> str:
    return f"coalesce(if(regexp_full_match({expr}, '-?[0-9]+'), {expr}::BIGINT, trunc({expr}::DOUBLE)::BIGINT), 0)"


_REPORTS = f"""
typed_cells AS (
    SELECT *, CASE column_type WHEN 'bigint' THEN try_cast(val AS BIGINT)::VARCHAR
                               WHEN 'double' THEN (try_cast(val AS DOUBLE) + 0)::VARCHAR
                               WHEN 'boolean' THEN lower(val) ELSE val END AS typed
    FROM cells JOIN column_types USING (path, column_no, column_name) JOIN batch_files USING (path)
    SEMI JOIN (SELECT * FROM outcomes WHERE status = 'loaded') USING (folder, batch_no)
),
raw AS (
    SELECT folder, batch_no, entity, list(typed ORDER BY column_no) AS whole_row,
           sum(length(val)) FILTER (is_required AND column_name NOT IN ('semester_id', 'week_id', 'is_present'))
               AS chars,
           max(typed) FILTER (is_required AND column_name = 'enrollment_id') AS enrollment_id,
           max(typed) FILTER (is_required AND column_name = 'course_id') AS course_id,
           max(typed) FILTER (is_required AND column_name = 'course_name') AS course_name,
           max(typed) FILTER (is_required AND column_name = 'semester_id') AS semester,
           max(typed) FILTER (is_required AND column_name = 'week_id') AS week,
           count(*) FILTER (is_required AND column_name = 'is_present' AND column_type <> 'string'
                            AND typed IN ('0', '0.0', '-0.0', 'false')) = 0 AS is_present
    FROM typed_cells GROUP BY folder, batch_no, entity, record_no
),
ods AS (SELECT DISTINCT * FROM raw),
reports AS (
    SELECT folder, batch_no, {_to_bigint_sql("a.semester")} AS semester_id,
           {_to_bigint_sql("a.week")} AS week_id, c.course_name,
           count(*) AS marks, count(*) FILTER (a.is_present) AS present_marks, {ATTENDANCE_PCT} AS attendance_pct
    FROM (SELECT * EXCLUDE (course_id) FROM ods WHERE entity = 'attendance') a
    JOIN (SELECT * FROM ods WHERE entity = 'enrollments') e USING (folder, batch_no, enrollment_id)
    JOIN (SELECT * FROM ods WHERE entity = 'courses') c USING (folder, batch_no, course_id)
    WHERE c.course_name IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)"""

_GATED_LOAD = f"""
WITH {ENTITIES}, {FILES}, {BATCH_READINESS}, {RECORDS}, {FILE_CHECKS},
batch_files AS (SELECT folder, 1 AS batch_no, path FROM chosen JOIN gate USING (folder) WHERE decision = 'load'),
{_OUTCOMES}"""

ALL_SITES_RUN = f"{_GATED_LOAD}, {_REPORTS} SELECT * EXCLUDE (batch_no, marks, present_marks) FROM reports"

_SITE_TOTALS = f"""
{_GATED_LOAD}, {_REPORTS},
stored AS (
    SELECT folder, 'raw_' || entity AS table_name, chars FROM raw
    UNION ALL SELECT folder, 'ods_' || entity, chars FROM ods
)
SELECT folder, table_name, count(*) AS row_count, coalesce(sum(chars), 0)::BIGINT AS text_chars FROM stored GROUP BY ALL
UNION ALL
SELECT folder, 'report_weekly_attendance_pct', count(course_name), coalesce(sum(length(course_name)), 0)::BIGINT
FROM outcomes LEFT JOIN reports USING (folder) WHERE status = 'loaded' GROUP BY folder"""

ALL_SITES_DATABASE_LOAD = f"""
WITH processed_listing AS (FROM drop_files WHERE path IN (FROM processed_files)),
first_run AS (
    WITH drop_files AS (FROM processed_listing), processed_files AS (SELECT '' AS filename WHERE false)
    FROM ({_SITE_TOTALS})
),
second_run AS ({_SITE_TOTALS})
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (folder)
"""

ALL_SITES_RUN_STATUS = f"""
{_GATED_LOAD}
SELECT * EXCLUDE (batch_no) FROM outcomes
UNION ALL SELECT folder, replace(decision, 'skip', 'skipped'), entity, 0 FROM gate WHERE decision <> 'load'
"""

_RELEASES = """
loadable AS (SELECT * FROM entity_files WHERE size_bytes > 0),
releases(folder, batch_no, released_at) AS (
    SELECT DISTINCT folder, 0::BIGINT, '-infinity'::TIMESTAMPTZ FROM loadable
    UNION ALL
    SELECT folder, batch_no + 1, max(first_new) FROM (
        SELECT folder, batch_no, entity, min(modified_at) AS first_new
        FROM releases JOIN loadable USING (folder) WHERE modified_at > released_at GROUP BY ALL
    ) GROUP BY folder, batch_no HAVING count(*) = 4
),
released_files AS (
    SELECT folder, batch_no, released_at, entity, path
    FROM releases JOIN loadable USING (folder) WHERE modified_at <= released_at
    QUALIFY row_number() OVER (PARTITION BY folder, batch_no, entity ORDER BY modified_at DESC, path DESC) = 1
)"""

BACKFILL_BATCHES = f"""
WITH RECURSIVE {FILES}, {_RELEASES}
SELECT folder, batch_no, released_at,
       max(path) FILTER (entity = 'students') AS students_path,
       max(path) FILTER (entity = 'courses') AS courses_path,
       max(path) FILTER (entity = 'enrollments') AS enrollments_path,
       max(path) FILTER (entity = 'attendance') AS attendance_path
FROM released_files GROUP BY ALL
"""

_BACKFILL = f"""
WITH RECURSIVE {ENTITIES}, {FILES}, {_RELEASES}, {RECORDS}, {FILE_CHECKS},
batch_files AS (SELECT folder, batch_no, path FROM released_files),
{_OUTCOMES}"""

BACKFILL_REPORTS = (
    f"{_BACKFILL}, {_REPORTS} SELECT * EXCLUDE (marks, present_marks) FROM reports"
)

BACKFILL_STATUS = f"""
{_BACKFILL}
SELECT folder, batch_no, released_at, status, entity, raw_rows FROM outcomes JOIN releases USING (folder, batch_no)
"""

_DEDUPLICATE_BY_ID = """QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY semester_id DESC NULLS LAST,
    week_id DESC NULLS LAST, is_present DESC NULLS LAST, enrollment_id DESC NULLS LAST) = 1"""

ATTENDANCE_MERGE = f"""
WITH earlier AS (
    SELECT attendance_id, enrollment_id, semester_id, week_id, is_present FROM prior_attendance {_DEDUPLICATE_BY_ID}
),
later AS (SELECT attendance_id, enrollment_id, semester_id, week_id, is_present FROM attendance {_DEDUPLICATE_BY_ID})
SELECT later.*, CASE WHEN earlier.attendance_id IS NULL THEN 'inserted'
                     WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS merge_state
FROM later LEFT JOIN earlier ON earlier.attendance_id = later.attendance_id
UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (attendance_id)
"""

REPORT_REFRESH = f"""
WITH {WEEKLY}, {weekly_counts_sql("earlier", "prior_")}
SELECT semester_id, week_id, course_name,
       CASE WHEN earlier.marks IS NULL THEN 'added' WHEN weekly.marks IS NULL THEN 'removed'
            ELSE 'restated' END AS change_type,
       earlier.attendance_pct AS prior_pct, weekly.attendance_pct
FROM weekly FULL JOIN earlier USING (semester_id, week_id, course_name)
WHERE earlier.attendance_pct IS DISTINCT FROM weekly.attendance_pct
"""

ENROLLMENT_HISTORY = """
WITH calendar AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS snapshot_no
    FROM (SELECT DISTINCT snapshot_at FROM enrollment_snapshots)
),
seen AS (
    SELECT *, snapshot_no - row_number()
                  OVER (PARTITION BY enrollment_id, student_id, course_id ORDER BY snapshot_no) AS run
    FROM (SELECT DISTINCT * FROM enrollment_snapshots) JOIN calendar USING (snapshot_at)
),
runs AS (
    SELECT enrollment_id, student_id, course_id, run, min(snapshot_at) AS valid_from,
           max(snapshot_no) + 1 AS snapshot_no, count(*) AS snapshots
    FROM seen GROUP BY ALL
)
SELECT enrollment_id, student_id, course_id, valid_from, snapshot_at AS valid_to, snapshots
FROM runs LEFT JOIN calendar USING (snapshot_no)
"""
