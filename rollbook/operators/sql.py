"""Reference implementations of the operators as DuckDB SQL common table expressions.

Each package's ``sql`` module builds on these to define its queries' expected results, favoring simplicity
over scalability. The tests compare the output of the Spark jobs against them.
"""

ATTENDANCE_PCT = "round_even(100 * present_marks::DOUBLE / marks * 100, 0) / 100"


def weekly_counts_sql(name: str = "weekly", prefix: str = "") -> str:
    """Build the CTEs ``<name>_marks`` (joined rows) and ``<name>`` (report) from the tables prefixed with ``prefix``."""
    return f"""
{name}_marks AS (
    SELECT attendance_id, enrollment_id, student_id, course_id, course_name,
           coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id,
           is_present AS flag, is_present IS DISTINCT FROM 0 AS is_present
    FROM (SELECT DISTINCT * FROM {prefix}attendance)
    JOIN (SELECT DISTINCT * FROM {prefix}enrollments) USING (enrollment_id)
    JOIN (SELECT DISTINCT * FROM {prefix}courses) USING (course_id)
),
{name} AS (
    SELECT semester_id, week_id, course_name, count(*) AS marks, count(*) FILTER (is_present) AS present_marks,
           {ATTENDANCE_PCT} AS attendance_pct
    FROM {name}_marks WHERE course_name IS NOT NULL GROUP BY semester_id, week_id, course_name
)"""


WEEKLY = weekly_counts_sql()

ENTITIES = """
entities(entity, entity_rank, required) AS (VALUES
    ('students', 1, ['student_id', 'student_name']),
    ('courses', 2, ['course_id', 'course_name']),
    ('enrollments', 3, ['enrollment_id', 'student_id', 'course_id']),
    ('attendance', 4, ['attendance_id', 'enrollment_id', 'semester_id', 'week_id', 'is_present'])
)"""

_ENTITY_OF_PATH = r"regexp_extract(path, '(?:^|/)(students|courses|enrollments|attendance)_[^/]*\.csv$', 1)"

FILES = f"""
listing AS (SELECT *, regexp_replace(path, '/?[^/]*$', '') AS folder, {_ENTITY_OF_PATH} AS entity FROM drop_files),
entity_files AS (SELECT * FROM listing WHERE entity <> ''),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY folder, entity) AS candidate_files FROM entity_files WHERE size_bytes > 0
    QUALIFY row_number() OVER (PARTITION BY folder, entity ORDER BY modified_at DESC, path DESC) = 1
),
slots AS (
    SELECT folder, unnest(['students', 'courses', 'enrollments', 'attendance']) AS entity,
           unnest([1, 2, 3, 4]) AS entity_rank
    FROM (SELECT DISTINCT folder FROM listing)
),
chosen AS (
    SELECT folder, entity, entity_rank, path, modified_at, coalesce(candidate_files, 0) AS candidate_files,
           count(path) OVER (PARTITION BY folder) = 4 AS batch_complete
    FROM slots LEFT JOIN newest USING (folder, entity)
)"""

BATCH_READINESS = """
obstacles AS (
    SELECT *, CASE WHEN path IS NULL THEN 'missing'
                   WHEN path IN (SELECT filename FROM processed_files) THEN 'skip' END AS obstacle
    FROM chosen
),
gate AS (
    SELECT folder, coalesce(arg_min(obstacle, entity_rank), 'load') AS decision,
           arg_min(entity, entity_rank) FILTER (obstacle IS NOT NULL) AS entity,
           count(*) FILTER (obstacle IS NULL) AS new_files
    FROM obstacles GROUP BY folder
)"""

NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|),'

RECORDS = rf"""
split AS (
    SELECT *, {_ENTITY_OF_PATH} AS entity, record_no = min(record_no) OVER (PARTITION BY path) AS is_header,
           CASE WHEN regexp_full_match(record_text || ',', '(?:{_FIELD})+') THEN
               [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(record_text || ',', '{_FIELD}', 1)] END AS fields
    FROM drop_records WHERE record_text <> '' AND entity <> ''
),
headers AS (
    SELECT path, entity, required, coalesce(fields, []) AS header
    FROM split JOIN entities USING (entity) WHERE is_header
),
records AS (
    SELECT path, entity, record_no, record_text, required, header,
           fields IS NULL OR len(fields) > len(header) AS malformed,
           [CASE WHEN f NOT IN {NULL_TOKENS} THEN f END FOR f IN fields] AS vals
    FROM split JOIN headers USING (path, entity) WHERE NOT is_header
),
header_fields AS (SELECT path, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no FROM headers),
cells AS (
    SELECT path, entity, record_no, column_no, column_name, vals[column_no] AS val,
           list_position(header, column_name) = column_no AND list_contains(required, column_name) AS is_required,
           column_name = required[1] AS is_key,
           regexp_full_match(val, '[+-]?[0-9]+(\.[0-9]+)?')
               AND try_cast(split_part(val, '.', 1) AS BIGINT) IS NOT NULL AS is_number
    FROM records JOIN header_fields USING (path) WHERE NOT malformed
),
column_types AS (
    SELECT path, column_no, column_name,
           CASE WHEN column_name IN ('student_id', 'student_name', 'course_id', 'course_name', 'enrollment_id',
                                     'attendance_id') THEN 'string'
                WHEN count(val) = 0 THEN 'double'
                WHEN count(val) = count(*) FILTER (is_number AND NOT contains(val, '.')) THEN 'bigint'
                WHEN count(val) = count(*) FILTER (is_number) THEN 'double'
                WHEN bool_and(val IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
                ELSE 'string' END AS column_type,
           count(record_no) - count(val) AS null_values, count(val) AS filled_values
    FROM header_fields LEFT JOIN cells USING (path, column_no, column_name) GROUP BY path, column_no, column_name
),
faults AS (
    SELECT path, record_no, bool_or(is_key AND val IS NULL) AS null_key,
           bool_or(column_name IN ('semester_id', 'week_id') AND val IS NOT NULL AND NOT is_number) AS bad_period
    FROM cells WHERE is_required GROUP BY path, record_no
)"""

FILE_CHECKS = """
file_counts AS (
    SELECT path, count(*) AS total, count(*) FILTER (malformed) AS broken,
           count(*) FILTER (null_key) AS keyless, count(*) FILTER (bad_period) AS bad_periods
    FROM records LEFT JOIN faults USING (path, record_no) GROUP BY path
),
file_checks AS (
    SELECT path, entity, entity_rank, header, bad_periods,
           coalesce(total, 0) AS data_records, coalesce(broken, 0) AS malformed_records,
           coalesce(array_to_string(
               list_sort([c FOR c IN entities.required IF NOT list_contains(coalesce(header, []), c)]), ','), '')
               AS missing_columns,
           CASE WHEN list_contains(header, entities.required[1]) THEN coalesce(keyless, 0) END AS null_keys,
           CASE WHEN header IS NULL OR malformed_records > 0 THEN 'unreadable' WHEN data_records = 0 THEN 'empty'
                WHEN missing_columns <> '' THEN 'missing_columns' WHEN null_keys > 0 THEN 'null_key'
                ELSE 'ok' END AS verdict
    FROM entity_files JOIN entities USING (entity) LEFT JOIN headers USING (path, entity)
    LEFT JOIN file_counts USING (path)
)"""
