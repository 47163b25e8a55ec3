"""DuckDB SQL equivalents of the drop folder queries."""

from rollbook.entities import COLUMN_TYPES
from rollbook.operators.sql import (
    ENTITIES,
    FILE_CHECKS,
    FILES,
    BATCH_READINESS,
    RECORDS,
)

FILE_MANIFEST = rf"""
WITH {FILES},
stamped AS (SELECT *, regexp_extract(path, '(?:^|/)[a-z]+_(\d{{8}}_\d{{6}})\.csv$', 1) AS stamp FROM entity_files)
SELECT path, folder, entity, modified_at, size_bytes,
       CASE WHEN NOT starts_with(stamp, '0000') THEN try_strptime(stamp || '+00', '%Y%m%d_%H%M%S%z') END AS named_at
FROM stamped
"""

LATEST_SNAPSHOT = f"WITH {FILES} SELECT * EXCLUDE (entity_rank) FROM chosen"

BATCH_COMPLETENESS = f"WITH {FILES} SELECT folder, entity AS missing_entity FROM chosen WHERE path IS NULL"

LEDGER_GATE = f"WITH {FILES}, {BATCH_READINESS} SELECT * FROM gate"

LEDGER_SCAN = (
    "SELECT filename, count(*) AS entries FROM processed_files GROUP BY filename"
)

LEDGER_APPEND = f"""
WITH {FILES}
SELECT filename, count(*) AS entries, false AS is_new FROM processed_files GROUP BY filename
UNION ALL
SELECT path, 1, true FROM chosen WHERE batch_complete AND path NOT IN (SELECT filename FROM processed_files)
"""

LEDGER_RECONCILIATION = f"""
WITH {FILES},
paths AS (SELECT path FROM entity_files UNION SELECT filename FROM processed_files),
entries AS (SELECT filename AS path, count(*) AS entries FROM processed_files GROUP BY filename)
SELECT path,
       CASE WHEN modified_at IS NULL THEN 'vanished' WHEN entries > 0 THEN 'processed' WHEN size_bytes <= 0 THEN 'empty'
            WHEN path IN (SELECT path FROM newest) THEN 'waiting' ELSE 'superseded' END AS state,
       coalesce(entries, 0) AS ledger_entries, modified_at
FROM paths LEFT JOIN drop_files USING (path) LEFT JOIN entries USING (path)
"""

_VALUE_COLUMNS = ", ".join(
    f"CASE WHEN list_contains(required, '{name}') THEN vals[list_position(header, '{name}')] END AS {name}"
    for name in COLUMN_TYPES
)

CSV_SCAN = f"WITH {ENTITIES}, {RECORDS} SELECT path, record_no, entity, {_VALUE_COLUMNS} FROM records WHERE NOT malformed"

CSV_SCHEMA_INFERENCE = f"WITH {ENTITIES}, {RECORDS} SELECT * FROM column_types"

CAST_PRESENCE = f"""
WITH {ENTITIES}, {RECORDS}
SELECT path, val AS flag_text, column_type,
       CASE WHEN val IS NULL OR column_type = 'string' THEN true WHEN column_type = 'boolean' THEN lower(val) = 'true'
            ELSE try_cast(val AS DOUBLE) <> 0 END AS is_present,
       count(*) AS records
FROM cells JOIN column_types USING (path, column_no, column_name)
WHERE is_required AND column_name = 'is_present' GROUP BY path, val, column_type
"""

_FILE_CHECK_CTES = f"WITH {ENTITIES}, {FILES}, {RECORDS}, {FILE_CHECKS}"

VALIDATE_BATCH = f"{_FILE_CHECK_CTES} SELECT * EXCLUDE (entity_rank, header, bad_periods) FROM file_checks"

CHECK_NON_EMPTY = f"""
{_FILE_CHECK_CTES} SELECT path, entity, header IS NOT NULL AS has_header FROM file_checks WHERE data_records = 0
"""

CHECK_REQUIRED_COLUMNS = f"""
WITH {ENTITIES}, {RECORDS}
SELECT path, entity, missing_column,
       list_contains([lower(trim(name, ' ')) FOR name IN header], missing_column) AS misspelled
FROM (SELECT *, unnest(required) AS missing_column FROM headers) WHERE NOT list_contains(header, missing_column)
"""

CHECK_KEY_NOT_NULL = f"""
WITH {ENTITIES}, {RECORDS}
SELECT path, entity, count(*) AS null_keys, min(record_no) AS first_record_no
FROM faults JOIN headers USING (path) WHERE null_key GROUP BY path, entity
"""

CSV_QUARANTINE = f"""
WITH {ENTITIES}, {RECORDS}
SELECT path, record_no, entity,
       CASE WHEN malformed THEN 'malformed' WHEN null_key THEN 'null_key'
            WHEN bad_period THEN 'bad_period' END AS reason,
       record_text
FROM records LEFT JOIN faults USING (path, record_no) WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT = f"""
WITH {ENTITIES}, {FILES}, {RECORDS},
successive AS (
    SELECT path, header, lag(path) OVER series AS previous_path, lag(header) OVER series AS earlier
    FROM entity_files JOIN headers USING (path, entity)
    WINDOW series AS (PARTITION BY folder, entity ORDER BY modified_at, path)
),
changes AS (
    SELECT *, list_sort(list_distinct([c FOR c IN header IF NOT list_contains(earlier, c)])) AS added,
           list_sort(list_distinct([c FOR c IN earlier IF NOT list_contains(header, c)])) AS removed
    FROM successive WHERE header <> earlier
)
SELECT path, previous_path, coalesce(array_to_string(added, ','), '') AS added_columns,
       coalesce(array_to_string(removed, ','), '') AS removed_columns
FROM changes
"""

REDELIVERED_FILES = f"""
WITH {FILES},
contents AS (
    SELECT path, list(record_text ORDER BY record_no) AS content FROM drop_records WHERE record_text <> '' GROUP BY path
)
SELECT path, first(path) OVER (PARTITION BY folder, entity, content ORDER BY modified_at, path) AS original_path,
       len(content) AS records
FROM entity_files JOIN contents USING (path) QUALIFY path <> original_path
"""
