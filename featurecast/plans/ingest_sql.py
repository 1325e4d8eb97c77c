"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from featurecast import presets
from featurecast.plans.players_sql import (
    CLEAN_UPDATES,
    NAN_AS_NULL,
    PLAYER_COLUMNS,
    STRIP,
    MARKER_AS_NULL,
    apply_to_columns,
    clean_and_cast,
)

# A record's quoting is valid if concatenating its raw fields reproduces the whole record.
_RECORDS = """
WITH texts AS (
    SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS record
    FROM player_csv
), pieces AS (
    SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM texts
)
SELECT file_id, line_no, line_text,
    CASE WHEN array_to_string(raw, ',') = record THEN
        [if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece) FOR piece IN raw] END AS fields
FROM pieces WHERE record <> ''"""

_HEADERS = f"""
SELECT file_id, fields AS raw_names,
    [replace(lower({STRIP.format("field")}), ' ', '_') FOR field IN fields] AS header
FROM ({_RECORDS}) WHERE line_no = 1"""

VALIDATED_LINES = f"""
SELECT *,
    [c FOR c IN {list(presets.REQUIRED_COLUMNS)} IF NOT list_contains(header, c)] AS lacking,
    CASE WHEN header IS NULL THEN 'bad_header'
        WHEN list_unique(header) < len(header) THEN 'repeated_column'
        WHEN len(lacking) > 0 THEN 'missing_column'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM ({_RECORDS}) LEFT JOIN ({_HEADERS}) USING (file_id)"""

_COLUMN_PROJECTION = ", ".join(
    f"fields[list_position(header, '{name}')] AS \"{name}\""
    for name in presets.PLAYER_COLUMNS
)
_ACCEPTED_TEXT_ROWS = f"""
SELECT file_id, line_no, {_COLUMN_PROJECTION} FROM ({VALIDATED_LINES}) WHERE line_no <> 1 AND reason IS NULL"""

INGEST_PLAYER_CSV = clean_and_cast(_ACCEPTED_TEXT_ROWS)

CSV_SCAN = f"SELECT * REPLACE ({apply_to_columns(MARKER_AS_NULL, presets.PLAYER_COLUMNS)}) FROM ({_ACCEPTED_TEXT_ROWS})"

CSV_QUARANTINE = f"""
SELECT file_id, line_no, reason,
    if(reason = 'missing_column', array_to_string(lacking, ','), NULL) AS missing_columns, line_text
FROM ({VALIDATED_LINES}) WHERE line_no <> 1 AND reason IS NOT NULL"""

NORMALIZE_COLUMNS = f"""
SELECT *,
    CASE WHEN column_name IN {presets.TEXT_COLUMNS} THEN 'text'
        WHEN column_name IN {presets.NUMERIC_COLUMNS} THEN 'numeric' ELSE 'unlisted' END AS kind,
    count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (
    SELECT file_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS field_no,
        unnest(raw_names) AS raw_name, unnest(header) AS column_name
    FROM ({_HEADERS}))"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({apply_to_columns(MARKER_AS_NULL, (*presets.TEXT_COLUMNS, "scout_notes"))},
    {apply_to_columns(NAN_AS_NULL, presets.NUMERIC_COLUMNS)})
FROM players"""

CSV_SINK = f"""
SELECT update_id, {PLAYER_COLUMNS}
FROM (SELECT * REPLACE ({apply_to_columns(MARKER_AS_NULL, presets.TEXT_COLUMNS)}) FROM ({CLEAN_UPDATES}))"""
