"""DuckDB reference queries for the final results of the ``feeds`` streaming jobs."""

from featurecast.plans.ingest_sql import VALIDATED_LINES
from featurecast.plans.players_sql import (
    CLEAN_UPDATES,
    FEATURE_COLUMNS,
    FEATURED_UPDATES,
    FINITE_OR_NULL,
    LATEST_UPDATES,
)
from featurecast.plans.quality_sql import cells
from featurecast.presets import NUMERIC_COLUMNS

STREAM_CSV_INGEST = f"""
SELECT file_id, count(*) FILTER (line_no = 1 AND passed) > 0 AS accepted,
    count(*) FILTER (line_no <> 1 AND passed) AS n_loaded,
    count(*) FILTER (line_no <> 1 AND NOT passed) AS n_rejected,
    count(*) FILTER (line_no <> 1 AND line_text = '') AS n_empty
FROM player_csv
LEFT JOIN (SELECT file_id, line_no, reason IS NULL AS passed FROM ({VALIDATED_LINES}))
    USING (file_id, line_no)
GROUP BY file_id"""

STREAM_PLAYER_FEATURES = (
    f"SELECT update_id, player, {FEATURE_COLUMNS} FROM ({FEATURED_UPDATES})"
)

STREAM_CURRENT_FEATURES = f"""
SELECT player, update_id, n_updates, team, current_value, {FEATURE_COLUMNS}
FROM ({LATEST_UPDATES})"""

STREAM_DAILY_PROFILE = f"""
SELECT CAST(received_at AS DATE) AS received_day, column_name, count(*) AS row_count,
    1 - count(cell) / count(*) AS missing_share, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, {FINITE_OR_NULL.format("cell")} AS x FROM ({cells(CLEAN_UPDATES, NUMERIC_COLUMNS)}))
GROUP BY ALL"""
