"""DuckDB SQL reference queries for the ``quality`` jobs."""

from featurecast import presets
from featurecast.plans.ingest_sql import INGEST_PLAYER_CSV
from featurecast.plans.panel_sql import PANEL
from featurecast.plans.players_sql import (
    CLEAN_PLAYERS,
    FEATURED_PLAYERS,
    FINITE_OR_NULL,
    PARSE_NUMBER,
    PLAYER_COLUMNS,
    MARKER_AS_NULL,
)


def cells(query: str, cols: tuple[str, ...], template: str = "{0}") -> str:
    """Unpivot ``cols`` into ``column_name`` and ``cell``, applying ``template`` to each value."""
    value_exprs = ", ".join(template.format(f'"{name}"') for name in cols)
    return f"""
SELECT *, unnest({list(cols)}) AS column_name, unnest([{value_exprs}]) AS cell FROM ({query})"""


_STATISTICS = """avg({0}) AS mean, stddev_samp({0}) AS std, min({0}) AS min_value,
    quantile_cont({0}, 0.25) AS p25, quantile_cont({0}, 0.5) AS p50,
    quantile_cont({0}, 0.75) AS p75, max({0}) AS max_value""".format(
    FINITE_OR_NULL.format("cell")
)

_MISSING_VALUE_AGGREGATES = """count(*) AS row_count, count(*) FILTER (NOT cell) AS n,
    count(*) FILTER (cell) / count(*) AS missing_share"""

PROFILE_PLAYER_CSV = f"""
WITH loaded AS MATERIALIZED ({INGEST_PLAYER_CSV}),
gaps AS (
    SELECT column_name, {_MISSING_VALUE_AGGREGATES}
    FROM ({cells("FROM loaded", presets.PLAYER_COLUMNS, "{0} IS NULL")}) GROUP BY ALL
), figures AS (
    SELECT column_name, {_STATISTICS}
    FROM ({cells("FROM loaded", presets.NUMERIC_COLUMNS)}) GROUP BY ALL
)
SELECT column_name, if(column_name IN {presets.TEXT_COLUMNS}, 'string', 'double') AS data_type,
    coalesce(row_count, 0) AS row_count, 22 AS column_count, coalesce(n, 0) AS n, missing_share,
    CAST(if(row_number() OVER worst <= 20, row_number() OVER worst, NULL) AS INT) AS missing_rank,
    figures.* EXCLUDE (column_name)
FROM unnest({list(presets.PLAYER_COLUMNS)}) AS listed(column_name)
LEFT JOIN gaps USING (column_name) LEFT JOIN figures USING (column_name)
WINDOW worst AS (ORDER BY missing_share DESC, column_name)"""

MISSING_SHARE_TOPK = f"""
SELECT file_id,
    CAST(row_number() OVER (PARTITION BY file_id ORDER BY missing_share DESC, column_name) AS INT)
        AS missing_rank,
    column_name, missing_share, row_count
FROM (
    SELECT file_id, column_name, {_MISSING_VALUE_AGGREGATES}
    FROM ({cells(INGEST_PLAYER_CSV, presets.PLAYER_COLUMNS, "{0} IS NULL")}) GROUP BY ALL)
QUALIFY missing_rank <= 20"""

TABLE_PROFILE = f"""
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, row_count,
    24 AS column_count, n, missing_share
FROM (
    SELECT column_name, {_MISSING_VALUE_AGGREGATES}
    FROM ({cells(CLEAN_PLAYERS, ("row_id", *presets.PLAYER_COLUMNS, "scout_notes"), "{0} IS NULL")})
    GROUP BY ALL)
JOIN (DESCRIBE players) USING (column_name)"""

PREVIEW = "FROM players ORDER BY row_id LIMIT 3"

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(*) FILTER (NOT isnan(cell)) AS n, {_STATISTICS}
FROM ({cells("FROM player_snapshots", presets.SNAPSHOT_NUMERIC_COLUMNS)}) GROUP BY ALL"""

COERCION_LOSS_REPORT = f"""
WITH parsed AS (
    SELECT column_name, {MARKER_AS_NULL.format("cell")} AS text, {PARSE_NUMBER.format("cell")} AS number,
        count(*) OVER (PARTITION BY column_name, cell) AS frequency
    FROM ({cells("SELECT DISTINCT * FROM player_updates", presets.NUMERIC_COLUMNS)})
)
SELECT column_name, count(*) - count(text) AS n_missing,
    count(*) FILTER (isfinite(number)) AS n_finite, count(*) FILTER (isinf(number)) AS n_infinite,
    count(text) - count(number) AS n_junk,
    first(text ORDER BY frequency DESC, text)
        FILTER (text IS NOT NULL AND number IS NULL) AS top_junk
FROM parsed GROUP BY ALL"""

PLAYER_KEY_AUDIT = f"""
SELECT player, count(*) AS n_rows, count(DISTINCT row({PLAYER_COLUMNS})) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT * REPLACE (nullif(player, '') AS player) FROM ({CLEAN_PLAYERS}))
GROUP BY player HAVING n_rows > 1 OR player IS NULL"""

FEATURE_SUMMARY_BY_SEGMENT = f"""
SELECT role_group, coalesce(career_stage, 'unknown') AS career_stage, column_name AS feature,
    count(*) AS n, count(*) FILTER (cell = 0) AS n_zero, {_STATISTICS}
FROM ({cells(FEATURED_PLAYERS, presets.NUMERIC_FEATURES)}) GROUP BY ALL"""

CHANNEL_DRIFT_BY_MONTH = f"""
WITH channels AS ({cells(PANEL, presets.MODEL_CHANNELS)}),
overall AS (
    SELECT column_name, avg(cell) AS centre,
        if(count(DISTINCT cell) > 1, stddev_samp(cell), NULL) AS spread
    FROM channels GROUP BY ALL
)
SELECT step, column_name AS channel, count(*) AS n, avg(cell) AS mean, stddev_samp(cell) AS std,
    median(cell) AS p50, (avg(cell) - any_value(centre)) / any_value(spread) AS mean_shift
FROM channels JOIN overall USING (column_name) GROUP BY ALL"""
