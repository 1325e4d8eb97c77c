"""DuckDB SQL reference queries for the ``backtests`` jobs."""

from featurecast.plans.baseline_sql import with_forecasts, with_parameters
from featurecast.plans.panel_sql import PANEL, PANEL_SCALE, SAMPLES

_BACKTEST_INPUTS = f"""
SELECT *, list_avg(history) AS anchor, value AS newest_value, {PANEL_SCALE} AS scale
FROM ({with_parameters(SAMPLES, PANEL)})"""
_BACKTEST_FORECASTS = (
    f"SELECT *, targets[horizon] AS label FROM ({with_forecasts(_BACKTEST_INPUTS)})"
)

_METRIC_AGGREGATES = """avg(abs(prediction - label) / scale) AS mae,
    sqrt(avg(((prediction - label) / scale) ** 2)) AS rmse,
    1 - avg(((prediction - label) / scale) ** 2) / (var_pop(label / scale) + 1e-9) AS r2"""

BACKTEST_MEAN_REVERSION = f"""
SELECT player, step, horizon, label, prediction, step_std FROM ({_BACKTEST_FORECASTS})"""

REGRESSION_METRICS = f"""
SELECT scope, count(label) AS n, {_METRIC_AGGREGATES}
FROM unnest(['h1', 'h2', 'h3', 'pooled']) AS scopes(scope)
LEFT JOIN ({_BACKTEST_FORECASTS}) ON scope IN ('h' || horizon, 'pooled')
GROUP BY scope"""

COMPARE_BASELINES = f"""
WITH forecasts AS (
    SELECT horizon, label, scale,
        unnest(['newest_value', 'history_mean', 'mean_reversion']) AS model,
        unnest([newest_value, anchor, prediction]) AS prediction
    FROM ({_BACKTEST_FORECASTS})
), scores AS (
    SELECT model, scope, count(*) AS n, {_METRIC_AGGREGATES}
    FROM forecasts
    JOIN unnest(['one_step', 'pooled']) AS scopes(scope) ON horizon = 1 OR scope = 'pooled'
    GROUP BY ALL
)
SELECT scores.*, scores.rmse / nullif(bar.rmse, 0) AS rmse_ratio
FROM scores JOIN scores AS bar ON bar.scope = scores.scope AND bar.model = 'newest_value'"""

FORECAST_ERROR_BY_SEGMENT = f"""
SELECT role_group, coalesce(career_stage, 'unknown') AS career_stage, horizon, count(*) AS n,
    count(DISTINCT player) AS n_players, avg((prediction - label) / scale) AS bias, {_METRIC_AGGREGATES}
FROM ({_BACKTEST_FORECASTS}) GROUP BY ALL"""

FORECAST_INTERVAL_COVERAGE = f"""
SELECT step, width, count(*) FILTER (step_std > 0) AS n, count(*) - n AS n_no_band,
    count(*) FILTER (step_std > 0 AND label < prediction - width * step_std) AS n_below,
    count(*) FILTER (step_std > 0 AND label > prediction + width * step_std) AS n_above,
    (n - n_below - n_above) / nullif(n, 0) AS coverage
FROM (SELECT *, unnest([1, 2, 3]) AS width FROM ({_BACKTEST_FORECASTS}) WHERE horizon = 1)
GROUP BY step, width"""

FIT_MEAN_REVERSION = f"""
WITH months AS (SELECT player, step, value FROM ({PANEL})),
pairs AS (
    SELECT a.player, a.value AS x, b.value AS y
    FROM months AS a JOIN months AS b ON b.player = a.player AND b.step = a.step + 1
), lines AS (
    SELECT player, if(min(x) < max(x), regr_slope(y, x), NULL) AS alpha, regr_intercept(y, x) AS c
    FROM pairs GROUP BY player HAVING count(*) >= 12
)
SELECT player, CAST(count(*) AS INT) AS n_pairs, alpha,
    if(alpha BETWEEN -0.99 AND 0.99, c / (1 - alpha), NULL) AS long_run_value,
    sqrt(avg((y - c - alpha * x) ** 2)) / avg(x) AS volatility
FROM pairs JOIN lines USING (player) GROUP BY player, alpha, c"""
