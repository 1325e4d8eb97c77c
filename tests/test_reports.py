"""Tests for reports, using small tables with hand-computed expected values."""

from datetime import date, datetime
from math import sqrt

import pytest

from featurecast import presets
from featurecast.plans import backtests, history, quality
from featurecast.streaming import feeds
from tests.builders import (
    HEADER,
    INF,
    JANUARY_2021,
    NAN,
    make_csv_records,
    line,
    player,
    make_snapshot,
    update,
    write_tables,
)
from tests.support import column


def index_rows_by_key(df, key_length=1):
    """Return a dict mapping each row's first ``key_length`` values to its remaining values."""
    return {
        row[0] if key_length == 1 else row[:key_length]: row[key_length:]
        for row in df.collect()
    }


def near(*expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def profiled_dir(tmp_path_factory):
    raw_values = ["1", " 3 ", "-inf", "1e999", "N/A", None, "b", "B", "b", "B", "a"]
    end_of_day = datetime(2025, 1, 2, 23, 59, 59, 999999)
    return write_tables(
        tmp_path_factory.mktemp("profiled"),
        players=[
            player(9, player="a", goals=NAN, scout_notes="differs"),
            player(2, player=" a ", goals=None, team="Example FC\t"),
            player(5, player="b", goals=INF, team=""),
            player(7, player="b"),
            player(3, player="B"),
            player(8, player=" "),
            player(4, player=None),
        ],
        player_csv=[
            *make_csv_records(
                1, HEADER, *(line(goals=n) for n in (1, 2, 3, 10, "inf", "x")), 'bad"'
            ),
            *make_csv_records(
                2, HEADER.removesuffix(",winger"), line(goals="", team=" ")[:-2]
            ),
            *make_csv_records(3, HEADER),
        ],
        player_updates=[
            *(update(i, goals=text) for i, text in enumerate(raw_values)),
            update(6, goals="b"),
            update(20, goals="7", age="-", received_at=end_of_day),
        ],
    )


@pytest.fixture(scope="module")
def backtest_dir(tmp_path_factory):
    """Write three samples with identical form, giving persistence 0.6, volatility 0.05 and scale 100.

    The first sample's history has mean 100 and ends at 210, so its forecasts are 166, 139.6 and 123.76.
    """
    values = {
        "jump": [90] * 11 + [210, 150, 139.6, 123.76],
        "flat": [100] * 12 + [110, 100, 100],
        "free": [100] * 11 + [-1, 100, 100, 100],
    }
    overrides = {
        "jump": {},
        "flat": {},
        "free": {"position": "Goalkeeper", "age": None},
    }
    rows = [
        make_snapshot(
            100 * player_index + month,
            name,
            month,
            value,
            **overrides[name] if month == 11 else {}
        )
        for player_index, name in enumerate(values)
        for month, value in enumerate(values[name])
    ]
    uninjured_rows = [row | {"games_injured": 0} for row in rows]
    return write_tables(
        tmp_path_factory.mktemp("backtest"), player_snapshots=uninjured_rows
    )


def test_profile_counts_nan_as_missing_but_not_infinity_or_empty_string(
    spark, profiled_dir
):
    report = index_rows_by_key(quality.table_profile(spark, profiled_dir))
    assert report["goals"] == ("double", 7, 24, 5, 2 / 7)
    assert report["team"] == ("string", 7, 24, 7, 0)
    assert report["scout_notes"] == ("string", 7, 24, 1, 6 / 7)


def test_preview_returns_lowest_row_ids(spark, profiled_dir):
    assert column(quality.preview(spark, profiled_dir), "row_id") == [2, 3, 4]


def test_key_audit_distinguishes_duplicates_from_versions(spark, profiled_dir):
    report = index_rows_by_key(quality.player_key_audit(spark, profiled_dir))
    assert report == {"a": (2, 1, 2, 9), "b": (2, 2, 5, 7), None: (2, 1, 4, 8)}


def test_columns_are_ranked_by_missing_rate_per_file_with_name_tiebreak(
    spark, profiled_dir
):
    report = index_rows_by_key(quality.missing_share_topk(spark, profiled_dir), 2)
    assert len(report) == 40
    assert [report[1, rank] for rank in (1, 2)] == [("goals", 1 / 6, 6), ("age", 0, 6)]
    assert [report[2, rank][:2] for rank in (1, 2, 3)] == [
        ("goals", 1),
        ("winger", 1),
        ("age", 0),
    ]
    assert (report[1, 20][0], report[2, 20][0]) == ("team", "second_yellow_cards")


def test_csv_profile_computes_statistics_over_finite_values(spark, profiled_dir):
    report = index_rows_by_key(quality.profile_player_csv(spark, profiled_dir))
    statistics = (4, sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10)
    assert report["goals"] == near("double", 7, 22, 5, 2 / 7, 1, *statistics)
    assert report["team"] == ("string", 7, 22, 7, 0, *[None] * 8)
    assert {name for name, row in report.items() if row[5] is None} == {
        "team",
        "yellow_cards",
    }


def test_coercion_loss_report_deduplicates_updates(spark, profiled_dir):
    report = index_rows_by_key(quality.coercion_loss_report(spark, profiled_dir))
    assert report["goals"] == (2, 3, 2, 5, "B")
    assert report["height"] == (0, 12, 0, 0, None)


def test_daily_stream_profile_groups_by_received_date(spark, profiled_dir):
    report = index_rows_by_key(feeds.stream_daily_profile(spark, profiled_dir), 2)
    assert len(report) == 2 * len(presets.NUMERIC_COLUMNS)
    assert report[date(2025, 1, 1), "goals"] == near(11, 7 / 11, 2, sqrt(2), 1, 3)
    assert report[date(2025, 1, 2), "goals"] == (1, 0, 7, None, 7, 7)
    assert report[date(2025, 1, 2), "age"] == (1, 1, None, None, None, None)


def test_drift_is_normalized_by_overall_stddev(spark, tmp_path):
    observations = [("a", 0, 99), ("a", 0, 1), ("b", 0, 3), ("a", 1, 8)]
    rows = [
        make_snapshot(i, *observation) for i, observation in enumerate(observations)
    ]
    drift_df = quality.channel_drift_by_month(
        spark, write_tables(tmp_path, player_snapshots=rows)
    )
    report = index_rows_by_key(drift_df, 2)
    assert report[JANUARY_2021, "value"] == near(2, 2, sqrt(2), 2, -2 / sqrt(13))
    assert report[JANUARY_2021 + 1, "value"] == near(1, 8, None, 8, 4 / sqrt(13))
    assert report[JANUARY_2021, "ga_p90"] == (2, 0.75, 0, 0.75, None)


def test_history_coverage_counts_consecutive_month_runs_and_samples(spark, tmp_path):
    rows = [
        make_snapshot(month, "a", month, 1)
        for month in [*range(16), *range(17, 31), 40]
    ]
    rows += [
        rows[0],
        make_snapshot(50, "a", 16, NAN),
        make_snapshot(51, "b", 0, 1, observed_at=None),
    ]
    data_dir = write_tables(
        tmp_path, player_snapshots=[*rows, make_snapshot(52, None, 0, 1)]
    )
    assert index_rows_by_key(history.history_coverage_report(spark, data_dir)) == {
        "a": (32, 31, JANUARY_2021, JANUARY_2021 + 40, 3, 16, 2),
        "b": (1, 0, None, None, 0, 0, 0),
    }


def test_backtest_reverts_toward_historical_mean(spark, backtest_dir):
    report = index_rows_by_key(
        backtests.backtest_mean_reversion(spark, backtest_dir).drop("step"), 2
    )
    assert len(report) == 9
    assert [report["jump", h][1] for h in (1, 2, 3)] == pytest.approx(
        [166, 139.6, 123.76]
    )
    assert report["jump", 1] == near(150, 166, 10.5)
    assert report["free", 1] == near(100, 0.4 * 1100 / 12, 0)


def test_baselines_are_compared_with_naive_forecast(spark, backtest_dir):
    report = index_rows_by_key(backtests.compare_baselines(spark, backtest_dir), 2)
    naive_mse = (0.36 + 0.01 + 1) / 3
    history_mean_mse = (0.25 + 0.01 + 1 / 144) / 3
    r2 = 1 - naive_mse / ((0.09 + 0.01 + 0.04) / 3)
    assert report["newest_value", "one_step"] == near(
        3, 1.7 / 3, sqrt(naive_mse), r2, 1
    )
    assert report["history_mean", "one_step"][-1] == pytest.approx(
        sqrt(history_mean_mse / naive_mse)
    )
    assert report["mean_reversion", "one_step"][1] == pytest.approx(
        (0.16 + 0.1 + 19 / 30) / 3
    )
    assert {row[0] for (_, scope), row in report.items() if scope == "pooled"} == {9}


def test_errors_are_grouped_by_segment_as_of_sample_step(spark, backtest_dir):
    report = index_rows_by_key(
        backtests.forecast_error_by_segment(spark, backtest_dir), 3
    )
    mse = (0.16**2 + 0.1**2) / 2
    assert len(report) == 6
    assert report["att", "u24", 1] == near(2, 2, 0.03, 0.13, sqrt(mse), 1 - mse / 0.04)
    assert report["gk", "unknown", 1][:3] == near(1, 1, -19 / 30)


def test_interval_coverage_includes_bounds_and_skips_zero_stddev(spark, backtest_dir):
    report = index_rows_by_key(
        backtests.forecast_interval_coverage(spark, backtest_dir).drop("step")
    )
    assert report == {1: (2, 1, 1, 1, 0), 2: (2, 1, 0, 0, 1), 3: (2, 1, 0, 0, 1)}
