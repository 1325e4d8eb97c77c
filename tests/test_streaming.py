"""Check that streams match batch results regardless of order, batching, duplicates and failures."""

import random

import numpy as np
import pytest

from featurecast.catalog import JOBS
from featurecast.operators.split import Split
from featurecast.plans import ingest, ingest_sql, studies
from featurecast.sources import model_store
from featurecast.streaming import feeds, retraining, runner, scoring
from tests import builders
from tests.brute_force import (
    predict_linear,
    least_squares,
    rmse,
    compute_metrics,
    windows,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    settings,
    run_cases_concurrently,
    get_sql_by_job,
)

STATEMENTS = get_sql_by_job()

# Stream name -> (source table, output table after whose upsert a failure is injected).
RESTART_CASES = {
    "stream_csv_ingest": ("player_csv", "ledger"),
    "stream_current_features": ("player_updates", "current_features"),
    "stream_daily_profile": ("player_updates", "daily_profile"),
    "stream_monthly_panel": ("player_snapshots", "panel"),
    "stream_sequence_windows": ("player_snapshots", "panel"),
    "stream_mean_reversion": ("player_snapshots", "forecasts"),
    "stream_model_scoring": ("player_snapshots", "panel"),
    "stream_forecast_errors": ("player_snapshots", "scored"),
}


@pytest.fixture(scope="module", autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions, since each has a state store that every restart must reopen."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_out_of_order_batches(table):
    """Split edge-case rows into three overlapping batches; some CSV headers arrive after their data."""
    rows = builders.make_edge_case_tables()[table]
    if table == "player_csv":
        return [rows[1::3], rows[2::3] + rows[:9], rows[::3] + rows[-9:]]
    random.Random(3).shuffle(rows)
    tenth = len(rows) // 10
    return [
        rows[: 8 * tenth],
        rows[7 * tenth : 9 * tenth],
        rows[9 * tenth :] + rows[:3],
    ]


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory, stop_after):
    """Fail each stream in its second batch, restart it, and return its result and output directory."""
    root = tmp_path_factory.mktemp("streams")
    model, stats = studies.fit_on_all_samples(spark, awkward_dir)

    def run_with_restart(name):
        source_table, fail_after_table = RESTART_CASES[name]
        data_dir = f"{root}/{name}/in"
        output_dir = f"{root}/{name}/out"
        model_store.save_models(spark, f"{output_dir}/models", [model], stats)
        first_batch, second_batch, third_batch = make_out_of_order_batches(source_table)
        builders.append_table_file(
            data_dir, "players", builders.make_edge_case_players()
        )
        builders.append_table_file(data_dir, source_table, first_batch)
        builders.append_table_file(data_dir, source_table, second_batch)
        with stop_after(f"{output_dir}/{fail_after_table}", 1):
            JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
        builders.append_table_file(data_dir, source_table, third_batch)
        return JOBS[name](spark, data_dir, output_dir, files_per_batch=1), output_dir

    return run_cases_concurrently(run_with_restart, RESTART_CASES)


@pytest.mark.parametrize("name", [name for name in RESTART_CASES if name in STATEMENTS])
def test_final_tables_match_batch_result(resumed, awkward_dir, name):
    result, _ = resumed[name].result()
    assert_matches_sql(result, STATEMENTS[name], awkward_dir)


def test_streamed_csv_rows_match_batch_ingest_in_all_columns(
    spark, resumed, awkward_dir, tmp_path
):
    _, output_dir = resumed["stream_csv_ingest"].result()
    ingest.ingest_player_csv(spark, awkward_dir, str(tmp_path))
    clean_df = feeds.read_streamed_rows(spark, output_dir)
    expected_df = spark.read.parquet(f"{tmp_path}/clean")
    assert sorted(clean_df.dtypes) == sorted(expected_df.dtypes)
    assert_same_rows(clean_df.to(expected_df.schema).collect(), expected_df.collect())
    quarantined_df = feeds.read_streamed_quarantine(spark, output_dir).filter(
        "line_no <> 1"
    )
    assert_matches_sql(quarantined_df, ingest_sql.CSV_QUARANTINE, awkward_dir)


def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, awkward_dir, tmp_path
):
    def run_and_read_offset_log(name):
        JOBS["stream_monthly_panel"](spark, awkward_dir, str(tmp_path / name))
        return (tmp_path / name / "checkpoint" / "offsets" / "0").read_text()

    assert "RocksDBStateStoreProvider" in run_and_read_offset_log("plain")
    assert spark.conf.get(runner.STATE_STORE_PROVIDER_KEY, None) is None
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(spark, {runner.STATE_STORE_PROVIDER_KEY: hdfs_provider}):
        assert hdfs_provider in run_and_read_offset_log("chosen")


def test_feature_log_records_each_update_exactly_once(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    (data_dir / "player_updates.parquet").mkdir(parents=True)
    assert feeds.stream_player_features(spark, str(data_dir), str(output_dir)).isEmpty()
    for batch_id, batch in enumerate(make_out_of_order_batches("player_updates")):
        builders.append_table_file(data_dir, "player_updates", batch)
        feature_log_df = feeds.stream_player_features(
            spark, str(data_dir), str(output_dir)
        )
        # Delete the batch's commit log entry so that the next run replays it.
        for file_name in (f"{batch_id}", f".{batch_id}.crc"):
            (output_dir / "checkpoint" / "commits" / file_name).unlink()
    assert_matches_sql(
        feature_log_df, STATEMENTS["stream_player_features"], awkward_dir
    )


def fit_linear_weights(data_dir):
    samples = windows(data_dir)
    return least_squares(samples.history, samples.targets)


def expected_forecasts(data_dir):
    latest_samples = windows(data_dir, 0, newest_only=True)
    forecasts = predict_linear(fit_linear_weights(data_dir), latest_samples.history)
    rows = latest_samples.rows.iterrows()
    return [
        (row.player, h + 1, row.step, forecasts[i, h])
        for i, row in rows
        for h in range(3)
    ]


def expected_errors(data_dir):
    samples = windows(data_dir, 1)
    labels = samples.targets[:, 0] / samples.scale
    forecasts = (
        predict_linear(fit_linear_weights(data_dir), samples.history)[:, 0]
        / samples.scale
    )
    step_groups = samples.rows.groupby("step").indices.items()
    return [
        (int(step) + 1, *compute_metrics(labels[idx], forecasts[idx]))
        for step, idx in step_groups
    ]


SCORING_JOBS = [
    (scoring.stream_model_scoring, expected_forecasts),
    (scoring.stream_forecast_errors, expected_errors),
]


@pytest.mark.parametrize(("job", "expected"), SCORING_JOBS)
def test_scoring_fits_a_model_if_none_is_saved(spark, data_dir, job, expected):
    assert_same_rows(job(spark, data_dir).collect(), expected(data_dir), 1e-7)


@pytest.mark.parametrize(("job", "expected"), SCORING_JOBS)
def test_saved_model_scores_final_values_after_restart(
    resumed, awkward_dir, job, expected
):
    result, _ = resumed[job.__name__].result()
    assert_same_rows(result.collect(), expected(awkward_dir), 1e-7)


def test_forecast_is_retracted_until_history_gap_is_backfilled(spark, tmp_path):
    def append_and_get_scored_months(*rows):
        builders.append_table_file(tmp_path, "player_snapshots", list(rows))
        forecasts = scoring.stream_model_scoring(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return {
            row.player: row.step - builders.JANUARY_2021 for row in forecasts.collect()
        }

    assert append_and_get_scored_months(*builders.histories(2)) == {
        "/p/0": 23,
        "/p/1": 23,
    }
    assert append_and_get_scored_months(
        builders.make_snapshot(100, "/p/0", 25, 5e5)
    ) == {"/p/1": 23}
    assert append_and_get_scored_months(
        builders.make_snapshot(101, "/p/0", 24, 5e5)
    ) == {"/p/0": 25, "/p/1": 23}


def test_retraining_is_independent_of_batching_and_reports_correct_loss(
    spark, tmp_path, stop_after
):
    rows = builders.histories(
        40, months=36, next_value=lambda value, _, rng: value / 2 + rng.gauss(5e5, 5e4)
    )
    late_rows = [
        row
        for row in rows
        if row["observed_at"].year == 2021 and row["observed_at"].month < 5
    ]
    rows = sorted(
        (row for row in rows if row not in late_rows),
        key=lambda row: row["observed_at"],
    )
    corrections = [
        row
        | {
            "snapshot_id": row["snapshot_id"] + 5000,
            "current_value": 3 * row["current_value"],
        }
        for row in rows[-300::7]
    ]
    for batch in (rows[:700], rows[600:], corrections, late_rows):
        builders.append_table_file(tmp_path, "player_snapshots", batch)
    data_dir = str(tmp_path)
    with stop_after(f"{tmp_path}/steps/versions", 1):
        retraining.stream_model_refresh(
            spark, data_dir, f"{tmp_path}/steps", files_per_batch=1
        )
    incremental_df = retraining.stream_model_refresh(
        spark, data_dir, f"{tmp_path}/steps", 1
    )
    single_batch_df = retraining.stream_model_refresh(
        spark, data_dir, f"{tmp_path}/once"
    )
    assert_same_rows(incremental_df.collect(), single_batch_df.collect())

    versions_df = incremental_df.filter("model = 'univariate'").orderBy("version")
    latest = versions_df.collect()[-1]
    samples = windows(data_dir)
    assert incremental_df.count() == 3 * latest.version
    assert column(versions_df, "version") == list(range(1, 9))
    assert (np.diff(column(versions_df, "n_train")) > 0).all()
    assert latest.n_train + latest.n_val == len(samples.rows)

    model_names = ["univariate", "encdec_seq"]
    version_dir = f"models/version-{latest.version}"
    models, stats = model_store.load_models(
        spark, f"{tmp_path}/steps/{version_dir}", model_names
    )
    expected_models, expected_stats = model_store.load_models(
        spark, f"{tmp_path}/once/{version_dir}", model_names
    )
    assert stats == expected_stats
    np.testing.assert_allclose(models[1].weights, expected_models[1].weights, atol=1e-9)
    split_by_player = dict(
        Split("player")
        .assign(spark.createDataFrame(samples.rows[["player"]]))
        .collect()
    )
    val_mask = (samples.rows.player.map(split_by_player) == "val").to_numpy()
    scaled_values = samples.cells[val_mask, :, 0] / stats["scale"]["value"]
    val_rmse = rmse(
        scaled_values[:, 12],
        predict_linear(models[0].weights, scaled_values[:, :12])[:, 0],
    )
    assert latest.val_mse == pytest.approx(val_rmse**2)
    assert val_rmse < rmse(scaled_values[:, 12], scaled_values[:, 11])
