import random

import pytest

from featurecast.plans import history_sql, incremental, incremental_sql
from tests import builders
from tests.builders import JANUARY_2021
from tests.event_log import count_file_scans
from tests.support import assert_matches_sql, column

ALL_SAMPLES = f"SELECT * EXCLUDE (is_latest) FROM ({history_sql.SEQUENCE_WINDOWS})"


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    updates = builders.make_edge_case_updates()
    random.Random(0).shuffle(updates)
    for batch_id, batch in enumerate(
        [updates[:10], updates[25:], updates[5:30], updates[:10]]
    ):
        data_dir = builders.write_tables(
            tmp_path / f"in{batch_id}",
            players=builders.make_edge_case_players(),
            player_updates=batch,
        )
        merged_df = incremental.upsert_feature_table(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged_df, incremental_sql.UPSERT_FEATURE_TABLE, awkward_dir)

    quarantine_df = incremental.KeyedTable(
        spark, f"{tmp_path}/quarantine", ["update_id"]
    ).read()
    reasons = sorted(quarantine_df.select("update_id", "reason").collect())
    assert reasons == [(5, "no_player"), (6, "no_player"), (7, "no_time")]
    assert spark.read.parquet(f"{tmp_path}/quarantine/0*").count() == 3


@pytest.mark.parametrize("version", [0, 1])
def test_interrupted_upsert_can_be_retried(
    spark, awkward_dir, tmp_path, stop_after, version
):
    with stop_after(f"{tmp_path}/current_features", version):
        incremental.upsert_feature_table(spark, awkward_dir, str(tmp_path))
    merged_df = incremental.upsert_feature_table(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, incremental_sql.UPSERT_FEATURE_TABLE, awkward_dir)


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def backfill(goals, **options):
        rows = [
            builders.make_snapshot(month, "a", month, 1, day=1, goals=goals)
            for month in (10, 11, 12)
        ]
        data_dir = builders.write_tables(tmp_path / f"in{goals}", player_snapshots=rows)
        history_df = incremental.backfill_feature_history(
            spark, data_dir, str(tmp_path), **options
        )
        return sorted(
            (row.step - JANUARY_2021, row.goals_p90) for row in history_df.collect()
        )

    assert backfill(20) == [(10, 1), (11, 1), (12, 1)]
    assert backfill(40, months=["2021-12"]) == [(10, 1), (11, 2), (12, 1)]
    assert backfill(60) == [(10, 3), (11, 3), (12, 3)]


def test_month_filter_is_pushed_down_as_timestamp_range(spark, event_log, awkward_dir):
    history_df = incremental.backfill_feature_history(
        spark, awkward_dir, months=["2023-03"]
    )
    filters = r"GreaterThanOrEqual\(observed_at,2023-03-01T00:00\), LessThan\(observed_at,2023-04-01"
    assert count_file_scans(event_log.read_new(), f"PushedFilters.*{filters}") == 1
    assert {603, 604} & set(column(history_df, "snapshot_id")) == {603}


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = incremental.refresh_training_samples(spark, awkward_dir, str(tmp_path))
    assert set(column(first_df, "outcome")) == {"inserted", "updated", "unchanged"}
    rerun_df = incremental.refresh_training_samples(spark, awkward_dir, str(tmp_path))
    assert set(column(rerun_df, "outcome")) == {"unchanged"}
    assert_matches_sql(rerun_df.drop("outcome"), ALL_SAMPLES, awkward_dir)


@pytest.mark.parametrize("version", [0, 1])
def test_refresh_interrupted_between_writes_can_be_retried(
    spark, awkward_dir, tmp_path, stop_after, version
):
    with stop_after(f"{tmp_path}/panel", version):
        incremental.refresh_training_samples(spark, awkward_dir, str(tmp_path))
    refreshed_df = incremental.refresh_training_samples(
        spark, awkward_dir, str(tmp_path)
    )
    assert_matches_sql(
        refreshed_df, incremental_sql.REFRESH_TRAINING_SAMPLES, awkward_dir
    )
