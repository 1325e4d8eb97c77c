"""Query plan and task size checks that verify the jobs scale to large, skewed data."""

import pytest

from featurecast.catalog import JOBS
from featurecast.operators.latest import (
    latest_per_key,
    partition_by_first_key,
    top_per_group,
)
from featurecast.operators.lookup import BROADCAST_SETTING, lookup_join
from featurecast.plans import panel
from featurecast.runtime.frames import create_local_df
from featurecast.sources import tables
from tests import builders
from tests.event_log import (
    max_shuffle_read_rows,
    shuffled_rows,
    find_unscalable_operators,
)
from tests.support import assert_same_rows, get_executed_plan, settings

HOT_KEY_ROWS = 9000


@pytest.fixture
def like_a_large_cluster(spark, monkeypatch):
    """Simulate a large cluster by disabling partition coalescing and automatic broadcast joins."""
    monkeypatch.setattr("featurecast.operators.latest.MIN_ROWS_PER_TASK", 1)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables skewed towards one player, one CSV file and duplicates of one row."""
    table_rows = builders.make_edge_case_tables()
    hot_ids = range(1000, 1000 + HOT_KEY_ROWS)
    table_rows["players"] += [builders.player(i, player="/p/1") for i in hot_ids]
    table_rows["player_csv"] += builders.make_csv_records(
        99, builders.HEADER, *[builders.line()] * HOT_KEY_ROWS
    )
    for record_id in [*hot_ids, *[999] * HOT_KEY_ROWS]:
        table_rows["player_updates"].append(builders.update(record_id))
        table_rows["player_snapshots"].append(
            builders.make_snapshot(record_id, "/p/1", 30, 5e5)
        )
    return builders.write_tables(tmp_path_factory.mktemp("skewed"), **table_rows)


@pytest.mark.parametrize(
    "name",
    [
        "missing_share_topk",
        "coercion_loss_report",
        "player_key_audit",
        "feature_summary_by_segment",
        "history_coverage_report",
        "assemble_sequences",
        "forecast_error_by_segment",
        "impute_and_scale_approx",
        "forecast_mean_reversion",
        "team_value_outlook",
        "upsert_feature_table",
        "end_to_end_run",
        "stream_current_features",
        "stream_sequence_windows",
    ],
)
def test_hot_key_is_not_shuffled_to_a_single_task(
    spark, like_a_large_cluster, event_log, skewed_dir, name
):
    JOBS[name](spark, skewed_dir).write.format("noop").mode("overwrite").save()
    events = event_log.read_new()
    assert max_shuffle_read_rows(events) < HOT_KEY_ROWS * 0.6
    assert not find_unscalable_operators(events)


@pytest.mark.parametrize("name", ["assemble_sequences", "forecast_error_by_segment"])
def test_monthly_rows_are_shuffled_once_despite_hot_key(
    spark, event_log, tmp_path, name
):
    monthly_rows = [
        builders.make_snapshot(i, f"/p/{i // 20}", i % 20, 5e5) for i in range(4000)
    ]
    hot_key_rows = [
        builders.make_snapshot(4000 + i, "/p/1", i % 20, 5e5) for i in range(1000)
    ]
    input_dir = builders.write_tables(
        tmp_path, player_snapshots=monthly_rows + hot_key_rows
    )
    JOBS[name](spark, input_dir).write.format("noop").mode("overwrite").save()
    assert shuffled_rows(event_log.read_new()) < 1.5 * len(monthly_rows)


def test_player_is_counted_once_per_segment_with_null_role_or_age(spark, tmp_path):
    rows = [
        builders.make_snapshot(i, "/p/1", i, 5e5, position=None, age=None)
        for i in range(17)
    ]
    rows += [
        builders.make_snapshot(
            100 + i, "/p/2", i, 6e5, position=None, age=25.0 if i == 12 else None
        )
        for i in range(17)
    ]
    rows += [builders.make_snapshot(200 + i, None, i, 7e5) for i in range(17)]
    input_dir = builders.write_tables(tmp_path, player_snapshots=rows * 2)
    actual_df = JOBS["forecast_error_by_segment"](spark, input_dir).selectExpr(
        "career_stage = 'unknown'", "horizon", "n", "n_players"
    )
    expected = [(False, h, 1, 1) for h in (1, 2, 3)] + [
        (True, h, 5, 2) for h in (1, 2, 3)
    ]
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize(("n_keys", "n_hot"), [(0, 0), (400, 0), (400, 300), (1, 300)])
def test_partitioning_preserves_latest_rows_for_null_duplicate_and_hot_keys(
    spark, n_keys, n_hot
):
    rows = [(f"p{i // 4}", i % 4, i, float(i)) for i in range(n_keys)]
    rows += [
        ("p0", i % 3 or None, i or None, float(i) if i % 2 else None)
        for i in range(n_hot)
    ]
    if rows:
        rows += [(None, 1, 1, 1.0), (None, 1, 2, None), ("", None, None, 3.0)] * 2
    df = create_local_df(spark, rows, "who string, t int, at int, x double")
    for cols in (["x"], ["at", "x"]):
        dedup_args = (["who", "t"], ["at"], cols)
        actual_df = latest_per_key(partition_by_first_key(df, *dedup_args), *dedup_args)
        assert_same_rows(actual_df.collect(), latest_per_key(df, *dedup_args).collect())


def test_large_lookup_uses_salted_join(spark, like_a_large_cluster, event_log):
    key_expr = (
        f"CASE WHEN id < {HOT_KEY_ROWS} THEN 0 WHEN id % 7 > 0 THEN id % 90 END AS k"
    )
    skewed_df = spark.range(HOT_KEY_ROWS + 500).selectExpr("id", key_expr)
    lookup_df = spark.range(50).selectExpr("id AS k", "map('twice', 2 * id) AS v")
    with settings(spark, {BROADCAST_SETTING: "100"}):
        joined_df = lookup_join(skewed_df, lookup_df, "k", "id")
    actual = joined_df.collect()
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max_shuffle_read_rows(event_log.read_new()) < HOT_KEY_ROWS / 3
    assert sorted(row.id for row in actual) == list(range(HOT_KEY_ROWS + 500))
    assert all(
        row.v == ({"twice": 2 * row.k} if row.k in range(50) else None)
        for row in actual
    )


def test_large_deliveries_are_read_without_shuffle(spark, awkward_dir, monkeypatch):
    shuffled_df = tables.read_deliveries(spark, awkward_dir)
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    unshuffled_df = tables.read_deliveries(spark, awkward_dir)
    assert "Exchange" in get_executed_plan(
        shuffled_df
    ) and "Exchange" not in get_executed_plan(unshuffled_df)
    assert sorted(unshuffled_df.collect()) == sorted(shuffled_df.collect())


def test_top_per_group_limits_rows_before_shuffle(
    spark, like_a_large_cluster, event_log
):
    df = spark.range(HOT_KEY_ROWS, numPartitions=4).selectExpr("id", "id > 5 AS hot")
    assert len(top_per_group(df, ["hot"], ["id"], 3, "rank").collect()) == 6
    assert max_shuffle_read_rows(event_log.read_new()) <= 5 * 3


@pytest.mark.parametrize(
    "name", ["player_features", "augment_features", "minmax_rescale"]
)
def test_row_wise_jobs_have_no_shuffle_or_join(spark, small_dir, name):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert "Exchange" not in plan
    assert "Join" not in plan


def test_sequence_windows_prunes_scan_to_four_columns(spark, small_dir):
    plan = JOBS["sequence_windows"](spark, small_dir)._jdf.queryExecution().sparkPlan()
    scanned_columns = plan.collectLeaves().head().requiredSchema().fieldNames()
    assert list(scanned_columns) == [
        "snapshot_id",
        "player",
        "current_value",
        "observed_at",
    ]


def test_month_filter_is_pushed_down_to_stored_panel(spark, event_log, tmp_path):
    table = panel.open_monthly_table(spark, str(tmp_path))
    df = spark.range(480_000, numPartitions=1)
    table.upsert(df.selectExpr("string(id DIV 48) AS player", "int(id % 48) AS step"))
    event_log.read_new()
    assert table.read().filter("step >= 46").count() == 20_000
    task_metrics = [
        event["Task Metrics"]
        for event in event_log.read_new()
        if "Task Metrics" in event
    ]
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
        < 100_000
    )


def test_plan_check_detects_unscalable_operators(spark, event_log):
    df = spark.range(3)
    df.crossJoin(df).collect()
    df.selectExpr("row_number() OVER (ORDER BY id)").collect()
    df.selectExpr("median(id)").collect()
    operators = find_unscalable_operators(event_log.read_new())
    assert operators == {"BroadcastNestedLoopJoin", "Window", "ObjectHashAggregate"}
