import random

import numpy as np
import pytest

from featurecast import presets
from featurecast.operators import sequences
from featurecast.plans import features, history_sql, players_sql, training_set
from featurecast.runtime.frames import create_local_df
from tests import builders
from tests.support import run_sql

FORM = list(presets.FORM_CHANNELS)


def panel(spark, rows):
    return create_local_df(spark, rows, "who string, t int, x double, y double")


def test_sixteen_months_yield_two_samples_and_none_with_a_gap(spark):
    rows = [
        (player, t, t, -t)
        for player in "ab"
        for t in range(16)
        if (player, t) != ("b", 7)
    ]
    samples = sequences.sequence_windows(panel(spark, rows), "who", "t", ["x"])
    assert sorted(samples.collect()) == [
        ("a", 11, list(range(12)), [12, 13, 14], False),
        ("a", 12, list(range(1, 13)), [13, 14, 15], True),
    ]


@pytest.mark.parametrize(("history", "horizon"), [(1, 0), (1, 1), (4, 2), (12, 3)])
def test_samples_match_brute_force_search(spark, history, horizon):
    rng = random.Random(history)
    observations = {
        (f"p{player}", t): (rng.random(), rng.choice([None, rng.random()]))
        for player in range(30)
        for t in range(-5, player * 2)
        if rng.random() < 0.93
    }
    expected = {}
    for player, t in observations:
        window = [
            observations.get((player, t + offset))
            for offset in range(1 - history, horizon + 1)
        ]
        if all(window):
            x, y = map(list, zip(*window, strict=True))
            expected[player, t] = (x[:history], y[:history], x[history:])
    latest_keys = set(dict(sorted(expected)).items())

    rows = [(*key, *values) for key, values in observations.items()]
    df = panel(spark, rng.sample(rows, len(rows)))
    all_samples, latest_samples = (
        sequences.sequence_windows(
            df, "who", "t", ["x", "y"], history, horizon, latest_only
        ).collect()
        for latest_only in (False, True)
    )
    assert len(all_samples) == len(expected)
    assert {row[:2]: row[2:5] for row in all_samples} == expected
    assert (
        {row[:2] for row in all_samples if row.is_latest}
        == {row[:2] for row in latest_samples}
        == latest_keys
    )


def test_latest_history_requires_consecutive_steps(spark):
    steps_by_player = {"whole": [1, 3, 4, 5], "broken": [1, 2, 3, 5], "short": [4, 5]}
    rows = [
        (player, t, t, 0) for player, steps in steps_by_player.items() for t in steps
    ]
    series = sequences.pack_series(panel(spark, rows), "who", "t", ["x"])
    assert sequences.get_latest_histories(series, ["x"], 3).collect() == [
        ("whole", 5, [3, 4, 5])
    ]


def test_assembled_inputs_are_step_major_and_round_trip_to_channels(spark):
    samples = create_local_df(
        spark, [([1, 2, 3], [4, 5, 6])], "x array<double>, y array<double>"
    )
    assembled = sequences.assemble_sequences(samples, ["y", "x"]).select("inputs")
    assert assembled.first().inputs == [[4, 1], [5, 2], [6, 3]]
    assert sequences.add_channel_histories(assembled, ["y", "x"]).first()[1:] == (
        [4, 5, 6],
        [1, 2, 3],
    )


def test_jitter_is_independent_gaussian_noise(spark, data_dir):
    static = features.player_features(spark, data_dir).toPandas().sort_values("row_id")
    jittered = training_set.augment_features(spark, data_dir).toPandas()
    jittered = jittered.sort_values(["row_id", "time_index"])
    assert jittered.time_index.tolist() == list(range(12)) * len(static)

    noise = jittered[FORM].to_numpy() - static[FORM].to_numpy().repeat(12, axis=0)
    margin = len(noise) ** -0.5
    np.testing.assert_allclose(noise.mean(axis=0), 0, atol=0.1 * margin)
    np.testing.assert_allclose(noise.std(axis=0), 0.02, atol=0.1 * margin)
    np.testing.assert_allclose(
        (abs(noise) <= 0.02).mean(axis=0), 0.6827, atol=3 * margin
    )
    with_next_step = np.hstack([noise[:-1], noise[1:]])
    np.testing.assert_allclose(
        np.corrcoef(with_next_step.T), np.eye(8), atol=5 * margin
    )
    assert abs(noise).max() < 0.16


def test_jitter_is_deterministic_per_key_and_seed(spark):
    def collect_augmented(df, **options):
        return sorted(sequences.augment_features(df, "id", ["x"], **options).collect())

    df = spark.range(40).selectExpr("id", "1D AS x")
    assert (
        collect_augmented(df)
        == collect_augmented(df.repartition(5))
        != collect_augmented(df, seed=7)
    )
    assert {row.x for row in collect_augmented(df, sigma=0)} == {1}
    histories_by_id = dict(sequences.augment_as_histories(df, "id", ["x"]).collect())
    assert all(
        histories_by_id[row.id][row.time_index] == row.x
        for row in collect_augmented(df)
    )


def test_training_set_contains_latest_sample_per_player(spark, any_dir):
    expected = run_sql(
        f"""SELECT *, {players_sql.PLAYER_SCALE} AS scale FROM ({history_sql.SEQUENCE_WINDOWS})
        JOIN ({players_sql.select_latest_per_player(players_sql.FEATURED_PLAYERS)}) USING (player)
        WHERE is_latest ORDER BY player""",
        any_dir,
    ).to_pandas()
    arrow_table = (
        training_set.prepare_training_set(spark, any_dir).orderBy("player").toArrow()
    )
    actual = {
        name: np.array(values) for name, values in arrow_table.to_pydict().items()
    }

    for name in ("player", "step", "scale"):
        assert actual[name].tolist() == expected[name].tolist()
    for name in ("history", "targets"):
        np.testing.assert_allclose(
            actual[name], np.stack(expected[name]) / expected.scale[0]
        )
    assert (actual["split"] == "train").sum() == len(expected) * 4 // 5
    assert (actual["inputs"][:, :, 0] == actual["history"]).all()

    static_df = spark.createDataFrame(expected[["player", *FORM]])
    jittered_df = sequences.augment_features(static_df, "player", FORM).orderBy(
        "player", "time_index"
    )
    form_values = jittered_df.toPandas()[FORM].to_numpy()
    clipped = form_values.clip(*np.percentile(form_values, [0.5, 99.5], axis=0))
    np.testing.assert_allclose(
        actual["inputs"][:, :, 1:].reshape(-1, 4), clipped, atol=1e-12
    )


def test_training_set_is_empty_when_scale_is_undefined(spark, tmp_path):
    data_dir = builders.write_tables(
        tmp_path,
        players=[builders.player(1, player="/p/0", current_value=builders.INF)],
        player_snapshots=builders.histories(1),
    )
    assert training_set.prepare_training_set(spark, data_dir).isEmpty()
