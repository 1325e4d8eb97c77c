from functools import partial

import pytest

from featurecast.functions.draws import uniform
from featurecast.operators import split
from featurecast.plans import training_set
from tests import builders


def collect_training_keys(df, key="id"):
    return {row[key] for row in df.filter("split = 'train'").collect()}


@pytest.mark.parametrize(
    ("n", "fraction", "expected"),
    [
        (0, 0.8, 0),
        (1, 0.8, 0),
        (5, 0.8, 4),
        (7, 0.8, 5),
        (100, 0.29, 29),
        (50_001, 0.8, 40_000),
    ],
)
def test_train_fraction_is_exact(spark, n, fraction, expected):
    split_df = split.train_val_split(spark.range(n), "id", fraction)
    assert (split_df.count(), len(collect_training_keys(split_df))) == (n, expected)


def test_split_depends_only_on_keys_and_seed(spark):
    keys_df = spark.range(500)
    train_keys = collect_training_keys(split.train_val_split(keys_df, "id"))
    shuffled_df = (
        keys_df.union(keys_df.filter("id < 90"))
        .orderBy("id", ascending=False)
        .repartition(7)
    )
    assert collect_training_keys(split.train_val_split(shuffled_df, "id")) == train_keys
    assert (
        collect_training_keys(split.train_val_split(keys_df, "id", seed=1))
        != train_keys
    )
    assert 180 < len(train_keys & set(range(250))) < 220


def test_train_count_is_exact_with_hash_collisions_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(split, "uniform", partial(uniform, bits=3))
    fitted_split = split.fit_split(spark.range(200), "id")
    assert fitted_split.tied_keys
    assert len(collect_training_keys(fitted_split.assign(spark.range(200)))) == 160


def test_players_are_split_by_trimmed_key(spark, tmp_path):
    names = ["a", " a\u00a0", "A", "b", "c", "d", "e", "f", "", "\t", None]
    rows = [builders.player(i, player=name) for i, name in enumerate(names)]
    result = training_set.train_val_split(
        spark, builders.write_tables(tmp_path, players=rows)
    )
    counts = {row.player: row.n_rows for row in result.collect()}
    assert counts == dict.fromkeys("Abcdef", 1) | {"a": 2}
    assert len(collect_training_keys(result, "player")) == 5


def test_split_assignments_are_stable_when_players_are_added(spark, tmp_path):
    existing_players = [builders.player(i, player=f"/p/{i}") for i in range(2000)]
    names = [f" /p/{i}" for i in range(1500, 4000)] + ["NA", " NA", " ", None]
    incoming_updates = [builders.update(i, player=name) for i, name in enumerate(names)]
    before_df, after_df = (
        training_set.train_val_split_approx(
            spark,
            builders.write_tables(
                tmp_path / subdir, players=existing_players, player_updates=updates
            ),
        )
        for subdir, updates in (("before", []), ("after", incoming_updates))
    )
    assert sorted(after_df.filter("NOT is_new").collect()) == sorted(
        before_df.collect()
    )
    new_players_df = after_df.filter("is_new")
    assert new_players_df.count() == 2001
    assert len(collect_training_keys(new_players_df, "player")) / 2001 == pytest.approx(
        0.8, abs=0.03
    )
