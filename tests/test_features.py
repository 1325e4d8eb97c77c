import csv
import itertools
import math
import random

import pytest

from featurecast import presets
from featurecast.operators import derive
from featurecast.plans import features, players
from featurecast.runtime.frames import create_local_df
from tests import builders
from tests.builders import INF, NAN
from tests.support import column, make_double_df

# Five players with hand-computed features: typical, all zeros, partly null, never played, dirty.
INPUT_COLUMNS = {
    "position": [
        "Centre-Forward",
        "Goalkeeper",
        "Winger / Midfield",
        None,
        "DEFENDER Left-Back",
    ],
    "age": ["24", "20", "32.5", "101", "0"],
    "appearance": ["20", "0", "10", "0", "4"],
    "goals": ["10", "0", None, "1", "inf"],
    "assists": ["5", "0", "2", "0", "1"],
    "yellow_cards": ["3", "0", None, "2", "abc"],
    "second_yellow_cards": ["1", "0", "0", "0", "0"],
    "red_cards": ["1", "0", "1", "0", "0"],
    "minutes_played": ["1800", "0", "900", None, "360"],
    "days_injured": ["30", "0", "14", "60", "0"],
    "games_injured": ["5", "0", None, "8", "0"],
    "current_value": ["1000000", "0", "300000", None, "8e5"],
    "highest_value": ["2000000", "0", None, "500000", "400000"],
    "winger": ["0", None, "1.9", "0", "0"],
}
EXPECTED_FEATURES = {
    "goals_p90": [0.5, 0, 0, 0, 0],
    "assists_p90": [0.25, 0, 0.2, 0, 0.25],
    "yc_p90": [0.15, 0, 0, 0, 0],
    "s2y_p90": [0.05, 0, 0, 0, 0],
    "rc_p90": [0.05, 0, 0.1, 0, 0],
    "ga_p90": [0.75, 0, 0, 0, 0],
    "injury_days_per_app": [1.5, 0, 1.4, 0, 0],
    "injury_games_share": [0.2, 0, 0, 1, 0],
    "availability_rate": [0.8, 0, 0, 0, 1],
    "value_to_peak_ratio": [0.5, 0, 0, 0, 2],
    "value_per_appearance": [50000, 0, 30000, 0, 200000],
    "value_per_90": [50000, 0, 30000, 0, 200000],
    "role_group": ["att", "gk", "mid", "other", "def"],
    "is_winger": [0, 0, 1, 0, 0],
    "career_stage": ["u24", "teen", "veteran", None, "teen"],
    "discipline_score": [0.5, 0, 0.5, 0, 0],
}


@pytest.fixture
def worked(spark):
    schema = ", ".join(f"{name} string" for name in INPUT_COLUMNS)
    rows = zip(*INPUT_COLUMNS.values(), strict=True)
    return players.clean_text_records(create_local_df(spark, rows, schema))


def test_features_match_hand_computed_values(worked):
    table = features.build_features(worked).toArrow().to_pydict()
    assert list(table) == [*INPUT_COLUMNS, *EXPECTED_FEATURES]
    assert table["minutes_played"] == [1800, 0, 900, 0, 360]
    assert table["goals"] == [10, 0, None, 1, INF]
    for name, expected in EXPECTED_FEATURES.items():
        assert table[name] == pytest.approx(expected), name


def test_error_lists_all_missing_required_columns(worked):
    with pytest.raises(ValueError, match="age, red_cards"):
        players.with_features(worked.drop("red_cards", "age"))


def test_winger_column_is_optional(worked):
    assert column(players.with_features(worked.drop("winger")), "is_winger") == [0] * 5


def test_numeric_features_are_finite_for_any_input(spark, tmp_path):
    rng = random.Random(0)
    edge_values = [None, NAN, INF, -INF, 0, -0.0, -1, 1, 5e-324, 1.7e308, -1.7e308]
    rows = [
        builders.player(
            i, **{name: rng.choice(edge_values) for name in presets.NUMERIC_COLUMNS}
        )
        for i in range(3000)
    ]
    result = features.player_features(
        spark, builders.write_tables(tmp_path, players=rows)
    )
    values = result.select(*presets.NUMERIC_FEATURES).collect()
    assert len(values) == len(rows)
    assert all(map(math.isfinite, itertools.chain(*values)))


def test_classify_by_keyword_matches_literally_and_uses_first_matching_rule(spark):
    df = create_local_df(
        spark, [("A.C",), ("abc",), ("x a.c",), (None,)], "text string"
    )
    labeled_df = derive.classify_by_keyword(
        df, "text", {"x": ["X"], "dot": ["a.c"]}, "label", "none"
    )
    assert column(labeled_df, "label") == ["dot", "none", "x", "none"]


@pytest.mark.parametrize("edges", [[0, 1], [0, 2, 1], [0, 1, 1]])
def test_add_bin_label_rejects_mismatched_or_non_increasing_edges(spark, edges):
    with pytest.raises(ValueError, match="rising edges"):
        derive.add_bin_label(
            make_double_df(spark, [1]), "x", edges, ["low", "high"], "bin"
        )


def read_csv_folder(folder):
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def test_published_table_keeps_extra_columns_and_is_overwritten(
    spark, awkward_dir, tmp_path
):
    row_count = features.build_feature_table(spark, awkward_dir, str(tmp_path)).count()
    assert (
        features.build_feature_table(spark, awkward_dir, str(tmp_path)).count()
        == row_count
    )

    written_rows = read_csv_folder(tmp_path / "features")
    (row,) = [row for row in written_rows if row["file_id"] == "3"]
    assert len(written_rows) == row_count
    assert (row["scout__notes"], row["source_ga_p90"], row["ga_p90"]) == (
        "x",
        "2",
        "0.75",
    )

    manifest = features.read_manifest(spark, str(tmp_path))
    assert set(manifest.select("row_count", "column_count").collect()) == {
        (row_count, len(row))
    }
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


def test_manifest_describes_written_table(spark, awkward_dir, tmp_path):
    manifest = features.feature_manifest(spark, awkward_dir, str(tmp_path))
    written_rows = read_csv_folder(tmp_path / "features")
    assert len(written_rows) == len(builders.make_edge_case_players())
    assert len(written_rows[0]) == 40
    assert set(
        manifest.select("row_count", "column_count", "saved_path").collect()
    ) == {(len(written_rows), 40, f"{tmp_path}/features")}
    entries = {(row.kind, row.ordinal): row.feature for row in manifest.collect()}
    assert len(entries) == 18
    assert (entries["numeric", 1], entries["numeric", 13]) == (
        "goals_p90",
        "discipline_score",
    )
    assert (entries["categorical", 1], entries["categorical", 5]) == (
        "role_group",
        "is_winger",
    )
