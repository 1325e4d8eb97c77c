import pytest

from featurecast import cli
from featurecast.catalog import JOBS
from featurecast.plans.features import read_feature_table
from tests import builders


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_prints_result_to_stdout(awkward_dir, capsys):
    cli.main(["preview_features", awkward_dir])
    assert "Example FC" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path),
        "--months",
        "2021-02",
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["backfill_feature_history", awkward_dir, *options])
    steps = spark.read.parquet(f"{tmp_path}/result").select("step").distinct()
    assert steps.collect() == [(12 * 2021 + 1,)]


def test_builds_feature_table_from_csv_file(spark, tmp_path):
    header = builders.HEADER.title().replace("_", " ")
    (tmp_path / "export.csv").write_text(
        f"{header},Agent\n{builders.line(height='N/A')},x\n"
    )
    cli.main(["features_from_csv", f"{tmp_path}/export.csv", f"{tmp_path}/out"])
    (row,) = read_feature_table(spark, f"{tmp_path}/out").collect()
    assert (len(row), row.height, row.agent, row.ga_p90) == (41, None, "x", 0.75)


def test_saved_models_reproduce_forecasts_without_retraining(
    spark, awkward_dir, tmp_path
):
    expected = JOBS["score_saved_models"](spark, awkward_dir, str(tmp_path)).collect()
    cli.main(
        [
            "forecast_players",
            awkward_dir,
            f"{tmp_path}/models",
            "--save",
            f"{tmp_path}/new",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/new").collect()) == sorted(expected)


def test_rejects_option_not_supported_by_job(awkward_dir):
    with pytest.raises(SystemExit):
        cli.main(["player_features", awkward_dir, "--months", "2021-02"])
