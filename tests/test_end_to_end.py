import functools
import json

import numpy as np
import pandas as pd
import pytest

from featurecast.plans import end_to_end, features_sql
from tests import builders
from tests.brute_force import predict_linear, compute_metrics
from tests.event_log import count_file_scans
from tests.support import assert_same_rows, column, run_sql


def read_report(report_dir):
    return pd.concat(map(pd.read_csv, report_dir.glob("*.csv")))


def test_saved_models_and_samples_reproduce_reported_metrics(spark, data_dir, tmp_path):
    report = {
        row.model: row
        for row in end_to_end.end_to_end_run(spark, data_dir, str(tmp_path)).collect()
    }
    assert report.keys() == {"univariate", "multivariate", "encdec_seq"}
    assert len(read_report(tmp_path / "profile")) == 22
    assert len(read_report(tmp_path / "manifest")) == 18

    feature_rows = run_sql(features_sql.BUILD_FEATURE_TABLE, data_dir).num_rows
    samples = pd.read_parquet(tmp_path / "training_set")
    loss_curves = read_report(tmp_path / "loss_curve")
    val_samples = samples[samples.split == "val"]
    assert len(val_samples) == len(samples) - len(samples) * 4 // 5
    inputs = np.array([np.stack(steps).T.ravel() for steps in val_samples.inputs])
    for name, row in report.items():
        saved_model = json.loads(
            (tmp_path / "models" / name / "model.json").read_text()
        )
        weights = np.array(saved_model["weights"])
        labels = np.stack(val_samples.targets)[:, : weights.shape[1]]
        expected = compute_metrics(
            labels, predict_linear(weights, inputs[:, : len(weights) - 1])
        )
        naive_metrics = compute_metrics(labels, inputs[:, [11] * labels.shape[1]])
        assert row[1:] == pytest.approx((feature_rows, *expected))
        assert row.r2 > naive_metrics[-1] - 0.05
        assert loss_curves.val_mse[loss_curves.model == name].iloc[-1] == pytest.approx(
            row.rmse**2
        )
        assert saved_model["statistics"].keys() == {"scale", "lower", "upper"}


def test_run_resumes_after_failure_in_each_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = end_to_end.end_to_end_run(spark, awkward_dir).collect()
    calls = []

    def fail_once(stage):
        @functools.wraps(stage)
        def wrapper(*args):
            stage(*args)
            calls.append(stage)
            if calls.count(stage) == 1:
                raise RuntimeError("injected failure")

        return wrapper

    stages = end_to_end.STAGES
    monkeypatch.setattr(end_to_end, "STAGES", [fail_once(stage) for stage in stages])
    for _ in stages:
        with pytest.raises(RuntimeError, match="injected failure"):
            end_to_end.end_to_end_run(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result = end_to_end.end_to_end_run(spark, awkward_dir, str(tmp_path))
        assert_same_rows(result.collect(), expected)
    assert calls == [stage for stage in stages for _ in range(2)]


def test_changed_inputs_trigger_full_rerun(spark, tmp_path):
    for n_rows in (1, 2):
        records = builders.make_csv_records(
            1, builders.HEADER, *[builders.line()] * n_rows
        )
        data_dir = builders.write_tables(tmp_path / "in", player_csv=records)
        report = end_to_end.end_to_end_run(spark, data_dir, str(tmp_path / "out"))
        assert column(report, "feature_rows") == [n_rows] * 3


def test_published_feature_table_is_scanned_once(spark, event_log, awkward_dir):
    end_to_end.end_to_end_run(spark, awkward_dir)
    assert count_file_scans(event_log.read_new(), r"csv.*/features\]") == 1
