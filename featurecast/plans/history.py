"""Jobs that build a monthly panel and training samples from raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.periods import month_index
from featurecast.functions.sql import aggregate
from featurecast.operators import sequences
from featurecast.plans import panel
from featurecast.runtime.scratch import materialize
from featurecast.sources import tables


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw snapshots, including late-arriving ones, to one row per player and month.

    All five model channels come from the month's latest observation with a finite value.
    """
    return panel.read_panel(spark, data_dir, ["snapshot_id", *presets.MODEL_CHANNELS])


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window samples of 12 past months and 3 targets from each player's values."""
    return panel.build_value_samples(panel.read_panel(spark, data_dir, ["value"]))


def assemble_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample as 12x1 and 12x5 input arrays with targets, for a sequence model.

    Values and targets are scaled by the typical monthly value; other channels are unscaled.
    """
    series = materialize(
        panel.read_series(spark, data_dir, presets.MODEL_CHANNELS, by_player=True)
    )
    scaled_series = panel.in_scaled_units(series, panel.fit_series_scale(series))
    return (
        sequences.build_window_samples(scaled_series, presets.MODEL_CHANNELS)
        .transform(sequences.assemble_sequences, ["value"], "univariate")
        .transform(sequences.assemble_sequences, presets.MODEL_CHANNELS, "multivariate")
        .select("player", "step", "univariate", "multivariate", "targets")
    )


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's history completeness and the number of training samples it yields."""
    snapshots = tables.read_table(spark, data_dir, tables.SNAPSHOTS).filter(
        "player IS NOT NULL"
    )
    snapshot_steps = snapshots.selectExpr(
        "player",
        "snapshot_id",
        f"if({panel.VALID_OBSERVATION_FILTER}, {month_index('observed_at')}, NULL) AS step",
    )
    monthly_counts = aggregate(
        snapshot_steps.distinct(), panel.PANEL_KEYS, {"n": "count(*)"}
    )

    # Gaps and islands: step - row_number() is constant within a run. Invalid snapshots get a null run.
    run_id_expr = "step - row_number() OVER (PARTITION BY player ORDER BY step) AS run"
    runs = aggregate(
        monthly_counts.selectExpr("*", run_id_expr),
        ["player", "run"],
        {
            "n": "sum(n)",
            "length": "count(step)",
            "opens": "min(step)",
            "closes": "max(step)",
        },
    )
    coverage_aggs = {
        "n_snapshots": "sum(n)",
        "n_months": "CAST(sum(length) AS INT)",
        "first_step": "min(opens)",
        "last_step": "max(closes)",
        "n_runs": "CAST(count(run) AS INT)",
        "longest_run": "CAST(max(length) AS INT)",
        "n_samples": f"CAST(sum(greatest(length - {panel.SAMPLE_SPAN}, 0)) AS INT)",
    }
    return aggregate(runs, ["player"], coverage_aggs)


JOBS = (monthly_panel, sequence_windows, assemble_sequences, history_coverage_report)
