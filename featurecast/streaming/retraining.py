"""Streaming job that incrementally retrains the three forecasters as new samples become complete."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.numeric import clip_lower
from featurecast.functions.periods import quarter_step
from featurecast.operators import profile, sequences
from featurecast.operators.least_squares import RowSummary
from featurecast.operators.linear_forecaster import summarize_samples, train_in_epochs
from featurecast.operators.split import TRAIN, VAL, Split
from featurecast.plans import panel
from featurecast.plans.forecasting import STANDARD_MODELS
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import files, tables
from featurecast.sources.keyed_table import KeyedTable
from featurecast.sources.model_store import save_models
from featurecast.streaming.snapshots import maintain_panel_table

VERSIONS_SCHEMA = (
    "version int, model string, quarter_step int, scale double, n_train bigint, n_val bigint,"
    " train_mse double, val_mse double"
)

# Use fixed clipping bounds: fitted ones would change every batch and invalidate earlier summaries.
MODELS = [spec.clipped_to(presets.PLAUSIBLE_FORM_RANGES) for spec in STANDARD_MODELS]


@dataclass(frozen=True)
class Quarter:
    """A quarter's median value and per-split summaries of the unscaled samples that end in it."""

    scale: float
    summaries: Mapping[str, RowSummary]

    def to_json(self) -> dict:
        """Serialize the quarter to a JSON-compatible dict."""
        summaries = {
            split: summary.to_json() for split, summary in self.summaries.items()
        }
        return {"scale": self.scale, "summaries": summaries}

    @classmethod
    def from_json(cls, payload: Mapping) -> "Quarter":
        """Deserialize a quarter from the output of ``to_json``."""
        splits = payload["summaries"].items()
        return cls(
            payload["scale"],
            {split: RowSummary.from_json(data) for split, data in splits},
        )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally retrain the three forecasters and return each published version's losses.

    ``models`` holds one version per calendar quarter, trained on all samples that are complete by
    the end of that quarter and scaled by its median value. Each player's train/validation split is
    fixed, so the validation loss is always measured on unseen players.

    Each micro-batch recomputes the summaries of the quarters it can affect, then republishes their
    versions and all later ones; other samples are not read. Late rows and corrections are therefore
    fully reflected, and the result is independent of arrival order, batch size and restarts.
    """
    folder = resolve_output_folder(spark, output_dir)
    versions_table = KeyedTable(spark, f"{folder}/versions", ["version", "model"])

    def retrain_models(months: DataFrame, changed_df: DataFrame, batch_id: int) -> None:
        previous_state = (
            files.read_json(spark, f"{folder}/quarters/{batch_id - 1}.json")
            if batch_id
            else {}
        )
        quarters = {
            int(step): Quarter.from_json(quarter)
            for step, quarter in previous_state.items()
        }
        updated_quarters = _summarize_quarters(
            months, *panel.get_step_range(changed_df)
        )
        quarters |= updated_quarters
        version_rows = (
            _publish_model_versions(spark, folder, quarters, min(updated_quarters))
            if updated_quarters
            else []
        )
        versions_table.upsert(
            create_local_df(spark, version_rows, VERSIONS_SCHEMA).coalesce(1), batch_id
        )
        state = {step: quarter.to_json() for step, quarter in quarters.items()}
        files.write_json(spark, f"{folder}/quarters/{batch_id}.json", state)

    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    maintain_panel_table(snapshots_df, folder, presets.MODEL_CHANNELS, retrain_models)
    return versions_table.read()


def _summarize_quarters(months: DataFrame, first: int, last: int) -> dict[int, Quarter]:
    """Summarize each quarter whose samples may include a step from ``first`` to ``last``.

    A sample belongs to the quarter that contains its last target.
    """
    min_step_expr = f"{quarter_step(str(first))} - {panel.SAMPLE_SPAN}"
    max_step_expr = f"{quarter_step(str(last + panel.SAMPLE_SPAN))} + 2"
    months = months.filter(f"step BETWEEN {min_step_expr} AND {max_step_expr}")
    samples_df = sequences.sequence_windows(
        months, "player", "step", presets.MODEL_CHANNELS
    )
    group_key_expr = f"concat({quarter_step(f'step + {presets.HORIZON}')}, split)"
    values_df = months.selectExpr(
        f"{quarter_step('step')} AS quarter",
        f"{clip_lower('value', presets.VALUE_FLOOR)} AS value",
    )
    summaries, median_rows = run_concurrently(
        months.sparkSession,
        lambda: summarize_samples(
            Split("player").assign(samples_df), MODELS, group_key_expr
        ),
        lambda: profile.describe_numeric(
            values_df, ["value"], ["quarter"], 0, {"p50": 0.5}
        ).collect(),
    )
    quarters = {}
    for row in median_rows:
        splits = [
            split for split in (TRAIN, VAL) if f"{row.quarter}{split}" in summaries
        ]
        if splits:
            quarter_summaries = {
                split: summaries[f"{row.quarter}{split}"] for split in splits
            }
            quarters[row.quarter] = Quarter(row.p50, quarter_summaries)
    return quarters


def _publish_model_versions(
    spark: SparkSession, folder: str, quarters: Mapping[int, Quarter], since: int
) -> Iterator[tuple]:
    """Train and save the versions from quarter ``since`` onward, yielding one row per model."""
    cumulative: dict[str, RowSummary] = {}
    version = 0
    for step, quarter in sorted(quarters.items()):
        for split, summary in quarter.summaries.items():
            cumulative[split] = (
                cumulative[split] + summary if split in cumulative else summary
            )
        version += TRAIN in cumulative
        if not version or step < since:
            continue
        currency_cols = ["value", "targets"]
        scaled_summaries = {
            split: summary.divided(currency_cols, quarter.scale)
            for split, summary in cumulative.items()
        }
        models = [train_in_epochs(spec, scaled_summaries) for spec in MODELS]
        stats = {"scale": {"value": quarter.scale}}
        save_models(spark, f"{folder}/models/version-{version}", models, stats)
        sample_counts = cumulative[TRAIN].n, (
            cumulative[VAL].n if VAL in cumulative else 0
        )
        for model in models:
            yield version, model.spec.name, step, quarter.scale, *sample_counts, *model.losses[
                -1
            ]


JOBS = (stream_model_refresh,)
