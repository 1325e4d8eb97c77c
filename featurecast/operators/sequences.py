"""Convert time-ordered rows into sliding-window training samples for forecasting models.

This module uses three data layouts:

* A *panel* has one row per entity and step, where a step is a calendar period as an integer.
* *Series* have one row per entity: the array ``steps`` and an array per channel, oldest first.
* *Samples* have one row per entity and ``step``: an array of past values per channel, ending at
  that step, and ``targets``, the subsequent values of the first channel.

Samples overlap and are many times larger than their series. Jobs therefore store the series and
rebuild the samples on each pass, which requires no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurecast import presets
from featurecast.functions.draws import gaussian
from featurecast.functions.sql import (
    aggregate,
    double,
    quoted,
    quoted_list,
    string,
    with_expressions,
)
from featurecast.runtime.scratch import materialize


def pack_series(
    panel_df: DataFrame,
    key: str,
    step_col: str,
    cols: Sequence[str],
    partitioned: bool = False,
) -> DataFrame:
    """Collect a panel into one row of time-ordered arrays per entity.

    Series length is bounded by the number of calendar periods, because a panel has at most one row
    per entity and period regardless of the raw observation count. Set ``partitioned`` to skip the
    shuffle when the panel is already partitioned by the key.
    """
    collect_expr = (
        f"sort_array(collect_list(struct({quoted(step_col)}, {quoted_list(cols)})))"
    )
    selected_df = panel_df.selectExpr(*map(quoted, [key, step_col, *cols]))
    if not partitioned:
        # collect_list does not reduce data size, so shuffle plain rows rather than partial lists.
        selected_df = selected_df.repartition(quoted(key))
    return aggregate(selected_df, [key], {"_rows": collect_expr}).selectExpr(
        quoted(key),
        f"_rows.{quoted(step_col)} AS steps",
        *(f"_rows.{quoted(name)} AS {quoted(name)}" for name in cols),
    )


def unpack_series(series_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Explode equal-length arrays into one row per index, to fit statistics over all elements."""
    return series_df.selectExpr(f"inline(arrays_zip({quoted_list(cols)}))").toDF(*cols)


def build_window_samples(
    series_df: DataFrame,
    channels: Sequence[str],
    history_length: int = presets.HISTORY_LENGTH,
    horizon: int = presets.HORIZON,
    latest_only: bool = False,
) -> DataFrame:
    """Build a sample from every window of ``history_length + horizon`` consecutive steps.

    Windows never span gaps. ``is_latest`` flags each entity's last sample, and ``latest_only``
    keeps only that one. Columns other than ``steps`` and the channels are copied to every sample.
    """
    if history_length < 1 or horizon < 0:
        raise ValueError(
            "A sample needs a positive history and a horizon that is not negative"
        )
    end_offset = history_length + horizon - 1
    is_contiguous = f"get(steps, i + {end_offset}) = steps[i] + {end_offset}"
    starts_df = with_expressions(
        series_df,
        {"_starts": f"filter(sequence(0, size(steps) - 1), i -> {is_contiguous})"},
    )
    selected_starts = "slice(_starts, -1, 1)" if latest_only else "_starts"
    return starts_df.selectExpr(
        "*", f"explode({selected_starts}) AS _start"
    ).selectExpr(
        *_passthrough_columns(series_df, channels),
        f"steps[_start + {history_length - 1}] AS step",
        *(
            f"slice({quoted(name)}, _start + 1, {history_length}) AS {quoted(name)}"
            for name in channels
        ),
        f"slice({quoted(channels[0])}, _start + {history_length + 1}, {horizon}) AS targets",
        "_start = element_at(_starts, -1) AS is_latest",
    )


def filter_series_with_samples(
    series_df: DataFrame,
    history_length: int = presets.HISTORY_LENGTH,
    horizon: int = presets.HORIZON,
) -> DataFrame:
    """Keep the series for which ``build_window_samples`` produces at least one sample."""
    return series_df.filter(f"{_sample_count_expr(history_length, horizon)} > 0")


def split_long_series(
    series_df: DataFrame,
    key: str,
    samples_per_task: int,
    history_length: int = presets.HISTORY_LENGTH,
    horizon: int = presets.HORIZON,
) -> DataFrame:
    """Repartition materialized series to at most about ``samples_per_task`` samples per partition.

    The input is returned unchanged if every partition is small enough. Repartitioning the series
    shuffles far less data than repartitioning their samples would.
    """
    sample_counts_df = series_df.selectExpr(
        "spark_partition_id() AS part",
        f"{_sample_count_expr(history_length, horizon)} AS n",
    )
    partition_counts_df = aggregate(sample_counts_df, ["part"], {"n": "sum(n)"})
    total_samples, max_partition_samples = partition_counts_df.selectExpr(
        "sum(n)", "coalesce(max(n), 0)"
    ).first()
    if max_partition_samples <= samples_per_task:
        return series_df
    parallelism = series_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        total_samples / samples_per_task / parallelism
    )
    # Sort within partitions so that seeded sampling is reproducible across runs.
    repartitioned_df = series_df.repartition(
        num_partitions, quoted(key)
    ).sortWithinPartitions(quoted(key))
    return materialize(repartitioned_df, pack=False)


def get_latest_histories(
    series_df: DataFrame,
    channels: Sequence[str],
    history_length: int = presets.HISTORY_LENGTH,
) -> DataFrame:
    """Return each entity's last ``history_length`` steps, if contiguous, as inference input."""
    is_contiguous = f"try_element_at(steps, -{history_length}) = element_at(steps, -1) - {history_length - 1}"
    return series_df.filter(is_contiguous).selectExpr(
        *_passthrough_columns(series_df, channels),
        "element_at(steps, -1) AS step",
        *(
            f"slice({quoted(name)}, -{history_length}, {history_length}) AS {quoted(name)}"
            for name in channels
        ),
    )


def sequence_windows(
    panel_df: DataFrame,
    key: str,
    step_col: str,
    channels: Sequence[str],
    history_length: int = presets.HISTORY_LENGTH,
    horizon: int = presets.HORIZON,
    latest_only: bool = False,
) -> DataFrame:
    """Build sliding-window samples from a panel; see ``build_window_samples``."""
    series_df = pack_series(panel_df, key, step_col, channels)
    return build_window_samples(
        series_df, channels, history_length, horizon, latest_only
    )


def assemble_sequences(
    samples: DataFrame, channels: Sequence[str], output: str = "inputs"
) -> DataFrame:
    """Add the histories as a nested array of shape (steps, channels), in the given channel order."""
    channel_values = ", ".join(f"{quoted(name)}[i]" for name in channels)
    tensor_expr = (
        f"transform({quoted(channels[0])}, (cell, i) -> array({channel_values}))"
    )
    return with_expressions(samples, {output: tensor_expr})


def add_channel_histories(
    samples: DataFrame, channels: Sequence[str], input_col: str = "inputs"
) -> DataFrame:
    """Add one history array per channel; the inverse of ``assemble_sequences``."""
    return with_expressions(
        samples,
        {
            name: f"transform({quoted(input_col)}, cells -> cells[{i}])"
            for i, name in enumerate(channels)
        },
    )


def augment_features(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    steps: int = presets.HISTORY_LENGTH,
    sigma: float = presets.JITTER_SIGMA,
    seed: int = presets.SEED,
) -> DataFrame:
    """Repeat each row for every ``time_index`` below ``steps``, with Gaussian noise on ``cols``."""
    repeated_df = df.selectExpr("*", f"explode(sequence(0, {steps - 1})) AS time_index")
    return with_expressions(
        repeated_df, {name: _jitter_expr(name, key, sigma, seed) for name in cols}
    )


def augment_as_histories(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    steps: int = presets.HISTORY_LENGTH,
    sigma: float = presets.JITTER_SIGMA,
    seed: int = presets.SEED,
) -> DataFrame:
    """Replace each static column with an array of the values ``augment_features`` generates."""
    time_indexes = f"sequence(0, {steps - 1})"
    return with_expressions(
        df,
        {
            name: f"transform({time_indexes}, time_index -> {_jitter_expr(name, key, sigma, seed)})"
            for name in cols
        },
    )


def _sample_count_expr(history_length: int, horizon: int) -> str:
    end_offset = history_length + horizon - 1
    return f"size(filter(steps, (step, i) -> get(steps, i + {end_offset}) = step + {end_offset}))"


def _jitter_expr(col: str, key: str, sigma: float, seed: int) -> str:
    noise = gaussian(seed, quoted(key), "time_index", string(col))
    return f"{quoted(col)} + {double(sigma)} * {noise}"


def _passthrough_columns(series_df: DataFrame, channels: Sequence[str]) -> list[str]:
    return [
        quoted(name)
        for name in series_df.columns
        if name != "steps" and name not in channels
    ]
