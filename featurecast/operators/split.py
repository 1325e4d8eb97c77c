"""Deterministic train/validation split by entity.

Each key hashes to a fixed pseudo-random draw, and keys with a draw below a threshold go to the
training set. A split can therefore be applied to any table containing the key without a join. All
rows of an entity land in the same set, so its overlapping samples cannot leak into validation.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast import presets
from featurecast.functions.draws import uniform
from featurecast.functions.sql import double, quoted
from featurecast.operators.quantiles import order_statistics
from featurecast.runtime.scratch import materialize

TRAIN = "train"
VAL = "val"


@dataclass(frozen=True)
class Split:
    """A rule that assigns keys with a draw below ``threshold`` to the training set.

    ``tied_keys``, whose draw equals the threshold, are also assigned to training. The default
    threshold selects about 80% of keys, and a key's assignment never changes.
    """

    key: str
    threshold: float = presets.TRAIN_FRACTION
    seed: int = presets.SEED
    tied_keys: tuple = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        is_train = F.expr(
            f"{uniform(self.seed, quoted(self.key))} < {double(self.threshold)}"
        )
        if self.tied_keys:
            is_train |= F.col(quoted(self.key)).isin(*self.tied_keys)
        return df.withColumn("split", F.when(is_train, TRAIN).otherwise(VAL))


def fit_split(
    entities_df: DataFrame,
    key: str,
    train_fraction: float = presets.TRAIN_FRACTION,
    seed: int = presets.SEED,
) -> Split:
    """Fit a split that assigns exactly ``floor(train_fraction * N)`` of N entities to training.

    Expects one row per entity. The threshold is an exact order statistic of the draws, so no global
    sort is needed.
    """
    if not 0 < train_fraction < 1:
        raise ValueError("The training fraction lies strictly between 0 and 1")
    draws_df = entities_df.selectExpr(
        f"{quoted(key)} AS key", f"{uniform(seed, quoted(key))} AS draw"
    )
    cutoff_rank = f"CAST(floor(n * {train_fraction}BD) AS BIGINT)"
    draw_stats = order_statistics(
        draws_df, ["draw"], [f"{cutoff_rank} - 1", cutoff_rank]
    ).get("draw")
    if draw_stats is None:
        return Split(key, train_fraction, seed)

    n_train = math.floor(draw_stats.n * Fraction(str(train_fraction)))
    threshold = draw_stats.at_rank[n_train]
    if draw_stats.at_rank.get(n_train - 1) != threshold:
        return Split(key, threshold, seed)

    # Hash collision at the cutoff: fill the rest of the training set with the lowest tied keys.
    n_remaining = n_train - draws_df.filter(f"draw < {double(threshold)}").count()
    tied_rows = (
        draws_df.filter(f"draw = {double(threshold)}").orderBy("key").take(n_remaining)
    )
    return Split(key, threshold, seed, tuple(row.key for row in tied_rows))


def train_val_split(
    df: DataFrame,
    key: str,
    train_fraction: float = presets.TRAIN_FRACTION,
    seed: int = presets.SEED,
) -> DataFrame:
    """Add ``split``, with exactly ``floor(train_fraction * N)`` of N distinct keys in training."""
    entities_df = materialize(df.select(quoted(key)).distinct())
    return fit_split(entities_df, key, train_fraction, seed).assign(df)
