"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from featurecast.plans import (
    backtests,
    baseline,
    cleaning,
    end_to_end,
    features,
    forecasting,
    history,
    incremental,
    ingest,
    publishing,
    quality,
    ranges,
    scaling,
    studies,
    training_set,
    valuation,
)
from featurecast.streaming import feeds, retraining, scoring, snapshots

_MODULES = (
    ingest,
    cleaning,
    quality,
    features,
    scaling,
    history,
    training_set,
    baseline,
    backtests,
    forecasting,
    ranges,
    studies,
    valuation,
    incremental,
    end_to_end,
    publishing,
    feeds,
    snapshots,
    scoring,
    retraining,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}
