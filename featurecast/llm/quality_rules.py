"""Compute per-text rule statistics and detect outliers with an isolation forest."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.batches import map_texts, slice_text_batches, sanitize_text
from featurecast.llm.isolation_forest import IsolationForest
from featurecast.llm.verdicts import text_key
from featurecast.llm.words import BYTE_KINDS, MARK, flatten_strings, utf8_bytes
from featurecast.runtime.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

FEATURE_RESOLUTION = 0.25
SCORE_BINS = 4096
UNCALIBRATED_THRESHOLD = 0.85


@dataclass(frozen=True)
class BaseRules:
    """Hard limits that every text must satisfy, regardless of its anomaly score."""

    min_words: int = 20
    max_repeat_percent: int = 30

    def failed(self, counts: DataFrame | pd.DataFrame) -> Column | pd.Series:
        """Flag the rows whose ``COUNTS`` show the text is too short or too repetitive."""
        n_words = counts["n_words"]
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityRules:
    """The base rules, an isolation forest, and the anomaly score threshold for rejection."""

    base: BaseRules
    forest: IsolationForest
    threshold: float

    def keeps(self) -> Column:
        """Return a filter predicate on ``text``. It is stateless, so it also works on streams."""

        @F.arrow_udf("boolean")
        def passes_rules(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch([texts], ["text"])])
            columns = np.hstack(
                [_compute_counts(batch.column("text")) for batch in batches]
            )
            counts = pd.DataFrame(columns.T, columns=COUNTS)
            is_inlier = (
                self.forest.anomaly_scores(_feature_vectors(counts)) < self.threshold
            )
            return pa.array(is_inlier & ~self.base.failed(counts))

        return passes_rules(sanitize_text())


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and exact ``COUNTS`` (all 0 for an empty text).

    Words are split on ASCII whitespace, and lines on line feeds. ``word_chars`` counts the code
    points in words. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an
    earlier one. ``n_repeat_words`` counts the words covered by any 8-word window that occurs more
    than once in the text. ``n_symbols``, ``n_capitals`` and ``n_marks`` count ``SYMBOLS``, A to Z
    and ASCII punctuation, respectively.
    """
    schema = ", ".join(f"{name} long" for name in COUNTS)
    return map_texts(docs.select("doc_id", text_key(), "text"), _compute_counts, schema)


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    min_words: int = BaseRules.min_words,
    max_repeat_percent: int = BaseRules.max_repeat_percent,
    trees: int = 64,
    tree_size: int = 256,
    seed: int = 42,
) -> QualityRules:
    """Fit and calibrate an isolation forest on the output of ``compute_rule_statistics``.

    ``statistics`` is scanned several times, so it should be materialized.

    A text fails the base rules if it is too short or too repetitive. The rest are kept unless their
    anomaly score reaches a threshold, chosen to minimize misclassifications over all labelled rows.
    ``labels`` has ``doc_id`` and ``label``: 1 is good, 0 is bad and takes precedence if an id has
    both, and nulls are ignored. The threshold falls back to ``UNCALIBRATED_THRESHOLD`` unless both
    classes have rows that pass the base rules.

    Each tree is fitted on ``tree_size`` distinct texts sampled from those that pass the base rules.
    If any of them are labelled good, only those are sampled, because common low-quality texts would
    otherwise be scored as inliers.
    """
    base_rules = BaseRules(min_words, max_repeat_percent)
    doc_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    passed = statistics.where(~base_rules.failed(statistics))
    labelled = materialize(passed.join(doc_labels, "doc_id").drop("doc_id"))

    features = _sample_feature_vectors(
        labelled.where("label = 1"), trees * tree_size, seed
    )
    if not len(features):
        features = _sample_feature_vectors(passed, trees * tree_size, seed)
    forest = IsolationForest.grow(features, trees, tree_size, FEATURE_RESOLUTION, seed)
    threshold = calibrate_threshold(labelled.select(_anomaly_score(forest), "label"))
    return QualityRules(base_rules, forest, threshold)


def evaluate_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return each row's rule statistics, with ``base_failed``, ``kept`` and ``anomaly_score``.

    ``labels`` and ``options`` are passed to ``fit_quality_rules``. Null and empty texts fail the
    base rules, and there is no maximum length. Rows with null or duplicate ids are all evaluated,
    other columns are ignored, and empty input gives empty output.
    """
    statistics = materialize(compute_rule_statistics(docs))
    rules = fit_quality_rules(statistics, labels, **options)
    base_failed = rules.base.failed(statistics).alias("base_failed")
    return statistics.select("*", base_failed, _anomaly_score(rules.forest)).selectExpr(
        "doc_id",
        "text_key",
        *COUNTS,
        "base_failed",
        f"NOT base_failed AND anomaly_score < {rules.threshold}D AS kept",
        "anomaly_score",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as kept, unchanged.

    The fitted rules are applied in a second scan, because joining the results back would shuffle
    every text of a large corpus.
    """
    rules = fit_quality_rules(
        materialize(compute_rule_statistics(docs)), labels, **options
    )
    return docs.where(rules.keeps())


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``anomaly_score`` rejection threshold that minimizes errors against ``label``.

    Scores are aggregated into a fine-grained histogram, so all rows are used. Ties are broken by
    taking the middle threshold, which leaves a margin on both sides.
    """
    score_bin = F.least(F.floor(F.col("anomaly_score") * SCORE_BINS), F.lit(SCORE_BINS))
    histogram = np.zeros((2, SCORE_BINS + 2), np.int64)
    for label, bin_index, count in scored.groupBy("label", score_bin).count().collect():
        histogram[int(label), bin_index + 1] = count
    if not histogram.any(axis=1).all():
        return UNCALIBRATED_THRESHOLD
    bad_kept, good_kept = histogram.cumsum(axis=1)
    gain = good_kept - bad_kept
    best_bins = np.flatnonzero(gain == gain.max())
    return float(best_bins[len(best_bins) // 2] / SCORE_BINS)


def _sample_feature_vectors(df: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Return feature vectors for up to ``sample_size`` distinct texts, sampled by hash."""
    sample_key = F.pmod(F.xxhash64("text_key", F.lit(seed)), 2**52) / 2**52
    sampled = df.select(sample_key.alias("draw"), *COUNTS).where(
        F.col("draw") * df.count() < sample_size
    )
    return _feature_vectors(
        sampled.distinct().orderBy("draw").limit(sample_size).toArrow().to_pandas()
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_score(counts: pa.Array) -> pa.Array:
        features = _feature_vectors(
            pa.RecordBatch.from_struct_array(counts).to_pandas()
        )
        return pa.array(forest.anomaly_scores(features))

    # Mark the UDF nondeterministic so a filter on the result does not evaluate it twice per row.
    return anomaly_score.asNondeterministic()(F.struct(*COUNTS)).alias("anomaly_score")


def _feature_vectors(counts: pd.DataFrame) -> np.ndarray:
    """Build the forest's feature matrix. Length is excluded: a long text is rare, but not bad."""
    n_words = counts.n_words + 1
    n_chars = counts.word_chars + 1
    return np.column_stack(
        [
            np.log(n_chars / n_words),
            np.log1p(4 * counts.n_symbols / n_words),
            np.log1p(counts.n_marks / n_words),
            counts.n_capitals / n_chars,
            counts.n_dup_lines / (counts.n_lines + 1),
            counts.n_repeat_words / n_words,
        ]
    )


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    def count_per_text(row_indices, weights=None):
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    def count_matching_bytes(byte_values):
        positions = np.flatnonzero(np.isin(np.arange(256), list(byte_values))[data])
        return np.diff(np.searchsorted(positions, offsets))

    data, offsets = utf8_bytes(texts)
    words, word_rows = flatten_strings(pc.ascii_split_whitespace(texts))
    lines, line_rows = flatten_strings(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
    is_duplicate = pd.Index(_ids_within_text(lines, line_rows)).duplicated()
    return [
        count_per_text(word_rows),
        count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        count_matching_bytes(SYMBOLS),
        count_per_text(line_rows[has_word & is_duplicate]),
        count_per_text(
            word_rows[_repeated_window_mask(_ids_within_text(words, word_rows))]
        ),
        count_per_text(line_rows[has_word]),
        count_matching_bytes(range(ord("A"), ord("Z") + 1)),
        count_matching_bytes(np.flatnonzero(BYTE_KINDS == MARK)),
    ]


def _ids_within_text(strings: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct (text, string) pair."""
    return pd.factorize(
        row_indices * len(strings) + strings.dictionary_encode().indices.to_numpy()
    )[0]


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once.

    Windows get exact ids by prefix doubling: two 1-word ids identify a 2-word window, and so on. A
    window that spans a text boundary never matches another, because ids are not shared across texts.
    """
    window_ids, window_size = word_ids, 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        window_ids = pd.factorize(
            window_ids[:-step] * len(word_ids) + window_ids[step:]
        )[0]
        window_size += step
    window_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[window_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
