"""Toxicity scoring with a string-kernel SVM that is robust to obfuscation.

The SVM classifies *spans*: windows of ``SPAN_LENGTH`` characters at any offset, spaces included.
Training is multiple-instance learning (Andrews et al., 2002): every span of a clean sentence is
clean, and a toxic sentence has at least one toxic span. The SVM learns from the most discriminative
span of each toxic sentence and the highest-scoring span of each clean one. A text is scored by its
most toxic span, so length cannot dilute the score.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate
from featurecast.llm.batches import map_texts, release_memory
from featurecast.llm.learning import sample_labelled_texts, sigmoid, smoothed_targets
from featurecast.llm.spans import Characters, find_discriminative_spans
from featurecast.llm.string_kernel import LONGEST, MAX_SKIPPED, SHORTEST, SpanSvm
from featurecast.runtime.scratch import materialize

SENTENCE_END = r"[.!?]\s+|[\n。！？]"
SPAN_LENGTH = LONGEST + MAX_SKIPPED
GROUP_BYTES = 2**23

# In a toxic text, a sentence counts as toxic if it has the most evidence or reaches this threshold.
CONFIDENT_EVIDENCE = 9.0

ROUNDS = 3
SVM_COST = 30.0

# Each toxic core is augmented with obfuscated variants, which together get this share of its weight.
OBFUSCATIONS = 64
OBFUSCATED_SHARE = 0.2

EXAMPLE_SCHEMA = "before string, core string, after string, stands_out boolean"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (``None`` if nothing could be learned) and its Platt scaling parameters."""

    svm: SpanSvm | None
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    landmarks: int = 512,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the sentences of at most ``max_rows`` texts that ``labels`` marks 1 (toxic) or 0.

    A labelled text may be one sentence or a whole document. Sentences are deduplicated, and one
    that appears in any clean text is labelled clean. Executors search all those sentences; the SVM
    is fitted on spans of at most ``max_rows`` toxic ones and as many clean ones, using at most
    ``landmarks`` spans as landmarks. If nothing distinguishes the toxic sentences, for example when
    a class is missing, every text is scored with the smoothed fraction of toxic rows.
    """
    binary_labels = labels.where("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )
    sample = sample_labelled_texts(docs, binary_labels, max_rows, seed)
    split = sample.select(
        "label", "draw", F.explode(F.split("text", SENTENCE_END)).alias("text")
    )
    aggregations = {"label": "min(label)", "draw": "min(draw)"}
    sentences = materialize(aggregate(split, ["text"], aggregations))
    toxic = _extract_toxic_examples(sentences, max_rows)
    svm = None
    if len(toxic):
        obfuscated = _obfuscate_examples(toxic, np.random.default_rng(seed))
        clean = sentences.where("label = 0").select("text")
        svm = _fit_svm(toxic, obfuscated, clean, landmarks, max_rows // (ROUNDS + 1))

    scored = (
        _find_most_toxic_spans(sample, svm)
        .drop("span", "evidence")
        .toArrow()
        .sort_by("draw")
    )
    data = np.array([scored[name] for name in ("margin", "label", "weight")])
    if svm:
        weights = obfuscated.weight * (data[1] @ data[2]) / len(toxic)
        data = np.hstack(
            [data, [svm.margins([*obfuscated.span]), np.ones(len(weights)), weights]]
        )
    return ToxicityModel(svm, *_fit_logistic(*data))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and triggering words as ``evidence``.

    The span at every offset is scored, across word and sentence boundaries, so segmentation cannot
    hide toxic content. Ties go to the first span, and ``evidence`` is null if no span has a
    positive margin. A null or wordless text gets the score of a span that matches no landmark. Rows
    with null or duplicate ids are all scored, other columns are ignored, and empty input returns
    no rows.
    """
    logit = F.col("margin") * model.slope + model.intercept
    return _find_most_toxic_spans(docs.select("doc_id", "text"), model.svm).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "evidence"
    )


def _find_most_toxic_spans(df: DataFrame, svm: SpanSvm | None) -> DataFrame:
    """Replace ``text`` with its first top-scoring ``span``, its ``margin`` and ``evidence``."""
    if svm is None:
        null_columns = (f"string(NULL) AS {name}" for name in ("span", "evidence"))
        return df.drop("text").selectExpr("*", "0D AS margin", *null_columns)

    def score_batch(texts):
        chars = Characters.plain(texts.to_pylist(), SPAN_LENGTH)
        margins = svm.sliding_margins(chars.points, SPAN_LENGTH)
        offsets = chars.best_places(margins)
        spans = np.array(
            [chars.span(offset, SPAN_LENGTH) for offset in offsets], object
        )
        is_toxic = margins[offsets] > 0
        evidence = np.full(len(spans), None)
        evidence[is_toxic] = [
            words.strip() for words in _extract_evidence(svm, spans[is_toxic])
        ]
        return margins[offsets], spans, evidence

    return map_texts(df, score_batch, "margin double, span string, evidence string")


def _extract_evidence(svm: SpanSvm, spans: Sequence[str]) -> Iterator[str]:
    """Yield each span's shortest phrase with at least 80% of the best gain over the bias."""
    candidates = []
    for span in spans:
        bounds = sorted(
            {0, len(span), *(space.start() for space in re.finditer(" ", span))}
        )
        candidates.append(
            sorted((span[a : b + 1] for a, b in combinations(bounds, 2)), key=len)
        )
    all_gains = (
        svm.margins([phrase for phrases in candidates for phrase in phrases]) - svm.bias
    )
    for phrases, gains in zip(
        candidates,
        np.split(all_gains, np.cumsum([*map(len, candidates)])),
        strict=False,
    ):
        yield phrases[np.argmax(gains >= 0.8 * gains.max())]


def _extract_toxic_examples(sentences: DataFrame, max_rows: int) -> pd.DataFrame:
    """Extract one span per toxic sentence: a discriminative ``core`` and its surrounding context.

    Sentences are compared within random groups of about ``GROUP_BYTES``, one task per group. Toxic
    sentences count four times toward the group size because all their spans are indexed.
    """
    size = sentences.selectExpr(
        "coalesce(sum(octet_length(text) * (1 + 3 * label)), 0)"
    ).first()[0]
    group = F.pmod("draw", max(round(size / GROUP_BYTES), 1)).alias("group")
    groups = sentences.select("*", group).groupBy("group")
    examples = groups.applyInArrow(_extract_group_examples, EXAMPLE_SCHEMA)
    return (
        examples.orderBy(F.xxhash64(*examples.columns))
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )


def _extract_group_examples(group: pa.Table) -> pa.Table:
    rows = group.sort_by([("draw", "ascending"), ("text", "ascending")]).to_pandas()
    toxic = rows[rows.label == 1]
    clean = rows[rows.label == 0]
    examples = []
    if len(toxic) and len(clean):
        toxic_chars, clean_chars = (
            Characters.plain(subset.text, 1) for subset in (toxic, clean)
        )
        source_ids = pd.factorize(toxic.draw)[0]
        starts, lengths, evidence = find_discriminative_spans(
            toxic_chars, source_ids, clean_chars, SHORTEST, LONGEST
        )
        thresholds = np.minimum(
            pd.Series(evidence).groupby(source_ids).transform("max"), CONFIDENT_EVIDENCE
        )
        for i in np.flatnonzero((evidence > 0) & (evidence >= thresholds)):
            prefix_len = min(
                (SPAN_LENGTH - lengths[i]) // 2, starts[i] - toxic_chars.bounds[i]
            )
            span = toxic_chars.span(starts[i] - prefix_len, SPAN_LENGTH)
            end = prefix_len + lengths[i]
            examples.append((span[:prefix_len], span[prefix_len:end], span[end:]))
        clean_text = clean_chars.points.tobytes().decode("utf-32-le")
    result = pd.DataFrame(examples, columns=["before", "core", "after"], dtype="string")
    result = result[result.core.duplicated(keep=False)]
    is_distinctive = {
        core: _is_distinctive(core, clean_text) for core in result.core.unique()
    }
    release_memory()
    result = result.assign(stands_out=result.core.map(is_distinctive).astype(bool))
    return pa.Table.from_pandas(result, preserve_index=False)


def _is_distinctive(core: str, clean_text: str) -> bool:
    """Check whether some two-thirds substring is no more frequent in clean text than the full core.

    Otherwise clean words can form the core by accident, so a match inside a word is meaningless.
    """
    stripped = core.strip()
    core_count = clean_text.count(core)
    size = math.ceil(len(stripped) * 2 / 3)
    parts = (
        stripped[start : start + size] for start in range(len(stripped) - size + 1)
    )
    return len(stripped) >= SHORTEST and any(
        clean_text.count(part) <= core_count for part in parts
    )


def _obfuscate_examples(toxic: pd.DataFrame, rng: np.random.Generator) -> pd.DataFrame:
    """Augment spans by inserting letters or spaces in the core, or replacing its outer spaces."""
    obfuscated = []
    for core, group in toxic.groupby("core"):
        n_modes = 3 if group.stands_out.all() else 1
        for i, row in enumerate(
            group.take(rng.integers(len(group), size=OBFUSCATIONS)).values
        ):
            mode, letters = i % n_modes, list(core)
            noise = rng.choice([*ascii_lowercase], LONGEST).tolist()
            if mode == 2:
                letters[0], letters[-1] = (
                    core[end].strip() or noise[end] for end in (0, -1)
                )
            else:
                for char in noise[: 1 + rng.integers(max(len(core) // 5, 1))]:
                    letters.insert(
                        rng.integers(2, len(letters) - 1), " " if mode else char
                    )
            span = row[0][len(letters) - len(core) :] + "".join(letters) + row[2]
            obfuscated.append(
                (span[:SPAN_LENGTH], OBFUSCATED_SHARE * len(group) / OBFUSCATIONS)
            )
    return pd.DataFrame(obfuscated, columns=["span", "weight"])


def _fit_svm(
    toxic: pd.DataFrame,
    obfuscated: pd.DataFrame,
    clean: DataFrame,
    n_landmarks: int,
    per_round: int,
) -> SpanSvm:
    """Fit the SVM with hard negative mining, refitting on clean spans that violate the margin.

    Up to half of the landmarks are cores of toxic spans; the rest come from the hard negatives.
    """
    cores = toxic.groupby("core").stands_out.agg(["size", "all"])
    cores = cores.sort_values("size", ascending=False, kind="stable")["all"]
    variants = (
        variant
        for core, is_distinctive in cores.items()
        for variant in (core, core.strip())[: 1 + is_distinctive]
    )
    landmarks = list(dict.fromkeys(variants))[: max(n_landmarks // 2, 1)]
    positives = [*(toxic.before + toxic.core + toxic.after), *obfuscated.span]

    def extract_first_spans(texts):
        chars = Characters.plain(texts.to_pylist(), SPAN_LENGTH)
        return [[chars.span(start, SPAN_LENGTH) for start in chars.bounds[:-1]]]

    def fit(negatives):
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        weights = np.concatenate(
            [np.ones(len(toxic)), obfuscated.weight, np.ones(len(negatives))]
        )
        return SpanSvm.fit(landmarks, positives + negatives, labels, SVM_COST * weights)

    sampled = map_texts(
        clean.orderBy(F.xxhash64("text")).limit(per_round),
        extract_first_spans,
        "span string",
    )
    negatives = sorted(row.span for row in sampled.collect())
    for rounds_left in range(ROUNDS, 0, -1):
        svm = fit(negatives)
        violations = (
            _find_most_toxic_spans(clean, svm)
            .where("margin > -1")
            .select("margin", "span")
            .distinct()
        )
        hard_negatives = [
            row.span
            for row in violations.orderBy(F.desc("margin"), "span").head(per_round)
        ]
        negatives = list(dict.fromkeys(negatives + hard_negatives))
        landmark_limit = len(landmarks) + (n_landmarks - len(landmarks)) // rounds_left
        phrases = [
            phrase
            for phrase in _extract_evidence(svm, hard_negatives[:n_landmarks])
            if len(phrase) >= SHORTEST
        ]
        landmarks = list(dict.fromkeys(landmarks + phrases))[:landmark_limit]
    return fit(negatives)


def _fit_logistic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept using Newton's method with a bounded step size."""
    design = np.column_stack([margins, np.ones(len(margins))])
    targets = smoothed_targets(labels)
    coefficients = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(100):
        fitted = sigmoid(design @ coefficients)
        neg_gradient = design.T @ (weights * (targets - fitted)) - ridge @ coefficients
        hessian = (design.T * weights * fitted * (1 - fitted)) @ design + ridge
        step = np.linalg.solve(hessian, neg_gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients.tolist()
