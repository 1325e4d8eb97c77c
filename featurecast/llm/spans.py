"""Character-level text normalization, and mining of spans that distinguish a class of sentences."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

BLANK = ord(" ")

# A span is discriminative only if it is this many times likelier in positive than negative texts.
MIN_ODDS = 8

# Far more spans end mid-word than at a space, so some score higher by chance. Discount them.
INNER_END_DISCOUNT = 0.25


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of several zero-padded strings, and their offsets."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, strings: Sequence[str], padding: int) -> "Characters":
        """Encode the strings without normalization, appending ``padding`` zeros to each."""
        joined = "".join(string + "\0" * padding for string in strings)
        bounds = np.cumsum([0, *(len(string) + padding for string in strings)])
        return cls(np.frombuffer(joined.encode("utf-32-le"), "<i4"), bounds)

    @classmethod
    def plain(cls, texts: Sequence[str], padding: int) -> "Characters":
        """Normalize the texts to lower-cased words delimited by single spaces.

        Any character other than a letter, mark or digit becomes a space. Three or more consecutive
        single letters are joined into one word.
        """
        delimited = cls.verbatim([f" {text} " for text in texts], 0)
        points = _normalize_code_points(delimited.points)
        is_space = points == BLANK
        keep_mask = ~(is_space & np.roll(is_space, 1))
        keep_mask[delimited.bounds[:-1]] = True
        points, bounds = _delete_positions(
            np.flatnonzero(~keep_mask), points, delimited.bounds
        )

        spaces = np.flatnonzero(points == BLANK)
        is_single_char = np.diff(spaces) == 2
        run_starts = np.flatnonzero(
            is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
        )
        points, bounds = _delete_positions(
            spaces[np.union1d(run_starts + 1, run_starts + 2)], points, bounds
        )
        padded = np.insert(points, np.repeat(bounds[1:], padding), 0)
        return cls(padded, bounds + padding * np.arange(len(bounds)))

    def span(self, start: int, length: int) -> str:
        """Decode up to ``length`` characters from ``start``, stopping at the end of the string."""
        return (
            self.points[start : start + length]
            .tobytes()
            .decode("utf-32-le")
            .split("\0")[0]
        )

    def best_places(self, values: np.ndarray) -> np.ndarray:
        """Return the position of each string's highest-valued character, taking the first on ties."""
        values = np.where(self.points > 0, values, -np.inf)
        maxima = np.repeat(
            np.maximum.reduceat(values, self.bounds[:-1]), np.diff(self.bounds)
        )
        positions = np.flatnonzero(values == maxima)
        return positions[np.searchsorted(positions, self.bounds[:-1])]


def find_discriminative_spans(
    positives: Characters,
    source_ids: np.ndarray,
    negatives: Characters,
    min_len: int,
    max_len: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and score of the most discriminative span in each positive sentence.

    The score is the log-likelihood ratio of a span's counts in the two classes (Dunning, 1993),
    damped by its count in the negatives. Positive sentences with the same value in ``source_ids``
    come from one text and are counted once. Spans are extended one character at a time, including
    across spaces, as long as at least two source texts contain them.
    """
    pos_fraction = len(positives.points) / (
        len(positives.points) + len(negatives.points)
    )
    text_ids = np.repeat(source_ids.astype(np.int32), np.diff(positives.bounds))
    best_scores = np.zeros(len(text_ids), np.float32)
    lengths = np.zeros(len(text_ids), np.int8)
    starts, neg_starts = (
        np.flatnonzero(c.points).astype(np.int32) for c in (positives, negatives)
    )
    ids, neg_ids = np.zeros_like(starts), np.zeros_like(neg_starts)
    for length in range(1, max_len + 1):
        last_chars = positives.points[starts + (length - 1)]
        ids, keys = pd.factorize(ids.astype(np.int64) << 21 | last_chars)
        pairs = np.sort(ids << 32 | text_ids[starts])
        pos_counts = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=len(keys)
        )
        is_shared = np.append((pos_counts > 1) & (keys % 2**21 > 0), False)
        neg_ids = (
            neg_ids.astype(np.int64) << 21 | negatives.points[neg_starts + (length - 1)]
        )
        neg_ids = pd.Index(keys).get_indexer(neg_ids).astype(np.int32)
        starts, last_chars, ids = (
            values[is_shared[ids]] for values in (starts, last_chars, ids)
        )
        neg_starts, neg_ids = (
            values[is_shared[neg_ids]] for values in (neg_starts, neg_ids)
        )
        if length >= min_len:
            scores = _log_likelihood_ratio(
                pos_counts, np.bincount(neg_ids, minlength=len(keys)), pos_fraction
            )[ids]
            for edge_chars in (positives.points[starts], last_chars):
                scores[edge_chars != BLANK] *= INNER_END_DISCOUNT
            improved = np.flatnonzero((scores > 0) & (scores >= best_scores[starts]))
            best_scores[starts[improved]], lengths[starts[improved]] = (
                scores[improved],
                length,
            )
    best_starts = positives.best_places(best_scores)
    return best_starts, lengths[best_starts].astype(int), best_scores[best_starts]


def _log_likelihood_ratio(
    n_pos: np.ndarray, n_neg: np.ndarray, pos_fraction: float
) -> np.ndarray:
    classes = ((n_pos, pos_fraction), (n_neg, 1 - pos_fraction))
    ratio = sum(
        n * np.log(np.maximum(n, 1) / ((n_pos + n_neg) * prior)) for n, prior in classes
    )
    ratio /= np.sqrt(1 + n_neg)
    return np.where(
        n_pos * (1 - pos_fraction) > MIN_ODDS * n_neg * pos_fraction, ratio, 0
    ).astype(np.float32)


def _normalize_code_points(points: np.ndarray) -> np.ndarray:
    lookup = np.full(points.max(initial=0) + 1, BLANK, np.int32)
    for point in np.flatnonzero(np.bincount(points)).tolist():
        if unicodedata.category(chr(point))[0] in "LMN":
            lookup[point] = ord(chr(point).lower()[0])
    return lookup.take(points)


def _delete_positions(
    positions: np.ndarray, points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(points, positions), bounds - np.searchsorted(positions, bounds)
