"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's raw score (``merit``) is linear in its features, and the probability that it is preferred to
another is the logistic function of their score difference. The weights are therefore fitted by logistic
regression, without an intercept, on the feature differences of preference pairs. Pairs do not determine
a decision threshold, so it is a quantile of the corpus's raw scores, set by the caller or fitted to the labels.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import deterministic_uniform
from riskloom.functions.sql import to_ddl, literal
from riskloom.llm.batches import (
    Batches,
    Columns,
    to_utf8_bytes,
    map_batches,
    slice_batches,
)
from riskloom.llm.documents import filter_by_verdicts, select_texts
from riskloom.sources.scratch import materialize, working_tables

MIN_QUALITY_SCORE = 0.7

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "marks": "!?",
    "symbols": "#$%&*+=@^_`~\\",
    "separators": "|/:;-<>()[]{}",
    "line_feeds": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "plain_words",
    "variety",
    "top_word",
    "repeated_pairs",
    "repeated_lines",
)

# Features of short texts are noisy, so their squared distances are shrunk: by half at this word count.
_SHORT_TEXT_WORDS = 20
_PAIRS_PER_ROW = 8
_NEWTON_STEPS = 30
# The histogram of raw scores has at most 12,001 bins.
_MERIT_LIMIT, _BINS_PER_UNIT = 60, 100


class Ranker(NamedTuple):
    """Weights for each feature's positive, then negative, deviation from the median of preferred texts."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        shrinkage = 1 / np.sqrt(
            1 + _SHORT_TEXT_WORDS / np.exp(features[:, [FEATURES.index("log_words")]])
        )
        distance = shrinkage * (features - self.centres) / self.spreads
        return np.log1p(np.maximum(np.hstack([distance, -distance]), 0))

    def merit(self) -> Column:
        """Build the raw score expression: the weighted sum of :meth:`expand` over the feature columns."""
        shrinkage = f"1 / sqrt(1 + {_SHORT_TEXT_WORDS} / exp(log_words))"
        terms = []
        for name, *params in zip(
            FEATURES, self.centres, self.spreads, *np.split(self.weights, 2)
        ):
            centre, scale, weight_above, weight_below = map(literal, params)
            distance = f"{shrinkage} * abs({name} - {centre}) / {scale}"
            terms.append(
                f"IF({name} > {centre}, {weight_above}, {weight_below}) * log1p({distance})"
            )
        return F.expr(" + ".join(terms))


def _word_features(text: bytes) -> list[float]:
    words = text.lower().split()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line]
    n_short_words = sum(count for word, count in word_counts.items() if len(word) <= 3)
    return [
        math.log(n_words),
        math.log1p(len(text) / n_words),
        n_short_words / n_words,
        sum(map(bytes.isalpha, words)) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        math.sqrt(max(word_counts.values(), default=0) / n_words),
        1 - (len(set(zip(words, words[1:]))) + 1) / n_words,
        1 - (len(set(lines)) + 1) / (len(lines) + 1),
    ]


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``FEATURES`` computed from its full text."""
    class_masks = np.array(
        [
            [chr(byte) in chars for chars in _BYTE_CLASSES.values()]
            for byte in range(256)
        ],
        float,
    )

    def compute_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            byte_counts = np.array(
                [
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    for text in texts
                ]
            )
            byte_features = np.sqrt(
                byte_counts
                @ class_masks
                / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
            )
            features = np.hstack(
                [byte_features, [_word_features(text) for text in texts]]
            )
            yield batch["doc_id"], *features.T.astype(np.float32)

    schema = to_ddl({"doc_id": "long", **dict.fromkeys(FEATURES, "float")})
    return map_batches(select_texts(docs), compute_features, schema)


def sample_preference_pairs(
    grades: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with a few random lower- and higher-graded rows, and return winner and loser indices."""
    order = np.argsort(grades, kind="stable")
    rng = np.random.default_rng(seed)
    rows = np.repeat(np.arange(len(grades)), _PAIRS_PER_ROW)
    lower, higher = (
        np.searchsorted(grades[order], grades[rows], side) for side in ("left", "right")
    )
    has_lower = lower > 0
    has_higher = higher < len(grades)
    losers = order[rng.integers(lower[has_lower])]
    winners = order[rng.integers(higher[has_higher], len(grades))]
    return np.concatenate([rows[has_lower], winners]), np.concatenate(
        [losers, rows[has_higher]]
    )


def fit_ranker(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimizing the mean pairwise logistic loss plus an L2 penalty with Newton's method."""
    n_features = features.shape[1]
    if not len(winners):
        return Ranker(
            np.zeros(n_features), np.ones(n_features), np.zeros(2 * n_features)
        )
    winner_features = features[np.unique(winners)]
    scales = winner_features.std(axis=0) + 0.1 * features.std(axis=0) + 1e-3
    ranker = Ranker(
        np.median(winner_features, axis=0), scales, np.zeros(2 * n_features)
    )

    expanded = ranker.expand(features)
    weights = ranker.weights
    diffs = expanded[winners] - expanded[losers]
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = l2_penalty * weights - error_prob @ diffs / len(diffs)
        hessian = l2_penalty * np.eye(len(weights)) + (
            diffs.T * (error_prob * (1 - error_prob))
        ) @ diffs / len(diffs)
        weights = weights - np.linalg.solve(hessian, gradient)
        if np.abs(gradient).max() < 1e-8:
            break
    return ranker._replace(weights=weights)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_labelled_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, its quality ``score`` from 0 to 1, and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``: higher is better, and 0 or less is unacceptable. The
    ranker is trained on a deterministic sample of at most ``max_labelled_rows`` labelled rows, using
    text features only. The lowest-scoring ``drop_share`` of the corpus is rejected; the default is the
    fraction that best separates all labels. Scores are shifted so the threshold is ``MIN_QUALITY_SCORE``.

    Null, empty and very long texts are scored like any other. Duplicate rows each count and get equal
    scores, and ties at the threshold are all kept. Null labels are ignored, duplicate labels resolve to
    their minimum, and rows with a null id are unlabelled. With fewer than two distinct labels, every row
    is kept. Other columns are ignored, and an empty input returns an empty result.
    """
    features_df = materialize(extract_text_features(docs))
    valid_labels = labels.select("doc_id", "quality").dropna()
    grades_df = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("grade"))
    with working_tables(docs.sparkSession) as store:
        labelled_df = store(features_df.join(grades_df, "doc_id"))
        raw_score = _fit_on_sample(labelled_df, max_labelled_rows, seed).merit()
        combined_df = features_df.unionByName(labelled_df, allowMissingColumns=True)
        threshold = _quantile_threshold(
            combined_df.select(raw_score.alias("merit"), "grade"), drop_share
        )
    score = 1 / (1 + F.exp(threshold - raw_score) * (1 / MIN_QUALITY_SCORE - 1))
    return features_df.select("doc_id", score.alias("score")).withColumn(
        "kept", F.col("score") >= MIN_QUALITY_SCORE
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with all their columns."""
    return filter_by_verdicts(docs, score_quality(docs, labels, drop_share))


def _fit_on_sample(labelled_df: DataFrame, max_rows: int, seed: int) -> Ranker:
    randomized_df = labelled_df.withColumn(
        "draw", F.expr(deterministic_uniform("doc_id", seed))
    )
    # Pre-filter so the task that selects the sample stays small, regardless of the number of labels.
    candidates_df = randomized_df.filter(
        F.col("draw") * labelled_df.count() < 2 * max_rows
    )
    sample = (
        candidates_df.orderBy("draw", *FEATURES)
        .limit(max_rows)
        .select("grade", *FEATURES)
        .toArrow()
    )
    grades, *columns = (column.to_numpy().astype(float) for column in sample.columns)
    return fit_ranker(np.column_stack(columns), *sample_preference_pairs(grades, seed))


def _quantile_threshold(scored_df: DataFrame, drop_share: float | None) -> float:
    """Return the raw score threshold that drops as much of the corpus as ties allow, up to ``drop_share``.

    ``scored_df`` contains every corpus row with a null ``grade``, plus a graded copy of each labelled row.
    """
    clipped = F.greatest(F.lit(-_MERIT_LIMIT), F.least(F.lit(_MERIT_LIMIT), "merit"))
    histogram = scored_df.groupBy(F.floor(clipped * _BINS_PER_UNIT)).agg(
        F.count_if(F.isnull("grade")),
        F.count_if(F.col("grade") > 0),
        F.count_if(F.col("grade") <= 0),
    )
    bins, n_rows, n_pos, n_neg = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    if len(bins) < 2:
        return (bins.min(initial=0) - 1) / _BINS_PER_UNIT

    # Build the empirical quantile function, with thresholds halfway between adjacent non-empty bins.
    bin_centres = (bins + 0.5) / _BINS_PER_UNIT
    thresholds = np.concatenate(
        [[bin_centres[0] - 1], (bin_centres[:-1] + bin_centres[1:]) / 2]
    )
    drop_fractions = (np.cumsum(n_rows) - n_rows) / n_rows.sum()
    if drop_share is None:
        losses = [
            n_pos @ np.logaddexp(0, t - bin_centres)
            + n_neg @ np.logaddexp(0, bin_centres - t)
            for t in thresholds
        ]
        drop_share = drop_fractions[np.argmin(losses)]
    return float(thresholds[np.searchsorted(drop_fractions, drop_share, "right") - 1])
