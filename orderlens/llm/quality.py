"""Rank documents by quality with a Bradley-Terry model, and threshold the corpus at a quantile of the ranking.

A document's strength is a weighted sum of its text features. Under the model, a is preferred to b with
probability sigmoid(strength(a) - strength(b)), so the weights come from a logistic regression without
intercept on the feature differences of preference pairs::

    ranker = fit_ranker(documents, preferences)
    ranked = materialize(rank_documents(documents, ranker).drop("text"))
    threshold_by_quantile(ranked, drop_share=0.2)
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, exp, lit
from pyspark.sql.types import ArrayType

from orderlens.llm.rows import annotate, as_matrix, bounded_sample
from orderlens.schemas import DOUBLE, record

# Strengths are clipped and quantized so that their exact distribution over any corpus fits in a small histogram.
STRENGTH_STEP = 1 / 128
STRENGTH_LIMIT = 128.0

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~[]",
}
_CLASS_OF_BYTE = np.array(
    [[chr(code) in chars for code in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
    "compressible",
)
FEATURES = (
    *RATIO_FEATURES,
    *(f"root_{name}" for name in RATIO_FEATURES),
    "log_words",
    "log_word_length",
    "log_line_length",
)


class TextFeatures:
    """Extract language-agnostic features from a full text, in ``FEATURES`` order. Blank text yields all zeros."""

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)

    def __call__(self, text: str) -> np.ndarray:
        data = text.encode()
        if not (words := data.split()):
            return np.zeros(len(FEATURES))
        lines = [stripped for line in data.splitlines() if (stripped := line.strip())]
        lengths = np.fromiter(map(len, words), int, len(words))
        word_counts = Counter(words)
        ratios = np.array(
            [
                *_CLASS_OF_BYTE
                @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
                / len(data),
                np.count_nonzero((lengths > 1) & (lengths <= 3)) / len(words),
                np.count_nonzero(lengths > 20) / len(words),
                1 - len(word_counts) / len(words),
                (max(word_counts.values()) - 1) / len(words),
                sum(map(operator.eq, words, words[1:])) / len(words),
                1 - len(set(lines)) / len(lines),
                sum(line[-1] not in b".!?\"'" for line in lines) / len(lines),
                max(1 - len(self._compressor.compress(data)) / len(data), 0),
            ]
        )
        log_sizes = [
            math.log(len(words)),
            math.log(len(data) / len(words)),
            math.log(len(words) / len(lines)),
        ]
        return np.concatenate([ratios, np.sqrt(ratios), log_sizes])


@dataclass(frozen=True)
class Ranker:
    """Linear model over ``FEATURES``. ``bias`` puts strength 0 midway between the mean winner and mean loser."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0


def preferences_from_labels(
    labels: DataFrame,
    *,
    max_per_label: int = 5_000,
    opponents: int = 8,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Build preference pairs with a ``winner`` labelled 1 and a ``loser`` labelled 0.

    Samples at most ``max_per_label`` documents per label, then pairs each document of the majority class
    with up to ``opponents`` of the minority class. Null ids and other labels are ignored, and duplicate
    rows are dropped. The result is empty unless both labels are present.
    """
    labelled = (
        labels.select(
            col(id_col).cast("long").alias("id"), col(label_col).alias("label")
        )
        .dropna()
        .distinct()
    )
    positives, negatives = (
        bounded_sample(labelled.filter(col("label") == label), max_per_label, "id")[
            "id"
        ].to_numpy()
        for label in (1, 0)
    )
    majority_size = max(len(positives), len(negatives))
    minority_size = min(len(positives), len(negatives))
    majority_idx, shift = np.indices(
        (majority_size, min(opponents, minority_size))
    ).reshape(2, -1)
    minority_idx = (majority_idx + shift) % max(minority_size, 1)
    winners, losers = (
        (positives[majority_idx], negatives[minority_idx])
        if len(positives) == majority_size
        else (positives[minority_idx], negatives[majority_idx])
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 40_000,
    penalty: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit the weights on a sample of at most ``max_pairs`` (``winner``, ``loser``) id pairs.

    ``penalty`` is the L2 penalty on the standardized weights. Pairs that reference a missing document are
    ignored. If an id has several texts, one is chosen deterministically. With no pairs, all documents tie.
    """
    valid_pairs = preferences.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    sample = bounded_sample(valid_pairs, max_pairs, "winner", "loser")
    pairs = np.column_stack([sample["winner"].to_numpy(), sample["loser"].to_numpy()])
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.table({"id": np.unique(pairs)})
    )
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_ids), "id"
    )

    def make_feature_extractor():
        extract_features = TextFeatures()
        return lambda text: (extract_features(text),)

    featurized = annotate(
        texts, "text", record(features=ArrayType(DOUBLE)), make_feature_extractor
    )
    table = (
        featurized.groupBy("id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    ids = table["id"].to_numpy()
    features = as_matrix(table["features"], float)
    pairs = pairs[np.isin(pairs, ids).all(axis=1)]
    if not len(pairs):
        return Ranker()
    winners, losers = features[np.searchsorted(ids, pairs.T)]
    scale = np.maximum(features.std(axis=0), 0.01)
    weights = fit_bradley_terry((winners - losers) / scale, penalty) / scale
    return Ranker(
        tuple(weights.tolist()), -float((winners + losers).mean(axis=0) @ weights) / 2
    )


def fit_bradley_terry(
    differences: np.ndarray, penalty: float, max_steps: int = 100
) -> np.ndarray:
    """Minimize mean log(1 + exp(-differences @ w)) + penalty * ||w||^2 / 2 using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty * weights @ weights / 2
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(max_steps):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / num_pairs
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences / num_pairs + penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def rank_documents(
    documents: DataFrame, ranker: Ranker, text_col: str = "text"
) -> DataFrame:
    """Add a ``strength`` column computed only from each document's full text. Higher is better.

    Null and blank texts get the minimum strength. Every row is scored, including duplicates, and empty
    input gives an empty result. An existing ``strength`` column is replaced; other columns pass through.
    """

    def make_scorer():
        extract_features = TextFeatures()
        weights = np.array(ranker.weights)

        def compute_strength(text: str) -> tuple[float]:
            raw_strength = (
                extract_features(text) @ weights + ranker.bias
                if text.strip()
                else -STRENGTH_LIMIT
            )
            return (
                round(
                    min(max(raw_strength, -STRENGTH_LIMIT), STRENGTH_LIMIT)
                    / STRENGTH_STEP
                )
                * STRENGTH_STEP,
            )

        return compute_strength

    return annotate(documents, text_col, record(strength=DOUBLE), make_scorer)


def _collect_strength_histogram(
    ranked: DataFrame, **conditions: Column
) -> dict[str, np.ndarray]:
    """Collect the distinct strengths in ascending order, with a total count (``rows``) and a count per condition."""
    counts = [
        count_if(condition).alias(name)
        for name, condition in {"rows": lit(True), **conditions}.items()
    ]
    table = ranked.groupBy("strength").agg(*counts).toArrow().sort_by("strength")
    return {name: table[name].to_numpy() for name in table.column_names}


def calibrate_drop_share(ranked: DataFrame, label_col: str = "quality") -> float:
    """Return the fraction of all rows to drop that minimizes misclassified labels (1 = keep, 0 = drop).

    Rows with null or other labels count only towards the fraction. Ties go to the threshold in the widest
    gap between strengths. Returns 0.0 if no row is labelled 0.
    """
    histogram = _collect_strength_histogram(
        ranked, good=col(label_col) == 1, bad=col(label_col) == 0
    )
    if not histogram["bad"].any():
        return 0.0
    cum_rows, cum_positives, cum_negatives = (
        np.cumsum(np.append(0, histogram[name])) for name in ("rows", "good", "bad")
    )
    errors = cum_positives + cum_negatives[-1] - cum_negatives
    gaps = np.pad(np.diff(histogram["strength"]), 1)
    return float(cum_rows[np.lexsort((-gaps, errors))[0]] / cum_rows[-1])


def threshold_by_quantile(ranked: DataFrame, drop_share: float) -> DataFrame:
    """Add ``score`` and ``kept``, thresholding at the exact ``drop_share`` quantile of ``strength`` over all rows.

    ``score`` is the probability of being preferred to a document at the threshold, so rows scoring at least
    0.5 are kept. Rows tied at the quantile are all kept. Empty input gives an empty result.
    ``ranked`` is read twice, so it is best materialized first.
    """
    if not 0 <= drop_share <= 1:
        raise ValueError(f"drop_share must lie between 0 and 1, not {drop_share}")
    histogram = _collect_strength_histogram(ranked)
    strengths = histogram["strength"]
    row_counts = histogram["rows"]
    cutoff_index = np.searchsorted(
        np.cumsum(row_counts), round(drop_share * row_counts.sum()), side="right"
    )
    padded = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    threshold = float(padded[cutoff_index : cutoff_index + 2].sum()) / 2
    return ranked.withColumns(
        {
            "score": 1 / (1 + exp(threshold - col("strength"))),
            "kept": col("strength") >= threshold,
        }
    )
