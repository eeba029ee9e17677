"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document statistics. The classes have separate
covariances because high-quality text clusters tightly while low-quality text is spread around it.
Each covariance is shrunk towards the variances of all examples, which keeps it invertible and stops
a feature that happens to be constant in one class from dominating the prediction. Spark aggregates
the moments over all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode

from reelmart.llm.batches import (
    per_text,
    matrix_to_list_array,
    ship_library_to_executors,
)
from reelmart.llm.corpus import materialize_step
from reelmart.llm.text_statistics import TextStatistics
from reelmart.operators.joins import skew_join

# Maps each count used as a ratio feature to its denominator.
_RATIO_DENOMINATORS = {
    "symbols": "chars",
    "marks": "chars",
    "capitals": "chars",
    "digits": "chars",
    "echoes": "words",
    "repeats": "words",
}
# Added to denominators so that one unusual character in a short text cannot give an extreme ratio.
_SMOOTHING_COUNTS = {"chars": 50, "words": 10, "lines": 2}
_MIN_VARIANCE = 1e-4

FEATURES = (
    *_RATIO_DENOMINATORS,
    "reused_words",
    "copied_lines",
    "word_length",
    "line_length",
    "length",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with arcsine-square-root ratios and log lengths."""
    stats = TextStatistics(texts)
    n_words = stats.per_text("words")
    n_chars = stats.per_text("chars")
    totals = {"chars": n_chars, "words": n_words, "lines": np.diff(stats.line_offsets)}
    smoothed = {name: total + _SMOOTHING_COUNTS[name] for name, total in totals.items()}
    ratios = [
        stats.per_text(name) / smoothed[denominator]
        for name, denominator in _RATIO_DENOMINATORS.items()
    ]
    ratios.append((n_words - stats.per_text("new_words")) / smoothed["words"])
    ratios.append(stats.per_text("copies") / smoothed["lines"])
    lengths = [
        smoothed["chars"] / smoothed["words"],
        smoothed["words"] / smoothed["lines"],
        n_words + 1,
    ]
    return np.vstack([np.arcsin(np.sqrt(ratios)), np.log(lengths)]).T


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, stored as its mean and inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return each row's log-density, omitting the constant that depends only on dimension."""
        sq_mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - sq_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The low- and high-quality class distributions, and the prior log-odds of high quality."""

    poor: Gaussian
    good: Gaussian
    log_odds: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the high-quality class for each feature row."""
        log_likelihood_ratio = self.good.log_density(features) - self.poor.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -(self.log_odds + log_likelihood_ratio)))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``features``, materialised for reuse.

    Null text is treated as empty, and all features are finite. Duplicate rows and null ids each
    produce an output row. Other columns are ignored, and empty input produces an empty result.
    """
    features_col = per_text(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    return materialize_step(
        docs.select("doc_id", features_col.alias("features")), "features"
    )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the augmented vectors ``[1, *features]`` for each label."""
    n_dims = len(FEATURES) + 1
    augmented = examples.select("label", array_prepend("features", 1.0).alias("point"))
    exploded = augmented.select(
        "label", "point", posexplode("point").alias("row", "factor")
    )
    sums = (F.sum(col("factor") * col("point")[col_idx]) for col_idx in range(n_dims))
    moments = np.zeros((2, n_dims, n_dims))
    for label, row_idx, *values in (
        exploded.groupBy("label", "row").agg(*sums).collect()
    ):
        moments[label, row_idx] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[0, 0], 1)
    return scaled[0, 1:], scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])


def fit_quality(
    features: DataFrame, labels: DataFrame, shrinkage: float = 0.2
) -> QualityModel:
    """Fit on :func:`extract_document_features` rows whose ``doc_id`` has a ``label`` of 0 or 1.

    Null ids and other labels are ignored, and an id with conflicting labels is treated as low
    quality. If either class has no examples, the model scores every text by the class prior alone.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    valid_labels = labels.where(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy(
        col("doc_id").cast(features.schema["doc_id"].dataType).alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.min("label").cast("int").alias("label"))
    moments = _compute_moments(skew_join(features, valid_labels, "doc_id"))
    class_counts = moments[:, 0, 0]
    pooled = moments.sum(axis=0)
    shrinkage_target = np.diag(
        np.maximum(np.diag(_mean_and_covariance(pooled)[1]), _MIN_VARIANCE)
    )
    low_quality, high_quality = (
        Gaussian.of(mean, (1 - shrinkage) * covariance + shrinkage * shrinkage_target)
        for mean, covariance in map(
            _mean_and_covariance, moments if class_counts.all() else [pooled] * 2
        )
    )
    return QualityModel(
        low_quality,
        high_quality,
        float(np.log((class_counts[1] + 1) / (class_counts[0] + 1))),
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] per row of :func:`extract_document_features`."""

    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(vectors.flatten().to_numpy().reshape(-1, len(FEATURES)))
        )

    ship_library_to_executors(features.sparkSession)
    return features.select(
        "doc_id", arrow_udf(score_batch, "double")("features").alias("score")
    )
