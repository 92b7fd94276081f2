"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. The bytes saved by the good dictionary relative to
the bad one are normalised by text length, then mapped by logistic calibration to the probability that the
text is good. No tokenizer, feature engineering or language-specific resource is required.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, substring

from shoptrail.llm import ragged
from shoptrail.llm.batches import ColumnBatch, add_computed_columns
from shoptrail.llm.columns import wrap_in_struct, sanitized_text
from shoptrail.llm.sampling import bounded_sample
from shoptrail.session import materialize

# Compress in chunks. Otherwise a long text would mostly match its own earlier content instead of the dictionary.
CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 5
_SEGMENT_BYTES, _MATCH_BYTES = 64, 8

# Cap the dictionary size: one that contains most of its training data learns poor entropy tables.
_EXAMPLE_BYTES_PER_DICTIONARY_BYTE = 3

# Length smoothing: at this size, a text's own margin and the prior for short texts are weighted equally.
_TINY_TEXT_BYTES = 64

# Per-coefficient regularisation. The short-text feature needs more, since all examples may have the same length.
_L2_PENALTY = np.array([1e-5, 0.03, 1e-5])
_NEWTON_STEPS = 50

_SCORE_SCHEMA = pa.schema({"score": pa.float64(), "margin": pa.float64()})


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    Attributes:
        dictionaries: A (bad, good) pair for each fold; their margins are averaged.
        calibration: Logistic regression coefficients for the margin, the short-text feature and the intercept.
        examples: The number of labelled training examples.
    """

    dictionaries: tuple[tuple[bytes, bytes], ...]
    calibration: tuple[float, float, float]
    examples: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 4000,
    example_chars: int = 4096,
    dictionary_bytes: int = 400_000,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (doc_id, quality) marks 1 for good or 0 for bad.

    At most ``examples_per_label`` documents per label are collected to the driver, each truncated to its middle
    ``example_chars`` characters. The sample is reweighted to match the original class distribution. Labels that
    are null, conflicting or have no matching document are ignored, and examples are deduplicated by doc_id.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            (F.min("quality") == F.max("quality")).alias("agreed"),
        )
        .filter("agreed")
    )
    matched_labels = materialize(
        docs.select("doc_id")
        .distinct()
        .join(consistent_labels, "doc_id")
        .select("doc_id", "quality")
    )
    bad_sample, good_sample = (
        bounded_sample(
            matched_labels.filter(col("quality") == label), examples_per_label
        )
        for label in (0, 1)
    )
    middle_excerpt = substring(
        "text",
        expr(f"greatest((length(text) - {example_chars}) DIV 2, 1)"),
        example_chars,
    )
    sample = (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(bad_sample.union(good_sample)), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(middle_excerpt).cast("binary").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    label_counts = dict(matched_labels.groupBy("quality").count().collect())
    sample_labels = sample["quality"].to_numpy()
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])[sample_labels]
        / np.bincount(sample_labels)[sample_labels]
    )
    return fit_from_examples(
        sample["text"].to_pylist(), sample_labels, weights, dictionary_bytes
    )


def fit_from_examples(
    texts: Sequence[bytes],
    labels: np.ndarray,
    weights: np.ndarray,
    dictionary_bytes: int,
    n_folds: int = 3,
) -> QualityModel:
    """Train a dictionary pair for each cross-validation fold, and calibrate on the out-of-fold margins."""
    fold_ids = np.array([zlib.crc32(text) % n_folds for text in texts])
    dictionaries, savings = [], np.zeros(len(texts))
    for fold in range(n_folds):
        texts_by_label = (
            [
                texts[row]
                for row in np.flatnonzero((fold_ids != fold) & (labels == label))
            ]
            for label in (0, 1)
        )
        dictionaries.append(
            tuple(
                _build_dictionary(examples, dictionary_bytes)
                for examples in texts_by_label
            )
        )
        held_out = np.flatnonzero(fold_ids == fold)
        savings[held_out] = _compression_savings(
            dictionaries[-1:], [texts[row] for row in held_out]
        )
    return QualityModel(
        tuple(dictionaries),
        _fit_platt_scaling(_calibration_features(savings, texts), labels, weights),
        len(texts),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``margin``, the normalised compression savings over the full text, and ``score``, the probability it is good.

    A null or empty text gets margin 0 and the prior score for short texts. A model with no training examples always
    scores 0.5, and one trained on a single class is biased towards it. Identical texts get identical scores.
    """
    return add_computed_columns(docs, partial(_score_batch, model), _SCORE_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, preserving the schema. Keep all if the model had no examples."""
    if not model.examples:
        return docs
    scored = score_quality(wrap_in_struct(docs), model)
    return scored.filter(col("score") >= min_score).select("doc.*")


def _build_dictionary(examples: list[bytes], max_bytes: int) -> bytes:
    examples = [text for text in dict.fromkeys(examples) if text]
    size = min(max_bytes, sum(map(len, examples)) // _EXAMPLE_BYTES_PER_DICTIONARY_BYTE)
    try:
        options = {
            "k": _SEGMENT_BYTES,
            "d": _MATCH_BYTES,
            "split_point": 1.0,
            "level": _COMPRESSION_LEVEL,
        }
        return zstandard.train_dictionary(size, examples, **options).as_bytes()
    except zstandard.ZstdError:
        # Too few examples to train on. Fall back to a raw-content dictionary, which zstandard also accepts.
        return b"\n".join(examples)[:max_bytes]


def _compression_savings(
    dictionaries: Sequence[tuple[bytes, bytes]], texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's compressed size with the bad dictionary minus that with the good one, averaged over pairs."""
    chunk_counts = [-(-len(text) // CHUNK_BYTES) for text in texts]
    chunks = [
        text[len(text) * index // n_chunks : len(text) * (index + 1) // n_chunks]
        for text, n_chunks in zip(texts, chunk_counts)
        for index in range(n_chunks)
    ]

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        return np.fromiter(
            map(len, map(compressor.compress, chunks)), np.int64, len(chunks)
        )

    chunk_savings = sum(
        compressed_sizes(bad_dict) - compressed_sizes(good_dict)
        for bad_dict, good_dict in dictionaries
    )
    return ragged.segment_sums(
        chunk_savings, ragged.sizes_to_bounds(chunk_counts)
    ) / len(dictionaries)


def _calibration_features(savings: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Build the feature matrix, with one row of (margin, short-text feature, intercept term) per text."""
    smoothed_lengths = (
        np.fromiter(map(len, texts), float, len(texts)) + _TINY_TEXT_BYTES
    )
    return np.column_stack(
        [
            savings / smoothed_lengths,
            _TINY_TEXT_BYTES / smoothed_lengths,
            np.ones(len(texts)),
        ]
    )


def _predict_probability(
    features: np.ndarray, coefficients: Sequence[float]
) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, solved with damped Newton steps."""
    n_bad, n_good = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = weights * len(weights) / max(weights.sum(), 1)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _predict_probability(features, coefficients)
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(_L2_PENALTY)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (targets - probabilities))
            - _L2_PENALTY * coefficients,
        )
        coefficients = min(
            (coefficients + step / 4**n_backtracks for n_backtracks in range(4)),
            key=loss,
        )
    return tuple(coefficients.tolist())


def _score_batch(model: QualityModel, docs: pa.RecordBatch) -> ColumnBatch:
    texts = docs["text"].cast(pa.binary()).to_pylist()
    features = _calibration_features(
        _compression_savings(model.dictionaries, texts), texts
    )
    return {
        "score": _predict_probability(features, model.calibration),
        "margin": features[:, 0],
    }
