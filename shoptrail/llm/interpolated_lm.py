"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
every order. The mixture weights are bucketed by the longest observed context and its approximate
count. They are fitted by expectation-maximization (EM) on a held-out ("deleted") split of the training
documents, using counts from the remaining ones. Scoring then uses the counts of all training documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shoptrail.llm import ragged
from shoptrail.llm.batches import ColumnBatch
from shoptrail.llm.columns import sanitized_text
from shoptrail.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    CorpusTotals,
    count_ngrams,
)
from shoptrail.session import short_lived_shuffles

MAX_ORDER = 4

# Contexts of the same length share a bucket if their counts have the same bit length.
_COUNT_CLASSES = 64

# EM depends only on the ratios between a token's estimates. Each ratio is quantized to one of 32 powers
# of two and held-out tokens are counted per grid cell, which bounds bucket size regardless of corpus size.
_GRID_BITS = 5

_EM_TOLERANCE, _EM_MAX_ROUNDS = 1e-7, 1000

_HISTOGRAM_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "cell": pa.int32(), "tokens": pa.int64()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "training": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Estimator:
    """Computes the mixture components from a block's n-gram counts."""

    order: int
    totals: CorpusTotals
    n_types: int

    def components(
        self, block: CountedBlock, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability estimates (uniform up to the highest order) and its bucket."""
        context_counts = [np.full(len(counts[0]), self.totals.tokens)]
        context_counts += [
            block.previous(lower_order_counts, self.totals.docs)
            for lower_order_counts in counts[:-1]
        ]
        estimates = [np.full(len(counts[0]), 1 / (self.n_types + 1))]
        bucket = np.zeros(len(counts[0]), np.int32)
        for n, (count, context_count) in enumerate(
            zip(counts, context_counts), start=1
        ):
            estimates.append(count / np.maximum(context_count, 1))
            bucket = np.where(
                context_count > 0,
                n * _COUNT_CLASSES + np.frexp(context_count)[1],
                bucket,
            )
        return np.stack(estimates), bucket


def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    order: int = 3,
    deleted_one_in: int = 10,
    **count_options,
) -> DataFrame:
    """Train on the documents where ``training`` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or empty text
    yields only the end token. Duplicate rows are each counted and scored, null ids are passed through, and
    other columns are ignored. With no training documents, every score is 0. A training document is scored
    with counts that include its own n-grams, so only compare scores with the same ``training`` value.

    Args:
        order: Maximum n-gram length.
        deleted_one_in: Hold out about one in this many training texts to fit the weights. The split is by
            text hash, so duplicates cannot leak across it.
        count_options: Passed to ``count_ngrams``; they do not affect the result.

    Returns:
        doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
        probability under add-one unigrams), score (under the interpolated model) and perplexity.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    flagged_df = docs.select(
        col("doc_id").cast("bigint"),
        sanitized_text(),
        training.eqNullSafe(True).alias("training"),
    )
    is_held_out = col("training") & (pmod(xxhash64("text"), lit(deleted_one_in)) == 0)
    corpus = count_ngrams(
        flagged_df.withColumn("deleted", is_held_out), order, **count_options
    )
    score_fn = partial(
        _score_block,
        _Estimator(order, corpus.training, corpus.n_types),
        fit_weights(corpus),
    )
    return corpus.map_blocks(score_fn, _SCORE_SCHEMA).withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by [highest order with an observed context, bit length of its count, component].

    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same order, or to uniform
    weights if there is none.
    """
    estimator = _Estimator(corpus.order, corpus.retained, corpus.n_types)
    cells_df = corpus.map_blocks(
        partial(_build_histogram, estimator), _HISTOGRAM_SCHEMA, only_deleted=True
    )
    histograms = (
        cells_df.groupBy("bucket", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
    )
    with short_lived_shuffles(cells_df.sparkSession):
        weights_by_bucket = dict(
            histograms.applyInArrow(
                _fit_bucket_weights, "bucket int, weights array<double>"
            ).collect()
        )
    weights = np.zeros((corpus.order + 1, _COUNT_CLASSES, corpus.order + 1))
    for n, bit_length in np.ndindex(weights.shape[:2]):
        same_order_buckets = sorted(
            bucket for bucket in weights_by_bucket if bucket // _COUNT_CLASSES == n
        )
        nearest_bucket = min(
            same_order_buckets,
            key=lambda bucket: abs(bucket % _COUNT_CLASSES - bit_length),
            default=None,
        )
        weights[n, bit_length, : n + 1] = weights_by_bucket.get(
            nearest_bucket, 1 / (n + 1)
        )
    return weights


def fit_mixture_weights(estimates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per row of ``estimates`` with EM. ``tokens`` is each column's observation count.

    Every component gets a pseudocount of one token so that no weight reaches 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_MAX_ROUNDS):
        expected_counts = 1 + weights * (estimates @ (tokens / (weights @ estimates)))
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _build_histogram(estimator: _Estimator, block: CountedBlock) -> ColumnBatch:
    counts = [
        block.counts(n, without_deleted=True) for n in range(1, estimator.order + 1)
    ]
    estimates, bucket = estimator.components(block, counts)
    ratios = np.maximum(estimates / estimates.max(axis=0), 0.5 ** (2**_GRID_BITS - 1))
    exponents = np.rint(-np.log2(ratios)).astype(np.int64)
    cell = (exponents << _GRID_BITS * np.arange(len(exponents))[:, None]).sum(axis=0)
    keys, token_counts = np.unique(
        bucket.astype(np.int64) << 32 | cell, return_counts=True
    )
    return {"bucket": keys >> 32, "cell": keys & 0xFFFFFFFF, "tokens": token_counts}


def _fit_bucket_weights(histogram: pa.Table) -> pa.Table:
    histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0]
    components = np.arange(bucket.as_py() // _COUNT_CLASSES + 1)
    exponents = (
        histogram["cell"].to_numpy() >> _GRID_BITS * components[:, None]
    ) % 2**_GRID_BITS
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [
                fit_mixture_weights(0.5**exponents, histogram["tokens"].to_numpy())
            ],
        }
    )


def _score_block(
    estimator: _Estimator, weights: np.ndarray, block: CountedBlock
) -> ColumnBatch:
    counts = [block.counts(n) for n in range(1, estimator.order + 1)]
    estimates, bucket = estimator.components(block, counts)
    interpolated_probs = (
        weights.reshape(-1, len(estimates)).T.take(bucket, axis=1) * estimates
    ).sum(axis=0)
    add_one_probs = (counts[0] + 1) / (estimator.totals.tokens + estimator.n_types + 1)
    return {
        "doc_id": block.doc_id,
        "training": block.training,
        "n_tokens": block.lengths,
        "n_known": ragged.segment_sums(counts[0] > 0, block.bounds),
        "train_tokens": np.full(len(block.lengths), estimator.totals.tokens),
        "base_score": ragged.segment_sums(np.log10(add_one_probs), block.bounds),
        "score": ragged.segment_sums(np.log10(interpolated_probs), block.bounds),
    }
