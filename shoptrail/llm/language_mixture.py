"""Language identification for mixed-language documents.

Each document is modeled as a mixture of a few languages, and a word's likelihood in a language comes
from its byte n-grams. Expectation-maximization (EM) estimates the mixture proportions, and a
per-language penalty selects which languages to keep (after Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm import ragged
from shoptrail.llm.batches import (
    MAX_SLICE_BYTES,
    ColumnBatch,
    add_computed_columns,
    map_batches,
    split_batches,
)
from shoptrail.llm.columns import sanitized_text
from shoptrail.llm.words import byte_class, split_words

UNDETERMINED = "und"

# Each language adds 1 MB to the model, which is held in memory on every executor.
MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4

# Floor on a word's likelihood relative to its best language, since any word may be a proper noun or loanword.
_MIN_RELATIVE_LIKELIHOOD = 1e-3

_SEPARATORS = byte_class(rb"[^A-Za-z\x80-\xFF]")
_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "feature": pa.int32(), "count": pa.int64()}
)
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model: ``log_probability[i, f]`` is the log probability of hashed n-gram ``f`` in ``languages[i]``."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


@dataclass(frozen=True)
class SelectionConfig:
    """Settings for selecting a document's languages.

    Attributes:
        most_languages: Maximum number of languages per document.
        penalty: Log-likelihood gain required for each additional language.
        penalty_per_word: Extra gain required per word, to offset small model errors that accumulate in long texts.
        rounds: Number of EM iterations per candidate language set.
    """

    most_languages: int = 4
    penalty: float = 8.0
    penalty_per_word: float = 0.02
    rounds: int = 10


def fit_language_model(docs: DataFrame, *, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model from n-gram counts per ``lang``. Rows with a null ``lang`` or no letters are ignored."""
    docs = docs.filter(col("lang").isNotNull()).select("lang", sanitized_text())
    languages = sorted(
        lang
        for (lang,) in docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts_df = map_batches(
        docs, partial(_count_features, languages), _COUNT_SCHEMA
    )
    totals = (
        partial_counts_df.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    has_features = counts.any(axis=1)
    counts, is_observed = counts[has_features], counts.any(axis=0)
    normalizer = counts.sum(axis=1, keepdims=True) + smoothing * is_observed.sum()
    # N-grams unseen in every language get log probability 0, so they do not bias the prediction.
    log_probability = np.where(
        is_observed, np.log((counts + smoothing) / normalizer), 0
    ).astype(np.float32)
    return LanguageModel(
        tuple(lang for lang, is_trained in zip(languages, has_features) if is_trained),
        log_probability,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Infer each document's language mixture from its full text.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0
    and an empty language list. Ties are broken alphabetically. Each input row produces one output row.

    Returns:
        The documents with languages (lang and share of the words, largest first), lang_pred (the top
        language) and score (its share, times the probability that the best single language is in the set).
    """
    slice_bytes = 4 * MAX_SLICE_BYTES // max(len(model.languages), 4)
    return add_computed_columns(
        docs,
        partial(_identify_batch, model, config),
        _PREDICTION_SCHEMA,
        slice_bytes=slice_bytes,
    )


def _extract_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, the ids of words that contain a letter, and their count per text."""
    words = split_words(texts, _SEPARATORS)
    vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    return (
        vocabulary,
        words.ids[has_letter],
        ragged.segment_sums(has_letter, words.bounds),
    )


def _hash_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hashed byte n-grams of the words (space-padded on both sides) and their count per word."""
    data, bounds = ragged.flatten_bytes(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    ngrams = np.zeros(len(data), np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        last_bytes = data[n - 1 :]
        ngrams = ngrams[: len(last_bytes)] << 8 | last_bytes
        sizes = np.maximum(np.diff(bounds) - n + 1, 0)
        yield ngrams[ragged.concat_ranges(bounds[:-1], sizes)] * np.uint32(
            0x9E3779B1
        ) >> (32 - _FEATURE_BITS), sizes


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in split_batches(batches):
        for lang in batch["lang"].unique().to_pylist():
            vocabulary, word_ids, _ = _extract_words_with_letters(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_freqs = np.bincount(word_ids, minlength=len(vocabulary))
            for features, sizes in _hash_ngram_features(vocabulary):
                counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                    features, np.repeat(word_freqs, sizes), 1 << _FEATURE_BITS
                )
    for lang, counts in counts_by_lang.items():
        observed = np.flatnonzero(counts)
        yield {
            "language": np.full(len(observed), languages.index(lang)),
            "feature": observed,
            "count": counts[observed].astype(np.int64),
        }


def _identify_batch(
    model: LanguageModel, config: SelectionConfig, docs: pa.RecordBatch
) -> ColumnBatch:
    vocabulary, word_ids, doc_lengths = _extract_words_with_letters(docs["text"])
    shares = np.zeros((len(model.languages), docs.num_rows))
    confidence = np.zeros(docs.num_rows)
    if model.languages and len(word_ids):
        likelihood = _word_likelihoods(model, vocabulary).take(word_ids, axis=1)
        shares[:, doc_lengths > 0], confidence[doc_lengths > 0] = _select_languages(
            likelihood, doc_lengths[doc_lengths > 0], config
        )
    lang_idx, doc_idx = np.nonzero(shares)
    sort_order = np.lexsort((lang_idx, -shares[lang_idx, doc_idx], doc_idx))
    lang_idx = lang_idx[sort_order]
    doc_idx = doc_idx[sort_order]
    labels = pa.array([UNDETERMINED, *model.languages])
    ranked = pa.StructArray.from_arrays(
        [labels.take(lang_idx + 1), shares[lang_idx, doc_idx]],
        type=_LANGUAGE_SHARE_TYPE,
    )
    return {
        "lang_pred": labels.take(
            np.vstack([np.zeros(docs.num_rows), shares]).argmax(axis=0)
        ),
        "score": np.minimum(shares.max(axis=0, initial=0) * confidence, 1),
        "languages": ragged.list_array(ranked, doc_idx, docs.num_rows),
    }


def _word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's likelihood in each language, relative to its most likely language.

    N-grams overlap, so the log likelihoods are averaged over the n-gram lengths.
    """
    log_likelihood = sum(
        ragged.segment_sums(
            model.log_probability.take(features, axis=1), ragged.sizes_to_bounds(sizes)
        )
        for features, sizes in _hash_ngram_features(vocabulary)
    )
    return np.maximum(
        np.exp((log_likelihood - log_likelihood.max(axis=0)) / _MAX_NGRAM_LENGTH),
        _MIN_RELATIVE_LIKELIHOOD,
    )


def _select_languages(
    likelihood: np.ndarray, doc_lengths: np.ndarray, config: SelectionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's top k languages for each k, and select the set with the best penalized likelihood."""
    bounds = ragged.sizes_to_bounds(doc_lengths)
    monolingual_scores = ragged.segment_sums(np.log(likelihood), bounds).astype(float)
    shares = np.eye(len(monolingual_scores))[:, monolingual_scores.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0)
    full_shares, upper_bound = _fit_proportions(
        likelihood, doc_lengths, np.ones_like(monolingual_scores), config.rounds
    )
    ranks = np.argsort(-full_shares, axis=0, kind="stable").argsort(axis=0)
    for k in range(2, min(config.most_languages, len(monolingual_scores)) + 1):
        penalty = (k - 1) * (config.penalty + config.penalty_per_word * doc_lengths)
        # The fit with all languages is an upper bound for any subset, so skip documents that cannot improve.
        doc_idx = np.flatnonzero(upper_bound - penalty > best_scores)
        candidate_likelihood = likelihood.take(
            ragged.concat_ranges(bounds[doc_idx], doc_lengths[doc_idx]), axis=1
        )
        top_k_shares, scores = _fit_proportions(
            candidate_likelihood,
            doc_lengths[doc_idx],
            (full_shares * (ranks < k))[:, doc_idx],
            config.rounds,
        )
        scores -= penalty[doc_idx]
        improved = scores > best_scores[doc_idx]
        shares[:, doc_idx[improved]], best_scores[doc_idx[improved]] = (
            top_k_shares[:, improved],
            scores[improved],
        )
    odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
    return shares / shares.sum(axis=0), (odds * (shares > 0)).sum(axis=0) / odds.sum(
        axis=0
    )


def _fit_proportions(
    likelihood: np.ndarray,
    doc_lengths: np.ndarray,
    initial_shares: np.ndarray,
    n_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's language proportions and log likelihood. Shares initialized to 0 stay 0."""
    bounds = ragged.sizes_to_bounds(doc_lengths)

    def mixture_likelihood(shares: np.ndarray) -> np.ndarray:
        return sum(
            np.repeat(share, doc_lengths) * lang_likelihood
            for share, lang_likelihood in zip(shares, likelihood)
        )

    shares = (initial_shares / initial_shares.sum(axis=0)).astype(np.float32)
    for _ in range(n_iterations):
        shares *= (
            ragged.segment_sums(likelihood / mixture_likelihood(shares), bounds)
            / doc_lengths
        )
    return shares.astype(float), ragged.segment_sums(
        np.log(mixture_likelihood(shares)), bounds
    ).astype(float)
