"""Secret detection and redaction.

A conditional random field (CRF) assigns each token a BIO label (beginning, inside or outside of a secret).
Three fixed regex patterns are also applied, so detecting the most obvious leaks never depends on a trained model.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shoptrail.llm import ragged
from shoptrail.llm.batches import ColumnBatch, add_computed_columns
from shoptrail.llm.columns import wrap_in_struct, sanitized_text
from shoptrail.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf, viterbi
from shoptrail.llm.sampling import bounded_sample
from shoptrail.llm.secret_examples import LabeledExample, generate_examples
from shoptrail.llm.secret_features import FEATURE_BITS, TokenSequence
from shoptrail.llm.spans import replace_spans
from shoptrail.llm.words import code_point_offsets

TAGGED = "tagged"
PLACEHOLDER = "[SECRET]"

# Maps each secret kind to its regex and the minimum length of the ``value`` group for a valid match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, TAGGED)

_MIN_TAGGED_LENGTH = 8

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {"secrets": pa.list_(_SECRET_TYPE), "redacted_text": pa.string()}
)


class Secret(NamedTuple):
    """A detected span in code point offsets, end exclusive. The value begins at ``value_start``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


def fit_tagger(examples: Iterable[LabeledExample]) -> Crf:
    """Train the CRF tagger in the current process on one or more texts with labeled secret spans."""
    examples = list(examples)
    texts = pa.array([example.text for example in examples])
    sequence = TokenSequence(texts)
    token_indices = np.flatnonzero(sequence.real)
    labels = np.full(len(sequence.real), OUTSIDE)
    token_starts = sequence.starts[token_indices]
    for (text, spans), byte_offset in zip(examples, ragged.flatten_bytes(texts)[1]):
        for span in spans:
            span_tokens = token_indices[
                slice(
                    *np.searchsorted(
                        token_starts,
                        [byte_offset + len(text[:pos].encode()) for pos in span],
                    )
                )
            ]
            labels[span_tokens[:1]], labels[span_tokens[1:]] = BEGIN, INSIDE
    return fit_crf(sequence.features(), labels, sequence.bounds, 1 << FEATURE_BITS)


def bootstrap_tagger(
    docs: DataFrame, *, examples: int = 6000, passage_chars: int = 160
) -> Crf:
    """Train the tagger without labels by injecting synthetic secrets into up to ``examples`` passages of ``docs``.

    The passages, each at most ``passage_chars`` characters long, provide corpus-specific examples of non-secret text.
    """
    start = pmod(xxhash64("text"), greatest(length("text") - passage_chars, lit(1))) + 1
    passages = docs.select(sanitized_text()).select(
        substring("text", start.cast("int"), passage_chars).alias("passage")
    )
    sample = bounded_sample(passages, examples).collect()
    return fit_tagger(
        generate_examples(
            [passage for (passage,) in sample if not any(match_patterns(passage))],
            examples,
        )
    )


def find_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add ``secrets`` and ``redacted_text`` columns to each document.

    Secrets are sorted by start offset, then by ``KINDS`` order; secrets of different kinds may overlap. Each
    contiguous span of secret values is replaced with one ``PLACEHOLDER``. Null or empty text has no secrets and is
    left unchanged. Each input row produces one output row, and each text is decoded in full regardless of length.
    """
    findings = add_computed_columns(
        docs, partial(_scan_batch, tagger), _FINDINGS_SCHEMA, slice_bytes=2 << 20
    )
    return findings.withColumn("redacted_text", coalesce("redacted_text", "text"))


def redact_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return all documents with their original columns and with secrets redacted from ``text``."""
    findings = find_secrets(wrap_in_struct(docs), tagger)
    return findings.select(
        col("doc").withField("text", col("redacted_text")).alias("doc")
    ).select("doc.*")


def match_patterns(text: str) -> Iterator[Secret]:
    """Yield the leftmost non-overlapping matches of each regex in ``PATTERNS`` that meet its minimum value length."""
    for kind, (pattern, min_length) in PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            Secret(kind, *match.span(), match.start("value"))
            for match in matches
            if len(match["value"]) >= min_length
        )


def tag_secrets(tagger: Crf, texts: pa.Array) -> list[list[Secret]]:
    """Return the secrets found in each text by Viterbi decoding."""
    sequence = TokenSequence(texts)
    scores = sequence.scores(tagger.weights)
    scores[~sequence.real] = scores[~sequence.can_continue(), INSIDE - BEGIN] = -np.inf
    labels = viterbi(scores, tagger.transitions)
    first_tokens = np.flatnonzero(labels == BEGIN)
    last_tokens = np.flatnonzero((labels[:-1] != OUTSIDE) & (labels[1:] != INSIDE))
    doc_indices = np.searchsorted(sequence.bounds, first_tokens, "right") - 1
    starts, ends = code_point_offsets(
        texts,
        doc_indices,
        np.stack([sequence.starts[first_tokens], sequence.ends[last_tokens]]),
    ).tolist()
    secrets_by_doc = [[] for _ in range(len(texts))]
    for doc_idx, start, end in zip(doc_indices, starts, ends):
        if end - start >= _MIN_TAGGED_LENGTH:
            secrets_by_doc[doc_idx].append(Secret(TAGGED, start, end, start))
    return secrets_by_doc


def _scan_batch(tagger: Crf, docs: pa.RecordBatch) -> ColumnBatch:
    secrets_by_doc = tag_secrets(tagger, docs["text"])
    redacted_texts = [None] * docs.num_rows
    # Prefilter with a single automaton-based regex pass so most texts skip the backtracking matcher.
    is_candidate = pc.match_substring_regex(
        docs["text"], "|".join(pattern for pattern, _ in PATTERNS.values())
    ).to_pylist()
    for doc_idx, doc_secrets in enumerate(secrets_by_doc):
        if is_candidate[doc_idx]:
            doc_secrets.extend(match_patterns(docs["text"][doc_idx].as_py()))
        if doc_secrets:
            doc_secrets.sort(
                key=lambda secret: (secret.start, KINDS.index(secret.kind))
            )
            value_spans = np.array(
                [(secret.value_start, secret.end) for secret in doc_secrets]
            )
            redacted_texts[doc_idx] = replace_spans(
                docs["text"][doc_idx].as_py(), *value_spans.T, PLACEHOLDER
            )
    return {"secrets": secrets_by_doc, "redacted_text": redacted_texts}
