"""Tests of the array helpers and the tokenizer on generated input."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import ragged, varints
from shoptrail.llm.batches import split_batches
from shoptrail.llm.sampling import bounded_sample
from shoptrail.llm.spans import replace_spans
from shoptrail.llm.words import code_point_offsets, split_words
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS


@given(st.lists(st.text("aB é漢.\n"), max_size=6))
def test_words_and_offsets_match_regex(texts):
    array = pa.array(["sliced off", *texts])[1:]
    words = split_words(array, b" \n", alone=b".")
    row_indices = ragged.parent_indices(np.diff(words.bounds))
    starts, ends = code_point_offsets(
        array, row_indices, np.stack([words.starts, words.ends])
    )
    assert list(
        zip(row_indices, words.vocabulary.take(words.ids).to_pylist(), starts, ends)
    ) == [
        (row_index, match[0].encode().lower(), *match.span())
        for row_index, text in enumerate(texts)
        for match in re.finditer(r"\.|[^ \n.]+", text)
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=5),
        min_size=1,
        max_size=5,
    )
)
def test_varint_lists_round_trip(lists):
    encoded = varints.encode(
        np.array(sum(lists, []), np.int64),
        ragged.sizes_to_bounds([len(values) for values in lists]),
    )
    assert [
        varints.decode(encoded[i : i + 1]).tolist() for i in range(len(lists))
    ] == lists


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6)), max_size=6))
def test_overlapping_spans_are_replaced_once(spans):
    text, (starts, sizes) = (
        "abcdefghijklmnopqrstuvwxyz",
        np.array(spans, int).reshape(-1, 2).T,
    )
    masked_text = "".join(
        "_" if any(0 <= i - start < size for start, size in spans) else text[i]
        for i in range(26)
    )
    assert replace_spans(text, starts, starts + sizes, "_") == re.sub(
        "_+", "_", masked_text
    )


@given(st.lists(st.integers(0, 30), max_size=20))
def test_split_batches_preserves_rows_and_bounds_batch_size(sizes):
    texts = ["x" * size for size in sizes]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], 20
        )
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch)) <= 20 + max(map(len, batch)) for batch in batches)


@pytest.mark.parametrize("rows", [0, 30, 5000])
def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(
    spark, rows
):
    samples = [
        collect_sorted(
            bounded_sample(spark.range(0, rows, numPartitions=n_partitions), 50)
        )
        for n_partitions in (1, 5)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == min(rows, 50)


def test_fast_tokenizer_matches_reference_and_round_trips(tokenizer, sample):
    unicode_texts = [
        f"a{chr(code_point)}'s {chr(code_point) * 2} 1{chr(code_point)}.  {chr(code_point)}"
        for code_point in range(0, 0xD800, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "<|endoftext|> I'll DON'T",
        " " * 1_200_000 + "x",
        *unicode_texts,
        *sample.text[:100],
    ]
    encoded = tokenizer.encode(texts)
    assert [ids.tolist() for ids in encoded] == brute_force.token_ids(texts)
    assert list(map(tokenizer.decode, encoded)) == texts


def test_fast_tokenizer_matches_reference_on_short_whitespace_runs(tokenizer):
    whitespace_chars = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    whitespace_texts = [
        f"a{first}{second}b{second}{first}{first} .{first}{second}"
        for first, second in product(whitespace_chars, repeat=2)
    ]
    texts = [*whitespace_texts, *map("".join, product(" \n\xa0s'1\uffff", repeat=5))]
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == brute_force.token_ids(
        texts
    )
    assert tokenizer.encode([]) == []
