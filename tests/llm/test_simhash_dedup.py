"""Test SimHash, anchor bucketing and connected components against brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.llm import components, queries, simhash_dedup
from shoptrail.llm.covering_codes import GOLAY, HAMMING, CoveringCode
from shoptrail.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def generate_fingerprint_clusters(num_clusters, cluster_size, max_bit_flips):
    """Generate distinct fingerprints within ``max_bit_flips`` bits of random centres, plus boundary values."""
    rng = random.Random(num_clusters)
    fingerprints = {0, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)] * cluster_size:
        fingerprints.add(
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
            )
        )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_simhash_matches_brute_force(shingle_words):
    for text in [*EDGE_CASE_TEXTS[1:], "a b c d"]:
        assert simhash(
            text.encode(), shingle_words
        ) % 2**64 == brute_force.fingerprint(text, shingle_words)


def test_near_returns_exactly_the_codewords_within_radius_plus_threshold():
    codewords = np.array([0])
    for shift in range(12):
        codewords = np.r_[codewords, codewords ^ GOLAY.generator << shift]
    fingerprints = np.random.default_rng(0).integers(0, 2**23, 200)
    rows, columns = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ codewords) <= 3 + 2
    )
    assert sorted(zip(*CoveringCode(GOLAY, 1, 2).near(fingerprints))) == sorted(
        zip(rows, codewords[columns])
    )


@pytest.mark.parametrize("threshold", range(4))
@pytest.mark.parametrize(
    ("code", "blocks"), [(GOLAY, 2), (HAMMING, 1)], ids=["coarse", "fine"]
)
def test_similar_fingerprints_probe_each_others_home_bucket(code, blocks, threshold):
    covering_code = CoveringCode(code, blocks, threshold)
    fingerprints = generate_fingerprint_clusters(5, 20, 3)
    home_buckets, (row_indices, probed_buckets) = dict(
        zip(fingerprints.tolist(), covering_code.home(fingerprints), strict=True)
    ), covering_code.near(fingerprints)
    probes = set(zip(fingerprints[row_indices].tolist(), probed_buckets.tolist()))
    assert (
        len(probes) == len(row_indices)
        and np.bincount(row_indices).max() <= covering_code.most_replicas
    )
    for a, b in [
        *brute_force.near_pairs(fingerprints, threshold),
        *zip(home_buckets, home_buckets),
    ]:
        assert (a, home_buckets[b]) in probes and (b, home_buckets[a]) in probes


@pytest.mark.parametrize(("distance", "max_residents"), [(2, 4096), (3, 4096), (2, 6)])
def test_finds_each_near_duplicate_pair_exactly_once(
    spark, monkeypatch, distance, max_residents
):
    monkeypatch.setattr(simhash_dedup, "MAX_RESIDENTS", max_residents)
    fingerprints = np.union1d(
        generate_fingerprint_clusters(1, 400, 4),
        generate_fingerprint_clusters(60, 5, 3),
    )
    pairs_df = find_near_duplicate_pairs(
        make_df(spark, zip(fingerprints.tolist()), {"fingerprint": "bigint"}), distance
    )
    assert collect_sorted(pairs_df) == sorted(
        brute_force.near_pairs(fingerprints, distance)
    )


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    shuffled_nodes = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(range(-50, 50)),
        *pairwise(shuffled_nodes),
        *((5000, leaf) for leaf in range(4900, 5090)),
        (3, 2),
    ]
    components_df = components.connected_components(
        make_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert collect_sorted(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_near_duplicates_query_matches_brute_force(spark, medium_dir, sample):
    expected = brute_force.find_duplicate_groups(sample.text.to_dict())
    assert collect_sorted(queries.near_duplicates(spark, medium_dir)) == [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, (fingerprint, canonical_id) in expected.items()
    ]


def test_incrementally_edited_texts_are_grouped_transitively(spark):
    words, texts = prose(0, 1500).split(), {}
    for step in range(60):
        words[step * 20] = "changed"
        texts[100 - step] = " ".join(words)
    expected = brute_force.find_duplicate_groups(texts)
    assert any(
        (fingerprint ^ expected[canonical_id][0]).bit_count() > 2
        for fingerprint, canonical_id in expected.values()
    )
    actual = collect_sorted(
        find_near_duplicate_groups(make_df(spark, texts.items(), DOCUMENT_SCHEMA))
    )
    assert {
        doc_id: (fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    } == expected


@pytest.mark.parametrize("joins", ["broadcast", "salted"])
def test_keeps_one_full_row_per_group_with_edge_cases_and_many_duplicates(
    spark, request, joins
):
    if joins == "salted":
        request.getfixturevalue("nothing_broadcast")
    duplicates = [
        (doc_id, "A common Text") for doc_id in (*range(50, 90), 50, None)
    ] + [(95, "a  COMMON text")]
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_rows() + duplicates, DOCUMENT_SCHEMA)
    ).repartition(3)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {row for row in make_edge_case_rows() if row[0] not in (1, 2)} | {
        duplicates[0]
    }
    assert Counter(collect_sorted(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
