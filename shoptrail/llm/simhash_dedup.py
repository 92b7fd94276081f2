"""Near-duplicate detection using SimHash and an anchor-points similarity join (Afrati et al., 2012).

Each distinct fingerprint is indexed under its home anchor and probes every anchor within the covering
radius plus the distance threshold, where it is compared with the fingerprints indexed there. Two Golay
codes give 2^24 anchors and about 61 probes per fingerprint at a threshold of 2. When near-duplicates
create a hot anchor, the fingerprints indexed under it or probing it are reindexed with a Hamming code.
This takes about ten times as many probes, but limits each anchor to 128 indexed fingerprints. Anchor
size is therefore always bounded, and no matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    spark_partition_id,
    struct,
    xxhash64,
)

from shoptrail.llm.batches import ColumnBatch, add_computed_columns, map_batches
from shoptrail.llm.components import connected_components
from shoptrail.llm.covering_codes import GOLAY, HAMMING, CoveringCode
from shoptrail.operators.combining import skew_safe_join
from shoptrail.session import materialize, spread

MAX_DISTANCE = 3

# An anchor with more indexed fingerprints than this is treated as a hot key.
MAX_RESIDENTS = 4096

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PROBE_BATCH_SIZE = 1 << 22

_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
_PROBE_SCHEMA = pa.schema({"anchor": pa.int64(), "visitor": pa.int64()})


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a repeated shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column containing each document's ``simhash``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "fingerprint": [
                simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        }

    return add_computed_columns(docs, compute_fingerprints, _FINGERPRINT_SCHEMA)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find all pairs (``visitor`` < ``fingerprint``) within Hamming distance ``max_distance``.

    The input fingerprints must be distinct and materialized.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")
    coarse_code = CoveringCode(GOLAY, 2, max_distance)
    coarse_index = materialize(
        _index_by_anchor(spread(fingerprints, "fingerprint"), coarse_code)
    )
    hot_anchors = materialize(
        coarse_index.groupBy("anchor").count().filter(col("count") > MAX_RESIDENTS)
    )
    if not hot_anchors.count():
        return _match_candidates(coarse_index, coarse_code, max_distance)

    coarse_index = materialize(
        skew_safe_join(coarse_index, hot_anchors, "anchor", "fingerprint", "left")
    )
    sparse_index = coarse_index.filter(isnull("count"))
    dense_index = coarse_index.filter(isnotnull("count"))
    hot_anchor_probes = (
        skew_safe_join(
            _generate_probes(sparse_index, coarse_code),
            hot_anchors,
            "anchor",
            "visitor",
            "left_semi",
        )
        .select("visitor")
        .distinct()
    )
    fine_code = CoveringCode(HAMMING, 1, max_distance)
    fine_index = materialize(
        _index_by_anchor(
            dense_index.select("fingerprint").union(hot_anchor_probes), fine_code
        )
    )
    return (
        _match_candidates(sparse_index, coarse_code, max_distance)
        .union(_match_candidates(fine_index, fine_code, max_distance))
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before the search. Null, empty and blank texts have fingerprint 0 and are
    matched like any other. Each input row produces one output row, and duplicate ids alone do not link rows.
    The component id is null only if every id in the group is null. Other columns are ignored.

    Returns:
        doc_id, fingerprint (bigint) and component_id, the smallest doc_id in the group.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by ``find_near_duplicate_groups``.

    The row with the smallest doc_id is kept. Ties are broken by a hash of the text, and arbitrarily if the
    text is also identical.
    """
    members = _assign_groups(docs, shingle_words, max_distance).filter("has_company")
    key_counts = members.groupBy(
        "identity", (col("identity") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"), _row_key(), spark_partition_id().alias("origin")
    )
    unique_docs = (
        skew_safe_join(keyed_docs, duplicate_keys, "identity", "origin", "left")
        .filter(isnull("stays"))
        .select("doc.*")
    )
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.count():
        return unique_docs
    return unique_docs.union(
        skew_safe_join(keyed_docs, tied_keys, "identity", "origin")
        .dropDuplicates(["identity"])
        .select("doc.*")
    )


def _row_key() -> Column:
    """Build a sort key for deduplication: doc_id (nulls last), then a text hash to distinguish rows that share an id."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("identity")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns:
        identity (the row key), fingerprint, keeper (the key of the group's canonical row) and
        has_company (whether the group has more than one row).
    """
    fingerprinted = materialize(
        add_fingerprints(docs.select(_row_key(), "text"), shingle_words).drop("text")
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        isnotnull("root") | (col("rows") > 1)
    )
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_keys = materialize(
        duplicates.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    canonical_keys = materialize(
        skew_safe_join(duplicates, canonical_keys, "root", "fingerprint").select(
            "fingerprint", "keeper"
        )
    )
    return skew_safe_join(
        fingerprinted, canonical_keys, "fingerprint", "identity", "left"
    ).select(
        "identity",
        "fingerprint",
        coalesce("keeper", "identity").alias("keeper"),
        isnotnull("keeper").alias("has_company"),
    )


def _index_by_anchor(fingerprints: DataFrame, code: CoveringCode) -> DataFrame:
    @arrow_udf("bigint")
    def assign_anchor(values: pa.Array) -> pa.Array:
        return pa.array(code.home(values.to_numpy()))

    return fingerprints.select(
        assign_anchor("fingerprint").alias("anchor"), "fingerprint"
    )


def _generate_probes(fingerprints: DataFrame, code: CoveringCode) -> DataFrame:
    return map_batches(
        fingerprints.select("fingerprint"),
        partial(_replicate_to_anchors, code),
        _PROBE_SCHEMA,
    )


def _replicate_to_anchors(
    code: CoveringCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    chunk_size = max(_PROBE_BATCH_SIZE // code.most_replicas, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            fingerprints = batch["fingerprint"].slice(start, chunk_size).to_numpy()
            row_indices, anchors = code.near(fingerprints)
            yield {"anchor": anchors, "visitor": fingerprints[row_indices]}


def _match_candidates(
    anchor_index: DataFrame, code: CoveringCode, max_distance: int
) -> DataFrame:
    probe = col("visitor")
    candidate = col("fingerprint")
    is_match = (probe < candidate) & (
        bit_count(probe.bitwiseXOR(candidate)) <= max_distance
    )
    return (
        _generate_probes(anchor_index, code)
        .join(anchor_index.hint("merge"), "anchor")
        .filter(is_match)
        .select(probe, candidate)
    )
