"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
``sf_dir`` is a directory containing the tables described in ``shoptrail.llm.queries``. Every stage
treats null text as empty, processes texts without truncation, accepts extra columns of any name, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from shoptrail.llm import (
    compression_quality,
    decontamination,
    packing,
    secret_scan,
    simhash_dedup,
)
from shoptrail.llm.columns import wrap_in_struct
from shoptrail.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    read_table,
    add_checksums,
)
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.session import spread, materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier.

    Duplicates are kept or dropped together. If there are no labels, all documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return compression_quality.filter_by_quality(spread(docs), model, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest doc_id. Texts without words form one group."""
    return simhash_dedup.drop_near_duplicates(
        spread(docs), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, leaving the others unchanged."""
    return decontamination.decontaminate(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length. No rows are dropped."""
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("doc.text"), lit(0))
        doc = doc.withField("n_chars", col("doc.n_chars") + length_delta)
    redacted_df = secret_scan.redact_secrets(
        wrap_in_struct(spread(docs)), secret_scan.bootstrap_tagger(docs)
    )
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token ids, into 2048-token sequences."""
    return add_checksums(packing.pack_documents(docs, Tokenizer()))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
