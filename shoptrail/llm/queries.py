"""Run the operators with their production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). Each query returns a
report with large outputs replaced by digests, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shoptrail.llm import (
    chat_format,
    compression_quality,
    decontamination,
    interpolated_lm,
    language_mixture,
    packing,
    rule_ledger,
    secret_scan,
    simhash_dedup,
    token_rollup,
)
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.session import new_scratch_path, spread, materialize_as_parquet

MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame
) -> compression_quality.QualityModel:
    """Train the quality classifier, holding out a quarter of the labels for evaluation."""
    return compression_quality.fit_quality_model(docs, labels.filter(~held_out(4, 2)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality by how well it compresses against high- and low-quality text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = compression_quality.score_quality(
        spread(docs), train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(4, 2), "score", predicted, "margin")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, training on four fifths of the documents."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    predictions = language_mixture.identify_languages(
        docs, language_mixture.fit_language_model(docs.filter(~held_out(5, 0)))
    )
    mixture = transform(
        "languages",
        lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return predictions.select(
        "doc_id",
        held_out(5, 0),
        "lang_pred",
        "score",
        concat_ws(",", mixture).alias("mixture"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's measurements, failure bits and results under the base and current policies."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ledger = materialize_as_parquet(
        rule_ledger.build_ledger(spread(docs)), "rule-ledger"
    )
    return rule_ledger.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.passes_policy(rule_ledger.BASE_POLICY)).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on assistant content only, then decode the tokens to audit the result."""
    codec = chat_format.ChatCodec(
        Tokenizer(), chat_format.ChatTemplate(train_on_close=False)
    )
    audit = chat_format.audit_conversations(
        chat_format.format_conversations(turns, codec), codec
    )
    return audit.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
        "loss_tokens",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document log probabilities with an interpolated trigram model trained on six sevenths of the documents."""
    scores = interpolated_lm.score_documents(
        spread(read_table(spark, sf_dir, "documents")), ~held_out(7, 2)
    )
    is_held_out = (~col("training")).alias("held_out")
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    groups = simhash_dedup.find_near_duplicate_groups(spread(docs))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words are in a 13-gram shared with the benchmark, and which items match."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.find_overlap(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        size("hit_spans").cast("bigint").alias("n_spans"),
    )


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate document, token and byte counts by source, language and tokenizer version.

    The first batch inserts estimated token counts, and a second batch updates them to the exact counts.
    """
    docs = read_table(spark, sf_dir, "documents")
    tokenizer = Tokenizer()
    estimates = token_rollup.estimate_tokens(docs, tokenizer)
    rollup = token_rollup.TokenRollup(spark, new_scratch_path(spark, "token-totals"))
    rollup.commit("arrived", token_rollup.build_insert_deltas(estimates))
    rollup.commit(
        "tokenized",
        token_rollup.build_update_deltas(
            estimates, token_rollup.count_tokens(spread(docs), tokenizer)
        ),
    )
    return rollup.totals()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return add_checksums(
        packing.pack_documents(read_table(spark, sf_dir, "documents"), Tokenizer())
    ).drop("token_ids")


def add_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that a data loader can verify their token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the regex matches, and all spans as kind:start:end."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
        )

    return secret_scan.find_secrets(
        spread(docs), secret_scan.bootstrap_tagger(docs)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )
