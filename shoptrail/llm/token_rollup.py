"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so an insert adds its counts, a delete subtracts them, and an update does both.
Each batch of deltas is aggregated and added to the latest totals, so the cost depends on the batch
size rather than the corpus size.
"""

import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, octet_length

from shoptrail.llm.batches import ColumnBatch, add_computed_columns
from shoptrail.llm.columns import sanitized_text
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.sources import files
from shoptrail.sources.schemas import to_ddl
from shoptrail.sources.tables import create_empty_df

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_COLUMN_TYPES = dict.fromkeys(GROUP_KEYS, "string") | dict.fromkeys(
    MEASURES, "bigint"
)
_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}-(.+)")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return doc_id, source, lang, tokenizer_version, n_tokens and n_bytes for each document.

    Null or empty text counts as a document with zero tokens. Duplicate rows are counted separately,
    null is a valid source or language, and other columns are ignored.
    """

    def count_batch_tokens(batch: pa.RecordBatch) -> ColumnBatch:
        return {"n_tokens": [len(ids) for ids in tokenizer.encode(batch["text"])]}

    return _counts(
        add_computed_columns(
            docs, count_batch_tokens, pa.schema({"n_tokens": pa.int64()})
        ),
        tokenizer,
    )


def estimate_tokens(
    docs: DataFrame, tokenizer: Tokenizer, bytes_per_token: float = 4.0
) -> DataFrame:
    """Estimate ``count_tokens`` from byte lengths. The counts are provisional and should be updated after tokenization."""
    return _counts(
        docs.withColumn(
            "n_tokens", ceil(octet_length(sanitized_text()) / bytes_per_token)
        ),
        tokenizer,
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that add these document counts to the totals."""
    return _signed_deltas(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return the deltas that delete these documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose count, source, language or tokenizer version has changed."""
    return deleted(before).unionByName(build_insert_deltas(after))


class Commit(NamedTuple):
    """A committed batch and the directory name of its totals snapshot."""

    number: int
    batch_id: str
    name: str


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under ``folder``. Supports a single writer at a time.

    A commit writes a new snapshot to its own directory and then creates an empty marker file that names
    the batch. The snapshot is only visible once the marker exists; replaying the batch is then a no-op.
    """

    spark: SparkSession
    folder: str

    def history(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        markers = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.folder}/commits"),
        )
        return sorted(
            Commit(int(marker[1]), marker[2], marker[0]) for marker in markers if marker
        )

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``MEASURES`` by ``GROUP_KEYS`` as of batch ``as_of`` (default: latest). Empty groups are omitted."""
        history = self.history()
        if as_of is not None:
            return self._read(
                {commit.batch_id: commit for commit in history}[as_of].name
            )
        return (
            self._read(history[-1].name)
            if history
            else create_empty_df(self.spark, _TOTALS_COLUMN_TYPES)
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a possibly empty batch idempotently. Return False if ``batch_id`` was already committed.

        Raises:
            ValueError: The batch deletes more than a group contains. The totals are left unchanged.
            RuntimeError: Another writer committed concurrently. Retry the commit.
        """
        history = self.history()
        if any(commit.batch_id == batch_id for commit in history):
            return False
        name = f"{len(history):010}-{uuid.uuid4().hex}-{files.validate_path_component(batch_id)}"
        sums = (F.sum(measure).alias(measure) for measure in MEASURES)
        updated = (
            self.totals()
            .unionByName(deltas.select(*_TOTALS_COLUMN_TYPES))
            .groupBy(*GROUP_KEYS)
            .agg(*sums)
        )
        updated.filter(greatest(*map(F.abs, MEASURES)) > 0).write.parquet(
            f"{self.folder}/totals/{name}"
        )
        if (
            invalid_row := self._read(name)
            .filter((least(*MEASURES) < 0) | (col("n_docs") == 0))
            .first()
        ):
            raise ValueError(
                f"batch {batch_id} deletes counts that were never inserted, and would leave {invalid_row}"
            )
        if self.history() != history:
            raise RuntimeError(
                f"another batch was committed while {batch_id} was being applied"
            )
        files.touch(self.spark, f"{self.folder}/commits/{name}")
        return True

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(_TOTALS_COLUMN_TYPES)).parquet(
            files.literal_path(f"{self.folder}/totals/{name}")
        )


def _counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    n_bytes = octet_length(sanitized_text()).cast("bigint").alias("n_bytes")
    version = lit(tokenizer.version).alias("tokenizer_version")
    return docs.select("doc_id", "source", "lang", version, "n_tokens", n_bytes)


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    doc_counts = counts.withColumn("n_docs", lit(1))
    return doc_counts.select(
        *GROUP_KEYS,
        *((sign * col(measure)).cast("bigint").alias(measure) for measure in MEASURES),
    )
