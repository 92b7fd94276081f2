"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}

SYLLABLES = {
    "north": "th er an wh ing ou st ea ly ble".split(),
    "south": "ci ón os ra ña que ez ll ado ga".split(),
    "east": "жи ко ва ст ни пр ое ль да ту".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "SCORE_2",
    "margin",
    "doc",
    "identity",
    "origin",
    "stays",
    "fingerprint",
    "n_words",
    "N_HIT",
    "item_ids",
    "hit_spans",
    "clean_text",
    "contaminated",
    "secrets",
    "redacted_text",
    "languages",
    "failure_bits",
    "training",
    "deleted",
    "n_tokens",
    "length",
    "offset",
    "part",
    "quality",
    "count",
    "salt",
    "odd `name`.x",
)


def prose(seed: int, length: int, language: str = "north") -> str:
    """Generate ``length`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 67.8 !?",
    "É é İ \N{KELVIN SIGN} ß \N{NO-BREAK SPACE}\N{LINE SEPARATOR}\x85\x1c \x00 \N{SHOPPING TROLLEY} 漢字",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "echo " * 300,
    "x" * 30_000,
    "a" + " " * 30_000 + "b",
    prose(0, 70_000),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those the operators create."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the enumerated edge-case texts plus a duplicate row, a duplicate ID with different text and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (4, prose(1, 30)),
        (None, prose(2, 30)),
    ]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows`` with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def load_llm_sql(name: str) -> str:
    """Load a SQL definition bundled with ``shoptrail.llm``."""
    return (files("shoptrail.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
