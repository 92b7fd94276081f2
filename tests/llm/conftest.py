"""Fixtures for the text operator tests."""

import pandas as pd
import pytest

from shoptrail.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def sample(medium_dir: str) -> pd.DataFrame:
    """Return the sample documents left-joined with their quality labels, indexed by doc_id."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").set_index("doc_id").sort_index()


@pytest.fixture
def nothing_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every lookup to use a salted join instead of a broadcast join."""
    monkeypatch.setattr("shoptrail.operators.combining.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("shoptrail.operators.combining.ROWS_PER_SALT", 5)
