"""Rows for the tests of the training-data operators; all texts, secrets and chats are made up here."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, fp long, spans string, component string, n long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text), with extra columns whose names the operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a null id, a repeated row, and a long text without spaces."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "twice the same row"), (4, "twice the same row"), (5, "x" * 50_000), (6, "ab " * 20_000)]
