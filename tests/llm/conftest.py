"""Helpers for the corpus operators: documents built by a test, and plain re-statements of what the operators find."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def documents(spark):
    """Build documents from ``(doc_id, text)`` pairs, with columns that clash with the operators' own names."""

    def build(rows):
        rows = [(i, text, "x", 1, None) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int, component string")

    return build


@pytest.fixture(scope="session")
def ranks():
    from decadal.llm.corpus_jobs import tokenizer_ranks

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_ranks()
