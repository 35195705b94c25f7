"""Small document tables with odd rows."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text), with columns named like those that the operators add."""

    def build(rows):
        return spark.createDataFrame(
            [(doc_id, text, "x", 1, None) for doc_id, text in rows],
            "doc_id long, text string, key string, row int, starts string")

    return build
