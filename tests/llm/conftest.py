"""Fixtures of the operators on text corpora; every text in these tests is made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or full rows."""

    def build(rows, schema=DOCUMENTS):
        full = [r if len(r) > 2 else (r[0], r[1], "en", "site", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, schema)

    return build
