from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from (id, text, source) rows, with columns whose names the operators use inside."""
    def build(rows):
        rows = [(*r, *[None] * (3 - len(r)), "x", 1) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, position int")

    return build
