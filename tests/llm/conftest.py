"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from reelmart.session import overridden


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Split even small inputs into multiple Arrow batches."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        yield
