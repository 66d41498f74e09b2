from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stillroom.session import settings


@pytest.fixture
def small_batches(spark: SparkSession, partitioned: None) -> Iterator[None]:
    """Use multiple partitions and small Arrow batches so that groups span their boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield
