"""Spark configuration fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from levyline.llm.joins import BROADCAST_BYTES_SETTING
from tests.sessions import LARGE_DATA_CONF, session_settings


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Force the salted shuffle joins used for large corpora, regardless of input size."""
    with session_settings(spark, LARGE_DATA_CONF | {BROADCAST_BYTES_SETTING: "0"}):
        yield
