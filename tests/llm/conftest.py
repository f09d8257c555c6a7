from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tollbook.llm.sieve import BLOOM_WORDS_CONF
from tollbook.session import session_options


@pytest.fixture(scope="session")
def samples(supplied: Path) -> Path:
    return supplied / "sf0.01"


@pytest.fixture
def as_if_huge(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    """Simulate very large inputs by disabling broadcast joins and saturating Bloom filters."""
    with session_options(spark, {BLOOM_WORDS_CONF: "1"}):
        yield
