import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

# Disable Hypothesis timing checks, since Spark's CPU load can slow down any example.
settings.register_profile(
    "unhurried", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("unhurried")


@pytest.fixture(scope="session")
def corpus_dir(shop_dir) -> str:
    return shop_dir


@pytest.fixture(scope="session")
def sample_table(corpus_dir):
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
