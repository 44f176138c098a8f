import pytest

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so tests can check how small shuffles distribute rows."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
