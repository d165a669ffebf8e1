import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use fewer shuffle partitions, since Python task startup dominates the runtime on tables this small."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
