import pytest
from pyspark.sql import DataFrame, SparkSession

from hiresight.session import ship_package


@pytest.fixture
def documents(spark: SparkSession):
    """Builds a documents table from ``(doc_id, text)`` pairs, with a clashing extra column."""
    ship_package(spark)

    def build(rows: list[tuple[int | None, str | None]]) -> DataFrame:
        full = [(d, t, "en", "web", len(t or ""), 1) for d, t in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, length int")
    return build
