import os

import pytest
from pyspark.sql import DataFrame

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def _workers_find_the_package(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


#: Texts made up for the tests, with the odd ones that every operator must take.
ODD = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "word"),
    (904, "Ünï çödé 日本 語 text"),
    (905, "same " * 80),
    (906, "x" * 50_000),
    (907, "line\n\n\n\nline"),
    (908, "word"),
]


@pytest.fixture
def documents(spark):
    """Builds a table of (doc_id, text) with columns that clash with the operators' own names."""

    def build(texts: dict[int, str | None] | None = None, odd: bool = True) -> DataFrame:
        rows = [*(texts or {}).items(), *(ODD if odd else [])]
        return spark.createDataFrame([(i, t, i, "x", 1.5) for i, t in rows], "doc_id long, text string, n_words long, key string, score double")

    return build
