import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: null, empty, wordless and repeated texts, a repeated and a null id, and columns named like results."""
    long = "one two three four five six seven " * 3000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Plain words here."), (4, "Plain words here."), (None, "Plain words here."), (5, long), (6, "日本語 é…")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = ("score", "shard", "fingerprint", "n_words", "spans", "item", "features", "region")
    return docs.select("*", *(F.lit("other").alias(c) for c in clashing))
