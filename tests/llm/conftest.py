import os

import pytest


@pytest.fixture(scope="session")
def tables(spark):
    def read(name, size="sf0.001"):
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, f"{name}.parquet"))
    return read


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and ids, and columns with names that the operators use."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "one two"), (5, "one two"), (None, "no id at all"), (6, long), (7, long + " end"),
            (6, "another text under the same id with quite a few words in it")]
    return spark.createDataFrame([(i, t, "en", "s" if i else None, 1, 2, 3, True) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, node long, row_key long, bucket long, kept boolean")


