import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from rows of doc_id, text, lang and source."""

    def make(rows):
        full = [(*row, *(None,) * (4 - len(row))) for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")

    return make
