import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (doc_id, text) rows, with an extra column of a clashing name."""
    def make(rows):
        rows = [(i, text, "en", f"s{(i or 0) % 3}", len(text or ""), "mine") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")

    return make
