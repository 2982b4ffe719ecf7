import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, numbered from 1, or from (doc_id, text) pairs."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows, 1)]
        # columns that an operator might use itself, to show that clashing names do no harm
        full = [(i, t, "en", "made up", 0, "x", 7, 7) for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, code string, node long, shard long"
        )

    return build
