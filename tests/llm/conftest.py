import pytest


@pytest.fixture
def docs(spark):
    """A table of (doc_id, text, lang, source, n_chars) from texts, numbered from 1."""
    def make(texts, langs=None):
        rows = [(i, t, langs[i - 1] if langs else None, "s", None if t is None else len(t)) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
