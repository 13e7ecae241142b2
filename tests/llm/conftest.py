import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table, with extra columns whose names the operators use inside."""
    def build(texts, ids=None):
        rows = [(i, t, "en", "web", len(t or ""), "x", 7) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, name string, size int")
    return build


#: Made up for the tests: null, empty, blank, repeated, very long and non-Latin texts.
ODD = [None, "", " \t\n", "a b c", "a  b\nc", "word " * 30_000, "é漢字 😀 ok", "a b c", "x" * 50_000, "\x1f a\x85b <|endoftext|>"]


@pytest.fixture()
def odd_texts():
    return list(ODD)
