import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, fp string, row int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, lang, source) rows, with extra columns named like internal ones."""

    def make(rows):
        full = [(*row, *("en", "src0")[len(row) - 2:], 7, None, None) for row in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with the cases every operator must take: null, empty, blank, repeated, long, non-Latin."""
    return [None, "", " \n\t ", "Sun.", "Sun.", "a b c d e f", "日本語 \u0000 x", "word " * 30_000, "<|endoftext|> \x1c odd\x85 é  two  spaces \r\n"]
