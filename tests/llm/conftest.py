import pytest

#: Made-up rows for the tests: nulls, empty and blank texts, repeated rows, non-Latin words, a long text.
ODD_TEXTS = [
    (1, "the quick brown fox jumps over the lazy dog and then it sleeps a while in the warm sun until evening"),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, "Ünïcödé wörds — 漢字 🙂 İstanbul é naïve <|endoftext|> don't a<b c 12,5"),
    (5, "Ünïcödé wörds — 漢字 🙂 İstanbul é naïve <|endoftext|> don't a<b c 12,5"),
    (None, "a row without an id"),
    (7, "one two three four five six seven eight nine ten\n" * 9),
    (8, "word " * 9000 + "end"),
    (9, "###$$$ ||| &&& <<< >>> *** %%%" * 8),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows with columns whose names an operator might use itself."""
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else "host.example", len(t or ""), 1, "x", "y") for i, t in ODD_TEXTS]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key int, row string, host string"
    return spark.createDataFrame(rows, schema).repartition(3)
