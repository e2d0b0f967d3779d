import pytest

# Made up for the tests: short and repeated texts, odd white space, nulls and a long line.
TEXTS = [
    None, "", " \t\n ", "one", "one two  three\nfour", "one two  three\nfour", "A&B <b> | 50% $5 #1 *",
    "same line here\nsame line here\nother\n\nsame line here", "word " * 60, "ÉTÉ été ça va \x1c x",
    " ".join(f"w{i}" for i in range(700)), " ".join(f"w{i}" for i in range(5, 690)) + "\nend of it",
    " ".join(f"v{i % 97}x{i}" for i in range(9000)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows (doc_id, text, source) with nulls, repeats and columns whose names the operations use too."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, -1, "x", 0.5) for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, "no id at all", "s1", 0, None, None), (None, None, None, None, None, None), (3, "other text", "s2", 1, "", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, word string, target double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
