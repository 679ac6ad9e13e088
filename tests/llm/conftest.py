import pytest

# Made up for the tests: prose, copies, near copies, and rows that are odd in one way or another.
PROSE = [
    "The quick brown fox jumps over the lazy dog, and then it rests under an old tree until the evening comes.",
    "Él compró pan en la tienda de la esquina, y después volvió a su casa por el camino largo del río.",
    "A short line.\nShared notice\nAnother line, which only this text has.",
]
ODD = [None, "", " ", "\n\n", "word", "x" * 20_000, "a b " * 5_000, "Ünïcödé ÀÉ ß 中文 👩‍👩‍👧 \x00 \t end"]


@pytest.fixture(scope="session")
def texts():
    numbered = [f"{PROSE[i % 3]} Number {i} of many.\n Shared NOTICE \t" for i in range(12)]
    return PROSE + [PROSE[0].upper(), PROSE[0]] + numbered + ODD


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with ids from 0 and two sources, one of them null."""
    rows = [(i, text, "a" if i % 3 else None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
