import random

import pytest


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    """Made-up documents: nulls in any column, empty and long texts, wide blanks, repeated rows and ids."""
    menu = "\n".join(["Home | News", "  HOME | news\t", "Terms of use"])
    texts = [
        None, "", " ", "\n", "\n\n  \n", "Hello World", " leading and trailing ", "two  blanks and　others", "tab\tand\r\nline end\n",
        "a▁b has the sign for a space", "<|endoftext|> and <s> are plain </s> text", "<0x41> is not a byte", "日本語 テスト 😀 naïve", "zero\x00byte \x1c odd",
        _words(1, 4000), _words(2, 600).replace(" ", ""), "Same Text", "Same Text",
    ]
    texts += [f"{_words(i, 12)}\n{menu}\n{_words(i + 50, 9)}" for i in range(3, 15)]
    texts += [f"only nine of these\n{_words(i, 5)}" for i in range(30, 39)]
    langs = ["en", "de", None, "fr", "en", "en", "é"]
    rows = [(i * 3 % 41, t, langs[i % 7] if i != 8 else "alone", None if i % 5 == 0 else f"source {i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[20], (None, "no id", "en", None, 5), (rows[6][0], "an id twice", "en", "x", None)]


@pytest.fixture(scope="session")
def write_documents(spark, tmp_path_factory):
    """Writes rows as the documents of a new folder."""

    def write(rows: list[tuple]) -> str:
        folder = str(tmp_path_factory.mktemp("tables"))
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
        return folder

    return write


@pytest.fixture(scope="session")
def odd_tables(write_documents, odd_documents) -> str:
    return write_documents(odd_documents)


@pytest.fixture(scope="session")
def no_documents(write_documents) -> str:
    return write_documents([])
