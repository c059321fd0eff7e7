import random

import pytest

# All texts, names and ids here are made up for the tests.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, copies int, row string, lines int"


def prose(seed: int, n: int) -> str:
    """Invented words in lines of twelve."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 12]) for k in range(0, n, 12))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, copies, near copies, repeated rows and ids."""
    base, passage = prose(1, 300), prose(2, 40)
    rows = [
        (1, base, "en", "a"), (2, base, "en", "b"), (3, base.replace(base.split()[100], "changed"), "de", None),
        (4, None, None, None), (5, "", "en", "a"), (6, " \t\n\r ", "en", "a"), (7, "word", "en", ""), (8, "É ß 漢字 🙂 É", "fr", "b"),
        (9, prose(3, 30000), "en", "a"), (10, "x " * 500, "en", "a"), (11, prose(4, 50) + "\n" + passage + "\n" + prose(5, 50), "de", "b"),
        (12, prose(6, 60) + "\n" + passage, None, "b"), (12, prose(7, 80), "de", "b"), (13, base, "en", "a"), (13, base, "en", "a"),
        (None, prose(8, 100), "en", "a"), (None, base, None, None), (14, "a b c d e f " * 40, "en", "c"),
    ]
    return [(*r, "clash", 7, "clash", 3) for r in rows]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
