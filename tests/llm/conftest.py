"""Small documents made up for the tests: odd texts, copies, and four invented languages."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, label string"


def words(seed: int, n: int, syllables: str = "ka lo mi ren tu") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables.split(), k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    base = [(i, words(i, 60), "aa" if i % 2 else "bb", f"host{i % 3}", 1, None, None) for i in range(40)]
    base = [(i, t if lang == "aa" else words(i, 60, "zu phi ox dwe qi"), lang, *rest) for i, t, lang, *rest in base]
    near = base[1][1].split()
    odd = [(100, None, None, None), (101, "", "aa", "host1"), (102, " \n\t ", "bb", None), (103, "one", "aa", "host1"), (104, "?!… 12", None, "host2"),
           (105, base[1][1], "aa", "host0"), (105, base[1][1], "aa", "host0"), (106, " ".join(near[:-1] + ["changed"]), "aa", "host1"),
           (107, "ka lo " * 9000, "aa", "host2"), (108, "\x00 \x00", "aa", "host2"), (None, base[3][1], "aa", "host1")]
    return base + [(*r, None, None, None) for r in odd]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
