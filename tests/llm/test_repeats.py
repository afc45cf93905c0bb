"""Removed passages against a plain search through every string."""

from __future__ import annotations

import random

import pytest

from possum.llm.repeats import without_repeats


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for i in range(len(text) - length + 1 if doc is not None else 0):
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    found = []
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1 if doc is not None else 0):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found, key=str)


@pytest.mark.parametrize("length", [50, 20, 5])
def test_every_repeated_byte_goes(spark, length):
    r = random.Random(length)
    pieces = ["".join(r.choices("abé ", k=r.randint(1, 90))) for _ in range(12)]
    rows = [(i, "".join(r.choices(pieces, k=r.randint(0, 5)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "a" * 400), (73, "a" * 300), (73, "a" * 300), (73, pieces[0] * 9), (None, pieces[1] * 3), (-4, pieces[2] * 2), (0, pieces[3])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id int, text string, owner string").repartition(4)
    found = without_repeats(docs, length).collect()
    assert sorted((tuple(x if i < 4 else bytes(x) for i, x in enumerate(r)) for r in found), key=str) == plain(rows, length)


def test_odd_documents(docs, rows, nothing):
    found = without_repeats(docs).collect()
    assert len(found) == len(rows) and {r.n_removed for r in found if r.doc_id == 105} == {len(rows[1][1])}
    assert without_repeats(nothing).count() == 0
