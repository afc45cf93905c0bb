"""Periodic runs and whitening against plain versions of both."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from possum.llm.runs import collapse_runs, find_runs, lyndon_lengths, run_digest
from possum.llm.whitening import Centre, principal_components, whitened


def plain_runs(word: list[int], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """Every stretch of each period that can't be extended, the smallest period of each."""
    found = set()
    for p in range(1, len(word)):
        same = [a == b for a, b in zip(word, word[p:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + p
                smaller = any(all(word[k] == word[k + q] for k in range(start, start + length - q)) for q in range(1, p))
                if i > start and length >= max(shortest, times * p) and not smaller:
                    found.add((start, length, p))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.sampled_from([(6, 4), (2, 2), (4, 3)]))
def test_runs_equal_plain_search(word, limits):
    assert [tuple(r) for r in find_runs(np.array(word, np.int64), *limits).tolist()] == plain_runs(word, *limits)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=15))
def test_longest_lyndon_words(word):
    word = [sorted(set(word)).index(x) for x in word]
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    assert lyndon_lengths(word) == [max(j - i for j in range(i + 1, len(word) + 1) if is_lyndon(word[i:j])) for i in range(len(word))]


def test_collapsed_documents(spark, docs, nothing):
    rows = [(1, "x a b a\tb a\n\nb a b y", 0), (2, None, 0), (3, "", 0), (4, "z " * 5, 0), (5, "Ka ka " * 4 + "Ka", 0), (5, "Ka ka " * 4 + "Ka", 0), (None, "q " * 9000, 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs int")).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in found) == [
        (0, [(0, 9000, 1)], "q"), (1, [(1, 8, 2)], "x a b y"), (2, [], ""), (3, [], ""), (4, [], "z z z z z"), (5, [(0, 9, 2)], "Ka ka"), (5, [(0, 9, 2)], "Ka ka")]
    digest = {r.doc_id: r for r in run_digest(collapse_runs(docs)).collect()}
    assert (digest[107].start, digest[107].length, digest[107].period, digest[107].exponent_milli) == (0, 18000, 2, 9_000_000)
    assert digest[100].n_runs == 0 and digest[100].start is None and digest[100].runs_sha256 == digest[100].collapsed_sha256
    assert run_digest(collapse_runs(nothing)).count() == 0


def test_whitened_vectors_equal_dense_algebra(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 1000).astype(int) + 10 ** 6
    x[:, 5] = x[:, 4]  # one direction in which nothing varies
    odd = [(900, None), (901, []), (902, [1]), (903, [None] * 6), (None, x[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id int, vector array<bigint>").repartition(4)
    found = whitened(table, 5).collect()
    x = np.concatenate([x, x[:1]])
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == n * 5 and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    for r in found:
        row = 0 if r.vec_id is None else r.vec_id
        assert abs(abs(r.whitened) - abs(centred[row] @ axes[:, -r.component]) / values[-r.component] ** 0.5) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert r.deviation == sum(int(v) ** 2 for v in n * x[row] - x.sum(axis=0))
    assert whitened(table.limit(0)).count() == 0
    assert whitened(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id int, vector array<bigint>")).count() == 0


def test_large_sums_stay_exact():
    x = np.array([[2 ** 40, 0], [0, 3]])
    assert Centre(2, [2 ** 40, 3]).deviations(x) == [None, None]
    assert Centre(3, [3, 1]).deviations(np.array([[1, 0], [2, 1]])) == [1, 13]


def test_components_are_orthogonal():
    v = np.diag([1e9, 1.0, 1e-6]) + 0.0
    values, axes = principal_components(v)
    assert np.allclose(values, [1e9, 1.0, 1e-6], rtol=1e-14) and np.allclose(np.abs(axes), np.eye(3))
