"""Mixing, link trust, vectors and components."""

from __future__ import annotations

import numpy as np

from possum.llm import link_trust, mixing, vector_search
from possum.llm.common import checkpoint_root
from possum.llm.graphs import connected_components


def test_mix_stays_within_a_block(spark, docs, nothing):
    rows = [(i, s) for s, n in (("a", 600), ("b", 300), ("c", 100)) for i in range(n)]
    parts = spark.createDataFrame([("=a", 5), ("=b", 3), ("=c", 2)], "lane string, parts int")
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id int, source string"), block=1, parts=parts).collect()
    assert len(found) == len(rows) and len({r._slot for r in found}) == len(rows)
    assert all(r._release <= r._slot < r._deadline for r in found)
    for slot in range(1, 400, 7):
        had = {s: sum(r.source == s and r._slot < slot for r in found) for s in "abc"}
        assert all(abs(had[s] - slot * w / 10) < 1 for s, w in zip("abc", (5, 3, 2)))
    assert mixing.in_mixed_order(docs).count() == docs.count() and mixing.in_mixed_order(docs).columns == docs.columns
    assert mixing.in_mixed_order(nothing).count() == 0


def test_rules_and_links(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [(1, "https://A.example.org/en/2?q", link("friend.net")), (2, "http://example.org/es/1", ""), (3, "http://friend.net", None), (4, "http://bad.com/de/", ""),
             (5, "http://farm.net/a#b", link("bad.com")), (6, None, None), (7, "no url", "x"), (8, "http://shop.com/fr/x", "")]
    found = {r.page_id: r for r in link_trust.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(1, 9)] == [
        ("a.example.org", "/en/2", "org/", "allow"), ("example.org", "/es/1", "example.org/es/", "block"), ("friend.net", "", None, "allow"), ("bad.com", "/de/", "com/de/", "block"),
        ("farm.net", "/a", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("shop.com", "/fr/x", "com/fr/", "allow")]
    assert found[3].trust > 0 and found[5].distrust > 0


def test_distrust_fades_along_a_chain(spark):
    link = '<a href="https://h{}.net/x">'
    pages = [(0, "http://bad.com/de/", ""), (1, "http://h1.net/", '<a href="http://bad.com/de/">')] + [(i, f"http://h{i}.net/", link.format(i - 1)) for i in range(2, 13)]
    found = {r.page_id: r for r in link_trust.judge_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert all(abs(found[i].distrust - 0.15 * 0.85 ** i) < 1e-3 for i in range(13))
    assert [i for i in range(13) if found[i].verdict == "block"] == [0, 1, 2, 3, 4]


def test_nearest_vectors(spark):
    x = np.random.default_rng(1).normal(size=(400, 8))
    x[50:70] = x[50]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0]), (905, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        hits += len(set(np.lexsort((np.arange(400), -score))[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert hits / 200 > 0.9 and len(found) == 200
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 60] == [50, 51, 52, 53, 54]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_few_vectors_are_all_found(spark):
    x = np.random.default_rng(3).normal(size=(5, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*x, -x[0]])], "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(table, table).collect()
    assert {q: sorted(r.vec_id for r in found if r.query_id == q) for q in range(6)} == {q: [i for i in range(6) if i != q] for q in range(6)}
    assert len(found) == 30 and [r.vec_id for r in found if r.query_id == 0 and r.rank == 5] == [5]


def test_ranks_equal_dense_algebra(spark):
    checkpoint_root(spark)
    links = np.random.default_rng(5).integers(0, 4, size=(7, 7)) * (1 - np.eye(7, dtype=int))
    rows = [(f"h{i}", f"h{j}", int(links[i, j])) for i in range(7) for j in range(7) if links[i, j]]
    seeds = spark.createDataFrame([("h0", 1.0), ("h3", 0.5)], "host string, seed double")
    for matrix, column in ((links, ("host", "target")), (links.T, ("target", "host"))):
        edges = link_trust.shared_out(spark.createDataFrame(rows, f"{column[0]} string, {column[1]} string, n bigint"))
        found = {r.host: r["rank"] for r in link_trust.propagate(seeds, edges, tolerance=1e-3).collect()}
        flow = matrix / matrix.sum(axis=1, keepdims=True)
        expected = np.linalg.solve(np.eye(7) - 0.85 * flow.T, 0.15 * np.array([1, 0, 0, 0.5, 0, 0, 0]))
        assert all(abs(found.get(f"h{i}", 0) - expected[i]) < 0.01 for i in range(7))


def test_components_of_paths_and_stars(spark):
    checkpoint_root(spark)
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()))
    assert found == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 130)}}
