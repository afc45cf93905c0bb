"""Operators on texts, against plain Python over the same rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from possum.llm import byte_bpe, host_rules, jaccard_join, license_scan


def _shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w)} if 0 < len(w) < width else {tuple(w[i:i + width]) for i in range(len(w) - width + 1)}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 1000), (2, 80, 1)])
def test_jaccard_components_equal_all_pairs(docs, rows, width, percent, block):
    sets = {r[0]: _shingles(r[1], width) for r in rows if r[0] is not None}
    root = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        n = len(sets[a] & sets[b])
        if n and 100 * n >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    found = jaccard_join.jaccard_components(docs.where("doc_id is not null"), width, percent, block).collect()
    assert len(found) == sum(r[0] is not None for r in rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), root[d]) for d, s in sets.items()}


def test_texts_that_quote_a_passage_do_not_meet():
    draw = np.random.default_rng(1)
    quote = np.sort(draw.integers(0, 2 ** 63, 20).astype(np.uint64))
    own = [draw.integers(0, 2 ** 63, 180).astype(np.uint64) for _ in range(300)]
    sets = [np.unique(np.concatenate([quote, x])) for x in own]
    pairs = lambda common: sum(n - 1 for n in Counter(s for x in sets for s in set(jaccard_join.signatures(x, 80, common).tolist())).values())
    common = quote, np.full(20, 300)
    assert pairs(common) == 0 < pairs(jaccard_join.NONE_COMMON)
    for x in sets:  # 20 of 200 changed: a similarity of 0.82
        near = np.unique(np.concatenate([x[20:], draw.integers(0, 2 ** 63, 20).astype(np.uint64)]))
        assert set(jaccard_join.signatures(x, 80, common).tolist()) & set(jaccard_join.signatures(near, 80, common).tolist())


@pytest.mark.parametrize("compare", [jaccard_join._close, lambda percent: jaccard_join._verified(5, percent)])
def test_many_near_copies_take_little_memory(compare):
    texts = [" ".join([*(f"w{i}" for i in range(60)), f"end{n}"]).encode() for n in range(1000)]
    sets = jaccard_join.shingle_sets(texts, 5)
    group = pa.table({"part": [0] * 1000, "set_id": [jaccard_join._set_id(x) for x in sets], "n_shingles": [len(x) for x in sets],
                      "counts": [jaccard_join._counts(x) for x in sets], "text": [t.decode() for t in texts]})
    tracemalloc.start()
    links, peak = compare(80)(group), tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 999 and set(links["u"].to_pylist() + links["v"].to_pylist()) == set(group["set_id"].to_pylist())
    assert peak < 20e6  # a list of all pairs takes over 50 MB


def test_one_of_each_keeps_texts_without_copies(docs, rows, nothing):
    kept = [r.doc_id for r in jaccard_join.one_of_each(docs, 3, 90).collect()]
    assert len(kept) == len(set(kept)) and 1 in kept and 105 not in kept and None in kept and {100, 101, 102} <= set(kept)
    assert jaccard_join.one_of_each(nothing).count() == 0


def test_rule_counts(docs, rows, nothing):
    def expected(text):
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen, inside = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)), set()
        for i in range(len(w) - 4):
            if seen[tuple(w[i:i + 5])] > 1:
                inside |= set(range(i, i + 5))
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(inside))

    found = host_rules.with_rule_counts(docs).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
    assert host_rules.kept_documents(nothing).count() == 0
    assert host_rules.kept_documents(docs).columns == docs.columns


def test_hosts_are_condemned_by_their_share(spark):
    bad = [("bad", i, "x") for i in range(200)] + [("good", i, "a b c d e f g h i j k") for i in range(200)]
    found = host_rules.judge(host_rules.with_rule_counts(spark.createDataFrame(bad + [("bad", 999, "a b c d e f g h i j k")], "source string, doc_id int, text string")))
    assert {r.source for r in found.where("kept").collect()} == {"good"}


def test_bpe_round_trip(docs, rows, nothing):
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_documents(docs, ranks)
    back = byte_bpe.decode_documents(encoded, ranks)
    key = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, back.collect()), key=key) == sorted(((r[0], r[1] or "") for r in rows), key=key)
    assert byte_bpe.token_digests(nothing, ranks).count() == 0


def test_bpe_equals_tiktoken():
    import tiktoken

    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["", "aaaaaaaaaaaaaaaaaaaaa", "It's  a naïve café\n\n 12345 ¡olé!", "\x00\t　x", "Donaudampfschifffahrt"]
    assert byte_bpe.Tokenizer(tuple(tokens)).encode(texts) == [known.encode_ordinary(t) for t in texts]


def test_bpe_cuts_follow_the_pattern():
    for c in map(chr, [*range(0x250), 0x660, 0x2003, 0x2028, 0x3000, 0x4E00]):
        text = f"It's{c}{c}x {c}1 'LL {c} \n"
        assert (byte_bpe.ASCII_CUTS if text.isascii() else byte_bpe.CUTS).findall(text) == byte_bpe.PATTERN.findall(text)


def test_license_notices_and_phrases(spark, nothing):
    texts = ["Licensed under the MIT License.", "x Apache License, Version 2.0", "cc by nc, cc by nc", "permission is hereby granted free of charge to any person obtaining a copy of this program",
             "under the mit", None, "redistribution and use in source\nand binary forms with or without modification are permitted"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (1, 1, 1, "mit", "mit"), (1, 1, 1, "apache-2", "apache-2"), (2, 0, 3, "cc-by-nc", "cc-by-nc"), (0, None, None, "", "mit"),
        (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "bsd")]
    assert license_scan.scan_licenses(nothing).count() == 0
    assert found[0].score == 1 and found[5].score == 0


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
    ("GNU Lesser General Public License", ""),
    ("(c) someone. All rights reserved.", "all-rights-reserved"),
    ("BSD 3-Clause", "bsd"),
    ("CC BY 4.0", "cc-by"),
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc")])
def test_short_license_forms(spark, text, labels):
    assert license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().labels == labels


def test_license_notices_run_across_lines_but_not_texts(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software"
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General\nPublic License"
    apart = mit.replace("to any", "to " + "x " * 20 + "any")
    texts = [mit, gpl, apart, *mit.split("\n"), mit + "\n" + mit]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "gpl", "", "", "", "mit"]
    assert found[0].score == found[5].score == 1


def test_texts_meet_every_block_in_turns_of_one_copy(spark):
    sets = spark.range(60).selectExpr("id set_id", "7 blocks")
    found = [jaccard_join._paired(sets, turn, 7).select("set_id", "low", "high").collect() for turn in range(7)]
    assert [len(f) for f in found] == [60] * 7
    assert {tuple(r) for f in found for r in f} == {tuple(r) for r in jaccard_join._paired(sets).select("set_id", "low", "high").collect()}
    for f in found:  # each pair of blocks meets whole, in one turn
        assert not {(r.low, r.high) for r in f} & {(r.low, r.high) for g in found if g is not f for r in g}
