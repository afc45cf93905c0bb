"""License scans: an exact set-similarity join of license notices with passages of all texts.

A passage is a run of words a fifth longer than the notice, wherever lines end.  It meets
the notice if it holds at least `threshold` of the notice's distinct words.  The notices'
words are ordered by how many places they have in the corpus.  To miss fewer words than
allowed, a passage must hold one of the notice's rarest few (its prefix); only places near
those are compared.  Notices are few and go to the tasks; texts stay where they are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import table
from possum.llm.text_arrays import _table, chunks, find_words

WORDS = _table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
# Phrases that name a license wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Notices and their labels: the opening words of a license, and the short forms that refer to
# it.  A notice of up to 4 words has to stand as it is, as a passage has no words to spare.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the mit license": "mit",
    "mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "apache license 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "this program is free software you can redistribute it under the terms of the gnu general public license": "gpl",
    "gnu general public license": "gpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "cc by 4 0": "cc-by",
    "commons attribution 4 0": "cc-by",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
    "all rights reserved": "all-rights-reserved",
}


def _hashes(phrase: str) -> np.ndarray:
    return find_words([phrase.encode()], WORDS).hashes()


def _known(words, known: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted hashes `known`, or -1."""
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def word_places(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How many places each of the words has in all texts."""
    def run(batches):
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0).to_pylist()):
                found = _known(find_words(part, WORDS), known)
                total += np.bincount(found[found >= 0], minlength=len(known))
        yield pa.record_batch({"word": pa.array(np.arange(len(known)), pa.int64()), "places": pa.array(total)})

    counts = np.zeros(len(known), np.int64)
    for word, places in texts.mapInArrow(run, "word bigint, places bigint").groupBy("word").agg(F.sum("places")).collect():
        counts[word] = places
    return counts


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """docs: doc_id, text.  Returns for each row doc_id, n_words, n_base (places of phrases),
    first_word and last_word (their smallest and largest start), base_labels, labels (with
    those of notices) and score (the largest part of a notice in a passage; 1 with a phrase).
    A null or empty text has no words and no labels."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    known = np.unique(np.concatenate([_hashes(p) for p in [*phrases, *notices]]))
    counts = word_places(docs.select("text"), known)
    exact = [(np.searchsorted(known, _hashes(p)), label) for p, label in phrases.items()]
    plans = []
    for notice, label in notices.items():
        tokens = np.unique(np.searchsorted(known, _hashes(notice)))
        tokens = tokens[np.lexsort((tokens, counts[tokens]))]
        length = len(_hashes(notice))
        plans.append((tokens, math.ceil(threshold * len(tokens)), length + length // 5, label))

    def scan(texts: list[bytes]):
        words = find_words(texts, WORDS)
        found, owner = _known(words, known), np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        base, labels, score = [[] for _ in texts], [set() for _ in texts], np.zeros(len(texts))
        for phrase, label in exact:
            last = len(found) - len(phrase) + 1
            hit = np.flatnonzero(found[:max(last, 0)] == phrase[0])
            for k, token in enumerate(phrase):
                hit = hit[found[hit + k] == token]
            for i in hit[owner[hit] == owner[hit + len(phrase) - 1]]:
                base[owner[i]].append((int(i - words.offsets[owner[i]]), label))
        some = np.flatnonzero(found >= 0)
        for tokens, least, length, label in plans:
            rank = np.full(len(known), len(tokens))
            rank[tokens] = np.arange(len(tokens))
            r = rank[found[some]]
            rare = some[r <= len(tokens) - least]
            if not len(rare):
                continue
            at, r = some[r < len(tokens)], r[r < len(tokens)]
            near = np.searchsorted(rare, at + length) > np.searchsorted(rare, at - length, "right")
            at, r = at[near], r[near]
            # A word counts for the passages that start after its last place before and hold it.
            order = np.lexsort((at, r))
            last = np.full(len(at), -1)
            again = r[order[1:]] == r[order[:-1]]
            last[order[1:][again]] = at[order[:-1][again]]
            begin = np.maximum(np.maximum(last, at - length) + 1, words.offsets[owner[at]])
            starts = np.concatenate([begin, at + 1])
            order = np.argsort(starts, kind="stable")
            starts, shared = starts[order], np.cumsum(np.repeat([1, -1], len(at))[order])
            full = np.flatnonzero((shared >= least) & np.append(starts[1:] != starts[:-1], True))
            for i, n in zip(owner[starts[full]], shared[full]):
                labels[i].add(label)
                score[i] = max(score[i], n / len(tokens))
        return np.diff(words.offsets), base, labels, score

    def run(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, texts in chunks(batch.column(1).to_pylist()):
                n, base, labels, score = scan(texts)
                own = [{label for _, label in b} for b in base]
                yield pa.record_batch({
                    "doc_id": keys.slice(first, len(texts)), "n_words": pa.array(n.astype(np.int64)), "n_base": pa.array([len(b) for b in base], pa.int64()),
                    "first_word": pa.array([min(b)[0] if b else None for b in base], pa.int64()),
                    "last_word": pa.array([max(b)[0] if b else None for b in base], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(o)) for o in own], pa.string()),
                    "labels": pa.array([",".join(sorted(o | l)) for o, l in zip(own, labels)], pa.string()),
                    "score": pa.array([1.0 if b else float(s) for b, s in zip(base, score)])})

    return docs.mapInArrow(run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")


def document_licenses(spark, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))
