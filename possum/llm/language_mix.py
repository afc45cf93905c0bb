"""Language identification as a mixture: expectation-maximisation estimates how much of a
text each language wrote, from the likelihoods of its words' character 4-grams.  How many
languages a text has is chosen by likelihood with a penalty for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import held_out, labelled_texts, table
from possum.llm.text_arrays import LETTERS, Words, chunks, find_words

BITS, STEPS = 16, 6  # of n-gram hashes; EM steps
UNKNOWN = "und"


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 4-grams from the blank before each word on, and where each word's begin."""
    inside = words.codes != 0
    c = np.concatenate([words.codes, np.zeros(3, np.uint8)]).astype(np.uint32)
    at = np.flatnonzero(inside)
    code = c[at - 1] | c[at] << 8 | c[at + 1] << 16
    code |= np.where(c[at + 1] != 0, c[at + 2], 0).astype(np.uint32) << 24
    lengths = words.ends - words.starts
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BITS), np.cumsum(lengths) - lengths


@dataclass
class Languages:
    names: list[str]
    log_odds: np.ndarray  # by language and n-gram, against their mean over the languages

    def mixtures(self, texts: list[bytes]) -> np.ndarray:
        """Each text's proportions by language; all 0 without a word."""
        words, n = find_words(texts, LETTERS), len(self.names)
        share = np.zeros((len(texts), n))
        if not len(words.starts):
            return share
        grams, begin = _grams(words)
        # A word speaks with at most this strength, so that one odd word can't decide.
        fit = np.exp(np.clip(np.stack([np.add.reduceat(odds[grams], begin) for odds in self.log_odds]), -12, 12))
        lengths = np.diff(words.offsets)
        owner, some = np.repeat(np.arange(len(texts)), lengths), np.flatnonzero(lengths)
        first = words.offsets[some]
        number = np.maximum(lengths, 1)
        best = np.full(len(texts), -np.inf)
        full = self._expect(fit, np.full((n, len(texts)), 1 / n), owner, first, some, number)[0]
        rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
        for size in range(1, n + 1):  # until one more language helps no text
            start = np.where(rank < size, full + 1e-3, 0)
            mix, likelihood = self._expect(fit, start / start.sum(axis=0), owner, first, some, number)
            value = likelihood - size * np.log(number + 1)
            better = value > best
            if not better.any():
                break
            best[better], share[better] = value[better], mix.T[better]
        share[lengths == 0] = 0
        return share

    @staticmethod
    def _expect(fit, mix, owner, first, some, number):
        for _ in range(STEPS if (mix > 0).sum(axis=0).max() > 1 else 1):
            joint = fit * mix[:, owner].astype(np.float32)
            total = joint.sum(axis=0) + np.float32(1e-30)
            mix = np.zeros_like(mix)
            mix[:, some] = np.add.reduceat(joint / total, first, axis=1) / number[some]
        likelihood = np.zeros(len(number))
        likelihood[some] = np.add.reduceat(np.log(total), first)
        return mix, likelihood


def learn(samples: list[tuple[str, str]]) -> Languages:
    names = sorted({y for _, y in samples})
    counts = np.full((len(names), 1 << BITS), 0.5)
    for i, name in enumerate(names):
        for _, part in chunks([t for t, y in samples if y == name]):
            words = find_words(part, LETTERS)
            if len(words.starts):
                counts[i] += np.bincount(_grams(words)[0], minlength=1 << BITS)
    log = np.log(counts / counts.sum(axis=1, keepdims=True))
    return Languages(names, (log - log.mean(axis=0)).astype(np.float32)) if names else Languages([], counts)


def identify_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """docs: doc_id, text.  Returns doc_id, lang_pred (the language with the largest part),
    score (that part), n_languages.  A text that is null or has no letter is `und`, score 0."""
    def run(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, texts in chunks(batch.column(1).to_pylist()):
                share = languages.mixtures(texts) if languages.names else np.zeros((len(texts), 1))
                for i in np.flatnonzero(share.sum(axis=1) > 0):
                    if not texts[i].isascii() and not any(map(str.isalpha, texts[i].decode("utf-8", "replace"))):
                        share[i] = 0
                top = share.argmax(axis=1)
                names = [languages.names[k] if share[i, k] > 0 else UNKNOWN for i, k in enumerate(top)]
                yield pa.record_batch({
                    "doc_id": keys.slice(first, len(texts)), "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(np.clip(share.max(axis=1), 0, 1)), "n_languages": pa.array((share > 0.01).sum(axis=1).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, n_languages int")


def document_languages(spark, folder: str, per_language: int = 1000) -> DataFrame:
    """The language of every document, learned from at most `per_language` documents of
    each language outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    known = docs.select("doc_id", F.col("lang").alias("label")).where(~held_out(F.col("doc_id"), 4, 2))
    found = identify_languages(docs, learn(labelled_texts(docs, known, per_language)))
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "n_languages")
