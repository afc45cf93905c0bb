"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

A whole batch is one byte array in which separators are 0, so words, hashes and
character n-grams of all its texts come from a few array operations instead of
a Python loop per word.  `chunks` bounds how much text is flattened at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _table(is_letter) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if is_letter(b):
            table[b] = b + 32 if 65 <= b <= 90 else b or 255  # 255 is no byte of UTF-8
    return table


# Bytes of a word, A-Z lower-cased; 0 ends a word.  Bytes from 0x80 on belong to
# non-ASCII characters and count as letters.
LETTERS = _table(lambda b: 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
NON_SPACE = _table(lambda b: b not in (9, 10, 11, 12, 13, 32))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """codes: mapped bytes, 0 between words.  starts, ends: each word's bytes.
    offsets: words of text i are offsets[i]:offsets[i + 1]."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's mapped bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        longest = int((self.ends - self.starts).max())
        power = np.ones(longest + 1, np.uint64)
        power[1:] = _BASE
        power = np.multiply.accumulate(power)
        inside = np.flatnonzero(self.codes)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(inside)) - np.repeat(first, lengths)
        value = _BYTE_VALUES[self.codes[inside]] * power[place]
        return mix(np.add.reduceat(value, first))


_BYTE_VALUES = mix(np.arange(1, 257))


def find_words(texts: list[bytes], table: np.ndarray) -> Words:
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    codes = table[raw]
    if table[32]:
        raise ValueError("a blank must separate words")
    edges = np.flatnonzero(np.diff((codes != 0).view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    begins = np.concatenate([[1], 1 + np.cumsum(sizes)])
    return Words(codes, starts, ends, np.searchsorted(starts, begins))


def chunks(texts: list, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) of runs of about `limit` bytes; null is empty."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if run and size + len(data) > limit:
            yield first, run
            run, size, first = [], 0, i
        run.append(data)
        size += len(data)
    if run:
        yield first, run
