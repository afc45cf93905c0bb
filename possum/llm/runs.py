"""Periodic runs of words: stretches in which a group of words repeats again and again.

Runs come from Lyndon words.  Within a run of period p some word of length p that is
smaller than all of its rotations starts at a place where no longer Lyndon word does,
under the order of the words or under its reverse.  So the longest Lyndon words at all
places, taken under both orders, name every run: extended to both sides for as long as
words p apart are equal, they give it whole.

The Lyndon words come straight from the first phase of Baier's suffix sorter, which groups
places by them and never sorts the suffixes themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = np.array([[2147483647], [2147483629]], np.int64)
FACTORS = np.array([[911382323], [972663749]], np.int64)


def lyndon_lengths(word: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; symbols are 0, 1, ...

    Places with the same first symbol form a group.  Groups are finished from the largest
    down.  A place left of a finished word, with nothing unfinished between them, takes
    the word over: it moves to a new group just above its own, the higher the more copies
    of the word follow it.
    """
    n, symbols = len(word), max(word, default=-1) + 1
    home, before, after = list(word), list(range(-1, n - 1)), list(range(1, n + 1))
    members: list[list[int]] = [[] for _ in range(symbols)]
    for place, symbol in enumerate(word):
        members[symbol].append(place)
    width, lower, upper = [1] * symbols, list(range(-1, symbols - 1)), list(range(1, symbols + 1))
    lengths, group = [0] * n, symbols - 1
    while group >= 0:
        own = [i for i in members[group] if home[i] == group]
        takers = []
        for i in own:
            lengths[i] = width[group]
            left = before[i]
            if left >= 0 and home[left] == group:
                continue  # not the first copy in a row
            right, copies = i, 0
            while right < n and home[right] == group:
                right, copies = after[right], copies + 1
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                takers.append((-copies, left))
        takers.sort()
        made: dict[tuple[int, int], int] = {}
        for copies, i in takers:
            old = home[i]
            new = made.get((copies, old))
            if new is None:
                made[copies, old] = new = len(width)
                width.append(width[old] - copies * width[group])
                members.append([])
                lower.append(old)
                upper.append(upper[old])
                lower[upper[old]] = upper[old] = new
            home[i] = new
            members[new].append(i)
        group = lower[group]
    return lengths


class Matches:
    """Lengths of matches between places of a sequence, by fingerprints of its prefixes."""

    def __init__(self, codes: np.ndarray):
        self.powers = np.ones((2, 1), np.int64)
        while self.powers.shape[1] <= len(codes):
            step = self.powers[:, -1:] * FACTORS % PRIMES
            self.powers = np.concatenate([self.powers, self.powers * step % PRIMES], axis=1)
        terms = (codes + 1) * self.powers[:, :len(codes)] % PRIMES
        self.sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(terms, axis=1)], axis=1)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether `length` symbols from a on equal those from b on; a < b."""
        one = (self.sums[:, a + length] - self.sums[:, a]) % PRIMES * self.powers[:, b - a] % PRIMES
        return (one == (self.sums[:, b + length] - self.sums[:, b]) % PRIMES).all(axis=0)

    def longest(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """The longest match from a and b on, or, going back, of what ends before them."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle, b - middle, middle) if back else self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _runs_of_part(codes: np.ndarray, shortest: int, times: int) -> np.ndarray:
    codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    n, place = len(codes), np.arange(len(codes))
    lengths = [np.array(lyndon_lengths(order.tolist()), np.int64) for order in (codes, codes.max() - codes)]
    start, period = np.concatenate([place, place]), np.concatenate(lengths)
    matches = Matches(codes)
    if times >= 3:  # a run that long holds its Lyndon word twice in a row
        start, period = start[start + 2 * period <= n], period[start + 2 * period <= n]
        twice = matches.equal(start, start + period, period)
        start, period = start[twice], period[twice]
    right = matches.longest(start, start + period, n - start - period, False)
    left = matches.longest(start, start + period, start, True)
    length = left + period + right
    keep = length >= np.maximum(shortest, times * period)
    return np.unique(np.stack([start - left, length, period], axis=1)[keep], axis=0)


def find_runs(codes: np.ndarray, shortest: int = 6, times: int = 4) -> np.ndarray:
    """Rows of start, length and period for every run of `shortest` symbols or more that
    holds its period `times` times (2 or more), by start, then period.

    Neighbours within such a run stand next to each other `times` - 1 times at least, so the
    sequence is first cut wherever two neighbours don't; no run is lost or shortened.
    """
    none = np.zeros((0, 3), np.int64)
    if len(codes) < max(shortest, 2):
        return none
    dense = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    _, pair, count = np.unique(dense[:-1] * len(dense) + dense[1:], return_inverse=True, return_counts=True)
    together = np.concatenate([[False], count[pair] >= times - 1, [False]])
    edges = np.flatnonzero(together[1:] != together[:-1])
    found = [none]
    for a, b in zip(edges[::2], edges[1::2] + 1):
        if b - a >= shortest:
            found.append(_runs_of_part(dense[a:b], shortest, times) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = 6, times: int = 4) -> DataFrame:
    """docs: doc_id, text.  Returns a row for each document: doc_id, runs (array of start,
    length, period, by start, then period) and text, in which each run keeps its first
    period only and one blank joins the words.

    Words are what blanks, tabs and line ends separate.  A run is a stretch of at least
    `shortest` words that repeats with its smallest period `times` times or more and can't
    be extended.  A null or empty text has no runs and gives an empty text.  Other columns
    are ignored, repeated rows are each answered, an empty table gives an empty one.
    """
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, texts = [], []
                for data in part.column(1).to_pylist():
                    words = (data or b"").split()
                    runs = find_runs(np.fromiter(map(hash, words), np.int64, len(words)), shortest, times)
                    if len(runs):
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                    texts.append(b" ".join(words))
                yield pa.record_batch({"doc_id": part.column(0), "runs": pa.array(found, RUNS), "text": pa.array(texts, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def run_digest(collapsed: DataFrame) -> DataFrame:
    """The result of collapse_runs in one short row a document: n_runs; start, length, period
    and exponent_milli (thousandths of a period that it holds) of the longest run, of equal ones
    the first; and SHA-256 of all runs (a line of start,length,period each) and of the text."""
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    best = F.expr("array_min(transform(runs, r -> struct(-r.length as back, r.start as start, r.period as period)))")
    rows = collapsed.select("doc_id", "text", F.size("runs").cast("bigint").alias("n_runs"), lines.alias("lines"), best.alias("best"))
    return rows.select("doc_id", "n_runs", "best.start", (-F.col("best.back")).alias("length"), "best.period",
                       F.expr("-best.back * 1000 div best.period").alias("exponent_milli"),
                       F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
