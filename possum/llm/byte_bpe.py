"""Byte-level BPE encoding and decoding with recursive queries in DuckDB.

Each task splits its texts into pieces and encodes the distinct ones.  A piece starts as
a row for each byte; in every step the rows join the merge table with their right
neighbour, and each piece contracts its leftmost pair of the smallest rank, until none
has a pair left.  An ordered aggregation over the tokens' bytes decodes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import table

# How a text is cut into pieces before merging; part of the vocabulary's definition.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same cuts, found faster: in texts of ASCII characters only, and in others.
ASCII_CUTS = re.compile(r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
CUTS = regex.compile(r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
REMEMBERED = 300_000  # pieces that a task keeps encoded

# best.k holds the merged token above, and the place of the pair in the lower 32 bits.
# The row that a merge removes hands its right neighbour on, so no step sorts the rows anew.
ENCODE = """
WITH RECURSIVE steps(step, piece, place, token, before, next, right_token) AS (
  SELECT 0, piece, place, token, lag(place) OVER w, lead(place) OVER w, lead(token) OVER w
  FROM bytes WINDOW w AS (PARTITION BY piece ORDER BY place)
  UNION ALL
  (WITH best AS (
     SELECT piece, min(merged * 4294967296 + place) AS k
     FROM steps JOIN merges ON left_token = token AND merges.right_token = steps.right_token GROUP BY piece),
   removed AS (SELECT piece, place AS gone, right_token AS beyond, next AS following, (k % 4294967296)::INT AS here, (k // 4294967296)::INT AS merged
     FROM steps JOIN best USING (piece) WHERE before = (k % 4294967296)::INT)
   SELECT step + 1, piece, place, CASE WHEN place = here THEN merged ELSE token END, CASE WHEN before = gone THEN here ELSE before END, CASE WHEN place = here THEN following ELSE next END,
     CASE WHEN place = here THEN beyond WHEN next = here THEN merged ELSE right_token END
   FROM steps JOIN removed USING (piece) WHERE place <> gone)),
final AS (SELECT piece, max(step) AS step FROM steps GROUP BY piece)
SELECT piece, place, token FROM steps JOIN final USING (piece, step) ORDER BY piece, place
"""
DECODE = "SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS data FROM ids JOIN tokens USING (token) GROUP BY text"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """The values in lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


class Tokenizer:
    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens, self.ids = tokens, {t: i for i, t in enumerate(tokens)}
        merges = [(self.ids[t[:k]], self.ids[t[k:]], i) for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids]
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._fill("merges", left_token=[m[0] for m in merges], right_token=[m[1] for m in merges], merged=[m[2] for m in merges])
        self._fill("tokens", token=list(range(len(tokens))), hex=[t.hex() for t in tokens])
        self.single = np.array([self.ids[bytes([b])] for b in range(256)])
        self.names = pa.array([str(i) for i in range(len(tokens))], pa.binary())
        self._forget()

    def _forget(self) -> None:
        """Of each known piece its number, and by that its ids, these joined by commas, and its decoded bytes."""
        self.known: dict[str, int] = {}
        self.pieces = pa.table({"ids": pa.array([], pa.list_(pa.int32())), "joined": pa.array([], pa.binary()), "data": pa.array([], pa.binary())})

    def _fill(self, name: str, **columns) -> None:
        small = {k: pa.array(v, None if isinstance(v[0], str) else pa.int32()) for k, v in columns.items() if len(v)}
        self.con.register("incoming", pa.table(small or {k: pa.array([], pa.int32()) for k in columns}))
        self.con.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.con.unregister("incoming")

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new pieces, and decodes what came out; one that is a token is that token."""
        data = [p.encode("utf-8", "surrogatepass") for p in pieces]
        whole = [i for i, d in enumerate(data) if d in self.ids]
        order, ids = whole, [_lists(np.ones(len(whole), int), pa.array([self.ids[data[i]] for i in whole], pa.int32()))]
        long = [i for i, d in enumerate(data) if d not in self.ids]
        for at in range(0, len(long), 20_000):
            part = long[at:at + 20_000]
            sizes = np.fromiter((len(data[i]) for i in part), np.int64, len(part))
            ends = np.cumsum(sizes)
            self._fill("bytes", piece=np.repeat(np.arange(len(part)), sizes), place=np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes),
                       token=self.single[np.frombuffer(b"".join([data[i] for i in part]), np.uint8)])
            found = self.con.sql(ENCODE).to_arrow_table().combine_chunks()
            ids.append(_lists(np.bincount(found["piece"].to_numpy()), pa.array(found["token"].to_numpy(), pa.int32())))
            order = order + part
        ids = pa.concat_arrays(ids)
        joined = pc.binary_join(_lists(ids.value_lengths().to_numpy(), self.names.take(ids.flatten())), b",")
        self.known.update(zip(map(pieces.__getitem__, order), range(len(self.known), len(self.known) + len(order))))
        self.pieces = pa.concat_tables([self.pieces, pa.table({"ids": ids, "joined": joined, "data": self.decode(ids)})]).combine_chunks()

    def cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each text has, and the numbers of all of them."""
        cut = [(ASCII_CUTS if t.isascii() else CUTS).findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        if new := list(set(chain.from_iterable(cut)).difference(self.known)):
            self._learn(new)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        return sizes, np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())

    def ids_of(self, texts: list[str]) -> pa.ListArray:
        sizes, numbers = self.cut(texts)
        ids = self.pieces["ids"].combine_chunks().take(pa.array(numbers))
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])[np.cumsum(sizes)]
        return _lists(np.diff(ends, prepend=0), ids.flatten())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.ids_of(texts).to_pylist()

    def digests(self, texts: list[str]) -> tuple[list[int], list[str], list[str]]:
        """For each text the number of its ids, and SHA-256 of the ids joined by commas and of the decoded bytes."""
        sizes, numbers = self.cut(texts)
        joined, data = (pc.binary_join(_lists(sizes, self.pieces[c].combine_chunks().take(pa.array(numbers))), by).to_pylist() for c, by in (("joined", b","), ("data", b"")))
        return [x.count(b",") + 1 if x else 0 for x in joined], *([hashlib.sha256(x).hexdigest() for x in found] for found in (joined, data))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; none for null."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(sizes)
        self._fill("ids", text=np.repeat(np.arange(len(ids)), sizes), place=np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes), token=ids.flatten().to_numpy())
        found = self.con.sql(DECODE).to_arrow_table().combine_chunks()
        rows = pc.index_in(pa.array(np.arange(len(ids)), pa.int32()), found["text"].combine_chunks())
        return pa.array(found["data"].combine_chunks(), pa.binary()).take(rows).fill_null(b"")


@lru_cache(maxsize=1)
def tokenizer(tokens: tuple[bytes, ...]) -> Tokenizer:
    return Tokenizer(tokens)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Runs of about a million characters."""
    texts, first, size = [t or "" for t in batch.column(1).to_pylist()], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 1_000_000 or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def encode_documents(docs: DataFrame, ranks: str, *more: str) -> DataFrame:
    """docs: doc_id, text.  ranks: a rank file.  Returns doc_id, ids (array of int) and the
    columns named in `more`; a null or empty text has no ids.  A single piece of many thousand letters is slow: its steps
    and rows both grow with its length."""
    tokens = tuple(read_ranks(ranks))

    def run(batches):
        for batch in batches:
            for first, texts in _texts(batch):
                part = batch.slice(first, len(texts))
                yield pa.record_batch({"doc_id": part.column(0), "ids": tokenizer(tokens).ids_of(texts), **{c: part.column(c) for c in more}})

    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for c in more for f in [docs.schema[c]])
    return _keyed(docs, *more).mapInArrow(run, "doc_id bigint, ids array<int>" + types)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """encoded: doc_id, ids.  Returns doc_id, text; null ids give an empty text."""
    tokens = tuple(read_ranks(ranks))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = tokenizer(tokens).decode(part.column(1)).to_pylist()
                yield pa.record_batch({"doc_id": part.column(0), "text": pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the bytes
    that they decode to."""
    tokens = tuple(read_ranks(ranks))

    def run(batches):
        for batch in batches:
            for first, texts in _texts(batch):
                n, ids, data = tokenizer(tokens).digests(texts)
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(texts)), "n_tokens": pa.array(n, pa.int64()),
                                       "ids_sha256": pa.array(ids), "decoded_sha256": pa.array(data)})

    return _keyed(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(table(spark, folder, "documents"), default_ranks())
