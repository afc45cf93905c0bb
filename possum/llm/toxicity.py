"""Toxicity scores from a bidirectional gated recurrent network with attention
pooling, trained and run in numpy.

A text is cut into overlapping windows of words.  A word enters as its own embedding
plus the mean embedding of its character 4-grams, so unseen forms of a known stem
score like the stem.  Every window of a text is scored; the text's score comes from
its most toxic window, calibrated on the training documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import held_out, labelled_texts, table
from possum.llm.text_arrays import LETTERS, Words, chunks, find_words

WINDOW, STRIDE, HIDDEN, EMBED = 32, 16, 8, 8  # so any passage of 16 words lies whole in a window
WORD_BITS, GRAM_BITS = 13, 15
LOWEST = -12.0  # the logit of a text without words


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Vocabulary:
    """The distinct words of a batch: hashed word ids, and character 4-grams by word."""

    ids: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def vocabulary(words: Words) -> tuple[Vocabulary, np.ndarray]:
    """The distinct words, and for each word of the batch its place among them."""
    hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    counts = np.maximum(ends - starts - 1, 0)  # with the blanks on either side
    begin = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(begin - starts + 1, counts)
    c = words.codes.astype(np.uint32)
    code = c[at] | c[at + 1] << 8 | c[at + 2] << 16 | c[at + 3] << 24
    grams = (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return Vocabulary((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), grams.astype(np.int64), counts), place


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of every window: one each STRIDE words until the text's end."""
    lengths = np.diff(offsets)
    number = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), number)
    step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return text, offsets[text] + step * STRIDE


class Network:
    def __init__(self, seed: int = 7):
        r, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape, s: r.normal(0, s, shape).astype(np.float32)
        self.p = {"word": draw(1 << WORD_BITS, EMBED, s=0.1), "gram": draw(1 << GRAM_BITS, EMBED, s=0.3),
                  "inp": draw(2 * EMBED, 6 * h, s=0.3), "bias": np.zeros(6 * h, np.float32),
                  "rec": draw(2, h, 3 * h, s=0.3), "att": draw(2 * h, h, s=0.3), "key": draw(h, s=0.5),
                  "out": draw(2 * h, s=0.3), "off": np.full(1, -1, np.float32)}

    def inputs(self, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and what they add to the gates; the last row is padding."""
        x = np.zeros((len(v.ids) + 1, 2 * EMBED), np.float32)
        x[:-1, :EMBED] = self.p["word"][v.ids]
        some = np.flatnonzero(v.counts)
        if len(some):
            begin = (np.cumsum(v.counts) - v.counts)[some]
            x[some, EMBED:] = np.add.reduceat(self.p["gram"][v.grams], begin, axis=0) / v.counts[some, None]
        return x, x @ self.p["inp"] + self.p["bias"]

    def forward(self, gates: np.ndarray, rows: np.ndarray, keep: bool = False):
        """rows: for each window its words' places in `gates`.  Returns logits, and what
        the backward pass needs."""
        h, (n, t), p = HIDDEN, rows.shape, self.p
        real = rows != len(gates) - 1
        states, trace = np.zeros((t, n, 2 * h), np.float32), []
        for d in (0, 1):
            s = np.zeros((n, h), np.float32)
            for i in range(t) if d == 0 else range(t - 1, -1, -1):
                x = gates[rows[:, i], 3 * h * d:3 * h * (d + 1)]
                u = s @ p["rec"][d]
                g = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
                c = np.tanh(x[:, 2 * h:] + g[:, :h] * u[:, 2 * h:])
                z = np.where(real[:, i, None], g[:, h:], 1)
                if keep:
                    trace.append((d, i, s, g[:, :h], z, c, u[:, 2 * h:]))
                s = z * s + (1 - z) * c
                states[i, :, h * d:h * (d + 1)] = s
        a = np.tanh(states @ p["att"])
        e = np.where(real.T, a @ p["key"], -1e9)
        w = np.exp(e - e.max(axis=0))
        w /= w.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", w, states)
        return pooled @ p["out"] + p["off"][0], (states, trace, a, w, pooled, real)

    def gradients(self, v: Vocabulary, rows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of the windows in `rows`."""
        h, p = HIDDEN, self.p
        x, gates = self.inputs(v)
        logits, (states, trace, a, w, pooled, real) = self.forward(gates, rows, keep=True)
        g = {k: np.zeros_like(q) for k, q in p.items()}
        d_logit = ((_sigmoid(logits) - wanted) / len(rows)).astype(np.float32)
        g["out"], g["off"][0] = pooled.T @ d_logit, d_logit.sum()
        d_pooled = d_logit[:, None] * p["out"]
        d_w = np.einsum("nh,tnh->tn", d_pooled, states)
        d_e = w * (d_w - (w * d_w).sum(axis=0))
        g["key"] = np.einsum("tn,tnh->h", d_e, a)
        d_a = d_e[..., None] * p["key"] * (1 - a * a)
        g["att"] = np.einsum("tni,tnj->ij", states, d_a)
        d_states = w[..., None] * d_pooled + d_a @ p["att"].T
        d_gates, flow = np.zeros_like(gates), {0: 0, 1: 0}
        for d, i, before, r, z, c, u in reversed(trace):
            d_s = d_states[i, :, h * d:h * (d + 1)] + flow[d]
            d_c = d_s * (1 - z) * (1 - c * c)
            d_z = np.where(real[:, i, None], d_s * (before - c) * z * (1 - z), 0)
            d_r = d_c * u * r * (1 - r)
            d_u = np.concatenate([d_r, d_z, d_c * r], axis=1)
            g["rec"][d] += before.T @ d_u
            flow[d] = d_s * z + d_u @ p["rec"][d].T
            np.add.at(d_gates[:, 3 * h * d:3 * h * (d + 1)], rows[:, i], np.concatenate([d_r, d_z, d_c], axis=1))
        d_gates[-1] = 0
        g["inp"], g["bias"] = x.T @ d_gates, d_gates.sum(axis=0)
        d_x = d_gates[:-1] @ p["inp"].T
        np.add.at(g["word"], v.ids, d_x[:, :EMBED])
        np.add.at(g["gram"], v.grams, np.repeat(d_x[:, EMBED:] / np.maximum(v.counts, 1)[:, None], v.counts, axis=0))
        return g


def _rows(text: np.ndarray, first: np.ndarray, offsets: np.ndarray, place: np.ndarray, pad: int) -> np.ndarray:
    at = first[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, place[np.minimum(at, len(place) - 1)], pad)


def text_logits(net: Network, texts: list[bytes]) -> np.ndarray:
    """Each text's largest window logit."""
    words, out = find_words(texts, LETTERS), np.full(len(texts), LOWEST)
    if len(words.starts):
        v, place = vocabulary(words)
        _, gates = net.inputs(v)
        text, first = windows(words.offsets)
        for i in range(0, len(text), 4096):
            part = slice(i, i + 4096)
            logits, _ = net.forward(gates, _rows(text[part], first[part], words.offsets, place, len(v.ids)))
            np.maximum.at(out, text[part], logits)
    return out


@dataclass
class Model:
    net: Network
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.slope * text_logits(self.net, texts) + self.offset)


def _evidence(keys: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Log odds of each key to come from a toxic text rather than another, shrunk towards 0.
    keys: distinct keys of each text; toxic: whether that text is."""
    seen, bad = np.bincount(keys, minlength=size), np.bincount(keys[toxic], minlength=size)
    share = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    # Each text has rare words of its own: only what other texts repeat is evidence.
    bad, good = np.maximum(bad - 1, 0), np.maximum(seen - bad - 1, 0)
    return np.log((bad + 2 * share) / (good + 2 * (1 - share)) * (1 - share) / share).astype(np.float32)


def _part(v: Vocabulary, rows: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary of some windows only, and their words' places in it."""
    used, place = np.unique(np.append(rows, len(v.ids)), return_inverse=True)
    used, counts = used[:-1], v.counts[used[:-1]]
    begin = (np.cumsum(v.counts) - v.counts)[used]
    grams = v.grams[np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)]
    return Vocabulary(v.ids[used], grams, counts), place[:-1].reshape(rows.shape)


def train(samples: list[tuple[str, int]], rounds: int = 6, steps: int = 50, batch: int = 96, seed: int = 7) -> Model:
    """Fit on labelled texts.  A toxic text is only known to hold some toxic window, so each
    round trains on the one the network finds most toxic; the other texts give their most
    toxic one too, as all of theirs are harmless.  The first component of the embeddings
    starts as the evidence that the labels give on a word or 4-gram."""
    net, rng = Network(seed), np.random.default_rng(seed)
    groups = [[t.encode("utf-8", "surrogatepass") for t, y in samples if bool(y) == bool(k)] for k in (0, 1)]
    if not groups[0] or not groups[1]:
        return Model(net, 0.0, -4.0 if not groups[1] else 4.0)
    words = find_words(groups[0] + groups[1], LETTERS)
    if not len(words.starts):
        return Model(net, 0.0, -4.0)
    v, place = vocabulary(words)
    owner = np.repeat(np.arange(len(samples)), np.diff(words.offsets))
    pairs = np.unique(owner * len(v.ids) + place)
    owner, word = pairs // len(v.ids), pairs % len(v.ids)
    net.p["word"][:, 0] = _evidence(v.ids[word], owner >= len(groups[0]), 1 << WORD_BITS)
    begin, counts = (np.cumsum(v.counts) - v.counts)[word], v.counts[word]
    grams = v.grams[np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)]
    pairs = np.unique(np.repeat(owner, counts) << GRAM_BITS | grams)
    net.p["gram"][:, 0] = _evidence(pairs & (1 << GRAM_BITS) - 1, pairs >> GRAM_BITS >= len(groups[0]), 1 << GRAM_BITS)
    text, first = windows(words.offsets)
    rows, toxic = _rows(text, first, words.offsets, place, len(v.ids)), text >= len(groups[0])
    strength = np.append(net.p["word"][v.ids, 0] + net.inputs(v)[0][:-1, EMBED], -99)
    found = strength[rows].max(axis=1)
    moment = {k: (np.zeros_like(q), np.zeros_like(q)) for k, q in net.p.items()}
    for step in range(1, rounds * steps + 1):
        if step % steps == 1:
            if step > 1:
                gates = net.inputs(v)[1]
                found = np.concatenate([net.forward(gates, rows[i:i + 4096])[0] for i in range(0, len(rows), 4096)])
            order = np.lexsort((-found, text))
            top = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
            pools = [top[~toxic[top]], top[toxic[top]]]
            pools[0] = np.concatenate([pools[0], rng.permutation(np.flatnonzero(~toxic))[:len(pools[0])]])
        chosen = np.concatenate([rng.choice(pool, batch // 2) for pool in pools if len(pool)])
        grads = net.gradients(*_part(v, rows[chosen]), toxic[chosen].astype(np.float32))
        rate = 0.01 * min(1, 2 * (1 - step / (rounds * steps + 1)))
        for k, q in net.p.items():
            m, s = moment[k]
            m += 0.1 * (grads[k] - m)
            s += 0.01 * (grads[k] ** 2 - s)
            q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return Model(net, *_calibrated(net, groups, rng))


def _calibrated(net: Network, groups: list[list[bytes]], rng) -> tuple[float, float]:
    """Slope and offset of a logistic fit of whole-text logits, from up to 600 texts a label."""
    xs = [np.concatenate([text_logits(net, part) for _, part in chunks_of([g[i] for i in rng.permutation(len(g))[:600]])]) for g in groups]
    x, y = np.concatenate(xs), np.repeat([0.02, 0.98], [len(a) for a in xs])  # soft labels keep the slope finite
    weight = np.repeat([0.5 / len(a) for a in xs], [len(a) for a in xs])
    centre, scale = x.mean(), x.std() + 1e-6
    z, b = np.stack([(x - centre) / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(b @ z)
        b -= np.linalg.solve((z * (weight * p * (1 - p))) @ z.T + 1e-4 * np.eye(2), z @ (weight * (p - y)) + 1e-4 * b)
    return float(max(b[0], 0) / scale), float(b[1] - max(b[0], 0) * centre / scale)


def chunks_of(texts: list[bytes]):
    for i in range(0, len(texts), 200):
        yield i, texts[i:i + 200]


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """docs with any columns, doc_id and text among them.  Returns doc_id, score (0 to 1),
    predicted (1 from 0.5 on).  A null, empty or wordless text gets the lowest score."""
    def run(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, texts in chunks(batch.column(1).to_pylist()):
                score = model.scores(texts)
                yield pa.record_batch({"doc_id": keys.slice(first, len(texts)), "score": pa.array(score, pa.float64()),
                                       "predicted": pa.array((score >= 0.5).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double, predicted int")


def score_documents(spark, folder: str, per_label: int = 1200) -> DataFrame:
    """Toxicity of every document, learned from at most `per_label` labelled documents of
    each class outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train(labelled_texts(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)), per_label))
    return toxicity_scores(docs, model).withColumn("held_out", held_out(F.col("doc_id"), 5, 0)).select(
        "doc_id", "held_out", "score", "predicted")
