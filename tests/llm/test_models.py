"""Trained operators: gradients, accuracy on texts they haven't seen, odd rows."""

from __future__ import annotations

import numpy as np

from possum.llm import language_mix, quality_kernel, toxicity
from possum.llm.common import labelled_texts
from possum.llm.text_arrays import LETTERS, find_words

from .conftest import words


def test_network_gradients():
    net = toxicity.Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    found = find_words([b"some words of a text", b"other words"], LETTERS)
    v, place = toxicity.vocabulary(found)
    rows = np.full((2, 6), len(v.ids))
    rows[0, :5], rows[1, :2] = place[:5], place[5:]
    wanted = np.array([1.0, 0.0])

    def loss():
        p = toxicity._sigmoid(net.forward(net.inputs(v)[1], rows)[0])
        return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

    grads = net.gradients(v, rows, wanted)
    for name, at in [("rec", (0, 1, 2)), ("rec", (1, 3, 20)), ("inp", (2, 5)), ("inp", (9, 40)), ("att", (3, 1)), ("key", (2,)), ("out", (12,)), ("word", (v.ids[0], 1)), ("gram", (v.grams[0], 2))]:
        keep, values = net.p[name][at], []
        for d in (1e-3, -1e-3):
            net.p[name][at] = keep + d
            values.append(loss())
        net.p[name][at] = keep
        assert abs((values[0] - values[1]) / 2e-3 - grads[name][at]) < 1e-4, name


def _insulting(i):  # made-up texts: the stem `grob` marks the toxic ones
    text = words(i, 80).split()
    if i % 4 == 0:
        for k in (11, 37, 70):
            text[k] = "grob" + words(i * 7 + k, 1)
    return " ".join(text), int(i % 4 == 0)


def test_toxicity_of_unseen_forms(docs, nothing):
    model = toxicity.train([_insulting(i) for i in range(400)])
    fresh = [_insulting(i) for i in range(1000, 1200)]
    score = model.scores([t.encode() for t, _ in fresh])
    assert np.mean((score >= 0.5) == [y for _, y in fresh]) > 0.95
    found = toxicity.toxicity_scores(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert toxicity.toxicity_scores(nothing, toxicity.train([])).count() == 0


def test_languages(docs, rows, nothing):
    known = language_mix.learn([(r[1], r[2]) for r in rows[:30]])
    found = language_mix.identify_languages(docs, known).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert all(by_id[r[0]] == r[2] for r in rows[30:40])
    assert {by_id[i] for i in (100, 101, 102, 104, 108)} == {"und"}
    both = known.mixtures([(rows[1][1] + " " + rows[2][1]).encode()])[0]
    assert min(both) > 0.3
    assert language_mix.identify_languages(nothing, language_mix.learn([])).count() == 0


def test_a_text_in_four_languages():
    syllables = ["ka lo mi ren tu", "zu phi ox dwe qi", "shar vel gon pid bex", "nya hoo jir fus wam"]  # made up
    known = [(words(100 * i + j, 80, s), f"l{i}") for i, s in enumerate(syllables) for j in range(20)]
    share = language_mix.learn(known).mixtures([" ".join(words(7, 60, s) for s in syllables[:n]).encode() for n in range(1, 5)])
    assert [(row > 0.1).sum() for row in share] == [1, 2, 3, 4]


def test_samples_hold_as_many_texts_as_asked(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    found = labelled_texts(docs, docs.selectExpr("doc_id", "if(doc_id % 100 = 0, 'rare', 'common') as label"), 200)
    assert [sum(label == y for _, label in found) for y in ("rare", "common")] == [30, 200] and len(set(found)) == 230


def test_isotonic():
    assert quality_kernel.isotonic(np.array([1.0, 3, 2, 4]), np.array([1.0, 1, 3, 1])).tolist() == [1, 2.25, 2.25, 4]


def test_quality_of_unlabelled_documents(spark, docs, nothing):
    # Made up: good texts are prose, poor ones are full of symbols.
    texts = [(i, words(i, 50) if i % 3 else words(i, 50).replace(" ", " $$ "), i % 3 > 0) for i in range(300)]
    table = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in texts if i < 200] + [(None, 1), (1, None)], "doc_id int, quality int")
    found = {r.doc_id: r.predicted for r in quality_kernel.scored(table, labels).collect()}
    assert all(found[i] == int(y) for i, _, y in texts[200:])
    assert quality_kernel.scored(nothing, labels).count() == 0
    assert quality_kernel.scored(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
