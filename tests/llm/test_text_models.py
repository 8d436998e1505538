"""Classifiers on small made-up texts, with accuracy on texts not learned from."""

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import hashing, quality, toxicity

ODD = [None, "", " \n\t", "x", "é" * 50, "word " * 20_000]


def made_up(rng, n, spoil):
    words = ["".join(rng.choice(list("abcdefgimnorstu"), 5)) for _ in range(300)]
    texts, y = [], []
    for i in range(n):
        text = [str(w) for w in rng.choice(words, rng.integers(20, 300))]
        y.append(i % 2)
        texts.append(spoil(rng, text) if i % 2 else " ".join(text))
    return texts, np.array(y, dtype=np.float32)


def test_one_bad_passage_decides_quality():
    def shout(rng, text):
        at = rng.integers(0, len(text) - 10)
        return " ".join([*text[:at], *(w.upper() + "!!" for w in text[at:at + 40]), *text[at + 40:]])

    texts, bad = made_up(np.random.default_rng(0), 600, shout)
    model = quality.fit(texts[:400], 1 - bad[:400])
    right = (quality.score(model, texts[400:]) >= 0.5) == (bad[400:] == 0)
    assert right.mean() > 0.95
    odd = quality.score(model, ODD)
    assert len(odd) == len(ODD) and ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] == odd[2]
    assert len(quality.score(model, [])) == 0


def test_unseen_forms_of_a_toxic_stem_are_found():
    def insult(rng, text):  # "grumzak" stands for an insult and is made up
        for at in rng.integers(0, len(text), 3):
            text[at] = "grumzak" + "".join(rng.choice(list("aeiou"), 3))
        return " ".join(text)

    texts, y = made_up(np.random.default_rng(1), 600, insult)
    model = toxicity.fit(texts[:400], y[:400], steps=300)
    assert ((toxicity.score(model, texts[400:]) >= 0.5) == (y[400:] == 1)).mean() > 0.95
    odd = toxicity.score(model, ODD)
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] == odd[2]


def test_it_does_not_matter_where_long_texts_are_cut(monkeypatch):
    rng = np.random.default_rng(2)
    texts, y = made_up(rng, 40, lambda rng, text: " ".join(text).upper())
    texts += [" " * 900 + "one", "x" * 700, "y" * 700 + " a b " + "z" * 300 + " c", "", " \n" * 400, None]
    toxic = toxicity.fit(texts[:40], y, steps=50)
    whole = toxicity.score(toxic, texts), quality.passages(texts)
    rows = [np.concatenate([r for r, *_ in toxicity.word_rows([t])]) for t in texts[:40]]
    for size in (64, 500, 1111):
        monkeypatch.setattr(hashing, "PIECE", size)
        assert np.allclose(toxicity.score(toxic, texts), whole[0], atol=1e-6)
        features, owner = quality.passages(texts)
        assert (owner == whole[1][1]).all()
        assert np.allclose(features[:, -2:], whole[1][0][:, -2:])  # words of each passage and their length
        for text, want in zip(texts, rows):
            parts = [part for r, begins, which in toxicity.word_rows([text])
                     for part, i in zip(np.split(r, begins[1:]), which) if i == 0]
            assert (np.concatenate(parts) == want).all()


def test_thresholds_by_language():
    scores, y = np.array([0.1, 0.2, 0.7, 0.8, 0.3, 0.9]), np.array([0, 0, 0, 1, 0, 0])
    langs = np.array(["en", "en", "en", "en", "fr", None], dtype=object)
    found = toxicity.calibrated(scores, y, langs)
    assert set(found) == {"en"} and 0.7 < found["en"] <= 0.8


def test_learning_from_tables(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "BAD!! BAD!!", "en", 1.0) for i in range(80)]
                                 + [(None, None, None, None)], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)] + [(1, 0, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    model = quality.learn(docs, labels, F.lit(True))
    rows = quality.with_quality(docs, model).collect()
    assert len(rows) == 81 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows if r.doc_id is not None)
    model, thresholds = toxicity.learn(docs.limit(0), labels, F.lit(True))
    assert toxicity.with_toxicity(docs, model, thresholds).count() == 81


def test_toxicity_is_learned_from_every_labelled_document(spark, monkeypatch):
    def improve(p, seen, texts, y, steps, seed):
        p["bias"] += len(texts)
        seen["bias"] += 1

    monkeypatch.setattr(toxicity, "_improve", improve)
    monkeypatch.setattr(toxicity, "ROUNDS", 1)
    docs = spark.range(9000).selectExpr("id AS doc_id", "'made up' AS text", "'en' AS lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 100 = 0) AS toxic")
    model, _ = toxicity.learn(docs, labels, F.lit(True), share=10_000)
    assert 7900 < model["bias"][0] < 8300  # all but the tenth that calibrates


def test_learners_share_what_they_learned(spark):
    def insult(rng, text):  # "grumzak" stands for an insult and is made up
        return " ".join([*text, "grumzak"])

    texts, y = made_up(np.random.default_rng(3), 600, insult)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y[:500])], "doc_id long, toxic int")
    model, _ = toxicity.learn(docs, labels, F.lit(True), share=150)
    assert ((toxicity.score(model, texts[500:]) >= 0.5) == (y[500:] == 1)).mean() > 0.95


def test_toxicity_does_not_depend_on_the_next_text():
    rng = np.random.default_rng(4)
    texts, y = made_up(rng, 40, lambda rng, text: " ".join(text).upper())
    model = toxicity.fit(texts, y, steps=50)
    alone = np.concatenate([toxicity.score(model, [t]) for t in texts + ODD])
    assert np.allclose(toxicity.score(model, texts + ODD), alone, atol=1e-6)


def test_every_text_has_its_turn():
    turns = toxicity._turns(np.random.default_rng(0), np.arange(90), 3, 40)
    assert turns.shape == (3, 40) and set(turns.ravel()) == set(range(90))
