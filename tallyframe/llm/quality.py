"""Document quality by attention over passages.

A document is a bag of passages of ``PASSAGE`` words and only the document has a
label. Every passage is encoded by how its characters follow one another and how
its words repeat. A gated attention layer, learned from document labels alone,
weighs the passages, and the weighted sum is scored. One bad passage in a long
document can thus decide, without labels for passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyframe.llm.hashing import WHITE_SPACE, joined, word_bounds, word_parts
from tallyframe.llm.learning import Adam, labelled_sample, sigmoid

PASSAGE = 50
#: Labelled documents of each class that are fetched to learn from.
SAMPLE = 4000
THRESHOLD = 0.7

#: Character classes: 0 lower case, 1 upper case, 2 digit, 3 sentence marks,
#: 4 other marks, 5 space, 6 line end, 7 beyond ASCII.
_CLASS = np.full(256, 4, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 7
_CLASS[list(b".,;:?'\"()-")], _CLASS[list(b" \t")], _CLASS[list(b"\r\n\x0b\x0c")] = 3, 5, 6
FEATURES = 64 + 5


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the index of its text. A text
    without words has one row of zeros."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    rows, owner = [], []
    for data, starts, which, _ in joined(raw, WHITE_SPACE, every=PASSAGE):
        start, end = word_bounds(data, WHITE_SPACE)
        doc = np.searchsorted(starts, start, side="right") - 1
        nth = np.arange(len(start)) - np.searchsorted(doc, doc)
        first = np.flatnonzero(nth % PASSAGE == 0)
        if not len(first):
            continue
        words = np.diff(np.append(first, len(start)))
        kinds = _CLASS[data]
        cell = np.repeat(np.arange(len(first)), np.diff(np.append(start[first], len(data))))
        kinds = kinds[start[0]:]
        pairs = np.bincount(cell[:-1] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=64 * len(first)).reshape(-1, 64)
        share = pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True))
        h = word_parts(data, start, end, ())[:, 0]
        again = [np.append(np.zeros(k, bool), h[k:] == h[:-k])[:len(h)] for k in (1, 2, 3)]
        length = (end - start).astype(float)
        each = [np.add.reduceat(x.astype(float), first) / words for x in (*again, np.minimum(length, 40) / 10)]
        rows.append(np.column_stack([np.sqrt(share), *each, np.log1p(words) / 4]))
        owner.append(which[doc[first]])
    found = np.concatenate([*owner, np.setdiff1d(np.arange(len(texts)), np.concatenate([*owner, []]))]).astype(np.int64)
    rows = np.concatenate([*rows, np.zeros((len(found) - sum(map(len, rows)), FEATURES))])
    order = np.argsort(found, kind="stable")
    return rows[order].astype(np.float32), found[order]


def _forward(p: dict, x: np.ndarray, first: np.ndarray, size: np.ndarray) -> dict:
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    t, g = np.tanh(h @ p["attend"]), sigmoid(h @ p["gate"])
    raw = (t * g) @ p["weigh"]
    e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), size))
    a = e / np.repeat(np.add.reduceat(e, first), size)
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ p["out"] + p["bias"])}


def fit(texts: list[str | None], y: np.ndarray, epochs: int = 15, width: int = 32, seed: int = 1) -> dict:
    """Learn encoder, attention and score together from document labels. Without
    any, all texts score 0.5 and ``learned`` is false."""
    x, owner = passages(texts)
    rng = np.random.default_rng(seed)
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(y) else (np.zeros(FEATURES), np.ones(FEATURES))
    x = (x - mean) / spread

    def start(*shape):
        return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    p = {"encode": start(FEATURES, width), "encode_bias": start(width) * 0, "attend": start(width, 16),
         "gate": start(width, 16), "weigh": start(16), "out": start(width) * bool(len(y)), "bias": np.zeros(1, np.float32)}
    first = np.searchsorted(owner, np.arange(len(y)))
    size = np.diff(np.append(first, len(owner)))
    steps = Adam(p, 0.003)
    for _ in range(epochs if len(y) else 0):
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            n = size[part]
            begin = np.cumsum(n) - n
            rows = np.repeat(first[part] - begin, n) + np.arange(n.sum())
            xs = x[rows]
            f = _forward(p, xs, begin, n)
            d = ((f["score"] - y[part]) / len(part)).astype(np.float32)
            dz = np.repeat(d[:, None] * p["out"], n, axis=0)
            da = (dz * f["h"]).sum(axis=1)
            draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, begin), n))
            dt = draw[:, None] * p["weigh"] * f["g"] * (1 - f["t"] ** 2)
            dg = draw[:, None] * p["weigh"] * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"][:, None] * dz + dt @ p["attend"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
            grads = {"encode": xs.T @ dh, "encode_bias": dh.sum(axis=0), "attend": f["h"].T @ dt,
                     "gate": f["h"].T @ dg, "weigh": (f["t"] * f["g"]).T @ draw, "out": f["z"].T @ d,
                     "bias": d.sum(keepdims=True)}
            steps.step({k: g + 1e-4 * p[k] for k, g in grads.items()})
    return p | {"mean": mean, "spread": spread, "learned": bool(len(y))}


def score(model: dict, texts: list[str | None]) -> np.ndarray:
    """Scores from 0 to 1, higher for better texts."""
    if not len(texts):
        return np.zeros(0)
    x, owner = passages(texts)
    first = np.searchsorted(owner, np.arange(len(texts)))
    size = np.diff(np.append(first, len(owner)))
    return _forward(model, (x - model["mean"]) / model["spread"], first, size)["score"].astype(float)


def learn(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> dict:
    """A model from at most ``sample`` labelled documents of each class."""
    rows = labelled_sample(docs, labels, "quality", usable, sample)
    return fit(list(rows["text"]), rows["y"].to_numpy(dtype=np.float32))


def with_quality(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 for each whole text, higher
    for better ones. Null and blank texts are scored as one empty passage. A
    column named ``score`` is replaced."""
    return with_scores(docs, lambda texts: score(model, texts))


def with_scores(docs: DataFrame, scorer) -> DataFrame:
    """``docs`` with the column ``score`` that ``scorer`` gives a list of texts."""
    kept = [c for c in docs.columns if c != "score"]

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = pa.array(scorer(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), found], [*kept, "score"])

    schema = docs.select(*kept).schema.add("score", "double")
    return docs.select(*kept).mapInArrow(rows, schema)
