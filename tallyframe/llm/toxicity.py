"""Toxic text, found by a convolutional classifier over hashed words.

A word's embedding is the mean of table rows picked by hashes of the whole word
and of its first bytes, so unseen forms of a known stem still count. Filters of
several widths slide over the words of a text, each keeps its strongest response
anywhere in it, and a logistic layer scores those. Everything is learned from all
labelled documents, in numpy inside Spark tasks that merge what they learned.
Beside the plain score, a threshold for each language is calibrated on labelled
documents that the weights were not fitted to.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import byte_class, joined, word_bounds, word_parts
from tallyframe.llm.learning import known_labels, learn_together, sigmoid
from tallyframe.llm.quality import with_scores
from tallyframe.llm.storage import materialise, small_side

#: Labelled documents that one task learns from, about; more take more tasks.
SHARE = 8000
#: How often the tasks merge their models, and the steps that they share in between.
#: Each takes as many as it needs to use all of its documents.
ROUNDS, STEPS = 2, 500
BUCKETS, SIZE = 1 << 16, 12
#: Filters of each width, in words.
WIDTHS = {1: 12, 2: 6, 3: 6}
PREFIXES = (4, 5, 6, 8)
THRESHOLD = 0.5

_GAP = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_PAD = max(WIDTHS) - 1


def word_rows(texts: list[str | None]):
    """Yields ``(rows, begins, which)``: per word the table rows of its parts,
    where each text begins, and its index. Row 0 is a blank that pads each text,
    so no filter sees two texts at once. Long texts come in pieces. Where a text
    goes on, filters at the last words would see the blank; these words come again
    in its next piece, and here they go to an index beyond the texts."""
    raw = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    for data, starts, which, more in joined(raw, _GAP, again=_PAD):
        start, end = word_bounds(data, _GAP)
        parts = (word_parts(data, start, end, PREFIXES) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)
        begins = np.searchsorted(start, starts) + (_PAD + 1) * np.arange(len(starts))
        rows = np.zeros((len(start) + (_PAD + 1) * len(starts), parts.shape[1]), dtype=np.int32)
        doc = np.searchsorted(starts, start, side="right") - 1
        rows[np.arange(len(start)) + (_PAD + 1) * doc] = parts
        last = np.append(begins[1:], len(rows))[more] - (_PAD + 1) - _PAD
        order = np.argsort(np.append(begins, last), kind="stable")
        yield rows, np.append(begins, last)[order], np.append(which, np.full(len(last), len(texts)))[order]


def _responses(p: dict, rows: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter at every word and the blank behind it, and the words'
    embeddings. From further blanks a filter would see the next text."""
    words = sum(p["table"][rows[:, i]] for i in range(rows.shape[1])) / np.float32(rows.shape[1])
    padded = np.concatenate([words, np.zeros((_PAD, SIZE), np.float32)])
    every = np.concatenate([sum(padded[j:j + len(words)] @ p[f"filter{w}"][j] for j in range(w)) for w in WIDTHS], axis=1)
    blank = rows[:, 0] == 0
    further = np.append(False, blank[1:] & blank[:-1])
    further[begins] = False
    every[further] = -np.inf
    return every, words


def _start(seed: int = 1) -> tuple[dict, dict]:
    """A model that has learned nothing, and its sums of squared gradients."""
    rng = np.random.default_rng(seed)
    p = {"table": rng.normal(scale=0.02, size=(BUCKETS, SIZE)).astype(np.float32)}
    p["table"][0] = 0
    p |= {f"filter{w}": rng.normal(scale=0.5 / w, size=(w, SIZE, n)).astype(np.float32) for w, n in WIDTHS.items()}
    total = sum(WIDTHS.values())
    p |= {"level": np.zeros(total, np.float32), "out": np.abs(rng.normal(scale=0.3, size=total)).astype(np.float32),
          "bias": np.zeros(1, np.float32)}
    return p, {k: np.full_like(v, 1e-4) for k, v in p.items()}


def _flat(p: dict) -> np.ndarray:
    return np.concatenate([v.ravel() for v in p.values()])


def _shaped(flat: np.ndarray) -> dict:
    like = _start()[0]
    parts = np.split(flat, np.cumsum([v.size for v in like.values()])[:-1])
    return {k: part.reshape(v.shape).copy() for (k, v), part in zip(like.items(), parts)}


def _turns(rng: np.random.Generator, of: np.ndarray, steps: int, size: int) -> np.ndarray:
    """``size`` texts for each step; all have had their turn before one comes again."""
    passes = -(-steps * size // len(of))
    return np.concatenate([rng.permutation(of) for _ in range(passes)])[:steps * size].reshape(steps, size)


def fit(texts: list[str | None], y: np.ndarray, steps: int = 1000, seed: int = 1) -> dict:
    """A model learned from ``texts`` alone; one that has learned nothing if they
    are all toxic or none is."""
    p, seen = _start(seed)
    if len(set(y == 1)) == 2:
        _improve(p, seen, texts, y, steps, seed)
    return p


def _improve(p: dict, seen: dict, texts: list[str | None], y: np.ndarray, steps: int, seed: int) -> None:
    """Go on learning table, filters and output layer in ``steps`` steps, more if
    all texts need them to be used, on batches with a fixed share of toxic texts.
    Texts of one class alone are used once. Only the words that gave a text's
    strongest responses get a gradient, so a step costs little."""
    rng = np.random.default_rng(seed)

    def step(name, grad, at=slice(None), rate=0.05):
        seen[name][at] += grad * grad
        p[name][at] -= rate * grad / np.sqrt(seen[name][at])

    held: list[list[np.ndarray]] = [[] for _ in range(len(texts) + 1)]
    for rows, begins, which in word_rows(texts):
        for i, part in zip(which, np.split(rows, begins[1:])):
            held[i].append(part)
    known = [np.concatenate(parts) for parts in held[:-1]]
    classes = [(of, size) for of, size in ((np.flatnonzero(y == 1), 24), (np.flatnonzero(y != 1), 40)) if len(of)]
    steps = max([steps * (len(classes) == 2), *(-(-len(of) // size) for of, size in classes)])
    for chosen in np.hstack([_turns(rng, of, steps, size) for of, size in classes]):
        rows = np.concatenate([known[i] for i in chosen])
        begins = np.cumsum([0] + [len(known[i]) for i in chosen])[:-1]
        every, words = _responses(p, rows, begins)
        best = np.stack([b + e.argmax(axis=0) for b, e in zip(begins, np.split(every, begins[1:]))])
        hidden = np.maximum(np.take_along_axis(every, best, axis=0) + p["level"], 0)
        d = (sigmoid(hidden @ p["out"] + p["bias"]) - y[chosen]).astype(np.float32) / len(chosen)
        dh = d[:, None] * p["out"] * (hidden > 0)
        place, push, filters, at = [], [], {}, 0
        for w, n in WIDTHS.items():
            own, spot = dh[:, at:at + n], best[:, at:at + n]
            at += n
            filters[w] = np.zeros_like(p[f"filter{w}"])
            for j in range(w):
                there = np.minimum(spot + j, len(rows) - 1)
                filters[w][j] = np.einsum("dn,dns->sn", own, words[there])
                place.append(there.ravel())
                push.append((own[:, :, None] * p[f"filter{w}"][j].T).reshape(-1, SIZE))
        parts = rows[np.concatenate(place)]
        ids, back = np.unique(parts, return_inverse=True)
        grad = np.zeros((len(ids), SIZE), np.float32)
        np.add.at(grad, back.reshape(-1), np.repeat(np.concatenate(push) / parts.shape[1], parts.shape[1], axis=0))
        step("out", hidden.T @ d + 1e-3 * p["out"])
        step("bias", d.sum(keepdims=True))
        step("level", dh.sum(axis=0))
        for w in WIDTHS:
            step(f"filter{w}", filters[w])
        step("table", grad[ids > 0] + 1e-4 * p["table"][ids[ids > 0]], ids[ids > 0], 0.1)


def score(model: dict, texts: list[str | None]) -> np.ndarray:
    """Scores from 0 to 1, higher for more toxic texts."""
    top = np.full((len(texts) + 1, sum(WIDTHS.values())), -np.inf, dtype=np.float32)
    for rows, begins, which in word_rows(texts):
        np.maximum.at(top, which, np.maximum.reduceat(_responses(model, rows, begins)[0], begins, axis=0))
    return sigmoid(np.maximum(top[:-1] + model["level"], 0) @ model["out"] + model["bias"]).astype(float)


def calibrated(scores: np.ndarray, y: np.ndarray, langs: np.ndarray, n: np.ndarray | None = None) -> dict[str, float]:
    """Per language the threshold with the fewest mistakes, the one nearest to
    ``THRESHOLD`` if several are as good; languages with one class keep it. Each
    score stands for ``n`` documents, one by default."""
    out, n = {}, np.ones(len(scores), np.int64) if n is None else n
    for lang in sorted({x for x in langs if isinstance(x, str)}):
        s, t = scores[langs == lang], y[langs == lang] == 1
        if t.any() and not t.all():
            tries = np.append((np.sort(s)[1:] + np.sort(s)[:-1]) / 2, THRESHOLD)
            wrong = np.array([n[langs == lang][(s >= x) != t].sum() for x in tries])
            best = tries[wrong == wrong.min()]
            out[lang] = float(best[np.abs(best - THRESHOLD).argmin()])
    return out


def learn(docs: DataFrame, labels: DataFrame, usable: Column, share: int = SHARE) -> tuple[dict, dict[str, float]]:
    """A model and thresholds by language, from all labelled documents. They are
    dealt to learners of about ``share`` documents each; a tenth only calibrates,
    with scores rounded to thousandths."""
    known = materialise(known_labels(labels, "toxic", usable), "toxic-labels")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    learners = max(1, -(-known.count() // share))
    rows = materialise(docs.select("doc_id", "text", lang).join(small_side(known), "doc_id").select(
        "*", F.pmod(F.xxhash64("doc_id"), F.lit(learners)).cast("int").alias("learner"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(10)) == 0).alias("calibrates")), "toxic-labelled")
    fitted = rows.where("not calibrates").select("learner", "doc_id", "text", "y")
    start, start_seen = _start()
    model, seen = _flat(start), _flat(start_seen)
    both = fitted.select(F.col("y") == 1).distinct().count() == 2
    for turn in range(ROUNDS if both else 0):
        def improve(model, seen, texts, y, learner, turn=turn):
            p, sums = _shaped(model), _shaped(seen)
            _improve(p, sums, texts, y, -(-STEPS // learners), [turn, learner])
            return _flat(p), _flat(sums)

        model, seen = learn_together(fitted, learners, model, seen, improve)
    model = _shaped(model)
    scored = with_scores(rows.where("calibrates").select("text", "lang", "y"), lambda texts: score(model, texts))
    found = scored.groupBy("lang", "y", F.round("score", 3).alias("score")).count().toPandas()
    return model, calibrated(*(found[c].to_numpy() for c in ("score", "y", "lang", "count")))


def with_toxicity(docs: DataFrame, model: dict, thresholds: dict[str, float]) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) for each whole text and ``toxic``, whether
    it reaches the threshold of the document's ``lang``. The score doesn't depend
    on the language. Null and blank texts are scored as no words. Columns of
    these names are replaced."""
    limit = F.lit(THRESHOLD)
    for lang, threshold in thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return with_scores(docs, lambda texts: score(model, texts)).withColumn("toxic", F.col("score") >= limit)
