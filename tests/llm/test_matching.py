"""Near duplicates, repeated passages, contamination and fingerprints against
brute force. The texts are made up."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from tallyframe.llm.contamination import contaminated
from tallyframe.llm.fingerprints import containment, edit_report, fingerprint, likeness, merged
from tallyframe.llm.passages import without_repeats
from tallyframe.llm.similarity import near_duplicates

DOCS = "doc_id long, text string, n_words string, component string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=4)) for _ in range(400)]

    def write(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    out = [None, "", " \t ", "one", "one two three", "One TWO three", "a b c d e", "a b c d e f"]
    for size in (9, 30, 120, 700):
        base = write(size)
        for edits in [0, 0] + list(range(1, max(2, size // 25) * 2)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            out.append(" ".join(copy))
        out += [" ".join(write(size)) for _ in range(3)]
    return out + ["word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(5, texts[5], "x", "y"), (None, texts[20], "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {k: min((r[0] for r, x in zip(rows, label) if x == k and r[0] is not None), default=None) for k in label}
    want = Counter((r[0], len(s), lowest[k]) for r, s, k in zip(rows, sets, label))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_contamination_matches_brute_force(spark, docs, texts):
    items = [(1, texts[30]), (1, texts[30]), (2, " ".join(texts[40].split()[10:30])), (3, "TWO, three"), (4, None),
             (None, "one"), (5, ""), (10, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        for i in range(max(1, len(w) - 12)) if w and item is not None else ():
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    want = Counter()
    for r in docs.collect():
        w, hit, found = word.findall((r.text or "").lower()), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        want[r.doc_id, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = contaminated(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in got) == want
    assert not any(r.n_hit for r in contaminated(docs, table.limit(0)).collect())


def test_repeated_passages_go_and_short_lines_stay(spark):
    long, two = " ".join(f"w{i}" for i in range(60)), [" ".join(f"{c}{i}" for i in range(25)) for c in "pq"]
    texts = [f"Start é\n{long}\nlicence line", f"other\n{long.upper()} \nown words\nlicence line", "\n".join(two),
             f"mine\n{two[0]}\n\n{two[1]}\nend", f"{long}", None, "", f"{long}\n{long}"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [rows[i].text for i in range(8)] == [texts[0], "other\nown words\nlicence line", texts[2], "mine\nend", "", None, "", ""]
    for i, r in rows.items():
        left = texts[i]
        for span in sorted(r.removed, reverse=True):
            left = left[:span.start] + left[span.start + span.length:]
        assert left == r.text and r.n_removed == sum(s.length for s in r.removed)
    assert without_repeats(docs.limit(0)).count() == 0


def test_repeated_sentences_inside_lines_match_brute_force(spark):
    rng, vocabulary = random.Random(8), [f"word{i}" for i in range(900)]

    def sentence():
        return " ".join(rng.choices(vocabulary, k=rng.randint(3, 20))).capitalize() + rng.choice(".!?")

    shared = [" ".join(sentence() for _ in range(8)) for _ in range(6)]
    texts = []
    for i in range(60):
        parts = [sentence() for _ in range(rng.randint(2, 9))]
        if i % 2:
            parts.insert(rng.randrange(len(parts)), rng.choice(shared))
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    seen, expected = set(), []
    for text in texts:  # in order of id, so the first occurrence is the one that was seen first
        pieces = re.split(r"(?<=[.!?])(\s+)", text)
        whole = ["".join(pieces[i:i + 2]) for i in range(0, len(pieces), 2) if "".join(pieces[i:i + 2]).strip()]
        again = [" ".join(u.lower().split()) in seen for u in whole]
        seen |= {" ".join(u.lower().split()) for u in whole}
        kept = []
        for repeated, run in itertools.groupby(zip(again, whole), key=lambda x: x[0]):
            run = "".join(u for _, u in run)
            kept.append("" if repeated and len(run.split()) >= 25 else run)
        expected.append("".join(kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(without_repeats(docs).collect())
    assert [r.text for r in found] == expected
    assert sum(r.n_removed > 0 for r in found) > 15
    exact = without_repeats(docs, min_words=1).where("n_removed > 0").count()
    assert exact >= sum(r.n_removed > 0 for r in found)


def test_fingerprints_follow_edits(spark, docs, texts):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id != 5), key=lambda r: (r[0] is not None, r[0]))
    got = {r.doc_id: r for r in edit_report(docs.where("doc_id is null or doc_id <> 5")).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].fingerprint == fingerprint(text) and got[i].edited_fingerprint == fingerprint(edited)
    assert edit_report(docs).count() == docs.count() and edit_report(docs.limit(0)).count() == 0
    rng = random.Random(1)
    part, rest = ["".join(rng.choices("abcdefgh ", k=40_000)) for _ in range(2)]
    assert containment(fingerprint(part), fingerprint(part + rest)) > 0.95
    assert 0.4 < likeness(fingerprint(part), fingerprint(part + rest)) < 0.6
    assert likeness(fingerprint(part), fingerprint(rest)) < 0.05
    assert likeness(merged([fingerprint(part), fingerprint(rest)]), fingerprint(part + rest)) > 0.95
