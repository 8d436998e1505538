"""Operators on embeddings against brute force."""

from hashlib import sha256

import numpy as np
import pytest

from tallyframe.llm import clustering, neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score double, component int, cluster string, node long"


def table(spark, vectors, labels=None, first=0):
    """Rows with extra columns whose names the operators use themselves."""
    labels = labels if labels is not None else [0] * len(vectors)
    return spark.createDataFrame([(first + i, None if v is None else [None if x is None else float(x) for x in v], l, None, 7, "x", 1)
                                  for i, (v, l) in enumerate(zip(vectors, labels))], SCHEMA)


def odd(size):
    return [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0, None] + [0.0] * (size - 2)]


def as_float32(rows):
    return np.asarray(rows, dtype=np.float32).astype(float)


@pytest.fixture(scope="module")
def groups():
    """Unrelated directions, a dense group of near copies, chains, and exact copies."""
    rng = np.random.default_rng(5)
    free = rng.normal(size=(300, 64))
    dense = rng.normal(size=64) + 0.09 * rng.normal(size=(150, 64))
    start = rng.normal(size=64)
    chain = start + np.linspace(0, 3, 40)[:, None] * rng.normal(size=64)
    return as_float32(np.concatenate([free, dense, chain, free[:20], dense[:5] * 3]))


def brute_links(x, labels, limit=0.98):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= limit) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    first = np.arange(len(x))
    for _ in range(len(x)):
        first = np.minimum(first, np.where(near, first, len(x)).min(axis=1))
    return near.sum(axis=1), first


def test_near_vectors_match_brute_force(spark, groups, monkeypatch):
    labels = np.arange(len(groups)) % 40 // 30
    expected = brute_links(groups, labels)
    for block in (neighbours.BLOCK, 40):  # with small blocks, large groups are compared block by block
        monkeypatch.setattr(neighbours, "BLOCK", block)
        found = sorted(neighbours.near_vectors(table(spark, groups, labels.tolist())).collect())
        assert [r.vec_id for r in found] == list(range(len(groups)))
        assert [r.n_links for r in found] == expected[0].tolist()
        assert [r.component_id for r in found] == expected[1].tolist()


def test_near_vectors_of_odd_rows(spark):
    same = [1.0, 2.0, 3.0]
    rows = odd(3) + [[0.0] * 3, same, same, [2.0, 4.0, 6.0], [1e30, 2e30, 3e30], same + [0.0], same]
    found = neighbours.near_vectors(table(spark, rows, [1] * (len(rows) - 1) + [None])).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert links == {i: (0, i) for i in range(len(rows))} | {i: (3, 7) for i in (7, 8, 9, 10)}
    assert neighbours.near_vectors(table(spark, [])).count() == 0
    repeated = table(spark, [same]).unionByName(table(spark, [same]))
    assert [tuple(r) for r in neighbours.near_vectors(repeated).collect()] == [(0, 1, 0)] * 2


def test_estimated_cosines_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * np.linalg.qr(np.stack([x, rng.normal(size=x.shape)], axis=2))[0][:, :, 1]
    coded = neighbours.Coded(neighbours.codes(np.concatenate([x, y]), 64))
    pairs = np.arange(4000), np.arange(4000, 8000)
    near = (np.einsum("nd,nd->n", coded.one[pairs[0]], coded.two[pairs[1]]))
    assert abs(near.mean() - 0.98) < 0.005
    assert coded.may_reach(0.98 - 1e-9, *pairs).all()
    assert coded.may_reach(0.98, np.arange(3999), np.arange(1, 4000)).mean() < 0.01


def brute_clusters(ids, x, k, rounds, seed):
    x = np.floor(256 * x).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centres = x[order[:k]]
    for nth in range(rounds + 1):
        far = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        label = far.argmin(axis=1)
        if nth < rounds:
            centres = np.array([x[label == c].sum(axis=0) // (label == c).sum() if (label == c).any() else centres[c]
                                for c in range(len(centres))])
    return label, far.min(axis=1), centres


def test_clusters_match_brute_force(spark, groups):
    x = as_float32(groups / 4)
    found, centres = clustering.clusters(table(spark, x), k=12, rounds=3, size=64, seed=2)
    label, distance, expected = brute_clusters(range(len(x)), x, 12, 3, 2)
    assert (centres == expected).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(x)), label.tolist(), distance.tolist()))


def test_clusters_of_odd_rows(spark):
    rows = odd(3) + [[1.0, 0.0, 0.0]] * 3 + [[-1.0, 0.0, 0.0], [1.0, 2.0]]
    found, centres = clustering.clusters(table(spark, rows), k=9, rounds=2, size=3)
    assert sorted(r.vec_id for r in found.collect()) == [6, 7, 8, 9] and len(centres) == 4
    assert {r.distance for r in found.collect()} == {0}
    empty, centres = clustering.clusters(table(spark, odd(3)), k=9, rounds=2, size=3)
    assert empty.count() == 0 and len(centres) == 0


def test_pivot_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(4)
    x, c, p = (rng.integers(-99, 99, size=(n, 5)).astype(float) for n in (200, 30, 6))
    far = lambda a, b: np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
    low = clustering.pivot_bounds(far(x, p), far(c, p), far(p, p))
    assert (low <= far(x, c)).all() and (low > 0).mean() > 0.9


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(6)
    x = as_float32(rng.normal(size=(700, 12)) * np.geomspace(3, 0.2, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0])
    found = sorted(whitening.whitened(table(spark, x), 5).collect(), key=lambda r: (r.vec_id, r.component))
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    centred = whole - whole.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ axes / np.sqrt(variance))[:, ::-1][:, :5]
    got = np.array([r.whitened for r in found]).reshape(-1, 5)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-7)
    assert np.allclose([r.explained for r in found[:5]], variance[::-1][:5] / variance.sum(), rtol=1e-9)
    assert [r.deviation for r in found[::5]] == ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {700} and found[0].identity_error < 1e-9


def test_whitening_of_odd_rows(spark):
    flat = [[float(i), 2.0 * i, 1.0] for i in range(5)]  # one direction only
    found = whitening.whitened(table(spark, odd(3) + flat + flat[:1] + [[1.0, 2.0]])).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, 1) for i in range(6, 12)]
    assert abs(found[0].explained - 1) < 1e-9 and found[0].identity_error < 1e-9
    for rows in ([], odd(3), [[1.0, 2.0]] * 4):
        assert whitening.whitened(table(spark, rows)).count() == 0
