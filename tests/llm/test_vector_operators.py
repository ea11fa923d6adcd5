"""Vector operators against plain Python on small tables with odd rows."""

import hashlib
import math

import numpy as np
import pytest

from gridlens.llm import centroid_clustering, embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, component_id long, copies int"


def _vectors():
    """Made-up vectors: groups of near and exact copies, scaled copies, and rows that hold no usable vector."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(12, 64))
    near = [b + rng.normal(size=64) * s for b in base for s in (0, 0.05, 0.2, 0.3, 0.4, 0.5)]
    loose = list(rng.normal(size=(150, 64)))
    odd = [None, [], [0.0] * 64, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [math.inf] * 64, [1.0, 2.0], [2.0, 4.0], [3e5] * 64, [-3e5] * 64]
    return [np.asarray(v, np.float32).tolist() for v in near + near[:9] + [3 * near[4]] + loose] + odd


@pytest.fixture(scope="module")
def rows():
    return [(5 * i % 263 + 1, v) for i, v in enumerate(_vectors())]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 1, "x", 2, 3) for k, v in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def _clusters(rows, k, rounds):
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows if _usable(v) and len(v) == 64}
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min(range(len(centroids)), key=lambda c: (apart(p, centroids[c]), c))
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for p in points.values():
            groups[nearest(p)].append(p)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    chosen = {i: nearest(p) for i, p in points.items()}
    distance = {i: apart(p, centroids[chosen[i]]) for i, p in points.items()}
    inertia = {c: sum(distance[i] for i in chosen if chosen[i] == c) for c in set(chosen.values())}
    named = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, distance[i], inertia[c], sum(inertia.values()), named[c]) for i, c in chosen.items()}


def test_clusters_are_those_of_exact_arithmetic(vectors, rows):
    found = centroid_clustering.cluster_vectors(vectors, clusters=12, rounds=3)
    assert {tuple(r) for r in found.collect()} == _clusters(rows, 12, 3)


def test_clusters_of_few_repeated_or_no_vectors(spark, vectors, rows, empty):
    assert centroid_clustering.cluster_vectors(empty).count() == 0
    few = [r for r in rows if _usable(r[1]) and len(r[1]) == 64][:3]
    made = spark.createDataFrame([(*r, 1, None, None, None) for r in few + few[:1] + [(None, few[0][1])]], SCHEMA)
    found = centroid_clustering.cluster_vectors(made).collect()
    assert len(found) == 5 and {r.distance for r in found} == {0} and len({r.cluster for r in found}) == 3


def _groups(rows, threshold):
    """Every pair compared."""
    unit = {i: np.asarray(v, float) / np.linalg.norm(v) for i, v in enumerate(v for _, v in rows) if _usable(v) and any(v)}
    links = {i: [j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= threshold] for i in unit}
    found = {}
    for i, (name, _) in enumerate(rows):
        reached, open_ends = {i}, [i]
        while open_ends:
            new = set(links.get(open_ends.pop(), [])) - reached
            reached |= new
            open_ends += new
        first = min(rows[j][0] for j in reached)
        found[name] = (len(links.get(i, [])), first, first == name)
    return found


@pytest.mark.parametrize("threshold", [0.9, 0.3])
def test_similar_vectors_match_comparing_every_pair(vectors, rows, threshold, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    found = embedding_dedup.similar_vectors(vectors, threshold)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == _groups(rows, threshold)


def test_similar_vectors_of_repeated_missing_and_no_rows(spark, empty):
    assert embedding_dedup.similar_vectors(empty).count() == 0
    made = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (None, [2.0, 0.0]), (4, [0.0, 1.0]), (None, None)]
    found = embedding_dedup.similar_vectors(spark.createDataFrame([(*r, 1, None, None, None) for r in made], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(4, 2, 4, True)] * 2 + [(None, 2, 4, False), (4, 0, 4, True), (None, 0, None, True)], key=repr)


def test_pairs_at_the_threshold_are_decided_in_double_precision():
    x = np.array([[1.0, 0.0]])
    for cosine in (0.9 - 1e-12, 0.9 + 1e-12):
        y = np.array([[cosine, math.sqrt(1 - cosine**2)]])
        left = lambda v: np.array([[math.sqrt((v[0, c:] ** 2).sum())] for c in np.linspace(0, 2, embedding_dedup.STEPS + 1).astype(int)])
        row, _ = embedding_dedup.tile_links(*((v, v.astype(np.float32), left(v)) for v in (x, y)), 0.9)
        assert len(row) == (cosine >= 0.9)
