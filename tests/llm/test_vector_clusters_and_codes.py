"""Vector clustering and vector codes against plain brute force, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from salesmart.llm import centroid_clusters, vector_codes

# The clashing names are ones that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, `key` int, code int, slot int, cluster int"


def table(spark, rows):
    return spark.createDataFrame([(key, vector, label, 1, 2, 3, 4) for key, vector, label in rows], SCHEMA)


def made_up_vectors(n: int, length: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, length))
    rows = [(3 * i, (centres[i % 12] + rng.normal(scale=0.2, size=length)).astype("f4").tolist(), i % 5 or None) for i in range(n)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(40)]  # a group of equal vectors
    rows += [rows[3], (2000, None, 1), (2001, [float("nan")] * length, 1), (2002, [None] * length, 1), (2003, [1.0] * 3, 1), (2004, [], 2)]
    return rows


def usable(rows: list[tuple], length: int) -> list[tuple]:
    fits = lambda v: v is not None and len(v) == length and None not in v and np.isfinite(v).all()
    return [(key, np.floor(np.array(v) * 256).astype(int), label) for key, v, label in rows if fits(v)]


def brute_clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[list, np.ndarray]:
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centroids = np.array([v for _, v, _ in order[:clusters]])
    points = np.array([v for _, v, _ in rows])
    for left in range(rounds, -1, -1):
        squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = squares.argmin(axis=1)
        for c in set(near.tolist()) if left else ():
            centroids[c] = points[near == c].sum(axis=0) // (near == c).sum()
    return list(zip((r[0] for r in rows), near.tolist(), squares.min(axis=1).tolist(), strict=True)), centroids


@pytest.mark.parametrize("n", [400, 9])
def test_clusters_match_brute_force(spark, n):
    rows = made_up_vectors(n, 8)
    expected, centroids = brute_clusters(usable(rows, 8), 20, 5)
    got = centroid_clusters.cluster_vectors(spark, table(spark, rows).repartition(5), length=8, clusters=20).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(expected)
    assert all(r["centroid"] == centroids[r["cluster"]].tolist() for r in got)
    assert {r["inertia"] for r in got} == {sum(d for _, _, d in expected)}
    assert all(r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"]) for r in got)


def test_pivots_spare_comparisons_without_changing_results():
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, size=(30, 16))
    points = centres[rng.integers(0, 30, 3000)] + rng.integers(-30, 30, size=(3000, 16))
    pivots = centroid_clusters.choose_pivots(points[:40], 16)
    bounds = centroid_clusters.PivotBounds(pivots, np.concatenate([centres, centres[:5]]))
    near = centroid_clusters.distances(points, pivots)
    squares = ((points[:, None] - bounds.centroids[None]) ** 2).sum(axis=2)
    assert (bounds.lower(near) ** 2 <= squares).all()
    cluster, distance, compared = bounds.nearest(points, near)
    assert (cluster == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()
    assert compared < squares.size / 4


def test_too_large_components_stop_the_job(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        centroid_clusters.cluster_vectors(spark, table(spark, [(1, [1e30, 0.0], 1)]), length=2).collect()


def brute_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, np.ndarray]:
    order = sorted(rows, key=lambda r: (r[0], r[1].tolist()))
    points = np.array([v for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = np.array([v for _, v, _ in order[:entries]]).reshape(-1, parts, points.shape[2]).swapaxes(0, 1).copy()
    for left in range(rounds, -1, -1):
        squares = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        for p, e in {(p, e) for p in range(parts) for e in codes[:, p].tolist()} if left else ():
            members = points[codes[:, p] == e, p]
            books[p, e] = members.sum(axis=0) // len(members)
    return [(r[0], bytes(c.tolist()), int(s)) for r, c, s in zip(rows, codes, squares.min(axis=2).sum(axis=1), strict=True)], books


@pytest.mark.parametrize(("n", "rounds"), [(400, 6), (9, 2)])
def test_codes_match_brute_force(spark, n, rounds):
    rows = made_up_vectors(n, 8)
    expected, codebooks = brute_codes(usable(rows, 8), 4, 16, rounds)
    coded, books = vector_codes.encode_vectors(spark, table(spark, rows).repartition(5), length=8, parts=4, entries=16, rounds=rounds)
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect()) == sorted(expected)
    assert (books == codebooks).all()


def test_parts_with_a_fixed_entry_compare_only_moved_ones():
    rng = np.random.default_rng(8)
    part, before = rng.integers(0, 9, size=(500, 2)), rng.integers(0, 9, size=(12, 2))
    for moved in ([], [3], [0, 5, 11], list(range(12))):
        entries = before.copy()
        entries[moved] += rng.integers(-2, 3, size=(len(moved), 2))
        found = vector_codes.reassign_part(part, *vector_codes.assign_part(part, before), before, entries)
        assert all((a == b).all() for a, b in zip(found, vector_codes.assign_part(part, entries), strict=True))


def test_empty_tables(spark):
    assert centroid_clusters.cluster_vectors(spark, table(spark, [])).count() == 0
    assert vector_codes.encode_vectors(spark, table(spark, []))[0].count() == 0
    assert vector_codes.encode_vectors(spark, table(spark, [(1, None, 1)]))[0].count() == 0


def test_embeddings_table(spark, sf001):
    rows = usable([(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()], 64)
    clusters, _ = brute_clusters(rows, 40, 5)
    got = centroid_clusters.clustered_embeddings(spark, sf001).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(clusters)
    codes, books = brute_codes(rows, 16, 64, 2)
    got = vector_codes.coded_embeddings(spark, sf001).collect()
    assert sorted((r["vec_id"], bytes.fromhex(r["code"]), r["error"]) for r in got) == sorted(codes)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    errors = {}
    for (_, _, label), (_, _, error) in zip(rows, codes, strict=True):
        errors[label] = errors.get(label, 0) + error
    assert {r["vec_id"]: r["label_error"] for r in got} == {key: errors[label] for key, _, label in rows}
