"""Linked and clustered vectors against plain computations over all pairs, on vectors made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from rolespan.llm import cap_filters
from rolespan.llm.cap_filters import near_duplicate_vectors
from rolespan.llm.centroids import cluster, cluster_report

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id {}, embedding array<{}>, node long, digest string, cluster int"


def made_up(count: int = 900, size: int = 64) -> list[tuple[int | None, list | None]]:
    """Random vectors; a third are near copies of one, some more are exact copies, scaled or odd."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((count, size))
    vectors[: count // 3] = vectors[0] + 0.25 * rng.standard_normal((count // 3, size))
    vectors[400:420] = vectors[399]
    vectors[420:430] = 3 * vectors[399]
    rows = [(i, v) for i, v in enumerate((vectors / 8).astype(np.float32).tolist())]
    odd = [None, [], [0.0] * size, [None, *[1.0] * (size - 1)], [NAN] * size, [INF] * size, [1.0], [1.0, 2.0], [2.0, 4.0]]
    return [*rows, *((10_000 + i, v) for i, v in enumerate(odd)), (None, rows[399][1]), (None, None), rows[5]]


def table(spark, rows, id_type="long", kind="float"):
    return spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA.format(id_type, kind)).repartition(3)


def all_pairs(rows) -> list[tuple]:
    usable = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v in rows]
    units = [np.array(v, float) / np.linalg.norm(v) if ok else None for ok, (_, v) in zip(usable, rows)]
    near = np.zeros((len(rows), len(rows)), bool)
    for size in {len(u) for u in units if u is not None}:
        own = [i for i, u in enumerate(units) if u is not None and len(u) == size]
        part = np.array([units[i] for i in own])
        near[np.ix_(own, own)] = part @ part.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    while True:
        least = np.minimum(label, np.where(near, label, len(rows)).min(axis=1))
        if (least == label).all():
            break
        label = least
    names: dict = {}
    for (key, _), own in zip(rows, label):
        names[own] = min((k for k in (key, names.get(own)) if k is not None), default=None)
    return [(key, int(n), names[own], key == names[own]) for (key, _), n, own in zip(rows, near.sum(axis=1), label)]


@pytest.mark.parametrize("group", [1024, 40])
def test_links_are_those_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(cap_filters, "GROUP", group)  # with small groups, crowded filters are compared in slices
    rows = made_up()
    found = sorted((tuple(r) for r in near_duplicate_vectors(table(spark, rows)).collect()), key=repr)
    wanted = sorted(all_pairs(rows), key=repr)
    assert [r[0] for r in found] == [r[0] for r in wanted]
    same = sum(a == b for a, b in zip(found, wanted))
    assert same >= 0.99 * len(rows)
    assert all(a[1] <= b[1] for a, b in zip(found, wanted))  # nothing counts twice
    assert sum(a[1] for a in found) >= 0.99 * sum(b[1] for b in wanted)


def floor_means(rows, count: int, rounds: int) -> tuple[dict, list]:
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    places = [points[i] for i in order[:count]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), number) for number, c in enumerate(places))[::-1]

    for _ in range(rounds):
        own: dict[int, list] = {}
        for p in points.values():
            own.setdefault(nearest(p)[0], []).append(p)
        for number, members in own.items():
            places[number] = [sum(c) // len(members) for c in zip(*members)]
    return {i: nearest(p) for i, p in points.items()}, places


@pytest.mark.parametrize("count", [1, 12])
def test_clusters_are_those_of_plain_rounds(spark, count):
    rows = made_up(450, 8)[:450]
    odd = [(None, None), (5000, [1.0]), (5001, [NAN] * 8), (5002, [1e30] * 8), (5003, [None] * 8), (5004, None)]
    assigned, places = cluster(table(spark, rows + odd), centroids=count, components=8)
    wanted, centres = floor_means(rows, count, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == wanted
    assert places.tolist() == centres
    report = cluster_report(assigned, places).collect()
    assert len(report) == len(rows)
    for r in report:
        assert r["inertia"] == sum(d for _, d in wanted.values())
        assert r["cluster_inertia"] == sum(d for c, d in wanted.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_other_types_repeated_ids_and_empty_tables(spark):
    rows = [("b", [1.0, 0.0]), ("a", [1.0, 0.1]), ("a", [0.0, 1.0]), (None, [0.0, 1.0]), (None, [-1.0, 0.0])]
    df = table(spark, rows, "string", "double")
    links = sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=repr)
    assert links == sorted(
        [("b", 1, "a", False), ("a", 1, "a", True), ("a", 1, "a", True), (None, 1, "a", False), (None, 0, None, True)], key=repr
    )
    assigned, places = cluster(df, components=2)
    assert len(places) == 5 and {r["distance"] for r in assigned.collect()} == {0}
    none = df.where("false")
    assert near_duplicate_vectors(none).collect() == []
    assert cluster_report(*cluster(none)).collect() == []
