"""Near-duplicate vectors and cover trees against a comparison of all pairs."""

import numpy as np
import pytest

from starforge.llm import cover_tree as T
from starforge.llm.near_vectors import near_vectors


def clustered(seed, count, length=8):
    """Made-up vectors: scattered ones, wide and narrow groups, and exact copies."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, length))
    width = pick.choice([0.0, 0.01, 0.1, 0.3], (count, 1))
    grouped = centres[pick.integers(0, 6, count)] + pick.normal(size=(count, length)) * width
    return np.concatenate([pick.normal(size=(count // 3, length)), grouped])[pick.permutation(count + count // 3)]


def components(linked):
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("cosine", [0.95, 0.5])
def test_traversal_finds_exactly_the_close_pairs(monkeypatch, cosine):
    monkeypatch.setattr(T, "LEAF", 4)
    monkeypatch.setattr(T, "_LINKS", 500)
    points = T.unit_vectors(clustered(1, 900))
    copies = np.random.default_rng(2).integers(1, 4, len(points))
    tree, order = T.build_tree(points)
    assert (tree.points == points[order]).all() and len(tree.low) > 300
    for low, high, radius in zip(tree.low, tree.high, tree.radius, strict=True):
        assert T.distance((tree.points[low:high] @ tree.points[low]).min()) <= radius + T.SLACK
    linked = tree.points @ tree.points.T >= cosine
    np.fill_diagonal(linked, False)
    found = T.link_points(tree, tree, copies[order], cosine)
    assert (found.counts == linked @ copies[order]).all()
    assert (found.roots() == components(linked)).all()

    (one, a), (two, b) = T.build_tree(points[:400]), T.build_tree(points[400:])
    weights = [copies[:400][a], copies[400:][b]]
    linked = one.points @ two.points.T >= cosine
    found = T.link_points(one, two, np.concatenate(weights), cosine)
    assert (found.counts == np.concatenate([linked @ weights[1], linked.T @ weights[0]])).all()


def test_far_nodes_are_left_at_once(monkeypatch):
    """Two tight groups on opposite sides: nothing below their roots is compared."""
    pick = np.random.default_rng(3)
    trees = [T.build_tree(T.unit_vectors(side + pick.normal(size=(500, 8)) * 0.01))[0] for side in (np.eye(8)[0], -np.eye(8)[0])]
    monkeypatch.setattr(T.Links, "add", None)
    assert not T.link_points(*trees, np.ones(1000, int), 0.95).counts.any()


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_groups_equal_all_pairs(spark, block_bytes):
    vectors = clustered(4, 240)
    rows = [(1000 - i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [rows[7], rows[7], (2000, [2 * x for x in rows[7][1]], ""), (None, rows[7][1], "")]
    rows += [(3000, None, ""), (3001, [], ""), (3002, [0.0] * 8, ""), (3003, [None] + [1.0] * 7, ""), (3004, [float("nan")] * 8, ""), (3005, [float("inf")] * 8, "")]
    rows += [(3006, [1e-200, 1e-200], ""), (3007, [1e200, 1e200], "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string").repartition(4)
    fine = len(vectors) + 4
    points = T.unit_vectors(np.array([v for _, v, _ in rows[:fine]]))
    linked = np.zeros((len(rows), len(rows)), bool)
    linked[:fine, :fine] = points @ points.T >= 0.95
    linked[-2:, -2:] = True
    np.fill_diagonal(linked, False)
    label, expected = components(linked), []
    for i, (vec_id, *_) in enumerate(rows):
        least = min(rows[j][0] for j in np.flatnonzero(label == label[i]) if rows[j][0] is not None)
        expected.append((vec_id, int(linked[i].sum()), least, least == vec_id))
    got = near_vectors(frame, block_bytes=block_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_vectors(frame).collect()] == [(1, 0, 1, True)]
    assert near_vectors(frame.limit(0)).collect() == []
