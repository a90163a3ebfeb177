"""Cover trees over unit vectors, and all close pairs between two of them.

A node covers a run of vectors from the first of them. Its children cover the
same vectors within half its radius; the first child has the node's own centre,
so levels are nested. Two nodes whose centres are further apart than both
radii and the limit together hold no close pair and are left at once. Two
nodes that are so close that all their vectors must be are counted as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 64
SLACK = 1e-6  # of distances, far above their rounding errors
_ROWS, _LINKS = 256, 1 << 20


@dataclass
class CoverTree:
    """Node i covers points[low[i]:high[i]], within `radius[i]` of the first.

    Its children are the nodes child[i] to child[i] + children[i]; a leaf has none.
    """

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; none may be zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * np.asarray(cosine)))


def cover(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres further apart than `reach`, and for each point one within it.

    Returns the positions of the centres, the first point among them, and the
    centre and cosine of every point.
    """
    least = 1 - reach * reach / 2
    centre, cosine = np.full(len(points), -1), np.ones(len(points))
    centres, waiting = [], np.arange(len(points))
    while len(waiting):
        some = waiting[:_ROWS]
        far = points[some] @ points[some].T < least
        free, chosen = np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(i)
                free &= far[i]
        near = points[waiting] @ points[some[chosen]].T
        best = near.argmax(axis=1)
        value = near[np.arange(len(waiting)), best]
        held = value >= least
        centre[waiting[held]], cosine[waiting[held]] = len(centres) + best[held], value[held]
        centres += some[chosen].tolist()
        waiting = waiting[~held]
    return np.array(centres, np.int64), centre, cosine


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Tree of some unit vectors, and their positions in its order."""
    order = np.arange(len(points))
    low, high, child, children = [0], [len(points)], [], []
    radius = [float(distance((points @ points[0]).min()))]
    node = 0
    while node < len(low):
        a, b = low[node], high[node]
        split = b - a > LEAF and radius[node] > 100 * SLACK
        child.append(len(low))
        if split:
            own = order[a:b]
            centres, centre, cosine = cover(points[own], radius[node] / 2)
            first = np.ones(len(own), bool)
            first[centres] = False
            by_centre = np.lexsort([first, centre])
            order[a:b] = own[by_centre]
            starts = np.searchsorted(centre[by_centre], np.arange(len(centres)))
            low += (a + starts).tolist()
            high += [*(a + starts[1:]).tolist(), b]
            single = np.diff(np.append(starts, b - a)) == 1
            radius += np.where(single, 0, distance(np.minimum.reduceat(cosine[by_centre], starts))).tolist()
        children.append(len(low) - child[node])
        node += 1
    return CoverTree(points[order], *map(np.array, (low, high, radius, child, children))), order


class Links:
    """Number of links of each point, and links that join what all of them do."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.counts = copies, np.zeros(len(copies), np.int64)
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def join(self, one: np.ndarray, two: np.ndarray) -> None:
        self.ends.append((one, two))
        self.waiting += len(one)
        if self.waiting > _LINKS:
            root = self.roots()
            self.ends, self.waiting = [(np.arange(len(root)), root)], 0

    def add(self, one: np.ndarray, two: np.ndarray) -> None:
        """Link each point of `one` with that of `two`."""
        np.add.at(self.counts, one, self.copies[two])
        np.add.at(self.counts, two, self.copies[one])
        self.join(one, two)

    def add_runs(self, a: int, b: int, c: int, d: int) -> None:
        """Link all of a to b with all of c to d, or with each other if that is the same run."""
        if a == c:
            self.counts[a:b] += self.copies[a:b].sum() - self.copies[a:b]
        else:
            self.counts[a:b] += self.copies[c:d].sum()
            self.counts[c:d] += self.copies[a:b].sum()
            self.join(np.arange(c, d), np.full(d - c, a))
        self.join(np.arange(a, b), np.full(b - a, c))

    def roots(self) -> np.ndarray:
        """The first point of each point's component."""
        root = np.arange(len(self.copies))
        one, two = (np.concatenate(side) for side in zip(*self.ends, strict=True)) if self.ends else (root, root)
        while True:
            a, b = root[one], root[two]
            apart = a != b
            if not apart.any():
                return root
            one, two, a, b = one[apart], two[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]


def link_points(one: CoverTree, two: CoverTree, copies: np.ndarray, cosine: float) -> Links:
    """All pairs of points with at least this cosine, between two trees or within one.

    `copies` has the weights of the points of `one`, then those of `two`.
    """
    same = one is two
    links, shift, reach = Links(copies), 0 if same else len(one.points), float(distance(cosine))
    waiting = [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        if not one.children[x] and not two.children[y]:
            i, j = np.nonzero(one.points[one.low[x] : one.high[x]] @ two.points[two.low[y] : two.high[y]].T >= cosine)
            if same and x == y:
                i, j = i[i < j], j[i < j]
            if len(i):
                links.add(one.low[x] + i, shift + two.low[y] + j)
            continue
        parts = [np.arange(t.child[n], t.child[n] + t.children[n]) if t.children[n] else np.array([n]) for t, n in ((one, x), (two, y))]
        ys = parts[1]
        widest = two.radius[ys].max()
        centres = two.points[two.low[ys]].T
        for begin in range(0, len(parts[0]), _ROWS):
            xs = parts[0][begin : begin + _ROWS]
            after = begin if same and x == y else 0  # pairs of a node's own children are met once
            found = one.points[one.low[xs]] @ centres[:, after:]
            least = 1 - np.minimum(2, one.radius[xs] + widest + reach + SLACK) ** 2 / 2
            i, j = np.nonzero(found >= least[:, None])
            value, i, j = found[i, j], xs[i], ys[after + j]
            apart, radii = distance(value), one.radius[i] + two.radius[j]
            near = apart <= radii + reach + SLACK
            if same and x == y:
                near &= i <= j
            value, apart, radii, i, j = (v[near] for v in (value, apart, radii, i, j))
            single = (one.high[i] - one.low[i] == 1) & (two.high[j] - two.low[j] == 1)
            linked = single & (value >= cosine)
            if same:
                linked &= i != j
            if linked.any():
                links.add(one.low[i[linked]], shift + two.low[j[linked]])
            spread = np.where(i == j, 2 * one.radius[i], apart + radii) if same else apart + radii
            whole = ~single & (spread <= reach - SLACK)
            for a, b in zip(i[whole].tolist(), j[whole].tolist(), strict=True):
                links.add_runs(one.low[a], one.high[a], shift + two.low[b], shift + two.high[b])
            rest = ~single & ~whole
            waiting += zip(i[rest].tolist(), j[rest].tolist(), strict=True)
    return links
