"""Cover trees over unit vectors, and the search for all pairs of near ones.

A node covers its points within a radius around one of them. Its children
cover within half that radius; points that a bounded number of children cannot
cover stay together in one leaf. Two nodes are compared by their centres alone
wherever their radii prove that all or none of their points are near.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 64
MAX_CHILDREN = 32

# Distances this close to the reach are never judged by bounds.
_SLACK = 1e-7


def chord(cosine: float) -> float:
    """Distance between unit vectors of this cosine."""
    return float(np.sqrt(max(0.0, 2.0 - 2.0 * cosine)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


@dataclass
class Node:
    """``members`` are row numbers, all within ``radius`` of row ``centre``."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, members: np.ndarray, centre: int) -> Node:
    """The tree over ``members``; ``centre`` is one of them."""
    away = distances(points[members], points[[centre]])[:, 0]
    root = Node(centre, float(away.max()), members)
    waiting = [(root, away)]
    while waiting:
        node, nearest = waiting.pop()
        if len(node.members) <= LEAF or node.radius <= _SLACK:
            continue
        half, centres = node.radius / 2, [node.centre]
        owner = np.zeros(len(node.members), np.int64)
        while nearest.max() > half and len(centres) < MAX_CHILDREN:
            centres.append(int(node.members[nearest.argmax()]))
            away = distances(points[node.members], points[[centres[-1]]])[:, 0]
            closer = away < nearest
            owner[closer], nearest = len(centres) - 1, np.minimum(nearest, away)
        covered = nearest <= half
        if covered.sum() <= len(centres):
            continue
        for k, at in enumerate(centres):
            mine = covered & (owner == k)
            if mine.any():
                child = Node(at, float(nearest[mine].max()), node.members[mine])
                node.children.append(child)
                waiting.append((child, nearest[mine]))
        if not covered.all():
            node.children.append(Node(node.centre, node.radius, node.members[~covered]))
    return root


class NearPairs:
    """All pairs of rows with at least a given cosine, as weighted counts and components.

    ``links[i]`` sums ``weights`` over the rows near row i; ``component[i]`` is
    the first row that i is connected to. With ``hosts``, two rows of which
    neither is a host are not compared; with ``sides``, only rows of different
    sides are.
    """

    def __init__(self, points: np.ndarray, weights: np.ndarray, cosine: float, hosts: np.ndarray, sides: np.ndarray | None = None):
        self.points, self.weights, self.cosine, self.reach = points, weights, cosine, chord(cosine)
        self.hosts = hosts
        self.links, self.component = np.zeros(len(points), np.int64), np.arange(len(points))
        parts = [np.arange(len(points))] if sides is None else [np.flatnonzero(sides), np.flatnonzero(~sides)]
        if all(map(len, parts)):
            trees = [build(points, part, int(part[0])) for part in parts]
            self._search(trees[0], trees[-1])

    def _search(self, a: Node, b: Node) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if a is b:
                if 2 * a.radius <= self.reach - _SLACK or not a.children:
                    self._compare(a, b, 2 * a.radius)
                    continue
                centres = self.points[[c.centre for c in a.children]]
                radii = np.array([c.radius for c in a.children])
                near = distances(centres, centres) <= radii[:, None] + radii + self.reach + _SLACK
                np.fill_diagonal(near, True)
                waiting += [(a.children[i], a.children[j]) for i, j in np.argwhere(np.triu(near))]
                continue
            apart = float(distances(self.points[[a.centre]], self.points[[b.centre]])[0, 0])
            if apart > a.radius + b.radius + self.reach + _SLACK:
                continue
            farthest = apart + a.radius + b.radius
            if farthest <= self.reach - _SLACK or not (a.children or b.children):
                self._compare(a, b, farthest)
                continue
            if not a.children or (b.children and b.radius > a.radius):
                a, b = b, a
            away = distances(self.points[[c.centre for c in a.children]], self.points[[b.centre]])[:, 0]
            reach = np.array([c.radius for c in a.children]) + b.radius + self.reach + _SLACK
            waiting += [(a.children[i], b) for i in np.flatnonzero(away <= reach)]

    def _compare(self, a: Node, b: Node, farthest: float) -> None:
        """Links between two nodes; without looking at points if even the farthest are near."""
        m, n = a.members, b.members
        if farthest <= self.reach - _SLACK and self.hosts[m].all() and self.hosts[n].all():
            self.links[m] += self.weights[n].sum() - (self.weights[m] if a is b else 0)
            if a is not b:
                self.links[n] += self.weights[m].sum()
            self._join(np.concatenate([m, n]))
            return
        for at in range(0, len(m), 1024):
            part = m[at : at + 1024]
            near = self.points[part] @ self.points[n].T >= self.cosine
            near &= self.hosts[part][:, None] | self.hosts[n]
            if a is b:
                near[np.arange(len(part)), np.arange(at, at + len(part))] = False
            self.links[part] += near @ self.weights[n]
            if a is not b:
                self.links[n] += self.weights[part] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                self._join(np.append(n[near[row]], part[row]))

    def _join(self, rows: np.ndarray) -> None:
        labels = self.component[rows]
        first = labels.min()
        if (labels != first).any():
            self.component[np.isin(self.component, labels)] = first
