"""Spanning trees over anchor vectors, and the search that hands score bounds down them. This runs inside tasks.

By the Cauchy-Schwarz inequality, a candidate's scores at two anchors differ by at most its norm times their distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

NO_PARENT = -1

_CHUNK_VALUES = 1 << 19
# Integers up to here are exact as floats, whose products are several times faster.
_EXACT_FLOAT_LIMIT = 2.0**52
# Edges are taken to be longer by this share of the norms, which outweighs any rounding of the bounds.
_MARGIN = 1e-9


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimum spanning tree by Prim's method: an ``order`` of the rows, and each one's parent as a place in it.

    Parents come before their children and the largest branch comes last. So a walk in that order has to remember
    only a logarithmic number of ancestors.
    """
    vectors = vectors.astype(np.float64)
    squares = np.square(vectors).sum(axis=1)
    n = len(vectors)
    parent = np.full(n, NO_PARENT)
    nearest = np.full(n, np.inf)
    is_outside = np.ones(n, bool)
    joined = [0]
    for _ in range(n - 1):
        last = joined[-1]
        is_outside[last], nearest[last] = False, np.inf
        distances = squares + squares[last] - 2 * (vectors @ vectors[last])
        is_closer = is_outside & (distances < nearest)
        parent[is_closer], nearest[is_closer] = last, distances[is_closer]
        joined.append(int(nearest.argmin()))

    sizes = np.ones(n, np.int64)
    children = [[] for _ in range(n)]
    for row in reversed(joined[1:]):
        sizes[parent[row]] += sizes[row]
        children[parent[row]].append(row)
    order, waiting = [], [0]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=sizes.__getitem__, reverse=True)
    return np.array(order), np.append(NO_PARENT, np.argsort(order)[parent[order[1:]]])


class TreeSearch:
    """Finds the best candidates within score windows, for anchors in the order of a :func:`spanning_tree`.

    ``windows[a]`` has a row of lowest and highest score for each window of anchor ``a``. ``n_scored`` counts the inner
    products that the bounds did not spare.
    """

    def __init__(
        self,
        anchors: np.ndarray,
        labels: np.ndarray,
        parent: np.ndarray,
        windows: Sequence[np.ndarray],
    ) -> None:
        self.anchors = anchors
        self.labels = labels
        self.parent = parent.tolist()
        self.windows = [np.array(own, np.int64).reshape(-1, 2) for own in windows]
        self.n_scored = 0
        self._norms = _norms(anchors)
        self._edges = _norms(anchors - anchors[parent]) + _MARGIN * (
            self._norms + self._norms[parent]
        )
        self._last_child = {above: anchor for anchor, above in enumerate(self.parent)}

    def best(
        self, vectors: np.ndarray, labels: np.ndarray, same_label: bool, n: int
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield an anchor, a window, some candidates and their scores, until each window has had its ``n`` best.

        Ties go to the earlier candidate. A window that is full narrows to the scores that could still enter it.
        """
        size = max(_CHUNK_VALUES // max(vectors.shape[1], 1), 1)
        for start in range(0, len(vectors), size):
            chunk = slice(start, start + size)
            for anchor, rows, scores in self._walk(
                vectors[chunk], labels[chunk], same_label
            ):
                for number, window in enumerate(self.windows[anchor]):
                    inside = np.flatnonzero(
                        (scores >= window[0]) & (scores <= window[1])
                    )
                    if len(inside) >= n:
                        window[0] = np.partition(scores[inside], -n)[-n]
                        inside = inside[scores[inside] >= window[0]]
                    if len(inside):
                        inside = inside[np.argsort(-scores[inside], kind="stable")[:n]]
                        yield anchor, number, start + rows[inside], scores[inside]

    def _walk(
        self, vectors: np.ndarray, labels: np.ndarray, same_label: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the candidates whose bounds overlap one of its windows, and their exact scores."""
        norms, anchors = _norms(vectors), self.anchors
        if norms.max() * self._norms.max() < _EXACT_FLOAT_LIMIT:
            vectors = vectors.astype(np.float64)
            anchors = anchors.astype(np.float64)
        bounds = {
            NO_PARENT: (np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf))
        }
        for anchor, above in enumerate(self.parent):
            low, high = (
                bounds.pop(above)
                if self._last_child[above] == anchor
                else bounds[above]
            )
            reach = self._edges[anchor] * norms
            low = low - reach
            high = high + reach
            overlaps = np.zeros(len(vectors), bool)
            for lowest, highest in self.windows[anchor].astype(np.float64):
                overlaps |= (high >= lowest) & (low <= highest)
            rows = np.flatnonzero(
                overlaps & ((labels == self.labels[anchor]) == same_label)
            )
            low[rows] = high[rows] = scores = (
                vectors.take(rows, axis=0) @ anchors[anchor]
            )
            self.n_scored += len(rows)
            if anchor in self._last_child:
                bounds[anchor] = low, high
            yield anchor, rows, scores.astype(np.int64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)
