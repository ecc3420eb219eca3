"""Navigable small-world graphs over unit vectors, built and searched many queries at a time."""

from __future__ import annotations

import numpy as np

#: Neighbours kept per node, candidates considered for them, and how much smaller each layer is than the one below.
NEIGHBOURS, CANDIDATES, THINNING = 24, 48, 16
#: Nodes added, and queries run, at once; each query takes so many steps outward at a time.
BATCH, STRIDE = 512, 4


class SmallWorld:
    """Layered graphs over ``vectors`` (unit length, float32, in random order).

    Layer k holds the first ``len(vectors) / THINNING**k`` nodes, so a node has
    the same number in all of them.  Nodes join in batches, linked to near ones
    that lie in different directions, which keeps dense groups reachable.
    ``layers`` are those of a graph that was built before over the same vectors.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors, self.layers, size = vectors, layers or [], len(vectors)
        if layers:
            return
        sizes = [size]
        while sizes[-1] > 2 * BATCH:
            sizes.append(-(-sizes[-1] // THINNING))
        for size in reversed(sizes):
            self.layers.insert(0, self._build(size))

    def _build(self, size: int) -> np.ndarray:
        links = np.full((size, NEIGHBOURS), -1, np.int32)
        self.layers.insert(0, links)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(16, min(done, BATCH))))
            own = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(own, -2)
            nodes, near = np.broadcast_to(new.astype(np.int32), own.shape), own
            if done:
                found, sims = self.search(self.vectors[new], CANDIDATES)
                nodes, near = np.hstack([found, nodes]), np.hstack([sims, near])
            links[new] = self._choose(nodes, near)
            to, source = links[new].ravel(), np.repeat(new, NEIGHBOURS)
            self._link_back(links, to[to >= 0], source[to >= 0])
            done = int(new[-1]) + 1
        return self.layers.pop(0)

    def _link_back(self, links: np.ndarray, to: np.ndarray, source: np.ndarray) -> None:
        sims = np.einsum("ij,ij->i", self.vectors[to], self.vectors[source])
        order = np.lexsort((-sims, to))
        to, source = to[order], source[order]
        nodes, first, times = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, times)
        fits = place < CANDIDATES - NEIGHBOURS
        added = np.full((len(nodes), CANDIDATES - NEIGHBOURS), -1, np.int32)
        added[np.repeat(np.arange(len(nodes)), times)[fits], place[fits]] = source[fits]
        for a in range(0, len(nodes), BATCH):
            part = nodes[a:a + BATCH]
            both = np.sort(np.hstack([links[part], added[a:a + BATCH]]), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            near = np.where(both >= 0, np.einsum("ij,ikj->ik", self.vectors[part], self.vectors[both]), -2)
            links[part] = self._choose(both, near)

    def _choose(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``NEIGHBOURS`` nodes per row: first those nearer to it than to any chosen before, then the nearest."""
        order = np.argsort(-near, axis=1, kind="stable")[:, :CANDIDATES]
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        valid, chosen = near > -2, np.zeros(near.shape, bool)
        between = self.vectors[nodes] @ self.vectors[nodes].transpose(0, 2, 1)
        for i in range(near.shape[1]):
            chosen[:, i] = valid[:, i] & ~(chosen & (between[:, i] >= near[:, i, None])).any(axis=1)
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :NEIGHBOURS]
        picked = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(nodes, rank, 1), -1)
        out = np.full((len(nodes), NEIGHBOURS), -1, np.int32)
        out[:, :picked.shape[1]] = picked
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, nearest first, and their cosines; -1 and -2 fill up."""
        start = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            start = self._walk(links, queries, start, 8)[0]
        return self._walk(self.layers[0], queries, start, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, :start.shape[1]] = start[:, :beam]
        sims = np.where(nodes >= 0, np.einsum("ij,ikj->ik", queries, self.vectors[nodes]), -2).astype(np.float32)
        seen[rows, nodes] = True
        open_ = nodes >= 0
        while open_.any():
            step = np.argsort(~open_, axis=1, kind="stable")[:, :STRIDE]
            at = np.where(np.take_along_axis(open_, step, 1), np.take_along_axis(nodes, step, 1), -1)
            np.put_along_axis(open_, step, False, 1)
            found = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(queries), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found = np.where(seen[rows, found], -1, found)
            seen[rows, found] = True
            near = np.where(found >= 0, np.einsum("ij,ikj->ik", queries, self.vectors[found]), -2)
            sims, nodes = np.hstack([sims, near.astype(np.float32)]), np.hstack([nodes, found])
            open_ = np.hstack([open_, found >= 0])
            order = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
            sims, nodes, open_ = (np.take_along_axis(x, order, 1) for x in (sims, nodes, open_))
        return nodes, sims
