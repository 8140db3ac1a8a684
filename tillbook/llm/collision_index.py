"""Collision-counting LSH index for nearest neighbour search within one block of vectors.

Based on Huang et al., "Query-aware locality-sensitive hashing", VLDB 2015. Each hash function is a
single random projection, stored as a sorted array. A vector collides with a query if it falls in a
window centred on the query's projection. Widening the windows increases the search radius without
rebuilding the index (virtual rehashing). Vectors with enough collisions are scored exactly.

Inner product search is reduced to distance search following Neyshabur and Srebro (ICML 2015):
vectors are scaled into the unit ball, then mapped onto the unit sphere with an extra coordinate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Maximum pages per sorted projection, chosen so that each window bound fits in one byte.
_PAGES = 256

_LEAST_RADIUS, _DIAMETER = 0.05, 2.0


@dataclass(frozen=True)
class SearchSettings:
    """Parameters that trade search cost against recall.

    A window extends ``half_width`` times the radius on each side, and the radius grows by a factor
    of at most ``growth`` per iteration. ``recall`` is the minimum probability that a vector exactly
    at the radius meets the collision threshold. The initial radius is estimated from
    ``sample_queries`` queries per block and only affects cost. An ``exhaustive`` search scores
    every vector.
    """

    projections: int = 128
    half_width: float = 1.5
    growth: float = 1.5
    recall: float = 0.95
    sample_queries: int = 16
    seed: int = 0
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if not (0 < self.projections < 256 and self.growth > 1 and 0 < self.recall < 1):
            raise ValueError(
                "it takes 1 to 255 projections, growth above 1 and recall below 1"
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored exactly."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            int(
                self.projections * collision_prob
                - NormalDist().inv_cdf(self.recall) * stddev
            ),
            1,
        )


class CollisionIndex:
    """LSH index of vectors and their ids. Vectors must be finite, non-zero and of equal dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._threshold = settings.threshold
        norms = _norms(vectors)
        self._scale = norms.max()
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self._scale) ** 2, 0))
        directions = _directions(vectors.shape[1] + 1, settings)
        self._directions = directions[:, :-1]
        projected = (
            directions @ np.column_stack([vectors / self._scale, extra_coordinate]).T
        )

        page_size = math.ceil(len(ids) / _PAGES)
        page_starts = np.arange(0, len(ids), page_size)
        page_ends = np.minimum(page_starts + page_size, len(ids)) - 1
        self._pages = np.empty(projected.shape, np.uint8)
        self._page_lows, self._page_highs = np.empty(
            (2, len(projected), len(page_starts))
        )
        for projection_idx, values in enumerate(projected):
            order = values.argsort()
            self._pages[projection_idx, order] = np.arange(len(ids)) // page_size
            self._page_lows[projection_idx] = values[order[page_starts]]
            self._page_highs[projection_idx] = values[order[page_ends]]
        self._hits = np.empty_like(self._pages)

    def first_radius(self, queries: np.ndarray, k: int) -> float:
        """Estimate the initial radius as the median ``k``-th neighbour distance of a query sample."""
        sample = queries[: self._settings.sample_queries]
        cosines = (sample / _norms(sample)[:, None]) @ (self._vectors.T / self._scale)
        cosines.sort(axis=1)
        return max(
            _cosine_to_distance(np.median(cosines[:, -min(k + 1, len(self._ids))])),
            _LEAST_RADIUS,
        )

    def search(
        self, query: np.ndarray, k: int, radius: float, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` vectors found, skipping ``exclude_id``."""
        norm = _norms(query[None])[0]
        centres = self._directions @ (query / norm)
        unvisited = self._ids != exclude_id
        ids, scores = self._ids[:0], np.empty(0)
        while True:
            is_exhaustive = radius >= _DIAMETER or self._settings.exhaustive
            is_candidate = (
                is_exhaustive or self._collisions(centres, radius) >= self._threshold
            )
            candidates = np.flatnonzero(unvisited & is_candidate)
            unvisited[candidates] = False
            # Sum from left to right so that identical vectors get exactly the same score.
            products = (self._vectors[candidates] * query).cumsum(axis=1)[:, -1]
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, products)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            kth_distance = (
                _cosine_to_distance(scores[-1] / norm / self._scale)
                if len(ids) == k
                else _DIAMETER
            )
            if is_exhaustive or kth_distance <= radius:
                return ids, scores
            radius = min(radius * self._settings.growth, kth_distance)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections in which its page overlaps the query window."""
        half_window = self._settings.half_width * radius
        first_page = (self._page_highs[:, :-1] < (centres - half_window)[:, None]).sum(
            axis=1
        )
        last_page = (self._page_lows[:, 1:] <= (centres + half_window)[:, None]).sum(
            axis=1
        )
        spans = np.maximum(last_page - first_page, 0)
        # uint8 subtraction wraps around, so one comparison checks both window bounds.
        np.subtract(self._pages, first_page.astype(np.uint8)[:, None], out=self._hits)
        np.less_equal(
            self._hits, spans.astype(np.uint8)[:, None], out=self._hits.view(bool)
        )
        return self._hits.sum(axis=0, dtype=np.uint8)


def _directions(dim: int, settings: SearchSettings) -> np.ndarray:
    """Generate random directions in orthogonal batches to reduce collision count variance."""
    rng = np.random.default_rng(settings.seed)
    count = settings.projections
    shapes = [(dim, min(dim, count - offset)) for offset in range(0, count, dim)]
    bases = [np.linalg.qr(rng.standard_normal(shape))[0].T for shape in shapes]
    return np.concatenate(bases) * math.sqrt(dim)


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))
