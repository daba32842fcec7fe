"""Spherical-cap filters whose directions form random product codes.

See Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with
Applications to Lattice Sieving" (2016). A unit vector passes a filter if its inner product with the
filter's direction is at least the cap height. A direction is the sum of one short codeword per
block of randomly rotated coordinates, so searching millions of filters costs only a
few hundred inner products.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Lower-dimensional vectors are zero-padded so that every block has room for distinct codewords.
MIN_DIMENSIONS = 64
MIN_BLOCK_WORDS, MAX_BLOCK_WORDS = 64, 512
CALIBRATION_PAIRS = 4000

# Fraction of the sphere covered by one code's caps. The filters a vector passes within a code are highly
# correlated, so many sparse codes reach a given recall with fewer filter matches than a few dense ones.
COVERAGE = 0.25


class ProductCode(NamedTuple):
    """`coordinates` partitions the coordinates into blocks; `words` is indexed by (block, coordinate, codeword)."""

    coordinates: np.ndarray
    words: np.ndarray

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partial inner products, indexed by (block, vector, codeword)."""
        return vectors[:, self.coordinates].transpose(1, 0, 2) @ self.words

    def list_decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and direction id of every pair whose inner product is at least `height`.

        Directions are built block by block. A prefix is pruned once the best codewords of the
        remaining blocks cannot bring it up to `height`, so the cost scales with the output size.
        """
        products = self.products(vectors)
        max_products = products.max(axis=2)
        slack = max_products.sum(axis=0) - height
        rows = np.flatnonzero(slack >= 0)
        direction_ids = np.zeros(len(rows), np.int64)
        slack = slack[rows]
        for block_products, block_max in zip(products, max_products):
            remaining = (slack - block_max[rows])[:, None] + block_products[rows]
            prefix, codeword = np.nonzero(remaining >= 0)
            rows = rows[prefix]
            slack = remaining[prefix, codeword]
            direction_ids = direction_ids[prefix] * products.shape[2] + codeword
        return rows, direction_ids


class CapFilters:
    """A set of codes sized so that a pair at `min_cosine` shares no filter with probability about `miss_rate`.

    Each code has at least `filters` directions. The cap height and number of codes are calibrated on
    random pairs. The calibration holds for any data because vectors are randomly rotated first.
    """

    def __init__(
        self,
        dimensions: int,
        filters: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ):
        self._random = np.random.default_rng([seed, dimensions])
        self._blocks = max(2, math.ceil(math.log(filters, MAX_BLOCK_WORDS)))
        self._words = max(MIN_BLOCK_WORDS, math.ceil(filters ** (1 / self._blocks)))
        self._padded = self._blocks * math.ceil(
            max(dimensions, MIN_DIMENSIONS) / self._blocks
        )
        self._rotation, _ = np.linalg.qr(
            self._random.standard_normal((self._padded, dimensions))
        )
        self.height, hit_rate = self._calibrate(min_cosine)
        self.codes = [
            self._draw_code()
            for _ in range(math.ceil(math.log(miss_rate) / math.log1p(-hit_rate)))
        ]

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the filters each unit vector passes, and the count per vector."""
        rotated = (unit_vectors @ self._rotation.T).astype(np.float32)
        decoded = [code.list_decode(rotated, self.height) for code in self.codes]
        rows = np.concatenate([rows for rows, _ in decoded])
        filter_ids = np.concatenate(
            [
                direction_ids * len(decoded) + i
                for i, (_, direction_ids) in enumerate(decoded)
            ]
        )
        return filter_ids[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(unit_vectors)
        )

    def _draw_code(self) -> ProductCode:
        coordinates = self._random.permutation(self._padded).reshape(self._blocks, -1)
        codewords = normalize_vectors(
            self._random.standard_normal(
                (self._blocks, self._words, coordinates.shape[1])
            )
        )
        return ProductCode(
            coordinates,
            (codewords.transpose(0, 2, 1) / math.sqrt(self._blocks)).astype(np.float32),
        )

    def _calibrate(self, min_cosine: float) -> tuple[float, float]:
        code = self._draw_code()
        anchors, noise = normalize_vectors(
            self._random.standard_normal((2, CALIBRATION_PAIRS, self._padded))
        )
        orthogonal = normalize_vectors(
            noise - anchors * np.sum(anchors * noise, axis=1, keepdims=True)
        )
        pairs = np.array(
            [anchors, min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal],
            np.float32,
        )
        height = float(
            np.quantile(code.products(pairs[0]).max(axis=2).sum(axis=0), 1 - COVERAGE)
        )
        left_matches, right_matches = (
            set(zip(*code.list_decode(side, height))) for side in pairs
        )
        hits = len({row for row, _ in left_matches & right_matches})
        return height, max(hits, 1) / CALIBRATION_PAIRS


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
