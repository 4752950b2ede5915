"""Weighted MinHash signatures from hashed darts.

Darts fall at rate one on a plane: one axis is the weight of an element, the other the dart's rank.
Where they fall depends on the element's hash alone, so equal elements of two sets are hit by the
same darts. Each dart names a coordinate of the signature, which keeps the dart of lowest rank
within the set's weights. Two signatures agree in a coordinate with a probability equal to the
sets' weighted Jaccard similarity. A set needs about k log k darts for k coordinates, however many
elements it has.
"""

from __future__ import annotations

import numpy as np

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit integer hash (two multiply and shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _throw(signature, elements, widths, owner, reach, k) -> None:
    """Lower the signatures' entries to the darts of rank under ``reach`` of each element's set."""
    state, rank = elements, np.zeros(len(elements))
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        near = np.flatnonzero(rank < reach)
        state, rank, widths, owner, reach = state[near], rank[near], widths[near], owner[near], reach[near]
        dart = mix(state)
        hit = np.flatnonzero((dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < widths)
        value = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        value |= dart[hit] & np.uint64(0xFFFFFFFF)
        place = owner[hit] * k + (mix(dart[hit]) % np.uint64(k)).astype(np.int64)
        np.minimum.at(signature, place, value)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """An n x k array of signatures; a set without weight has ``EMPTY`` throughout.

    ``elements`` are 64-bit hashes, ``owner`` the number of the set that holds each of them.
    Repeats of an element in a set change nothing; its weight must then be the same each time.
    """
    cells = np.ceil(weights).astype(np.int64)  # a wide element is several cells of width one at most
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    widths = np.minimum(np.repeat(weights, cells) - cell, 1.0)
    elements, owner = mix(np.repeat(elements, cells) + mix(cell.astype(np.uint64))), np.repeat(owner, cells)
    total = np.bincount(owner, widths, minlength=n)
    reach = k * (np.log(k) + 2) / np.maximum(total, 1e-9)
    signature = np.full(n * k, EMPTY)
    open_ = total > 0
    while open_.any():  # a few sets lack a coordinate at first and get more darts
        at = np.flatnonzero(open_[owner])
        _throw(signature, elements[at], widths[at], owner[at], reach[owner[at]], k)
        open_ &= (signature.reshape(n, k) == EMPTY).any(axis=1)
        reach = reach * 2
    return signature.reshape(n, k)
