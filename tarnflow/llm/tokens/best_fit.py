"""Best-fit-decreasing bin packing in ``O(n log capacity)``.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024).
"""

from collections import defaultdict

import numpy as np


class FreeSpaceTree:
    """An index of open bins by remaining capacity.

    The segment tree is built over capacity values, so its size does not depend on the number of
    bins. Each node stores the largest remaining capacity of any bin within the node's range.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, free_space)``, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-sized items are placed in input order."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, n_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if (best_fit := open_bins.take(size)) is None:
            best_fit, n_bins = (n_bins, capacity), n_bins + 1
        bin_id, free_space = best_fit
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
    return bins, offsets
