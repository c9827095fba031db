"""Which pieces share a sequence: the cutting-stock problem over a histogram of lengths.

Everything here works on counts per length, never on documents, so its size is
bounded by the capacity of a sequence.
"""

from __future__ import annotations

import numpy as np


def best_fill(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Counts per size that bring the greatest value within the capacity (unbounded knapsack)."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        n = fitting[room]
        if n:
            gains = best[room - sizes[:n]] + values[:n]
            k = int(gains.argmax())
            if gains[k] > best[room]:
                best[room], taken[room] = gains[k], k
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        k = taken[room]
        if k < 0:
            room -= 1
        else:
            counts[k] += 1
            room -= sizes[k]
    return counts


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                  tolerance: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of counts per size) and how often to use each, by column generation.

    The linear program asks for the fewest sequences that hold all pieces. It
    starts with one pattern per size. Its dual values price the sizes, a
    knapsack finds the pattern worth most at these prices, and that pattern
    enters as long as it is worth more than the sequence it fills; the result is
    then within ``tolerance`` of the optimum.
    """
    each = capacity // sizes
    basis, inverse, uses = np.diag(each), np.diag(1.0 / each), demand / each
    for _ in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = best_fill(sizes, prices, capacity)
        if pattern @ prices <= 1 + tolerance:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        basis[out] = pattern
    return basis, uses


class Stock:
    """Pieces not yet placed, by exact length; equal lengths are handed out by rank."""

    def __init__(self, histogram: np.ndarray):
        self.left, self.next = histogram.copy(), np.zeros(len(histogram), np.int64)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, lengths: list[int], times: int) -> None:
        """Fill ``times`` further sequences alike, with one piece of each of these lengths."""
        offset = 0
        for length in lengths:
            self.rows.append((length, int(self.next[length]), times, self.sequences, offset))
            self.next[length] += times
            self.left[length] -= times
            offset += length
        self.sequences += times


def plan_sequences(histogram: np.ndarray, capacity: int, grain: int = 8) -> tuple[np.ndarray, int]:
    """Place pieces of every length below ``capacity``: a table of placements and the number of sequences.

    ``histogram[n]`` counts the pieces of length ``n``. A row of the table
    (length, rank, times, sequence, offset) puts the pieces of that length from
    that rank on, ``times`` of them, into as many consecutive sequences.

    The linear program sees lengths rounded up to multiples of ``grain``.
    Its patterns are used a whole number of times, with the longest pieces of
    each class first; what rounding down leaves over goes, longest first, where
    it fits.
    """
    stock = Stock(histogram)
    lengths = np.flatnonzero(histogram)
    classes = -(-lengths // grain)
    sizes = np.unique(classes)
    if len(sizes):
        demand = np.array([histogram[lengths[classes == size]].sum() for size in sizes])
        members = {int(size): lengths[classes == size][::-1].tolist() for size in sizes}
        basis, uses = fill_patterns(sizes, demand.astype(float), capacity // grain)
        for pattern, times in zip(basis, np.floor(uses + 1e-6).astype(int).tolist(), strict=True):
            slots = np.repeat(sizes, pattern).tolist()
            while times > 0:
                chosen: list[int] = []
                for size in slots:
                    free = [n for n in members[size] if stock.left[n] > chosen.count(n)]
                    if not free:
                        break
                    chosen.append(free[0])
                if len(chosen) < len(slots):
                    break
                alike = min([times, *(int(stock.left[n]) // chosen.count(n) for n in set(chosen))])
                stock.place(chosen, alike)
                times -= alike
    while stock.left.any():
        room, chosen = capacity, []
        left = stock.left.copy()
        while fitting := len(free := np.flatnonzero(left[:room + 1])):
            n = int(free[fitting - 1])
            chosen.append(n)
            left[n] -= 1
            room -= n
        stock.place(chosen, min(int(stock.left[n]) // chosen.count(n) for n in set(chosen)))
    return np.array(sorted(stock.rows), np.int64).reshape(-1, 5), stock.sequences
