"""Sorting suffixes by hash comparison.

Prefix sums of a polynomial hash give the hash of any stretch of a buffer in
constant time. Binary search over them finds how far two suffixes agree, so a
comparison takes as many steps as the logarithm of their common length, and a
merge sort orders the suffixes. All comparisons of a step run at once in numpy.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: A random odd 64-bit number for every byte value.
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                row = np.full(2 * n, factor, np.uint64)
                row[0] = 1
                setattr(self, name, np.multiply.accumulate(row))
        return self.up[:n], self.down[:n]


POWERS = Powers()


class Buffer:
    """Bytes with the prefix hashes that make stretches comparable."""

    def __init__(self, raw: bytes):
        self.bytes = np.frombuffer(raw, np.uint8)
        up, self.down = POWERS.upto(len(self.bytes) + 1)
        self.prefix = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.bytes] * up[:-1], out=self.prefix[1:])

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[starts + length] - self.prefix[starts]) * self.down[starts]

    def grams(self, length: int) -> np.ndarray:
        """Well mixed hashes of all stretches of this length."""
        n = max(0, len(self.bytes) - length + 1)
        mixed = (self.prefix[length:length + n] - self.prefix[:n]) * self.down[:n]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``, by binary search."""
        low = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            ahead = low + step
            fits = ahead <= most
            size = np.where(fits, ahead, low)
            low = np.where(fits & (self.hashes(a, size) == self.hashes(b, size)), ahead, low)
            step >>= 1
        return low

    def before(self, a: np.ndarray, b: np.ndarray, most: int, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before the one at ``b``; ``ties`` decides if they agree throughout."""
        out = ties.copy()
        differ = np.flatnonzero(self.hashes(a, most) != self.hashes(b, most))
        a, b = a[differ], b[differ]
        at = self.common(a, b, most - 1)
        out[differ] = self.bytes[a + at] < self.bytes[b + at]
        return out

    def ends(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A number made from the first and the last eighth of each stretch."""
        part = max(1, length // 8)
        return (self.hashes(starts, part) * np.uint64(3)) ^ self.hashes(starts + length - part, part)

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Byte-by-byte comparison of two stretches each."""
        views = np.lib.stride_tricks.sliding_window_view(self.bytes, length)
        out = np.zeros(len(a), bool)
        for i in range(0, len(a), 50_000):
            out[i:i + 50_000] = (views[a[i:i + 50_000]] == views[b[i:i + 50_000]]).all(axis=1)
        return out


def sort_suffixes(buffer: Buffer, starts: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Order of ``starts`` by group, and in each group by the first ``most`` bytes of the suffixes.

    A bottom-up merge sort: in every round each suffix finds its place in the
    neighbouring run by binary search, all groups side by side.
    """
    order = np.argsort(group, kind="stable")
    grouped = group[order]
    cuts = np.flatnonzero(np.concatenate([[True], grouped[1:] != grouped[:-1]])) if len(order) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(cuts, len(order)))
    first, size = np.repeat(cuts, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(order)) - first
    width = 1
    while (active := np.flatnonzero(size > width)).size:
        own, base = place[active], first[active]
        run = own // width
        other = (run ^ 1) * width
        low = np.minimum(other, size[active])
        begin, high = low.copy(), np.minimum(other + width, size[active])
        right, mine = run % 2 == 1, starts[order[active]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            theirs = starts[order[base[open_] + middle]]
            ahead = buffer.before(theirs, mine[open_], most, right[open_])
            low[open_] = np.where(ahead, middle + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], middle)
        moved = order.copy()
        moved[base + run // 2 * 2 * width + own % width + low - begin] = order[active]
        order = moved
        width *= 2
    return order


def repeated(buffer: Buffer, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another one of their group.

    Equal ones are neighbours in sorted order; equal hashes are confirmed on the bytes.
    """
    order = sort_suffixes(buffer, starts, group, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero((group[a] == group[b]) & (buffer.hashes(starts[a], length) == buffer.hashes(starts[b], length)))
    near = near[buffer.equal(starts[a[near]], starts[b[near]], length)]
    out = np.zeros(len(starts), bool)
    out[a[near]] = out[b[near]] = True
    return out
