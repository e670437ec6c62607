"""Build a bin-packing plan from a histogram of chunk sizes.

Uses non-negative least-squares histogram packing (Krell et al., 2021, "Efficient Sequence Packing
without Cross-contamination"). Its cost depends on the window size, not on the number of chunks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_STEPS_PER_SIZE = 20


class Pack(NamedTuple):
    """A packing pattern of (size, chunk count) pairs, used for `repeats` windows."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def fill(self) -> int:
        """The total size of the chunks in one window."""
        return sum(size * count for size, count in self.contents)


def plan_packs(
    histogram: Mapping[int, int], capacity: int, depth: int = 3
) -> list[Pack]:
    """Return packs with exactly one slot per chunk, given a `histogram` of chunk counts by size.

    Repeat counts are fitted to the histogram over all patterns of up to `depth` sizes that exactly
    fill a window. The counts are rounded and capped by the available chunks, so these windows have
    no padding. The remaining chunks are packed with best-fit decreasing.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    patterns = list(_fillings(frozenset(histogram), capacity, capacity, depth))
    packs = []
    if patterns:
        repeats = solve_repeats(np.array(patterns), remaining)
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            contents = tuple(Counter(size for size in patterns[index] if size).items())
            num_windows = int(
                min(
                    round(repeats[index]),
                    *(remaining[size] // n for size, n in contents),
                )
            )
            for size, count in contents:
                remaining[size] -= num_windows * count
            if num_windows:
                packs.append(Pack(contents, num_windows))
    return packs + _pack_best_fit_decreasing(remaining.tolist(), capacity)


def limit_padding(
    packs: list[Pack], capacity: int, max_padding: float
) -> tuple[list[Pack], Counter[int]]:
    """Unpack the least-filled windows until padding is within `max_padding` or can't be reduced.

    Some sizes can't be packed together, such as many chunks of just over half a window. Returns the
    remaining packs and the counts of unpacked chunks by size, for the caller to concatenate.
    """
    min_windows = sum(pack.fill * pack.repeats for pack in packs) / capacity
    max_windows = max(
        math.ceil(min_windows),
        math.floor(min_windows / max(1 - max_padding, _TOLERANCE)),
    )
    excess = (sum(pack.repeats for pack in packs) - max_windows) * capacity
    remaining_packs, unpacked_counts = [], Counter()
    for pack in sorted(packs, key=lambda pack: pack.fill):
        padding = capacity - pack.fill
        num_unpacked = (
            min(pack.repeats, -(-excess // padding)) if excess > 0 and padding else 0
        )
        excess -= num_unpacked * padding
        for size, count in pack.contents:
            unpacked_counts[size] += count * num_unpacked
        if num_unpacked < pack.repeats:
            remaining_packs.append(Pack(pack.contents, pack.repeats - num_unpacked))
    return remaining_packs[::-1], +unpacked_counts


def solve_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises |Ax - counts|, using the Lawson-Hanson active-set method.

    Column j of A counts the sizes in row j of `patterns`, where 0 marks an empty slot. The solution
    uses at most one pattern per size, which keeps the rounding error small.
    """
    sizes_by_slot = np.ascontiguousarray(patterns.T)
    active_set = _ActiveSet(patterns, len(counts))
    threshold = _TOLERANCE * max(counts.max(), 1)
    for _ in range(_STEPS_PER_SIZE * len(counts)):
        residual = counts - active_set.pieces_used()
        residual[0] = 0
        gains = sum(residual.take(sizes) for sizes in sizes_by_slot)
        gains[active_set.members] = 0
        best_index = int(gains.argmax())
        if gains[best_index] <= threshold or not active_set.admit(
            best_index, gains[best_index]
        ):
            repeats = np.zeros(len(patterns))
            repeats[active_set.members] = active_set.repeats
            return repeats
    raise RuntimeError("the least-squares fit of the packing plan didn't converge")


class _ActiveSet:
    """The active patterns, their least-squares repeat counts, and their inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, sizes: int) -> None:
        self._fillings, self._sizes = patterns, sizes
        self._inverse = np.zeros((sizes, sizes))
        self.members = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    def pieces_used(self) -> np.ndarray:
        patterns = self._fillings[self.members]
        return np.bincount(
            patterns.ravel(), np.repeat(self.repeats, patterns.shape[1]), self._sizes
        )

    def admit(self, pattern_index: int, gain: float) -> bool:
        """Add a pattern and drop any whose repeat count becomes negative.

        Returns False, without adding it, if the pattern is linearly dependent on the active set.
        """
        num_active = len(self.members)
        column = np.bincount(self._fillings[pattern_index], minlength=self._sizes)
        column[0] = 0
        dot_products = column[self._fillings[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        coefficients = dot_products[nonzero] @ self._inverse[nonzero, :num_active]
        schur_complement = column @ column - dot_products @ coefficients
        if schur_complement <= _TOLERANCE:
            return False
        direction = np.append(-coefficients, 1)
        self._update_inverse(direction, 1 / schur_complement)
        self.members = np.append(self.members, pattern_index)
        self.repeats = np.append(self.repeats, 0)
        target = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(target < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - target[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (target - self.repeats), 0
            )
            target = self._drop(negative[step_sizes.argmin()], target)
        self.repeats = target
        return True

    def _drop(self, index: int, target: np.ndarray) -> np.ndarray:
        """Swap-remove the member at `index` and return the least-squares solution for the rest."""
        last = len(self.members) - 1
        inverse = self._inverse
        row = inverse[index, : last + 1].copy()
        self._update_inverse(row, -1 / row[index])
        inverse[index] = inverse[last]
        inverse[:, index] = inverse[:, last]
        inverse[last] = inverse[:, last] = 0
        order = np.where(np.arange(last) == index, last, np.arange(last))
        self.members, self.repeats = self.members[order], self.repeats[order]
        return (target - row * target[index] / row[index])[order]

    def _update_inverse(self, vector: np.ndarray, scale: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > _TOLERANCE**1.5)
        self._inverse[rows, : len(vector)] += np.outer(vector[rows] * scale, vector)


def _fillings(
    sizes: frozenset[int], capacity: int, max_size: int, depth: int
) -> Iterator[tuple]:
    """Yield descending tuples of sizes that sum to `capacity`, zero-padded to length `depth`."""
    if capacity == 0:
        yield (0,) * depth
        return
    for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
        if size in sizes:
            for rest in _fillings(sizes, capacity - size, size, depth - 1):
                yield (size, *rest)


def _pack_best_fit_decreasing(counts: list[int], capacity: int) -> list[Pack]:
    """Pack with best-fit decreasing, processing windows with identical contents together."""
    by_free_space: list[list[Pack]] = [[] for _ in range(capacity)] + [
        [Pack((), sum(counts))]
    ]
    for size in range(capacity, 0, -1):
        remaining = counts[size]
        while remaining:
            free_space = next(
                space for space in range(size, capacity + 1) if by_free_space[space]
            )
            contents, repeats = by_free_space[free_space].pop()
            per_window = min(free_space // size, remaining)
            num_windows = min(repeats, remaining // per_window)
            by_free_space[free_space - per_window * size].append(
                Pack((*contents, (size, per_window)), num_windows)
            )
            if num_windows < repeats:
                by_free_space[free_space].append(Pack(contents, repeats - num_windows))
            remaining -= num_windows * per_window
    return [pack for packs in by_free_space[:capacity] for pack in packs]
