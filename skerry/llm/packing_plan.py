"""Bin packing over a histogram: which lengths share a sequence, and how often.

Texts of equal length are interchangeable, so a plan needs only the number of
texts per length: at most ``capacity`` counts, however many texts there are.

The plan follows the linear grouping scheme. Large lengths, in descending order,
are cut into groups of equal cardinality and rounded up to each group's largest.
The few sizes that remain are packed by solving the configuration linear program
with column generation. Real lengths then take the places of the rounded ones,
and best fit puts the small texts into the gaps."""

from __future__ import annotations

import numpy as np

Run = tuple[tuple[int, ...], int]


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable pattern of sizes within the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, best[np.maximum(room - sizes, 0)] + values, -1.0)
        i = int(worth.argmax())
        if worth[i] > best[room - 1]:
            best[room], choice[room] = worth[i], i
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(best[capacity]), pattern


def solve_configurations(sizes: list[int], demand: list[int], capacity: int,
                         rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns over ``sizes`` with whole counts that together stay within ``demand``:
    the linear program's solution by column generation, rounded down."""
    s, d = np.array(sizes), np.array(demand, float)
    patterns = np.diag((capacity // s).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    amount = inverse @ d
    for _ in range(rounds):
        worth, column = _best_pattern(s, inverse.sum(axis=0), capacity)
        if worth <= 1 + 1e-7:
            break
        step = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(step > 1e-9, amount / step, np.inf)
        out = int(ratio.argmin())
        moved = ratio[out]
        amount -= moved * step
        amount[out] = moved
        amount = np.maximum(amount, 0)
        patterns[:, out] = column
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    counts = np.floor(amount + 1e-6).astype(int)
    left = np.array(demand)
    result = []
    for i in np.argsort(-counts):
        column = patterns[:, i].astype(int)
        used = column > 0
        count = min(int(counts[i]), int((left[used] // column[used]).min())) if used.any() else 0
        if count > 0:
            left -= count * column
            result.append((column, count))
    return result


def linear_groups(lengths: list[int], counts: dict[int, int], groups: int) -> list[list[int]]:
    """Descending lengths cut into runs that hold about equally many texts each."""
    total = sum(counts[n] for n in lengths)
    result, seen = [], 0
    for n in lengths:
        if not result or seen >= total * len(result) / groups:
            result.append([])
        result[-1].append(n)
        seen += counts[n]
    return result


class _Gaps:
    """Open sequences by free room, as runs of equal patterns."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[list]] = {}
        self.rooms = 0  # a bit for each room that some run has

    def add(self, pattern: tuple[int, ...], count: int) -> None:
        room = self.capacity - sum(pattern)
        self.by_room.setdefault(room, []).append([pattern, count])
        self.rooms |= 1 << room

    def tightest(self, length: int) -> int | None:
        fits = self.rooms >> length
        return length + (fits & -fits).bit_length() - 1 if fits else None

    def best_fit(self, length: int, count: int) -> None:
        """Puts ``count`` texts into the tightest gaps, then into new sequences."""
        while count:
            room = self.tightest(length)
            if room is None:
                each = self.capacity // length
                if count >= each:
                    self.add((length,) * each, count // each)
                if count % each:
                    self.add((length,) * (count % each), 1)
                return
            run = self.by_room[room][-1]
            taken = min(count, run[1])
            run[1] -= taken
            if not run[1]:
                self.by_room[room].pop()
                if not self.by_room[room]:
                    self.rooms &= ~(1 << room)
            count -= taken
            self.add((*run[0], length), taken)

    def runs(self) -> list[Run]:
        return [(p, c) for runs in self.by_room.values() for p, c in runs]


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 30) -> list[Run]:
    """Runs ``(lengths of one sequence, number of such sequences)`` that hold every
    text of the histogram once.

    Where small texts begin decides between tight configurations and gaps that
    small texts fill well; which is better depends on the lengths. A few limits
    are tried, and the plan with the fewest sequences is kept."""
    plans = [pack_histogram(histogram, capacity, groups, int(capacity * share)) for share in (0.49, 0.33)]
    return min(plans, key=lambda runs: sum(count for _, count in runs))


def pack_histogram(histogram: dict[int, int], capacity: int, groups: int, small: int) -> list[Run]:
    """One plan; lengths up to ``small`` fill the gaps at the end."""
    counts = {n: c for n, c in histogram.items() if c > 0}
    gaps = _Gaps(capacity)
    if counts.get(capacity):
        gaps.add((capacity,), counts.pop(capacity))
    large = sorted((n for n in counts if n > small), reverse=True)
    if large:
        members = linear_groups(large, counts, groups)
        demand = [sum(counts[n] for n in m) for m in members]
        for column, count in solve_configurations([m[0] for m in members], demand, capacity):
            slots = [g for g in range(len(members)) for _ in range(column[g])]
            while count:
                # The longest texts left in each group go in together, in runs
                # that last until one of the lengths is used up.
                pattern = []
                taken: dict[int, int] = {}
                for g in slots:
                    n = next(n for n in members[g] if counts[n] > taken.get(n, 0))
                    taken[n] = taken.get(n, 0) + 1
                    pattern.append(n)
                times = min(count, *(counts[n] // k for n, k in taken.items()))
                for n, k in taken.items():
                    counts[n] -= k * times
                gaps.add(tuple(pattern), times)
                count -= times
    for n in sorted(counts, reverse=True):
        if counts[n]:
            gaps.best_fit(n, counts[n])
    return gaps.runs()
