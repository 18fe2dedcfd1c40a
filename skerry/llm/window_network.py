"""A small network that predicts a class from the two classes on either side."""

from __future__ import annotations

import numpy as np

OFFSETS = (-2, -1, 1, 2)
CHUNK = 65_536  # places that are scored at once
BLOCK = 2048  # places whose groups are predicted at once: their scores stay in the processor's cache
SMALL = 60  # exponentials of scores up to this size neither overflow nor vanish


def exponentials(scores: np.ndarray, small: bool) -> tuple[np.ndarray, np.ndarray]:
    """For scores with a column per place: ``exp(scores - shift)``, written over them, and
    the shifts, which keep it from overflowing. Scores that are all ``small`` need none."""
    if small:
        return np.exp(scores, out=scores), np.float32(0)
    shift = scores.max(axis=0)
    scores -= shift
    return np.exp(scores, out=scores), shift


def log_chosen(scores: np.ndarray, wanted: np.ndarray, small: bool) -> np.ndarray:
    """The log-probability of the wanted row of each column."""
    chosen = scores[wanted, np.arange(len(wanted))]
    powers, shift = exponentials(scores, small)
    return chosen - shift - np.log(powers.sum(axis=0))


def slope_of(scores: np.ndarray, wanted: np.ndarray, weight: np.float32, small: bool) -> np.ndarray:
    """Slope of the negative log-probability of each column's wanted row, times ``weight``."""
    slope, _ = exponentials(scores, small)
    slope *= weight / slope.sum(axis=0)
    slope[wanted, np.arange(len(wanted))] -= weight
    return slope


class WindowNetwork:
    """Sums one embedding per neighbour, applies tanh and predicts a class. The last
    class number, ``classes``, stands for places outside a text.

    Classes lie in ``groups`` of equal size. The group is predicted first and the class
    among its group's, so that a place costs the sum of both numbers, not their product."""

    def __init__(self, classes: int, width: int = 24, flat: np.ndarray | None = None, groups: int = 1):
        self.classes, self.width, self.groups, self.members = classes, width, groups, classes // groups
        # A single group needs no prediction.
        choices = groups if groups > 1 else 0
        # The last row of what predicts classes and groups is their bias.
        shapes = [(len(OFFSETS), classes + 1, width), (width + 1, classes), (width + 1, choices)]
        sizes = [int(np.prod(s)) for s in shapes]
        fresh = flat is None
        if fresh:
            flat = np.random.default_rng(11).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.flat, self.shapes, self.ends = flat.astype(np.float32), shapes, np.cumsum(sizes)[:-1]
        self.parts = self.split(self.flat)
        if fresh:
            self.parts[1][-1] = self.parts[2][-1] = 0

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        return [p.reshape(s) for p, s in zip(np.split(flat, self.ends), self.shapes)]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden values of each place, and a one for the bias."""
        total = self.parts[0][0].take(around[:, 0], axis=0)
        for k in range(1, len(OFFSETS)):
            total += self.parts[0][k].take(around[:, k], axis=0)
        found = np.ones((len(around), total.shape[1] + 1), np.float32)
        np.tanh(total, out=found[:, :-1])
        return found

    def small(self) -> bool:
        """Whether no score can exceed ``SMALL``: hidden values lie between -1 and 1."""
        return all(np.abs(part).sum(axis=0).max(initial=0) < SMALL for part in self.parts[1:])

    def by_group(self, target: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """The order of the targets by group and, for each group with targets, their places
        in this order and the group's classes."""
        group = (target // self.members).astype(np.min_scalar_type(self.groups))
        ends = np.cumsum(np.bincount(group, minlength=self.groups)).tolist()
        return np.argsort(group, kind="stable"), [
            (slice(start, end), slice(g * self.members, (g + 1) * self.members))
            for g, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]

    def blocks(self, places: int) -> list[slice]:
        """The places in blocks whose groups are predicted together; none for a single group."""
        return [slice(at, at + BLOCK) for at in range(0, places, BLOCK)] if self.groups > 1 else []

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target, given its neighbours."""
        _, out, choose = self.parts
        found, small = np.zeros(len(target), np.float32), self.small()
        for at in range(0, len(target), CHUNK):
            order, groups = self.by_group(target[at:at + CHUNK])
            hidden, wanted = self.hidden(around[at:at + CHUNK][order]), target[at:at + CHUNK][order].astype(np.int64)
            logs = np.zeros(len(wanted), np.float32)
            for rows in self.blocks(len(wanted)):
                logs[rows] = log_chosen(choose.T @ hidden[rows].T, wanted[rows] // self.members, small)
            for rows, own in groups:
                logs[rows] += log_chosen(out[:, own].T @ hidden[rows].T, wanted[rows] - own.start, small)
            found[at + order] = logs
        return found

    def gradient(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Slope of the mean negative log-probability by all parameters."""
        _, out, choose = self.parts
        order, groups = self.by_group(target)
        around, target, slopes = around[order], target[order].astype(np.int64), np.zeros_like(self.flat)
        hidden, weight, small = self.hidden(around), np.float32(1 / len(target)), self.small()
        embed, to_out, to_choose = self.split(slopes)
        back = np.zeros_like(hidden)
        for rows in self.blocks(len(target)):
            slope = slope_of(choose.T @ hidden[rows].T, target[rows] // self.members, weight, small)
            to_choose += (slope @ hidden[rows]).T
            back[rows] = slope.T @ choose.T
        for rows, own in groups:
            slope = slope_of(out[:, own].T @ hidden[rows].T, target[rows] - own.start, weight, small)
            to_out[:, own] = (slope @ hidden[rows]).T
            back[rows] += slope.T @ out[:, own].T
        back *= 1 - hidden**2
        back = np.ascontiguousarray(back[:, :-1])
        for k in range(len(OFFSETS)):
            order = np.argsort(around[:, k], kind="stable")
            near = around[order, k]
            starts = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
            embed[k][near[starts]] = np.add.reduceat(back.take(order, axis=0), starts, axis=0)
        return slopes


def windows(texts: list[np.ndarray], outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours and the class of every place of all texts."""
    gap = np.full(2, outside, texts[0].dtype if texts else np.uint8)
    line = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    inside = np.flatnonzero(_inside(texts))
    return np.stack([line[inside + k] for k in OFFSETS], axis=1), line[inside]


def _inside(texts: list[np.ndarray]) -> np.ndarray:
    marks = np.zeros(2 + sum(len(t) + 2 for t in texts), bool)
    at = 2
    for text in texts:
        marks[at:at + len(text)] = True
        at += len(text) + 2
    return marks
