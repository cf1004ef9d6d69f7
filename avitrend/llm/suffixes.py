"""Suffix arrays of byte strings by induced sorting.

Suffixes are classified as smaller (S) or larger (L) than the one after them.
The leftmost S suffixes of each run are sorted first; the order of all others
follows from theirs in two linear passes.  A pass handles all suffixes of one
first byte together, so the work is done on whole arrays.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def gram_hashes(values: np.ndarray, widths: list[int]) -> dict[int, np.ndarray]:
    """64-bit hashes of the strings of each width (powers of two) at all places."""
    with np.errstate(over="ignore"):
        grams = (values.astype(np.uint64) + np.uint64(1)) * _MIX[0]
        grams ^= grams >> np.uint64(29)
        found, width = {}, 1
        while True:
            if width in widths:
                found[width] = grams
            if width >= max(widths) or len(grams) <= width:
                return found | {w: grams[:0] for w in widths if w not in found}
            grams = grams[:-width] * _MIX[1] + grams[width:]
            grams ^= grams >> np.uint64(31)
            grams *= _MIX[0]
            width *= 2


class _Induction:
    """Everything that induced sorting of one string needs more than once."""

    def __init__(self, text: np.ndarray):
        self.text = text
        size = len(text)
        places = np.arange(size)
        differs = np.append(text[1:] != text[:-1], True)
        nearest = np.minimum.accumulate(np.where(differs, places, size)[::-1])[::-1]
        self.small = np.append(text[:-1] < text[1:], True)[nearest]
        self.leftmost = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1
        self.letters = int(text.max()) + 1
        # The final 0 is never induced.
        self.sizes = {kind: np.bincount(text[:-1][self.small[:-1] == kind], minlength=self.letters) for kind in (False, True)}

    def _pass(self, kind: bool, seeds: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Order the suffixes of one kind; ``seeds`` are the others by first letter, in order of the pass.

        The pass runs upwards for L suffixes and downwards for S suffixes, and
        returns the suffixes in that order with the starts of their letters.
        """
        letters = range(self.letters - 1, -1, -1) if kind else range(self.letters)
        sizes = self.sizes[kind]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        free = starts[:-1].copy()
        order = np.empty(starts[-1], np.int64)

        def deal(items: np.ndarray) -> None:
            before = items[items > 0] - 1
            before = before[self.small[before] == kind]
            if len(before):
                first = self.text[before]
                by_letter = np.argsort(first, kind="stable")
                counts = np.bincount(first, minlength=self.letters)
                shift = free - (np.cumsum(counts) - counts)
                order[shift[first[by_letter]] + np.arange(len(before))] = before[by_letter]
                free[:] += counts

        for letter in letters:
            done = starts[letter]
            while done < free[letter]:
                items = order[done:free[letter]]
                done = free[letter]
                deal(items)
            if len(seeds[letter]):
                deal(seeds[letter])
        return order, starts

    def _by_letter(self, suffixes: np.ndarray) -> list[np.ndarray]:
        first = self.text[suffixes]
        by_letter = np.argsort(first, kind="stable")
        return np.split(suffixes[by_letter], np.cumsum(np.bincount(first, minlength=self.letters))[:-1])

    def induce(self, leftmost: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """L and S suffixes of each letter in ascending order, from the order of the leftmost."""
        larger, starts = self._pass(False, self._by_letter(leftmost))
        larger_of = np.split(larger, starts[1:-1])
        smaller, starts = self._pass(True, [items[::-1] for items in larger_of])
        return larger_of, [items[::-1] for items in np.split(smaller, starts[1:-1])]


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Numbers for the strings between leftmost suffixes: equal strings share one, in sorted order."""
    ends = np.append(leftmost[1:], len(text) - 1)
    length = np.zeros(len(text), np.int64)
    length[leftmost] = ends - leftmost
    left, right = order[:-1], order[1:]
    new = length[left] != length[right]
    open_ = np.flatnonzero(~new)
    step = 0
    while len(open_):
        same = text[left[open_] + step] == text[right[open_] + step]
        new[open_[~same]] = True
        open_ = open_[same]
        open_ = open_[length[left[open_]] > step]
        step += 1
    names = np.zeros(len(text), np.int64)
    names[order] = np.concatenate(([0], np.cumsum(new)))
    return names[leftmost]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` sorted by their first ``depth`` letters at least.

    ``text`` holds small numbers and ends with a 0 that occurs nowhere else.
    The strings between leftmost suffixes get names, and the string of names
    is sorted in turn: names of neighbours are joined pair by pair, which
    doubles what a name stands for, until all differ or reach ``depth``.
    """
    sorting = _Induction(text)
    leftmost = sorting.leftmost
    if len(leftmost) > 1:
        _, smaller = sorting.induce(leftmost)
        smaller = np.concatenate(smaller)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        names = _names(text, leftmost, smaller[is_leftmost[smaller]])
        reach = 1
        while reach < depth and (top := int(names.max()) + 1) < len(names):
            pairs = names * (top + 1)
            pairs[:-reach] += names[reach:] + 1
            names = np.unique(pairs, return_inverse=True)[1]
            reach *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    larger, smaller = sorting.induce(leftmost)
    return np.concatenate([[len(text) - 1], *(part for pair in zip(larger, smaller) for part in pair)])


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, how many letters its suffix shares with the one sorted before it.

    Counted up to ``most`` at least, by comparing hashes of halving widths.
    """
    widths = [1 << i for i in range(most.bit_length())]
    padded = np.concatenate((text, np.zeros(2 * widths[-1], text.dtype)))
    grams = gram_hashes(padded, widths)
    before = np.empty(len(text), np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = len(text)
    here = np.arange(len(text))
    shared = np.zeros(len(text), np.int64)
    for width in reversed(widths):
        shared += width * (grams[width][here + shared] == grams[width][before + shared])
    return shared
