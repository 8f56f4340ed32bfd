"""A compressed full-text index over words: backward search in the transform kept as a wavelet tree."""

from __future__ import annotations

import numpy as np

#: The bits below each place in a 64-bit word.
BELOW = np.array([(1 << place) - 1 for place in range(64)], np.uint64)


class WaveletTree:
    """The symbols of a text, one packed bit vector for each of their bits, most significant first."""

    def __init__(self, symbols: np.ndarray, distinct: int):
        self.levels = []
        self.bits = max(1, int(distinct - 1).bit_length())
        for level in reversed(range(self.bits)):
            ones = (symbols >> level) & 1 == 1
            packed = np.packbits(np.concatenate((ones, np.zeros(64 + -len(ones) % 64, bool))), bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((level, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        every = np.arange(distinct)
        self.origin = self._descend(every, np.zeros(distinct, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word = places >> 6
            ones = before[word] + np.bitwise_count(packed[word] & BELOW[places & 63])
            places = np.where(symbols & (1 << level), zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place; ``places`` may have several rows."""
        return self._descend(symbols, places) - self.origin[symbols]


class FMIndex:
    """Index of passages given as sequences of numbers from 1, each standing for ``weights`` copies.

    Suffixes are sorted by their first ``depth`` words, which is as far as searches may reach.
    """

    def __init__(self, passages: list[list[int]], weights: list[int], depth: int):
        lengths = np.array([len(passage) + 1 for passage in passages])
        self.starts = np.cumsum(lengths) - lengths
        self.lengths, self.weights = lengths - 1, np.array(weights)
        self.text = np.fromiter((word for passage in passages for word in (*passage, 0)), np.int64, int(lengths.sum()))
        distinct = int(self.text.max()) + 1
        order = self._sorted_suffixes(depth)
        self.tree = WaveletTree(self.text[order - 1], distinct)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=distinct))))[:-1]
        self.copies = np.concatenate(([0], np.cumsum(np.repeat(weights, lengths)[order])))

    def _sorted_suffixes(self, depth: int) -> np.ndarray:
        size, reach, ranks = len(self.text), 1, self.text
        order = np.argsort(ranks, kind="stable")
        while reach < depth:
            pairs = ranks * (size + 1)
            pairs[:-reach] += ranks[reach:] + 1
            order = np.argsort(pairs)
            placed = pairs[order]
            ranks = np.empty(size, np.int64)
            ranks[order] = np.concatenate(([0], np.cumsum(placed[1:] != placed[:-1])))
            reach *= 2
            if ranks[order[-1]] == size - 1:
                break
        return order

    def repeated_windows(self, window: int) -> list[np.ndarray]:
        """For each passage which of its ``window``-word sequences occur twice or more, copies counted.

        A passage with copies of its own repeats as a whole. All others stream through the
        index side by side. From its last word each extends a
        match backwards for as long as two copies of it exist: the length reached is the
        matching statistic of that end. A match as long as a window settles all windows in it.
        A match that breaks off shows that no window around the break and its end repeats, so
        the next search starts after the break.
        """
        count = self.lengths - window + 1
        found = np.zeros((len(self.lengths), int(count.max(initial=0)) + 1), np.int8)
        copied = (self.weights > 1) & (count > 0)
        found[copied, 0] = 1
        found[copied, count[copied]] = -1
        lane = np.flatnonzero((count > 0) & ~copied)
        ends = self.lengths[lane] - 1
        stops, at, limits = np.zeros_like(ends), ends.copy(), count[lane] - 1
        everything = np.array([[0], [len(self.text)]])
        span, whole = np.repeat(everything, len(lane), axis=1), np.ones(len(lane), bool)
        while len(lane):
            words = self.text[self.starts[lane] + at]
            span = self.first[words] + self.tree.rank(words, span)
            copies = self.copies[span]
            repeated = copies[1] - copies[0] >= 2
            over = ~repeated | (at == stops)
            k = np.flatnonzero(over)
            if len(k):
                begins = at[k] + ~repeated[k]
                hits = ends[k] - begins + 1 >= window
                rows = lane[k][hits]
                found[rows, begins[hits]] += 1
                found[rows, ends[k][hits] - window + 2] -= 1
                # The first search covers the passage from its end; later ones take the other windows from the left.
                limits[k] = np.where(whole[k], np.minimum(begins - 1, limits[k] - ~hits), limits[k])
                following = np.where(whole[k], 0, np.where(repeated[k], stops[k] + 1, at[k] + 1))
                whole[k] = False
                stops[k], ends[k] = following, following + window - 1
                span[:, k] = everything
            at = np.where(over, ends, at - 1)
            going = ~over | (stops <= limits)
            if not going.all():
                lane, ends, stops, at, limits, whole = (x[going] for x in (lane, ends, stops, at, limits, whole))
                span = span[:, going]
        return [row[:n] > 0 for row, n in zip(np.cumsum(found, axis=1), np.maximum(count, 0))]
