"""An FM-index over word sequences, searched for many patterns at a time."""

from __future__ import annotations

import numpy as np

from fleetcast.llm.word_arrays import mix, window_hashes


class WaveletMatrix:
    """Counts of any symbol before any place, in one packed bit row per binary digit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = max(1, int(largest).bit_length())
        self.size = len(symbols)
        self.rows, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = ((symbols >> level) & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64 + 64, dtype=bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.rows.append((packed, before))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        # Where each symbol's run starts after the last level.
        self.starts = self._descend(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for (packed, before), zeros, level in zip(self.rows, self.zeros, reversed(range(self.levels))):
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> level) & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._descend(symbols, places) - self.starts[symbols]


class PassageIndex:
    """FM-index of passages: sequences of 64-bit word hashes, each with a number.

    Separators between passages sort before all words and in passage order, so
    no match runs from one passage into the next.
    """

    def __init__(self, passages: list[np.ndarray], numbers: np.ndarray, window: int):
        self.window = window
        self.lengths = np.array([len(p) for p in passages], dtype=np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths + 1)[:-1]])
        separators = self.begins + self.lengths
        text = np.zeros(int(separators[-1]) + 1, dtype=np.uint64)
        is_word = np.ones(len(text), dtype=bool)
        is_word[separators] = False
        text[is_word] = np.concatenate(passages)
        vocabulary, coded = np.unique(text[is_word], return_inverse=True)
        self.symbols = np.zeros(len(text), dtype=np.int64)  # 0: separator
        self.symbols[is_word] = coded + 1
        order = self._suffixes(np.where(is_word, self.symbols + len(passages), np.cumsum(~is_word) - 1))
        self.numbers = np.repeat(numbers, self.lengths + 1)[order]
        self.wavelet = WaveletMatrix(self.symbols[order - 1], len(vocabulary))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=len(vocabulary) + 1))[:-1]])
        # Suffixes that share their first window - 1 words lie side by side: the first and end of each such run.
        text[~is_word] = mix(np.arange(len(passages), dtype=np.uint64) + np.uint64(1))
        heads = window_hashes(text, window - 1)
        heads = np.concatenate([heads, mix(np.arange(len(text) - len(heads), dtype=np.uint64))])[order]
        new = np.concatenate([[True], heads[1:] != heads[:-1]])
        firsts = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        self.run_first, self.run_end = firsts[run], np.append(firsts[1:], len(text))[run]

    @staticmethod
    def _suffixes(ranks: np.ndarray) -> np.ndarray:
        """The suffix array, by sorting on twice as many symbols each time."""
        size, width = len(ranks), 1
        order = np.argsort(ranks, kind="stable")
        ranks = np.unique(ranks, return_inverse=True)[1]
        while ranks.max() < size - 1:
            following = np.zeros(size, dtype=np.int64)
            following[:-width] = ranks[width:] + 1
            keys = ranks * (size + 1) + following
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(size, dtype=np.int64)
            ranks[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0]))
            width *= 2
        return order

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals after putting a word before each pattern."""
        smaller = self.smaller[words]
        return smaller + self.wavelet.count(words, low), smaller + self.wavelet.count(words, high)

    def least_numbers(self) -> list[np.ndarray]:
        """For every window of each passage, the least number of a passage that holds the window.

        All passages are streamed against the index side by side, from their last word to
        their first. A passage is itself indexed, so its intervals are never empty. Once a
        match is as long as the window, its last word is let go before the next is added.
        """
        counts = self.lengths - self.window + 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        lows, highs = np.zeros(offsets[-1], dtype=np.int64), np.zeros(offsets[-1], dtype=np.int64)
        live = np.argsort(-self.lengths, kind="stable")
        low, high = np.zeros(len(live), dtype=np.int64), np.full(len(live), len(self.symbols), dtype=np.int64)
        for step in range(int(self.lengths.max())):
            n = int(np.searchsorted(-self.lengths[live], -step, side="left"))
            live, low, high = live[:n], low[:n], high[:n]
            if step >= self.window:
                low, high = self.run_first[low], self.run_end[low]
            at = self.lengths[live] - 1 - step
            low, high = self.extend(self.symbols[self.begins[live] + at], low, high)
            if step >= self.window - 1:
                lows[offsets[live] + at], highs[offsets[live] + at] = low, high
        # Windows with equal words have the same interval; different ones do not overlap.
        first, place = np.unique(lows, return_inverse=True)
        ends = np.zeros(len(first), dtype=np.int64)
        ends[place] = highs
        least = np.minimum.reduceat(np.append(self.numbers, np.iinfo(np.int64).max), np.column_stack([first, ends]).ravel())[::2]
        return np.split(least[place], offsets[1:-1])
