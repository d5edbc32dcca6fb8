"""Words of a text as an array of 64-bit hashes, without a Python step for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STRETCH = 1 << 20  # bytes hashed at a time; a stretch ends between words

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes the words between separator bytes, with the letters A-Z in lower case."""

    def __init__(self, separators: bytes) -> None:
        byte = np.arange(256)
        lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        self.value = mixed((lower + 1).astype(np.uint64) * _ODD) | np.uint64(1)
        self.value[list(separators)] = 0
        self._grow(1 << 12)

    def _grow(self, size: int) -> None:
        """Powers of an odd number and of its inverse: words hash alike wherever they stand."""
        self.power = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, _ODD))))
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        self.inverse = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, inverse))))

    def _stretches(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For stretches of whole words: the running sum of byte hashes, word starts and ends."""
        data, at = np.frombuffer(text.encode("utf-8"), np.uint8), 0
        while at < len(data):
            end = min(len(data), at + STRETCH)
            while end < len(data) and self.value[data[end]]:
                end += 1
            if end - at >= len(self.power):
                self._grow(2 * (end - at))
            values = self.value[data[at:end]]
            inside = np.zeros(len(values) + 2, np.int8)
            inside[1:-1] = values != 0
            edges = np.diff(inside)
            total = np.concatenate(([np.uint64(0)], np.cumsum(values * self.power[: len(values)])))
            yield total, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            at = end

    def __call__(self, text: str) -> np.ndarray:
        """The hash of each word, in order."""
        found = [mixed((total[ends] - total[starts]) * self.inverse[starts]) for total, starts, ends in self._stretches(text)]
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def beginnings(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every beginning of every word, one for each of its bytes, and the places
        in that array where the words end. A whole word hashes differently from the same
        letters at the start of a longer one."""
        found, last, before = [], [], 0
        for total, starts, ends in self._stretches(text):
            lengths = ends - starts
            word_ends = np.cumsum(lengths)
            start = np.repeat(starts, lengths)
            byte = np.arange(len(start)) - np.repeat(word_ends - lengths, lengths) + start
            hashes = (total[byte + 1] - total[start]) * self.inverse[start]
            hashes[word_ends - 1] ^= _ODD
            found.append(mixed(hashes))
            last.append(before + word_ends - 1)
            before += len(start)
        return (np.concatenate(found), np.concatenate(last)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
