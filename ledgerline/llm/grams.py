"""Hashes of words and word n-grams, by array operations over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """64-bit hashes of the words of texts. Words are what ASCII white space and control characters separate.

    A word's hash is the difference of two running sums over the bytes of all texts, so no step goes word by word.
    """

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and where those of each text begin (with the end of the last)."""
        data = np.frombuffer(b" " + b" ".join(contents) + b" ", np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = _powers(MULTIPLIER, len(data)), _powers(pow(MULTIPLIER, -1, 1 << 64), len(data))
        edges = np.flatnonzero(np.diff(data > 32))
        starts, ends = edges[::2] + 1, edges[1::2]
        sums = np.cumsum(data * self.up[:len(data)], dtype=np.uint64)
        words = mixed((sums[ends] - sums[starts - 1]) * self.down[starts])
        return words, np.searchsorted(starts, np.cumsum([1] + [len(c) + 1 for c in contents]))


def word_grams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-grams within each text, and their bounds. A text with fewer words has one gram of all of them."""
    count = np.diff(first)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    place, length = np.arange(len(words)) - np.repeat(first[:-1], count), np.repeat(count, count)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        grams += np.where(place + k < length, padded[k:k + len(words)], np.uint64(0)) * np.uint64(pow(MULTIPLIER, k + 1, 1 << 64))
    whole = (place == 0) | (place + n <= length)
    return mixed(grams[whole]), np.concatenate([[0], np.cumsum(whole)])[first]


def batches_of(texts: list[bytes], size_of_batch: int = 500_000) -> Iterator[slice]:
    """Slices of ``texts`` with about so many bytes each."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= size_of_batch:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
