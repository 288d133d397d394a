"""Hashes of all word n-grams of a text, computed over its bytes at once."""

from __future__ import annotations

import numpy as np

from chirpwork.functions.common import ship_with_tasks

BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Hashes the word n-grams of one text after another."""

    def __init__(self, words: int):
        self.words = words
        self.power = self.inverse = np.zeros(0, np.uint64)

    def hashes(self, text: str) -> np.ndarray:
        """The distinct n-gram hashes; a text with fewer words is one n-gram.

        An n-gram's hash is a polynomial in the bytes of its words, joined by
        single spaces.  Prefix sums give it for every start at once.
        """
        data = np.frombuffer(b" ".join(text.encode("utf-8", "replace").split()), np.uint8)
        if len(data) >= len(self.power):
            self.power = powers(BASE, 2 * len(data) + 1024)
            self.inverse = powers(pow(BASE, -1, 2**64), 2 * len(data) + 1024)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[: len(data)], out=sums[1:])
        spaces = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], spaces + 1))
        ends = np.concatenate((spaces, [len(data)]))
        n = max(1, len(starts) - self.words + 1)
        starts, ends = starts[:n], ends[-n:]
        return np.unique(mixed((sums[ends] - sums[starts]) * self.inverse[starts]))


ship_with_tasks(__name__)
