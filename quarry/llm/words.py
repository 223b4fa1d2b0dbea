"""Words of a text as bytes, and hashes of them as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII letters in lower case, digits and everything beyond ASCII; the rest parts words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words; only ASCII letters change case."""
    return text.translate(_WORD_BYTES).split()


class WordHashes(dict):
    """64-bit hashes of words, computed once per word. It starts anew when it
    holds ``limit`` words, so its memory is bounded."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : i + n])
    return out
