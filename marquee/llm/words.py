"""Words, lines and shingles of whole texts as numpy arrays.

Texts are UTF-8 bytes. They are joined into buffers of about half a megabyte, and all
texts of a buffer are handled by the same array operations, so a million short
texts cost no more than a few long ones. A text longer than a buffer gets a
buffer of its own. Words are runs of anything but the six ASCII spaces.

Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BUFFER_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 0) -> np.ndarray:
    """``n`` fixed odd numbers that look random."""
    return mix(np.arange(start + 1, start + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE = seeds(256)
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13
_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        if n > 4 * BUFFER_BYTES:
            return tuple(_power_table(b, n) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        _powers = tuple(_power_table(b, 2 * n) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class Texts:
    """One buffer of texts with the place of every word."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, self.n)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        edges = np.flatnonzero(np.diff(_SPACE[self.raw], prepend=True))
        self.word_starts, self.word_ends = edges[::2], edges[1::2]
        self.first_word = np.searchsorted(self.word_starts, np.append(self.starts, len(self.raw)))
        self.n_words = np.diff(self.first_word)
        self.word_text = np.repeat(np.arange(self.n), self.n_words)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, any_case: bool = False) -> np.ndarray:
        """Hash of the bytes of each span; with ``any_case``, A-Z count as a-z."""
        size = len(self.raw)
        powers, inverses = _powers_up_to(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((_BYTE_ANY_CASE if any_case else _BYTE)[self.raw] * powers[:size], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, any_case: bool = False) -> np.ndarray:
        return self.hash_spans(self.word_starts, self.word_ends, any_case)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of ``flags``, one for each byte, over every text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.ends] - sums[self.starts]

    def per_text_of_words(self, flags: np.ndarray) -> np.ndarray:
        """Sum of ``flags``, one for each word, over every text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.first_word])


def buffers(texts: Iterable[bytes | None]) -> Iterator[Texts]:
    """All texts in order, in buffers; a null text counts as an empty one."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1]) + 1
        if size >= BUFFER_BYTES:
            yield Texts(held)
            held, size = [], 0
    if held:
        yield Texts(held)


def shingles(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within one text, and the place of its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(seeds(width, start=1000)):
        total += words[k:k + n] * factor
    at = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(again)) if len(again) else np.zeros(len(keys), bool)
