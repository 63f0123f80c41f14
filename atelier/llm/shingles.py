"""Hashed word shingles of texts, computed for many texts at once."""

from functools import lru_cache

import numpy as np

from atelier.llm.batches import spans_by_size

SLICE_BYTES = 250_000
_BLANKS = [9, 10, 11, 12, 13, 32]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _bytes(fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, with ``fold`` capital letters like small ones, and which bytes are blanks."""
    values = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values, np.isin(np.arange(256), _BLANKS)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C13
    up = np.full(n, base, dtype=np.uint64)
    down = np.full(n, pow(base, -1, 2 ** 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[bytes], fold: bool = True) -> list[np.ndarray]:
    """Hashes of the words of each text: runs without blanks, with ``fold`` A-Z read as a-z."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    values, blank = _bytes(fold)
    up, down = _powers(max(SLICE_BYTES + 2, 1 << len(data).bit_length()))
    outside = blank[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up[:len(data)])])
    words = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    at = np.searchsorted(starts, borders)
    return [words[a:b] for a, b in zip(at, at[1:], strict=False)]


def shingle_sets(texts: list[bytes], words: int = 5):
    """The sorted distinct hashes of each text's runs of ``words`` words, one text after another.

    A shorter text has its whole word sequence as its only shingle; one without words has none.
    """
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for start, end in spans_by_size([len(t) for t in texts], SLICE_BYTES):
        for own in word_hashes(texts[start:end]):
            size = min(words, len(own))
            n = len(own) - size + 1 if size else 0
            total = np.full(n, size, dtype=np.uint64)
            for i in range(size):
                total += own[i:i + n] * factors[i]
            yield np.unique(mixed(total))
