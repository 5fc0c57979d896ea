"""Sets of word n-grams as 64-bit hashes, computed for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.frames import SPACES

_random = np.random.default_rng(2024)
#: A random number for every byte, the same for a letter A-Z in either case.
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
SPACE = np.isin(np.arange(256), list(SPACES.encode()))
BASE = 0x9E3779B97F4A7C15
FACTORS = _random.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
PART = 1 << 19  # bytes of text hashed at a time


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, PART), powers(pow(BASE, -1, 1 << 64), PART)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of some texts, and where the words of each text begin and end.

    A word's hash is the difference of two prefix sums, moved back to the word's beginning.
    """
    n = len(data)
    up, down = (_UP, _DOWN) if n <= PART else (powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n))
    space = SPACE[data]
    left, right = np.ones(n + 1, bool), np.ones(n + 1, bool)
    left[1:], right[:-2] = space, space[1:]
    left[bounds] = True
    right[bounds[1:] - 1] = True
    begin, end = np.flatnonzero(~space & left[:n]), np.flatnonzero(~space & right[:n])
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[data] * up[:n], out=sums[1:])
    return mixed((sums[end + 1] - sums[begin]) * down[begin]), np.searchsorted(begin, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the bounds of each text's; short texts are one run."""
    counts = np.diff(bounds)
    padded = np.append(words, np.zeros(width, np.uint64))
    runs = sum((padded[i:i + len(words)] * FACTORS[i] for i in range(width)), np.zeros(len(words), np.uint64))
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        some = words[bounds[text]:bounds[text + 1]]
        runs[bounds[text]] = (some * FACTORS[:len(some)]).sum(dtype=np.uint64) + np.uint64(len(some))
    held = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    inner = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    return mixed(runs[inner < np.repeat(held, counts)]), np.concatenate([[0], np.cumsum(held)])


def shingled(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the place of the first, all their shingles, and the bounds of each text's.

    Repeated shingles of a text are still there.  A null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, first = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + PART, "right")) - 1)
        part = data[at[first]:at[last]]
        # Texts without a byte have no words and would share their bounds with the next.
        full = np.flatnonzero(np.diff(at[first:last + 1]))
        held = np.zeros(last - first, np.int64)
        found = np.zeros(0, np.uint64)
        if len(full):
            bounds = np.append(at[first:last][full], at[last]) - at[first]
            found, ends = shingles(*word_hashes(part, bounds), width)
            held[full] = np.diff(ends)
        yield first, found, np.concatenate([[0], np.cumsum(held)])
        first = last
