"""Find stretches of words that repeat with a period, and collapse them to one period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
PIECE = 1 << 20  # bytes of text that are searched at once; a longer text is a piece of its own
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))


def hashed_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes; equal pairs get equal ones."""
    mixed = (first * ODD) ^ (second + (first >> np.uint64(29)))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their beginnings on."""
    n, done, size = min(len(a), len(b)), 0, 64
    while done < n:
        same = a[done:min(done + size, n)] == b[done:min(done + size, n)]
        if not same.all():
            return done + int(same.argmin())
        done, size = done + size, size * 2
    return n


def catches(blocks: np.ndarray, size: int, in_a_row: int) -> Iterator[tuple[int, int]]:
    """(place, distance) where catchers of one size begin to see their blocks again.

    ``blocks`` holds the hash of the ``size`` words from each place on.  Every completed block
    at a multiple of ``size`` has a catcher.  It compares its block with the last ``size``
    words as words are appended, from ``2 * size - 1`` words after the block's own end to
    ``4 * size - 2`` after it; so every distance is the business of one size only.  A row of
    the table below is a catcher, a column is the next word appended: the catchers of a size
    advance together.  Only blocks that match at one distance ``in_a_row`` times count, and of
    each such series the first.
    """
    ahead = np.concatenate([blocks[2 * size - 1:], np.zeros(4 * size, np.uint64)])
    own = blocks[::size]
    watched = np.lib.stride_tricks.sliding_window_view(ahead, 2 * size)[::size][:len(own)]
    caught = watched == own[:len(watched), None]
    rows = len(caught) - in_a_row + 1
    if rows <= 0:
        return
    series = caught[:rows].copy()
    for k in range(1, in_a_row):
        series &= caught[k:k + rows]
    series[1:] &= ~series[:-1].copy()
    row, column = np.nonzero(series)
    order = np.lexsort((row, column))
    yield from zip((row[order] * size).tolist(), (column[order] + 2 * size - 1).tolist(), strict=True)


def find_runs(words: np.ndarray, longest: int, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs in a sequence of word numbers, in order.

    A run is a stretch with smallest period ``period`` that no neighbouring word extends, of
    ``min_length`` words and ``min_periods`` periods at least.  None is longer than ``longest``.
    A catch fixes a distance at which words recur.  Comparing the words before and after it
    shows the squares at this distance, which overlap and merge into one stretch.  Hashes only
    propose: the words themselves decide.
    """
    size, blocks = 1, hashed_pair(words.astype(np.uint64), words.astype(np.uint64))
    home = np.full(len(words), -1, np.int64)  # the run found last around each word
    runs: dict[tuple[int, int], int] = {}
    known: list[tuple[int, int]] = []
    while (2 * size - 1) * min_periods <= longest:
        repeated = min(max(min_length, min_periods * d) - d for d in range(2 * size - 1, min(4 * size - 1, 2 * size + min_length)))
        for at, period in catches(blocks, size, max(1, (repeated + 1) // size - 1)):
            if home[at] >= 0:
                end, shorter = known[home[at]]
                if at + period + size <= end and period % shorter == 0:
                    continue  # a multiple of a period that is known
            start = at - agreement(words[:at][::-1], words[:at + period][::-1])
            end = at + period + agreement(words[at:], words[at + period:])
            if end - start >= max(min_length, min_periods * period) and (start, end) not in runs:
                runs[start, end] = period
                home[start:end] = len(known)
                known.append((end, period))
        blocks = hashed_pair(blocks[:-size], blocks[size:])
        size *= 2
    return sorted((start, period, end - start) for (start, end), period in runs.items())


def search(texts: pa.Array, min_length: int, min_periods: int) -> pa.Array:
    """The runs and the collapsed text of some texts, which are searched as one sequence."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, ""), BLANKS)
    words = parts.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    # A number of its own stands after each text, so that nothing repeats across texts.
    numbers = np.zeros(len(words) + len(texts), np.int64)
    numbers[np.cumsum(counts) + np.arange(len(texts))] = -1 - np.arange(len(texts))
    places = np.arange(len(words)) + text
    numbers[places] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)

    runs = find_runs(numbers, int(counts.max(initial=0)), min_length, min_periods)
    kept = np.ones(len(numbers), bool)
    for start, period, length in runs:
        kept[start + period:start + length] = False
    kept = kept[places]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(texts)))]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(bounds, words.filter(pa.array(kept))), " ")

    start, period, length = np.array(runs, np.int64).reshape(-1, 3).T
    owner = np.searchsorted(first + np.arange(len(texts)), start, side="right") - 1
    fields = [pa.array(start - (first[owner] + owner)), pa.array(period), pa.array(length)]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
    found = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "period", "length"]))
    return pa.StructArray.from_arrays([found.cast(RUNS), collapsed], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic stretches of each whole text, and ``collapsed``, the text without repeats.

    Words are what blanks and \\t \\n \\v \\f \\r separate, numbered from 0.  ``runs`` is an array of
    (start, period, length) in order: stretches of at least ``min_length`` words and
    ``min_periods`` (2 or more) times their smallest period, as long as they can be.  A word is
    dropped if any run holds it after its first period; the words left are joined by one blank.

    A null or empty text has no runs and collapses to the empty text.  Every row is searched by
    itself, repeated rows too.  Columns of ``docs`` named runs or collapsed are replaced.  An
    empty table gives an empty table.
    """
    if min_periods < 2:
        raise ValueError("a run holds its period at least twice")

    def found(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // PIECE)) + 1
        bounds = [0, *cuts.tolist(), len(texts)]
        pieces = [search(texts[a:b], min_length, min_periods) for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.concat_arrays(pieces)

    kind = "struct<runs: array<struct<start: long, period: long, length: long>>, collapsed: string>"
    rows = docs.drop("runs", "collapsed").withColumn("__found", F.arrow_udf(found, kind)(F.col(text)))
    return rows.select("*", "__found.runs", "__found.collapsed").drop("__found")
