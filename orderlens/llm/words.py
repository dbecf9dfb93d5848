"""Words and word hashes of a batch of texts, as flat numpy arrays.

A word is a run of characters other than space and the control characters
tab to carriage return.  Texts arrive as Arrow arrays; every distinct word of
a batch is looked at once and occurrences are 32-bit codes into that list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless one text alone is longer.
PORTION = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as positions in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null or blank text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = offsets - offsets[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(codes, starts, coded.dictionary)


def portions(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PORTION
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most ``most`` bytes in ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            passed = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, passed + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i], starts[i] + 1, ...``, ``sizes[i]`` of them, for each ``i`` in turn."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    if not len(strings):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def row_of(starts: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def distinct_by_row(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, with each row's new start."""
    values = values.copy()
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[begin:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[starts[:-1][np.diff(starts) > 0]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[starts]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``width`` words, sorted, with each text's start among them.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(words.starts)
    word_hashes = hashes(words.vocabulary)[words.codes]
    rolled = np.zeros(len(word_hashes), np.uint64)
    for i in range(width):
        rolled[: len(rolled) - i] = mix(rolled[: len(rolled) - i] * MIX + word_hashes[i:])
    place = np.arange(len(rolled)) - np.repeat(words.starts[:-1], counts)
    first = place <= np.repeat(np.maximum(counts - width, 0), counts)
    for row in np.flatnonzero((counts > 0) & (counts < width)).tolist():
        whole = np.full(1, counts[row], np.uint64)
        for value in word_hashes[words.starts[row] : words.starts[row + 1]]:
            whole = mix(whole * MIX + value)
        rolled[words.starts[row]] = whole[0]
    return distinct_by_row(rolled[first], np.concatenate([[0], np.cumsum(first)])[words.starts])
