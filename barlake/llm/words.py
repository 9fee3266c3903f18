"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the ASCII controls tab to
carriage return.  Arrow splits a batch of texts and numbers its distinct words, so
work on the spelling of a word (hashing, measuring, encoding) is done once per
distinct word and spread over the texts by numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer text is handled alone.  Python workers keep much of the
# memory that a slice took, over ten times its size, for as long as they live.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Text i holds the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that a slice's texts stay near ``max_bytes``; yields slice and texts (null: empty)."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            limit = max_bytes + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            # A copy, since some Arrow functions misread arrays that start within a buffer.
            part = texts.take(pa.array(np.arange(start, stop)))
            part = pc.fill_null(part.cast(pa.large_string()), "")
            yield batch.slice(start, stop - start), part
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Words of each text, in order."""
    lists = pc.ascii_split_whitespace(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    bounds = bounds - bounds[0]
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    vocabulary = encoded.dictionary
    # Texts that start or end with white space, or are empty, give empty strings.
    real = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False) > 0
    if len(codes) and not real.all():
        kept = real[codes]
        bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
        codes = codes[kept]
    return Words(codes, bounds, vocabulary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_numbers(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its text in the slice."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
