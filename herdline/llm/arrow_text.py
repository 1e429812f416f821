"""Shared helpers for Arrow functions over text: bounded slices and word hashes.

A word is a maximal run of bytes that aren't separators. Words are hashed for
a whole slice of texts at once with numpy, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

#: ASCII white space: space and the bytes 0x09 to 0x0D.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: White space and ASCII punctuation, for matching that ignores punctuation.
WHITE_SPACE_AND_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_LETTER_CODES = np.random.default_rng(20231).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_column(docs: DataFrame, column: str = "text"):
    """The text with null taken as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts hold about ``limit`` bytes; a longer text is alone in its slice."""
    lengths = pc.binary_length(batch.column(column).cast(pa.large_binary())).fill_null(0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def keep_rows(docs: DataFrame, make_test: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` passes; null counts as the empty text.

    ``make_test`` runs once in each task and returns a function from texts to
    whether they pass. Texts pass through in place, without a shuffle.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            yield batch.filter(pa.array(test(batch.column("text").fill_null("").to_pylist()), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = [_powers(1 << 16, _BASE), _powers(1 << 16, pow(_BASE, -1, 2**64))]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each text's offsets into them (one more than texts)."""
    texts = pa.array(texts).fill_null("").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if not raw.size:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[raw]
    first = np.ones(raw.size + 1, bool)  # a text's first byte starts a word even after another text's word
    first[1:] = ~np.append(inside[:-1], False)
    first[at] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = np.ones(raw.size, bool)
    last[:-1] = ~inside[1:]
    last[at[1:][at[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    hashes = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):  # a stretch of words that fits the tables of powers, or one longer word
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + (1 << 16), side="right")))
        size = int(ends[stop - 1] - starts[k])
        up, down = _TABLES if size <= 1 << 16 else (_powers(size, _BASE), _TABLES[1])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_LETTER_CODES[_LOWER[raw[starts[k] : ends[stop - 1]]]] * up[:size], out=sums[1:])
        begin = starts[k:stop] - starts[k]
        hashes[k:stop] = (sums[ends[k:stop] - starts[k]] - sums[begin]) * down[begin]
        k = stop
    return mix(hashes), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; a shorter sequence is one run as a whole."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k])
    return out
