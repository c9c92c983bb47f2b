"""Words, word hashes and word windows of Arrow text batches, computed with NumPy.

A word is a run of bytes that are not separators.  Words get a 64-bit
polynomial hash of their bytes, windows a 64-bit polynomial hash of their
words, so a whole batch is handled by a few array operations.  Batches are cut
into blocks of about ``BLOCK_BYTES`` (always whole texts), which bounds the
memory of a task; a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def salted(x: np.ndarray, salt: int) -> np.ndarray:
    """A hash of ``x`` that differs for every ``salt``."""
    return mix(x + _U((salt + 1) * _MULTIPLIER % (1 << 64)))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for positions below ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, _MULTIPLIER, _U)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps = np.full(size, _INVERSE, _U)
        steps[0] = 1
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair; equal sequences get equal hashes."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class Separators(NamedTuple):
    """Which bytes separate words, and what each byte counts as."""

    is_separator: np.ndarray
    value: np.ndarray


def _separators(is_separator, fold_case: bool) -> Separators:
    value = _BYTE_VALUES.copy()
    if fold_case:
        value[65:91] = value[97:123]
    return Separators(np.array([is_separator(b) for b in range(256)]), value)


def _is_space(byte: int) -> bool:
    return byte == 32 or 9 <= byte <= 13


#: Words are runs without ASCII white space, taken as they are.
PLAIN = _separators(_is_space, fold_case=False)
#: The same words with A-Z read as a-z.
LOWER = _separators(_is_space, fold_case=True)
#: Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
NORMAL = _separators(lambda b: b < 128 and not chr(b).isalnum(), fold_case=True)
#: Lines: runs without a line feed.
LINES = _separators(lambda b: b == 10, fold_case=False)


class Words(NamedTuple):
    """The words of a block of texts; byte positions count from the start of the block."""

    data: np.ndarray
    offsets: np.ndarray  # byte offset of each text, and of the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # number of each text's first word, and of the end

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def runs(data: np.ndarray, offsets: np.ndarray, kind: Separators) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separators; no run crosses a text's end."""
    inside = ~kind.is_separator[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    return starts, np.flatnonzero(inside & ~after[1:]) + 1


def words_of(data: np.ndarray, offsets: np.ndarray, kind: Separators) -> Words:
    """Find and hash the words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    starts, ends = runs(data, offsets, kind)
    hashes = span_hashes(kind.value[data], starts, ends)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first row, end row, bytes and text offsets.

    Null texts are empty ones.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    all_offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    all_offsets = all_offsets.astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(all_offsets, all_offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        low, high = all_offsets[row], all_offsets[end]
        yield row, end, data[low:high], all_offsets[row : end + 1] - low
        row = end


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which a window of ``size`` words fits into its text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    total = int(counts.sum())
    skipped = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + skipped


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every window of ``size`` words.

    A shorter text that has words gives one window of all its words.
    """
    at = window_starts(words.first, size)
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    starts = np.concatenate([at, words.first[short]])
    ends = np.concatenate([at + size, words.first[short + 1]])
    text = np.searchsorted(words.first, starts, side="right") - 1
    return text, span_hashes(words.hashes, starts, ends)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return x.view(np.int64)


def list_array(values: np.ndarray, first: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """``values`` cut at the offsets ``first`` into one list per row."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))
