"""64-bit hashes of words, shingles and character runs, for whole Arrow columns.

A word's hash is a polynomial over its bytes modulo 2**64, so one running sum
over the text gives the hashes of all words, or of all runs of bytes.  Equal
words get equal hashes on every machine and in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C13)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PADDING = np.uint64(0xA0761D6478BD642F)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
# The bytes that separate words: space and the controls 9 to 13.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


VALUES = {fold: _byte_values(fold) for fold in (False, True)}
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True
_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, name: str, length: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < length:
        factors = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if length <= BLOCK_BYTES + 1:
            _powers[name] = table
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and each row's offset; null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """The hash of ``data[start:end]`` for ascending, possibly overlapping runs."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")), done + 1)
        block = data[base : ends[upto - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(VALUES[fold_case][block] * _power_table(BASE, "power", len(block))[: len(block)], out=sums[1:])
        first, last = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = mix((sums[last] - sums[first]) * _power_table(BASE_INVERSE, "inverse", len(block))[first])
        done = upto
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the words' offsets by row."""
    inside = ~IS_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the words' offsets by row."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    return run_hashes(data, starts, ends, fold_case), rows


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and the runs' offsets by row.

    A row with fewer words has one run, of all of them; a row without words
    has none.
    """
    counts = np.diff(rows)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], runs)
    end = np.repeat(rows[1:], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    for _ in range(width):
        out = out * FACTOR + np.where(at < end, words[np.minimum(at, len(words) - 1)], PADDING)
        at = at + 1
    return mix(out), offsets


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark holds."""
    return values.view(np.int64)
