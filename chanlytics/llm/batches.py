"""Numpy views of Arrow text batches: bytes, words and rolling codes.

Texts are handled as UTF-8 bytes with offsets, so whole batches are cut into
words and hashed by a few vector operations instead of per-text Python work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
ROLL_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Values coded at once: each needs some forty bytes meanwhile.
BLOCK = 1 << 18


def inverse(odd: np.uint64) -> np.uint64:
    """Inverse of an odd number modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; kept for the next call, as batches are of like size."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        known.flags.writeable = False
        if count <= 1 << 23:
            _POWERS[int(base)] = known
    return known[:count]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    z = codes ^ (codes >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def portions(batch: pa.RecordBatch, text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes`` of text, so memory stays bounded.

    A row is never cut; one longer text makes a portion of its own.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(lengths, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every run of marked bytes; runs end where a text ends."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.append(inside, False)
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = starts[(starts > 0) & (starts < len(begins))]
    begins[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word; words end at white space and at text ends."""
    return runs((data != 32) & ((data - np.uint8(9)) > 4), starts)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; other letters stay."""
    return np.where((data >= 65) & (data <= 90), data | np.uint8(32), data)


class Spans:
    """Codes of spans of one array, prepared once for any number of spans."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        # values count from one, so that a leading zero changes the code
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(WORD_BASE, len(data)), out=self.sums[1:])
        self.shifts = powers(inverse(WORD_BASE), len(data) + 1)

    def codes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.shifts[begins])


def span_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of the values of each span, equal for equal values wherever they stand.

    Spans come in the order of their begins; they may overlap or be empty.
    """
    codes = np.zeros(len(begins), np.uint64)
    edges = np.append(np.searchsorted(begins, np.arange(0, max(len(data), 1), BLOCK)), len(begins))
    for start, stop in zip(edges[:-1], edges[1:]):
        if stop > start:
            first, last = begins[start:stop], ends[start:stop]
            codes[start:stop] = Spans(data[first[0] : last.max()]).codes(first - first[0], last - first[0])
    return codes


def rolling_codes(values: np.ndarray, width: int, base: np.uint64 = ROLL_BASE) -> np.ndarray:
    """A 64-bit code of every ``width`` consecutive values."""
    codes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for start in range(0, len(codes), BLOCK):
        part = values[start : start + BLOCK + width - 1]
        count = len(part) - width + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(base, len(part)), out=sums[1:])
        codes[start : start + count] = mix((sums[width:] - sums[:count]) * powers(inverse(base), count))
    return codes


def rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling the width."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def expand(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0]+1, .. (counts[0] numbers), then the same for the next pair."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first - before, counts)


def gather(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of the spans, one after another."""
    return data[expand(begins, ends - begins)]
