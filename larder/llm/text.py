"""Text columns as flat byte arrays, and the whole-batch operations built on them.

Text operators that run Python inside Spark tasks work on all texts of a small
block at once: one byte array, the offset at which each text starts, and numpy
operations over both. No step loops over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK = 2 << 20  # bytes of text handled at once; a longer text is a block of its own

# Space, and the characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

GEAR_BITS = 16
_GEAR = np.random.default_rng(11).integers(0, 1 << GEAR_BITS, 256, np.uint16)

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def new_name(docs: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into blocks of about ``size`` bytes of text.

    Yields the rows of a block, its texts' bytes and their offsets. A null text
    counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, ends, values = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values or b"", np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield (
                batch.slice(start, stop - start),
                data[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word.

    A word is a run without white space; the last array has one more entry than
    there are texts.
    """
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    finishes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[begins] = inside[begins]
    last[finishes] = inside[finishes]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(step: int, length: int) -> np.ndarray:
    table = _powers.get(step)
    if table is None or len(table) < length:
        table = np.full(length, step, np.uint64)
        table[0] = 1
        table = _powers[step] = np.multiply.accumulate(table)
    return table[:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of 64-bit values; spans may overlap."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_STEP, len(values)), out=total[1:])
    return mix((total[stops] - total[starts]) * _power_table(pow(_STEP, -1, 2**64), len(values) + 1)[starts])


def hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_STEP, -1, 2**64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, base + BLOCK, "right")))
        part = _BYTE_VALUES[data[base : stops[j - 1]]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _power_table(_STEP, len(part)), out=total[1:])
        span = total[stops[i:j] - base] - total[starts[i:j] - base]
        out[i:j] = span * _power_table(inverse, len(part) + 1)[starts[i:j] - base]
        i = j
    return mix(out)


def gear_hash(data: np.ndarray, window: int = GEAR_BITS) -> np.ndarray:
    """Rolling hash at every byte, h = 2h + gear[byte] in 16 bits, over the last ``window`` bytes.

    ``window`` is a power of two; no hash reaches further back than its 16 bits.
    """
    rolled, span = _GEAR[data], 1
    while span < window:
        # The hash of twice the span is that of its later half plus the earlier half, shifted.
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint16(span)
        rolled, span = longer, 2 * span
    return rolled


def count_by_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each two neighbouring bounds."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
