"""Vectorised helpers for texts held in Arrow batches: bounded slices, spans and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Characters handled at once. Work arrays are a few dozen times this size, so a task
# stays within some hundred megabytes however many rows an Arrow batch holds. A single
# longer text is still handled whole.
SLICE_CHARS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int, list[str]]]:
    """Yield (first row, end row, texts) over ``column`` in pieces of about ``limit`` characters.

    Null texts come out as empty strings.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(column):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop, [t or "" for t in column.slice(start, stop - start).to_pylist()]
        start = stop


def byte_slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row offsets) over ``column`` without copying texts.

    Null texts are empty. The offsets have one entry more than there are rows.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, their code points, and the offset of each text (one entry more)."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=offsets[1:])
    return joined, codes, offsets


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_ODD, _ODD_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]`` that depends on its content alone.

    ``values`` are unsigned 64-bit numbers, one for each character. All spans share one
    running sum of values times powers of an odd number, so the cost is linear in the
    number of characters and spans.
    """
    size = 1 << max(20, int(len(values)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + length]`` one after the other, as one array."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def add_from_text(df: DataFrame, text: str, new: str, make: Callable[[], Callable[[list[str]], list[pa.Array]]], keep: list[str] | None = None, limit: int = SLICE_CHARS) -> DataFrame:
    """The kept columns of ``df`` plus columns that a function derives from its texts.

    ``new`` declares the added columns ("name type, ..."); they replace kept columns of the
    same name. ``make`` runs once in each task and returns the function, which gets lists of
    whole texts (null as empty) of about ``limit`` characters together and returns one Arrow
    array for each new column.
    """
    added = StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType([*kept, *added])
    names = [f"c{i}" for i in range(len(kept))]
    source = df.select(*[df[f"`{f.name}`"].alias(n) for f, n in zip(kept, names)], df[f"`{text}`"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = make()
        for batch in batches:
            *others, column = batch.columns
            for start, stop, texts in text_slices(column, limit):
                yield pa.RecordBatch.from_arrays([c.slice(start, stop - start) for c in others] + derive(texts), names=schema.names)

    return source.mapInArrow(run, schema)
