"""Vectorised text work inside tasks: the UTF-8 bytes of many texts as one numpy array.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Hashes are 64 bits wide and depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are worked on at once; a longer single text is worked on alone.
SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """`data`: all bytes in order; text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """One entry per word: byte range, number of its text, hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    #: Words of text i are first[i]:first[i + 1].
    first: np.ndarray


def texts(column: pa.Array) -> Texts:
    """A string or binary column without copying it; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int | None = None) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches cut so that no piece holds much more than `size` bytes of `column`, SLICE_BYTES by default."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = texts(batch.column(column))
        begin = 0
        while begin < len(whole):
            limit = whole.offsets[begin] + (size or SLICE_BYTES)
            end = max(begin + 1, int(np.searchsorted(whole.offsets, limit, side="right")) - 1)
            low, high = whole.offsets[begin], whole.offsets[end]
            yield batch.slice(begin, end - begin), Texts(whole.data[low:high], whole.offsets[begin : end + 1] - low)
            begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@cache
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, dtype=np.uint64))])


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least `size` of them."""
    return _powers(base, 1 << max(16, int(size).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """h with (h[b] - h[a]) * BASE_INVERSE^a a hash of data[a:b], wherever it lies."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(prefix))[start])


def _mapped(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """table[data] for bytes, several times as fast."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=table.dtype)


def words(batch: Texts, lower: bool = True) -> Words:
    """The words of every text, A-Z in lower case if asked for."""
    data = _mapped(batch.data, LOWER) if lower else batch.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _mapped(data, ~SPACE)
    change = inside[1:] != inside[:-1]
    change[batch.offsets] |= inside[1:][batch.offsets] | inside[:-1][batch.offsets]
    # A word may touch the next text's first word: there one ends and another begins.
    edge = np.flatnonzero(change)
    start = edge[inside[1:][edge]]
    end = edge[inside[:-1][edge]]
    text = np.searchsorted(batch.offsets, start, side="right") - 1
    first = np.searchsorted(start, batch.offsets)
    return Words(start, end, text, range_hashes(prefix_hashes(data), start, end), first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the number of each one's first word."""
    n = len(found.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.text[: n - size + 1] == found.text[size - 1 :])
    out = found.hash[at]
    for k in range(1, size):
        out = mix(out * np.uint64(BASE) + found.hash[at + k])
    return out, at


def runs(order: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
    """`order` cut where each run begins; `begin` starts with 0, or is empty as `order` is."""
    return np.split(order, begin[1:]) if len(begin) else []


def repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which equal an earlier one there."""
    keys = keys ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    more, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, later


def totals(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The sum of `values` over each range low:high (0 where high <= low)."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=sums[1:], dtype=kind)
    low, high = np.minimum(low, len(values)), np.minimum(high, len(values))  # empty ranges may lie beyond
    return sums[np.maximum(low, high)] - sums[low]


def free_name(name: str, columns: list[str]) -> str:
    """`name`, with as many underscores before it as it takes to differ from all `columns`."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_columns(
    docs: DataFrame,
    fields: list[T.StructField],
    compute: Callable[[Texts], list[np.ndarray | pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """`compute` turns the texts of a piece of a batch into one array for each of `fields`.

    The result has the columns `keep` (all by default) and then `fields`; a column of the input
    that has the name of a new one gives way to it.
    """
    new = [f.name for f in fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*dict.fromkeys([*kept, text]))
    at = [source.columns.index(c) for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, piece in slices(batches, text):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in at), *made], names=[*kept, *new])

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in kept), *fields]))
