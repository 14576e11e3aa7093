"""Words, lines and hashes of many texts at once, as numpy arrays over Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13. Work arrays take
some 50 bytes per byte of text, so callers walk a column in slices of a quarter of a megabyte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15


def text_of(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; other columns of the table stay unread."""
    return docs.select("doc_id", "text")


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, changed where ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for the documents kept from training: those whose id's checksum falls in ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def some_rows(table: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, by a hash of their keys. The keys are picked first, so that no task
    sends on texts that aren't taken."""
    keys = table.select(key).distinct().orderBy(F.xxhash64(key), key).limit(rows)
    return table.join(F.broadcast(keys), key)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with up to ``SLICE_BYTES`` of text (a longer text comes alone and whole), as
    (rows, UTF-8 bytes, offset of each text in them). Null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = _utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            part = offsets[at : end + 1]
            yield batch.slice(at, end - at), data[part[0] : part[-1]], part - part[0]
            at = end


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's own buffers where they can be read as they are, so that a batch isn't copied."""
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(column.type) else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def in_words(data: np.ndarray) -> np.ndarray:
    return ~_SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, in order."""
    inside = in_words(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, owner(starts, offsets)


def owner(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which text each byte position belongs to."""
    return np.searchsorted(offsets, positions, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range that depends on its bytes alone: differences of prefix
    sums of a polynomial, moved back to power zero."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _up(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _down(len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


class Powers:
    """``base`` to the powers from 0 on, modulo 2 ** 64. They are kept between calls; each task starts with
    its own."""

    def __init__(self, base: int) -> None:
        self.base, self.known = base, np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return Powers, (self.base,)

    def __call__(self, size: int) -> np.ndarray:
        if len(self.known) < size:
            self.known = np.full(size + size // 8, self.base, np.uint64)
            self.known[0] = 1
            np.cumprod(self.known, out=self.known)
        return self.known[:size]


_up, _down = Powers(_BASE), Powers(pow(_BASE, -1, 1 << 64))


def shingles(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + hashes[k : n + k]
    at = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return mix(out[at]), at


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
