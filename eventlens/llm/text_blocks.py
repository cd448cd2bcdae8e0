"""Whole texts as numpy byte blocks inside Spark tasks.

``append_columns`` runs a function over blocks of texts in every partition and
appends its results as columns.  The helpers below find words and lines of a
block and hash them with a few array operations, so no Python code runs per
word.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


IS_SPACE = byte_table(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block:
    """Some texts, each followed by a newline, as one byte array.

    ``starts[i]`` and ``ends[i]`` delimit text ``i`` (the newline excluded).
    """

    _powers = _inverses = np.zeros(0, np.uint64)

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if lower:
            self.data = LOWER[self.data]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self._sums: np.ndarray | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        if not len(self.starts):
            return np.zeros(0, np.int64)
        return np.add.reduceat(flags, self.starts, dtype=np.int64)

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of word bytes (``is_word[10]`` is false)."""
        inside = is_word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate([[0], edges])
        return edges[0::2], edges[1::2]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.ends, positions, "left")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes."""
        n = len(self.data)
        if len(Block._powers) < n:
            Block._powers, Block._inverses = powers(_BASE, n + n // 4), powers(_BASE_INVERSE, n + n // 4)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * Block._powers[:n], out=self._sums[1:])
        raw = (self._sums[ends] - self._sums[starts]) * Block._inverses[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


_remembered: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], object]):
    """What ``make`` returns, kept for this process's next tasks until one asks for something else."""
    free_unused_memory(keep=key)
    if key not in _remembered:
        _remembered[key] = make()
    return _remembered[key]


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, with the memory of earlier tasks freed before it and its own after it."""
    def task(batches):
        free_unused_memory()
        try:
            yield from run(batches)
        finally:
            free_unused_memory()

    return task


def free_unused_memory(keep: Hashable = None) -> None:
    """Give memory that earlier tasks of this process no longer use back to the system.

    Workers outlive their tasks, and allocators keep what was freed.  Of the
    remembered objects only ``keep`` stays.
    """
    if others := _remembered.keys() - {keep}:
        for key in others:
            del _remembered[key]
        gc.collect()
    Block._powers = Block._inverses = np.zeros(0, np.uint64)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that continue a UTF-8 character, so the others count code points."""
    return (data & 0xC0) == 0x80


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``start, start + 1, ... start + length - 1`` for every pair."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(first - starts, lengths)


def sliced(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A record batch in slices whose texts hold about ``most_bytes``; a longer text stands alone."""
    def part(start: int, end: int) -> tuple[pa.RecordBatch, list[bytes]]:
        rows = batch.slice(start, end - start)
        return rows, [t or b"" for t in rows.column(column).cast(pa.large_binary()).to_pylist()]

    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        if held and held + size > most_bytes:
            yield part(start, i)
            start, held = i, 0
        held += size + 1
    if start < len(batch):
        yield part(start, len(batch))


def append_columns(docs: DataFrame, text: str, fields: list[T.StructField],
                   compute: Callable[..., list], keep: list[str] | None = None,
                   inputs: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one column per field, computed from whole texts in blocks.

    ``compute`` takes a list of UTF-8 texts, then the values of each column in
    ``inputs`` as a list, and returns one array per field.  ``keep`` names the
    input columns to return (all by default); a new column replaces a kept one
    of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields
            if f.name.lower() not in new and f.name not in inputs
            and (keep is None or f.name in keep)]
    schema = T.StructType(kept + fields)
    names, types = [f.name for f in kept], [f.dataType for f in fields]
    source = docs.select(*dict.fromkeys([quoted(n) for n in (*names, text, *inputs)]))

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        arrow = [to_arrow_type(t) for t in types]
        for batch in batches:
            for part, texts in sliced(batch, text, block_bytes):
                made = [a.cast(t) if isinstance(a, pa.Array) else pa.array(a, t)
                        for a, t in zip(compute(texts, *(part.column(c).to_pylist() for c in inputs)), arrow)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made,
                                                 names=[*names, *(f.name for f in fields)])

    return source.mapInArrow(tidy(run), schema)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of simple columns written as ``name type, name type``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])
