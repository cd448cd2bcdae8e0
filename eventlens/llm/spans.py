"""Regular-expression matches with their positions, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CHUNK = 256

MATCH = "struct<start:int,end:int,value:string,before:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in order, as an array of ``MATCH``.

    ``start`` and ``end`` count code points, the end exclusive; ``before`` holds
    the last ``CONTEXT_CHARS`` characters between this match and the one before
    it.  The pattern may not match an empty string.  Positions are running sums
    over the pieces between matches, taken in chunks so that a text with very
    many matches costs little more than its length.
    """
    def extended(at: Column, piece: Column) -> Column:
        start = at + piece["gap"]
        return F.struct(start.alias("start"), (start + F.length(piece["value"])).alias("end"),
                        piece["value"].alias("value"), piece["before"].alias("before"))

    def in_chunk(chunk: Column, base: Column) -> Column:
        done = F.aggregate(
            chunk, F.struct(base.alias("at"), F.array().cast(f"array<{MATCH}>").alias("found")),
            lambda acc, piece: F.struct(
                (acc["at"] + piece["gap"] + F.length(piece["value"])).alias("at"),
                F.concat(acc["found"], F.array(extended(acc["at"], piece))).alias("found")))
        return done["found"]

    def located(pieces: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK)),
                             lambda first: F.slice(pieces, first, F.lit(CHUNK)))
        return let(chunks, lambda c: let(chunk_starts(c), lambda s: F.flatten(
            F.zip_with(c, s, in_chunk))))

    def chunk_starts(chunks: Column) -> Column:
        lengths = F.transform(chunks, lambda c: F.aggregate(
            c, F.lit(0), lambda at, piece: at + piece["gap"] + F.length(piece["value"])))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda starts, n: F.concat(
            starts, F.array(F.element_at(starts, -1) + n)), lambda starts: F.slice(starts, 1, F.size(starts) - 1))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = let(values, lambda v: F.when(F.size(v) > 0, F.slice(
        F.zip_with(v, F.split(text, pattern, -1), lambda value, gap: F.struct(
            F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))),
        1, F.size(v))))
    return F.coalesce(let(zipped, lambda p: F.when(p.isNotNull(), located(p))), F.array().cast(f"array<{MATCH}>"))
