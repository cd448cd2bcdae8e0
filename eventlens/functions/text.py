"""Text splitting with the JVM ``String.split`` contract, as column expressions.

``String.split(sep)`` keeps leading and inner empty pieces but drops trailing
empty ones; an empty string gives one empty piece and a string made only of
separators gives none.  Spark's ``split`` keeps trailing pieces, so the
trailing separators are cut first and the separator-only case is handled
explicitly.  Everything stays a JVM expression, so it runs inside codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(col, sep: str) -> Column:
    """Split ``col`` on the literal separator ``sep`` like ``String.split``.

    Returns null for a null input.
    """
    c = _col(col)
    quoted = re.escape(sep)
    # \z is the true end of input; "$" would also match before a final newline.
    trimmed = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    pieces = F.split(trimmed, quoted, -1)
    return (F.when(c.isNull(), F.lit(None))
            .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(pieces))


def split_all(col, sep: str) -> Column:
    """Split on a literal separator keeping every piece, trailing ones included."""
    return F.split(_col(col), re.escape(sep), -1)


def field(pieces: Column, index: int) -> Column:
    """Zero-based element of an array, null when it is out of range."""
    return F.get(pieces, index)


def starts_with(col, prefix: str) -> Column:
    """Exact, case-sensitive prefix test (no trimming)."""
    return F.startswith(_col(col), F.lit(prefix))


def id_list(col) -> Column:
    """Comma-joined id list -> array of id texts; null for null or the text 'null'.

    Pieces are kept exactly as written, repeats included, empty pieces dropped.
    """
    c = _col(col)
    pieces = F.filter(F.split(c, ",", -1), lambda p: p != F.lit(""))
    return F.when(c.isNull() | (c == F.lit("null")), F.lit(None).cast("array<string>")).otherwise(pieces)
