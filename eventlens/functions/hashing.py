"""The JVM ``String.hashCode`` as a Spark column expression and SQL function.

``h = 31 * h + c`` over the UTF-16 code units of the text, wrapping at 32
bits.  Spark's ``hash`` is Murmur3 and ANSI arithmetic raises on overflow, so
the fold runs in a 64-bit accumulator reduced modulo 2^32 at every step and is
turned into a signed 32-bit value at the end.  UTF-16 code units come from
``encode(s, 'UTF-16BE')``, so characters outside the BMP count as two units,
as on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MOD = 4294967296  # 2^32
_HALF = 2147483648  # 2^31

SQL_FUNCTION_NAME = "jvm_string_hash"


def string_hash_sql(arg: str, factor: str = "1") -> str:
    """SQL text of ``hashCode(arg) * factor`` wrapped to a signed 32-bit int."""
    hexed = f"hex(encode({arg}, 'UTF-16BE'))"
    unsigned = (
        f"aggregate(sequence(0, length({hexed}) div 4 - 1), CAST(0 AS BIGINT), "
        f"(h, i) -> pmod(h * 31 + CAST(conv(substring({hexed}, i * 4 + 1, 4), 16, 10) AS BIGINT), {_MOD}))"
    )
    scaled = f"pmod(({unsigned}) * CAST({factor} AS BIGINT), {_MOD})"
    return (f"CASE WHEN {arg} IS NULL THEN NULL "
            f"WHEN length({arg}) = 0 THEN 0 "
            f"ELSE CAST(IF({scaled} >= {_HALF}, {scaled} - {_MOD}, {scaled}) AS INT) END")


def string_hash(col: str | Column, factor: int = 1) -> Column:
    """Column expression for the JVM string hash of ``col`` times ``factor``."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.hex(F.encode(c, "UTF-16BE"))
    n_units = (F.length(units) / 4).cast("int")
    unsigned = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(units.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
            F.lit(_MOD)),
    )
    scaled = F.pmod(unsigned * F.lit(int(factor)).cast("bigint"), F.lit(_MOD))
    signed = F.when(scaled >= _HALF, scaled - _MOD).otherwise(scaled).cast("int")
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(F.length(c) == 0, F.lit(0))
            .otherwise(signed))


def register_string_hash(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register ``name(s STRING, factor INT) RETURNS INT`` as a SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) "
        f"RETURNS INT RETURN {string_hash_sql('s', 'factor')}"
    )
    return name
