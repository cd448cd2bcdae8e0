"""Rendering values and records as text.

``decimal_text`` writes a double with the fewest digits that read back to the
same value and at least one digit after the point (``30.0``, ``37.1``,
``-4.25``), the plain-notation form of the JVM's ``Double.toString``.  Spark's
own cast to string gives exactly that for magnitudes in [1e-3, 1e7); outside
that range it switches to scientific notation, so those values are rewritten
into plain digits from the shortest scientific form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(col) -> Column:
    """Shortest round-trip decimal text of a double, never in E-notation."""
    c = _col(col)
    s = c.cast("string")
    mantissa = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 1)
    int_digits = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 2)
    frac_digits = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 3)
    exponent = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 4).cast("int")
    digits = F.regexp_replace(F.concat(int_digits, frac_digits), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.length(int_digits) + exponent  # digits before the decimal point
    n = F.length(digits)
    big = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - n, F.lit(0))))
    plain_big = F.when(point >= n, F.concat(big, F.lit(".0"))).otherwise(
        F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    plain = F.when(point <= 0, plain_small).otherwise(plain_big)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(mantissa == "", s)
            .otherwise(F.concat(sign, plain)))


def sensor_record_text(id_col="id", ts_col="ts", temp_col="temperature") -> Column:
    """``SensorReading{id='<id>', timestamp=<ts>, temperature=<t>}``; t may be null."""
    t = F.coalesce(decimal_text(temp_col), F.lit("null"))
    return F.concat(F.lit("SensorReading{id='"), _col(id_col), F.lit("', timestamp="),
                    _col(ts_col).cast("string"), F.lit(", temperature="), t, F.lit("}"))
