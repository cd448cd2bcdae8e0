"""Aggregation building blocks beyond a single ``groupBy().agg()`` call.

All of these use built-in aggregate functions, so Spark runs a partial
aggregate before the shuffle and a final one after it: a hot key costs one
partial row per map task, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OTHER_LABEL = "其他"  # "other": the label for the share of all remaining members


def truncated_mean(values: Column) -> Column:
    """``sum div count`` over a group: the mean truncated toward zero.

    Null when the group has no non-null value, instead of dividing by zero.
    """
    total = F.sum(values.cast("bigint"))
    n = F.count(values)
    return F.when(n > 0, F.call_function("div", total, n))


def share_remark(counts: DataFrame, group_cols: list[str], member: str, count: str,
                 top: int = 2, out: str = "remark") -> DataFrame:
    """Text naming each group's ``top`` members with their truncated % shares.

    ``counts`` holds one row per (group, member) with its count.  Members are
    ordered by count descending, then member ascending; each of the first
    ``top`` is written ``<member> <n>%`` with n = floor(100 * count / total).
    When the group has more than ``top`` members, ``其他 <100 - sum of n>%``
    follows.  Parts are joined with ``", "``.  Output: group columns, total
    and the remark.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(count).desc(), F.col(member).asc())
    g = Window.partitionBy(*group_cols)
    ranked = (counts
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_total", F.sum(count).over(g))
              .withColumn("_members", F.count(F.lit(1)).over(g))
              .where(F.col("_rn") <= top)
              .withColumn("_pct", F.call_function("div", F.col(count) * 100, F.col("_total"))))
    agg = ranked.groupBy(*group_cols).agg(
        F.first("_total").alias("_total"),
        F.first("_members").alias("_members"),
        F.array_sort(F.collect_list(F.struct("_rn", F.col(member).alias("_m"), "_pct"))).alias("_parts"),
    )
    parts = F.transform(F.col("_parts"),
                        lambda p: F.concat(p["_m"], F.lit(" "), p["_pct"].cast("string"), F.lit("%")))
    rest = F.lit(100) - F.aggregate(F.col("_parts"), F.lit(0).cast("bigint"), lambda acc, p: acc + p["_pct"])
    other = F.concat(F.lit(OTHER_LABEL + " "), rest.cast("string"), F.lit("%"))
    remark = F.when(F.col("_members") > top, F.array_join(F.concat(parts, F.array(other)), ", ")) \
        .otherwise(F.array_join(parts, ", "))
    return agg.select(*group_cols, F.col("_total").alias("total"), remark.alias(out))
