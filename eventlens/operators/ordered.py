"""Operators over rows in an order, per group or over the whole table.

A plain ``Window.partitionBy(group)`` puts every row of a group into one task,
and an unpartitioned window puts the whole table into one task.  With a hot
group (a crawler session, a chatty sensor) or a large table that task becomes
the job.  The operators here cut the total order into *slices* instead:

1. slice bounds are taken from a small seeded sample of the sort keys, in
   one pass (at most ``SAMPLE_PER_SLICE`` rows per slice reach the driver), and
   ``_slice`` becomes a deterministic column expression (a balanced tree of
   comparisons against the bounds), so every branch of a plan and every
   retried task assigns a row to the same slice;
2. windows run per (slice, group): bounded pieces, spread over all tasks;
3. the few rows at slice boundaries are stitched with small side tables that
   hold one row per (group, slice) or per slice.

Spark's own ``repartitionByRange`` samples with a per-RDD seed, so two
exchanges over the same data can disagree on bounds; the explicit bounds
avoid that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE_PER_SLICE = 20
SAMPLE_SEED = 17


def _slices(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _key(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def slice_bounds(df: DataFrame, order: list[str], slices: int | None = None) -> list[tuple]:
    """Up to ``slices - 1`` increasing key tuples that cut ``order`` evenly.

    Taken from a uniform sample of ``SAMPLE_PER_SLICE`` keys per slice: the
    keys with the smallest seeded random tags, a distributed top-k (each task
    keeps that many), so one pass suffices and the rows reaching the driver
    are bounded by the slice count, not the data.  Rows with a null key are
    left out of the sample (they sort first, into slice 0).
    """
    slices = slices or _slices(df.sparkSession)
    if slices <= 1:
        return []
    want = SAMPLE_PER_SLICE * slices
    keys = (df.select(*order).dropna()
            .withColumn("_tag", F.rand(SAMPLE_SEED))
            .orderBy("_tag").limit(want)
            .drop("_tag").collect())
    keys = sorted(tuple(r) for r in keys)
    if not keys:
        return []
    bounds = []
    for i in range(1, slices):
        b = keys[min(len(keys) - 1, (i * len(keys)) // slices)]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    return bounds


def slice_column(df: DataFrame, order: list[str], bounds: list[tuple]) -> Column:
    """Slice number of each row: how many bounds are <= its key (0-based).

    A balanced comparison tree, so each row costs log2(#bounds) comparisons.
    Rows with a null key fall into slice 0.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    key = _key(order)
    lits = [F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order, b)]) for b in bounds]

    def tree(lo: int, hi: int) -> Column:
        # Rows reaching this node have bounds[lo-1] <= key < bounds[hi].
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < lits[mid], tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.coalesce(tree(0, len(lits)), F.lit(0))


def with_slice(df: DataFrame, order: list[str], slices: int | None = None,
               bounds: list[tuple] | None = None) -> DataFrame:
    """Adds ``_slice``; ``bounds`` (from ``slice_bounds`` on the same key) skips sampling.

    Operators chained on the same key can share one set of bounds.
    """
    if bounds is None:
        bounds = slice_bounds(df, order, slices)
    return df.withColumn("_slice", slice_column(df, order, bounds))


def cut_groups(df: DataFrame, group: list[str], bounds: list[tuple]) -> DataFrame:
    """The rows of ``df`` whose group may lie in more than one slice.

    A group with keys on both sides of a bound is the bound's own group, so
    every other group lies in one slice.  The filter needs only the group
    columns: Spark applies it before the rows of ``df`` are summed up or shuffled.
    """
    return df.where(reduce(lambda a, b: a & b, [
        F.col(c).isin([F.lit(b[i]).cast(df.schema[c].dataType) for b in bounds]) for i, c in enumerate(group)]))


def next_in_order(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                  slices: int | None = None, bounds: list[tuple] | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same group in ``order``.

    Null for a group's last row.  Equivalent to
    ``lead(value).over(Window.partitionBy(group).orderBy(order))`` but safe for
    groups far larger than one task: see the module docstring.

    Slices are contiguous ranges of the whole ``group + order`` key, so a
    group's rows are contiguous across slices, and the row after a slice's
    last row of a group is the first row of the next non-empty slice, when
    that row belongs to the same group.  The stitch therefore needs one row
    per slice (its first row of a group that a bound cuts), found by a
    map-side combined ``min_by`` and broadcast: its size is bounded by the
    slice count, not by the data.
    """
    key = group + order
    if bounds is None:
        bounds = slice_bounds(df, key, slices)
    sliced = with_slice(df, key, bounds=bounds)
    w = Window.partitionBy("_slice", *group).orderBy(*order)
    local = (sliced
             .withColumn(out, F.lead(value).over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    head = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)], F.col(value).alias("v"))
    firsts = cut_groups(sliced, group, bounds).groupBy("_slice").agg(F.min_by(head, _key(key)).alias("_first"))
    following = firsts.select(
        F.col("_slice").alias("_from"),
        F.lead("_first").over(Window.orderBy("_slice")).alias("_next"))
    same_group = reduce(lambda a, b: a & b,
                        [F.col(c).eqNullSafe(F.col("_next")[f"g{i}"]) for i, c in enumerate(group)],
                        F.col("_next").isNotNull())
    stitched = (local.join(F.broadcast(following), local["_slice"] == following["_from"], "left")
                .withColumn(out, F.when(~F.col("_is_last"), F.col(out))
                            .when(same_group, F.col("_next")["v"])))
    return stitched.drop("_slice", "_is_last", "_from", "_next")


def global_positions(df: DataFrame, order: list[str], out: str = "position",
                     slices: int | None = None) -> DataFrame:
    """Adds a 1-based position in the total ``order`` of the whole table.

    An unpartitioned ``row_number()`` would run in a single task.  Here each
    slice numbers its own rows and adds the row count of all earlier slices,
    taken from a per-slice count table with one row per slice.  ``order`` must
    be a total order for positions to be repeatable.
    """
    sliced = with_slice(df, order, slices)
    local = sliced.withColumn("_idx", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_slice",
        F.coalesce(F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_slice")
            .withColumn(out, F.col("_offset") + F.col("_idx"))
            .drop("_slice", "_idx", "_offset"))


def zip_in_order(left: DataFrame, left_order: list[str], right: DataFrame, right_order: list[str]) -> DataFrame:
    """Pairs the i-th row of ``left`` with the i-th row of ``right``, each in its own total order.

    Returns a 1-based ``position`` and the columns of both sides except those
    they are ordered by.  If one side is longer, the query fails.
    """
    a = global_positions(left, left_order, "_a").drop(*left_order)
    b = global_positions(right, right_order, "_b").drop(*right_order)
    position = F.when(F.col("_a").isNull() | F.col("_b").isNull(),
                      F.raise_error(F.lit("zip: inputs differ in length")).cast("bigint")).otherwise(F.col("_a"))
    return (a.join(b, F.col("_a") == F.col("_b"), "full_outer")
            .select(position.alias("position"), *[c for c in a.columns + b.columns if c not in ("_a", "_b")]))


def global_running_max_before(df: DataFrame, order: list[str], value: str, out: str,
                              slices: int | None = None) -> DataFrame:
    """Adds ``out``: max of ``value`` over all rows strictly before, in ``order``.

    Null for the first row.  A running value over the whole table, computed
    per slice plus a carry from the per-slice maxima (one row per slice,
    broadcast), so no single task sees the whole table.
    """
    sliced = with_slice(df, order, slices)
    w = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max(value).over(w))
    per_slice = sliced.groupBy("_slice").agg(F.max(value).alias("_smax"))
    carry = per_slice.select(
        "_slice",
        F.max("_smax").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (local.join(F.broadcast(carry), "_slice", "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_slice", "_local", "_carry"))


def previous_in_order(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                      slices: int | None = None, bounds: list[tuple] | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same group in ``order``.

    ``lag(value).over(Window.partitionBy(group).orderBy(order))`` without a
    whole group in one task: the mirror of ``next_in_order``.  The row before
    a slice's first row of a group is the last row of the previous non-empty
    slice, when that row belongs to the same group.
    """
    key = group + order
    sliced = with_slice(df, key, slices, bounds)
    w = Window.partitionBy("_slice", *group).orderBy(*order)
    local = (sliced
             .withColumn(out, F.lag(value).over(w))
             .withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull()))
    tail = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)], F.col(value).alias("v"))
    lasts = sliced.groupBy("_slice").agg(F.max_by(tail, _key(key)).alias("_last"))
    preceding = lasts.select(
        F.col("_slice").alias("_from"),
        F.lag("_last").over(Window.orderBy("_slice")).alias("_prev"))
    same_group = reduce(lambda a, b: a & b,
                        [F.col(c).eqNullSafe(F.col("_prev")[f"g{i}"]) for i, c in enumerate(group)],
                        F.col("_prev").isNotNull())
    stitched = (local.join(F.broadcast(preceding), local["_slice"] == preceding["_from"], "left")
                .withColumn(out, F.when(~F.col("_is_first"), F.col(out))
                            .when(same_group, F.col("_prev")["v"])))
    return stitched.drop("_slice", "_is_first", "_from", "_prev")


_COMBINE = {"max", "sum", "count"}


def running_in_order(df: DataFrame, group: list[str], order: list[str],
                     specs: list[tuple[str, str, Column]], inclusive: bool = True,
                     slices: int | None = None, bounds: list[tuple] | None = None) -> DataFrame:
    """Adds running aggregates per group in ``order``, without a group in one task.

    ``specs`` holds ``(out, kind, column)`` with ``kind`` one of ``max``,
    ``sum``, ``count`` (``count`` counts non-null values of ``column``).  Each
    ``out`` covers the group's rows up to the current one (``inclusive``) or
    strictly before it.

    Every (slice, group) aggregates locally; a group's rows in earlier slices
    contribute a *carry*.  Groups are contiguous in the slice order, so only
    the first group of each slice can continue from earlier slices: the carry
    table has at most one row per slice and is broadcast.  It is made from the
    groups that a bound cuts.
    """
    for _, kind, _ in specs:
        if kind not in _COMBINE:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    key = group + order
    if bounds is None:
        bounds = slice_bounds(df, key, slices)
    sliced = with_slice(df, key, bounds=bounds)
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(*frame)
    agg = {"max": F.max, "sum": F.sum, "count": F.count}
    local = sliced
    for out, kind, col in specs:
        local = local.withColumn(f"_l_{out}", agg[kind](col).over(w))
    totals = cut_groups(sliced, group, bounds).groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_n"), *[agg[kind](col).alias(f"_t_{out}") for out, kind, col in specs])
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_of = {"max": F.max, "sum": F.sum, "count": F.sum}
    carry = (totals
             .select("_slice", *[F.col(c).alias(f"_k_{c}") for c in group],
                     F.sum("_n").over(earlier).alias("_before"),
                     *[carry_of[kind](f"_t_{out}").over(earlier).alias(f"_c_{out}") for out, kind, _ in specs])
             .where(F.col("_before") > 0)
             .drop("_before")
             .withColumnRenamed("_slice", "_k_slice"))
    on = reduce(lambda a, b: a & b, [local[c].eqNullSafe(carry[f"_k_{c}"]) for c in group],
                local["_slice"] == carry["_k_slice"])
    joined = local.join(F.broadcast(carry), on, "left")
    for out, kind, _ in specs:
        lv, cv = F.col(f"_l_{out}"), F.col(f"_c_{out}")
        if kind == "max":
            value = F.greatest(lv, cv)
        elif kind == "count":
            value = lv + F.coalesce(cv, F.lit(0))
        else:
            value = F.when(lv.isNull() & cv.isNull(), F.lit(None)).otherwise(
                F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0)))
        joined = joined.withColumn(out, value)
    helpers = [c for c in joined.columns if c.startswith(("_l_", "_c_", "_k_"))] + ["_slice"]
    return joined.drop(*helpers)


TRAILING_BLOCK_ROWS = 4096

_FRAME_AGGS = {"avg": F.avg, "sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def trailing_rows(df: DataFrame, group: list[str], order: list[str], size: int,
                  specs: list[tuple[str, str, Column]], ordinal: str = "_ord",
                  block: int = TRAILING_BLOCK_ROWS, slices: int | None = None) -> DataFrame:
    """Aggregates over each row and up to ``size - 1`` rows before it in its group.

    The same as ``agg(column).over(Window.partitionBy(group).orderBy(order)
    .rowsBetween(-(size - 1), 0))`` for each ``(out, kind, column)`` in
    ``specs`` (``kind``: avg, sum, count, max, min), without a group in one
    task: rows are numbered per group (``ordinal``, 1-based, from
    ``running_in_order``), cut into blocks of ``block`` consecutive rows, and
    each block also receives a copy of the previous block's last
    ``size - 1`` rows, so every frame lies inside one block.  The copies add
    ``(size - 1) / block`` of the rows.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    rows = max(block, size)
    numbered = running_in_order(df, group, order, [(ordinal, "count", F.lit(1))], slices=slices)
    pos = F.col(ordinal) - 1
    # One pass emits every row, plus a copy for the next block when the row is
    # among its block's last ``size - 1``.
    copied = F.when(pos % rows >= rows - (size - 1), F.array(F.lit(False), F.lit(True))) \
        .otherwise(F.array(F.lit(False)))
    both = (numbered.withColumn("_copy", F.explode(copied))
            .withColumn("_blk", F.floor(pos / rows) + F.col("_copy").cast("long")))
    w = Window.partitionBy(*group, "_blk").orderBy(ordinal).rowsBetween(-(size - 1), Window.currentRow)
    for out, kind, col in specs:
        both = both.withColumn(out, _FRAME_AGGS[kind](col).over(w))
    return both.where(~F.col("_copy")).drop("_blk", "_copy")
