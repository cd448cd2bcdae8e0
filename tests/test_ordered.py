"""Sliced order operators against plain windows, brute force."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.ordered import (cut_groups, next_in_order, previous_in_order, running_in_order, slice_bounds,
                                         trailing_rows, with_slice)


def _input(spark):
    # A hot group with most rows, null group keys, null values and ties in
    # the first order column (broken by the second).
    return spark.range(0, 500).select(
        F.when(F.col("id") < 300, F.lit("hot")).when(F.col("id") % 13 == 0, F.lit(None))
         .otherwise((F.col("id") % 5).cast("string")).alias("g"),
        (F.col("id") % 41).alias("t"), F.col("id").alias("u"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") * 37 % 101).cast("double")).alias("v"))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("slices", [1, 6, 64])
def test_previous_in_order(spark, slices):
    df = _input(spark)
    got = previous_in_order(df, ["g"], ["t", "u"], "v", "p", slices=slices)
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("g").orderBy("t", "u")))
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("slices", [1, 6, 64])
def test_running_in_order(spark, slices, inclusive):
    df = _input(spark)
    specs = [("mx", "max", F.col("v")), ("sm", "sum", F.col("v")), ("ct", "count", F.col("v")),
             ("rows", "count", F.lit(1))]
    got = running_in_order(df, ["g"], ["t", "u"], specs, inclusive=inclusive, slices=slices)
    w = Window.partitionBy("g").orderBy("t", "u").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    want = df.select("*", F.max("v").over(w).alias("mx"), F.sum("v").over(w).alias("sm"),
                     F.count("v").over(w).alias("ct"), F.count(F.lit(1)).over(w).alias("rows"))
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())


def test_running_rejects_unknown_kind(spark):
    with pytest.raises(ValueError):
        running_in_order(_input(spark), ["g"], ["t"], [("x", "avg", F.col("v"))])


@pytest.mark.parametrize("size,block", [(1, 4), (3, 4), (10, 7), (10, 4096)])
def test_trailing_rows(spark, size, block):
    df = _input(spark)
    specs = [("a", "avg", F.col("v")), ("c", "count", F.lit(1)), ("s", "sum", F.col("v")),
             ("mx", "max", F.col("v")), ("mn", "min", F.col("v"))]
    got = trailing_rows(df, ["g"], ["t", "u"], size, specs, ordinal="n", block=block, slices=6)
    base = Window.partitionBy("g").orderBy("t", "u")
    w = base.rowsBetween(-(size - 1), Window.currentRow)
    want = df.select("*", F.row_number().over(base).cast("bigint").alias("n"),
                     F.avg("v").over(w).alias("a"), F.count(F.lit(1)).over(w).alias("c"),
                     F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"))
    got_rows = got.select(*want.columns).collect()
    assert len(got_rows) == len(want.collect())
    for x, y in zip(_sorted(got_rows), _sorted(want.collect())):
        assert x[:-5] == y[:-5] and x.c == y.c and x.mx == y.mx and x.mn == y.mn
        assert (x.a is None and y.a is None) or abs(x.a - y.a) < 1e-9
        assert (x.s is None and y.s is None) or abs(x.s - y.s) < 1e-9


def test_shared_bounds_give_the_same_result(spark):
    df = _input(spark)
    bounds = slice_bounds(df, ["g", "t", "u"], 6)
    a = previous_in_order(df, ["g"], ["t", "u"], "v", "p", bounds=bounds)
    b = previous_in_order(df, ["g"], ["t", "u"], "v", "p", slices=6)
    assert _sorted(a.collect()) == _sorted(b.select(*a.columns).collect())
    r = running_in_order(df, ["g"], ["t", "u"], [("c", "count", F.lit(1))], bounds=bounds)
    w = Window.partitionBy("g").orderBy("t", "u")
    want = df.withColumn("c", F.row_number().over(w).cast("bigint"))
    assert _sorted(r.select(*want.columns).collect()) == _sorted(want.collect())


def test_only_groups_at_a_bound_are_in_two_slices(spark):
    df = _input(spark)
    bounds = slice_bounds(df, ["g", "t", "u"], 6)
    sliced = with_slice(df, ["g", "t", "u"], bounds=bounds)
    cut = {r.g for r in sliced.groupBy("g").agg(F.count_distinct("_slice").alias("n")).where("n > 1").collect()}
    kept = {r.g for r in cut_groups(df, ["g"], bounds).select("g").distinct().collect()}
    assert "hot" in cut and cut <= kept == {b[0] for b in bounds}


@pytest.mark.parametrize("slices", [1, 6, 64])
def test_next_in_order_with_given_bounds(spark, slices):
    df = _input(spark)
    got = next_in_order(df, ["g"], ["t", "u"], "v", "n", bounds=slice_bounds(df, ["g", "t", "u"], slices))
    want = df.withColumn("n", F.lead("v").over(Window.partitionBy("g").orderBy("t", "u")))
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())
