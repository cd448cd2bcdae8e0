import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from eventlens.plans import clickstream as cs

CASES = [
    (cs.top_categories_job, cs.TOP_CATEGORIES_SQL),
    (cs.top_categories_independent_job, cs.TOP_CATEGORIES_INDEPENDENT_SQL),
    (cs.category_action_totals_job, cs.CATEGORY_ACTION_TOTALS_SQL),
    (cs.page_conversion_job, cs.PAGE_CONVERSION_SQL),
    (cs.area_top_products_job, cs.AREA_TOP_PRODUCTS_SQL),
    (cs.area_top_products_remark_job, cs.AREA_TOP_PRODUCTS_REMARK_SQL),
    (cs.page_visit_counts_job, cs.PAGE_VISIT_COUNTS_SQL),
    (cs.session_page_lists_job, cs.SESSION_PAGE_LISTS_SQL),
    (cs.click_product_join_job, cs.CLICK_PRODUCT_JOIN_SQL),
    (cs.product_click_counts_job, cs.PRODUCT_CLICK_COUNTS_SQL),
    (cs.city_visits_right_join_job, cs.CITY_VISITS_RIGHT_JOIN_SQL),
    (cs.category_click_rank_job, cs.CATEGORY_CLICK_RANK_SQL),
    (cs.visit_actions_distinct_job, cs.VISIT_ACTIONS_DISTINCT_SQL),
    (cs.visit_reuse_two_aggs_job, cs.VISIT_REUSE_TWO_AGGS_SQL),
    (cs.top_category_sessions_job, cs.TOP_CATEGORY_SESSIONS_SQL),
    (cs.top_category_sessions_independent_job, cs.TOP_CATEGORY_SESSIONS_INDEPENDENT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), rows_of_duck(duck(tables_dir), sql))


def _actions(spark, rows):
    from eventlens.schemas import VISIT_ACTIONS
    base = dict(date="2024-03-04", user_id=1, session_id="s", page_id=1, action_time="2024-03-04 00:00:00",
                search_keyword="null", click_category_id=-1, click_product_id=-1,
                order_category_ids="null", order_product_ids="null", pay_category_ids="null",
                pay_product_ids="null", city_id=1)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in VISIT_ACTIONS.fields) for r in full], VISIT_ACTIONS)


def test_exclusive_versus_independent(spark):
    actions = _actions(spark, [dict(click_category_id=1, order_category_ids="1,2")])
    ex = {r.category_id: (r.clicks, r.orders, r.pays) for r in cs.top_categories(actions).collect()}
    ind = {r.category_id: (r.clicks, r.orders, r.pays)
           for r in cs.top_categories(actions, exclusive=False).collect()}
    assert ex == {"1": (1, 0, 0)}
    assert ind == {"1": (1, 1, 0), "2": (0, 1, 0)}


def test_conversion_counts_only_adjacent_pages(spark):
    actions = _actions(spark, [
        dict(session_id="a", page_id=1, action_time="2024-03-04 00:00:01"),
        dict(session_id="a", page_id=2, action_time="2024-03-04 00:00:02"),
        dict(session_id="b", page_id=1, action_time="2024-03-04 00:00:01"),
        dict(session_id="b", page_id=9, action_time="2024-03-04 00:00:02"),
        dict(session_id="b", page_id=2, action_time="2024-03-04 00:00:03"),
    ])
    rows = [tuple(r) for r in cs.page_conversion(actions).collect()]
    assert rows == [(1, 2, 1, 2, 0.5)]


def test_next_in_order_spans_slices(spark):
    from pyspark.sql import functions as F
    from eventlens.operators.ordered import next_in_order
    # One hot group spread over many range slices, plus small groups.
    df = spark.range(0, 2000).select(
        F.when(F.col("id") < 1500, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        F.col("id").alias("t"))
    got = next_in_order(df, ["g"], ["t"], "t", "nxt", slices=16)
    from pyspark.sql.window import Window
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("g").orderBy("t")))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("slices", [1, 5, 64])
def test_next_in_order_nulls_and_empty_slices(spark, slices):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window
    from eventlens.operators.ordered import next_in_order
    # Null group keys (sorted first and last among slices), null values, and
    # more slices than distinct keys, so some slices are empty.
    df = spark.range(0, 300).select(
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") % 4).cast("string")).alias("g"),
        (F.col("id") % 37).alias("t"), F.col("id").alias("u"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") * 10).alias("v"))
    got = next_in_order(df, ["g"], ["t", "u"], "v", "nxt", slices=slices)
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("g").orderBy("t", "u")))
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got.select(*want.columns).collect(), key=key) == sorted(want.collect(), key=key)


def test_share_remark_examples(spark):
    from eventlens.operators.aggregates import share_remark
    counts = spark.createDataFrame(
        [("g1", "A", 2), ("g1", "B", 1), ("g2", "A", 1), ("g2", "B", 1), ("g2", "C", 1)],
        "g string, city string, n bigint")
    got = {r.g: r.remark for r in share_remark(counts, ["g"], "city", "n").collect()}
    assert got == {"g1": "A 66%, B 33%", "g2": "A 33%, B 33%, 其他 34%"}


def test_top_category_sessions_ties_and_hot_session(spark):
    # Made-up visits: category 5 is hot, one session dominates it, and two
    # sessions tie on clicks (the smaller session id ranks first).
    rows = ([dict(session_id="hot", click_category_id=5)] * 50
            + [dict(session_id=f"s{i:02d}", click_category_id=5) for i in range(15)]
            + [dict(session_id="b", click_category_id=7)] * 2
            + [dict(session_id="a", click_category_id=7)] * 2
            + [dict(session_id=None, click_category_id=7)] * 9)
    got = cs.top_category_sessions(_actions(spark, rows)).orderBy("category_id", "rank").collect()
    five = [r for r in got if r.category_id == "5"]
    assert [(r.session_id, r.clicks) for r in five[:3]] == [("hot", 50), ("s00", 1), ("s01", 1)]
    assert len(five) == 10
    assert [(r.session_id, r.clicks, r.rank) for r in got if r.category_id == "7"] == [("a", 2, 1), ("b", 2, 2)]
