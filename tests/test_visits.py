import pyarrow as pa
import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from eventlens.operators import scores
from eventlens.operators.ordered import slice_bounds, zip_in_order
from eventlens.plans import sensors, text, visits

ACTION = ("session_id string, action_time string, click_category_id bigint, search_keyword string, "
          "order_category_ids string, pay_category_ids string")


def test_funnel_needs_the_steps_in_order(spark):
    # Made-up sessions: a full funnel, a payment before the order, an order before the click.
    rows = [("a", "2024-03-04 23:59:00", 1, None, None, None), ("a", "2024-03-05 00:01:00", -1, None, "2", "2"),
            ("b", "2024-03-04 10:00:00", 1, None, None, "3"), ("b", "2024-03-04 10:01:00", -1, None, "3", "null"),
            ("c", "2024-03-04 10:00:00", -1, None, "3", None), ("c", "2024-03-04 10:01:00", 4, None, None, "3")]
    got = visits.purchase_funnel(spark.createDataFrame(rows, ACTION)).collect()
    assert [tuple(r) for r in got] == [("2024-03-04", 3, 3, 2, 1)]


def test_a_blank_search_ends_the_one_before(spark):
    # Made-up searches.
    rows = [("a", "1", -1, " Tea\u00a0", None, None), ("a", "2", -1, " ", None, None), ("a", "3", 5, None, None, None),
            ("b", "1", 5, "tea", None, None)]
    got = visits.search_click_through(spark.createDataFrame(rows, ACTION)).collect()
    assert [tuple(r) for r in got] == [("tea", 2, 1, 0.5)]


def test_click_through_of_equal_times_copies_and_nulls(spark):
    # Made-up searches: a click in the second of its search, copies, a search without a click, one that is also a click,
    # null sessions, times and keywords.
    rows = [("a", "1", 5, None, None, None), ("a", "1", -1, "tea", None, None), ("a", "1", -1, "tea", None, None),
            ("a", "2", None, "cup", None, None), ("a", "3", 5, "pot", None, None), ("a", "3", None, "cup", None, None),
            ("a", "4", 5, "null", None, None), ("b", "1", 5, "null", None, None), ("b", "2", -1, "pot", None, None),
            (None, "1", -1, "cup", None, None), (None, "2", 5, None, None, None),
            ("c", None, -1, "tea", None, None), ("c", None, 5, None, None, None)]
    got = visits.search_click_through(spark.createDataFrame(rows, ACTION))
    assert sorted(tuple(r) for r in got.collect()) == [("cup", 3, 1, 1 / 3), ("pot", 2, 1, 0.5), ("tea", 3, 2, 2 / 3)]
    by_session = got._jdf.queryExecution().sparkPlan().toString().count("keys=[session_id")
    assert by_session == 2  # only the searches found are summed up by session, not the actions before they are put in order


def test_stays_of_copies_nulls_and_odd_times(spark, monkeypatch):
    # Made-up actions: a row that comes twice, one that differs in its city only, null sessions, pages and times.
    rows = [("a", 1, "2024-03-04 10:00:00", 7), ("a", 1, "2024-03-04 10:00:00", 7), ("a", 1, "2024-03-04 10:00:00", 8),
            ("a", 2, "2024-03-04 10:00:05", 7), ("a", None, "2024-03-04 10:00:01", 7), ("a", 1, "2024-02-30 10:00:01", 7),
            ("a", 1, "2024-03-04T10:00:01", 7), ("a", 1, "2024-03-04 10:00:01 ", 7), ("a", 1, None, 7),
            (None, 1, "2024-03-04 10:00:00", None), (None, 2, "2024-03-04 10:00:09", None), ("b", 2, "2024-03-04 10:00:00", 7)]
    plans = []

    def bounds(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return slice_bounds(df, *args)

    monkeypatch.setattr(visits, "slice_bounds", bounds)
    actions = spark.createDataFrame(rows, "session_id string, page_id bigint, action_time string, city_id bigint")
    assert [tuple(r) for r in visits.page_stay_time(actions).collect()] == [(1, 3, 14 / 3, 5, 9)]
    assert len(plans) == 1 and "Aggregate" not in plans[0]  # no shuffle of whole rows to find the slices


def test_a_pause_of_exactly_the_limit_stays_in_the_visit(spark):
    # Made-up log lines.
    line = lambda time: (f"10.0.0.1 - - {time} +0000 GET / 200 5",)
    lines = spark.createDataFrame([line("04/03/2024:23:50:00"), line("05/03/2024:00:20:00"), line("05/03/2024:00:50:01"),
                                   line("30/02/2024:00:00:00")], "value string")
    assert sorted(r.requests for r in text.client_visits(lines).collect()) == [1, 2]


def test_zip_fails_on_unequal_inputs(spark):
    ids = spark.createDataFrame([("a", 1), ("b", 2)], "id string, i int")
    values = spark.createDataFrame([(1.5, 9)], "value double, j int")
    with pytest.raises(Exception, match="differ in length"):
        zip_in_order(ids, ["i"], values, ["j"]).collect()


def test_minutes_between_readings(spark):
    # Made-up readings: a line over two minutes, a second one on a minute after a long silence.
    rows = [(1, "a", 30, 10.0), (2, "a", 150, 22.0), (3, "a", 6000, 5.0), (4, "a", 6000, 6.0), (5, "b", 61, 1.0)]
    readings = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")
    got = sorted(tuple(r) for r in sensors.minute_series(readings).collect())
    assert got == [("a", 60, 13.0), ("a", 120, 19.0), ("a", 6000, 6.0)]


def test_visitors_are_counted_anew_in_totals(spark):
    # Made-up visits: one user on two days and in two cities, one action from an unknown city.
    actions = spark.createDataFrame([("d1", 1, "s1", 5), ("d1", 1, "s1", 5), ("d2", 2, "s2", 5), ("d2", None, "s3", 6)],
                                    "date string, city_id bigint, session_id string, user_id bigint")
    cities = spark.createDataFrame([(1, "north"), (2, "north")], "city_id bigint, area string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in visits.visitor_totals(actions, cities).collect()}
    assert got[(None, "all", None, None)] == (4, 3, 2) and got[(None, "area", "north", None)] == (3, 2, 1)
    assert got[("d2", "city", None, None)] == got[("d2", "area", None, None)] == (1, 1, 1)
    assert visits.visitor_totals(actions.limit(0), cities).count() == 0


def test_recommendations_from_many_small_parts(spark, small_dir, monkeypatch):
    for limit in ("OWNED_AT_ONCE", "ALIKE_AT_ONCE", "CELLS_AT_ONCE"):
        monkeypatch.setattr(scores, limit, 100)
    assert_same_rows(rows_of_spark(visits.product_recommendations_job(spark, small_dir)),
                     rows_of_duck(duck(small_dir), visits.PRODUCT_RECOMMENDATIONS_SQL))


def test_equal_scores_leave_a_part_only_k_times():
    # Made-up likenesses: one user owns product 0, which is equally like all others.
    owned = pa.table({"user_id": [7], "product_id": [0]})
    alike = pa.table({"owned": [0] * 50, "other": range(1, 51), "likeness": [5] * 50})
    (users, products, values), = scores.best_of_part(owned, alike, 3)
    assert (users.tolist(), products.tolist(), values.tolist()) == ([7] * 3, [1, 2, 3], [5] * 3)
