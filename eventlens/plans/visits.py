"""What visitors do over a session and over the days: funnels, searches, baskets, stays, returns.

Sessions and users can be very long (crawlers), so rows are summed up before
they meet, and anything that depends on the order within a session uses the
sliced operators instead of one window per session.  The ``*_SQL`` constants
state the same results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.times import real_date, utc_seconds
from eventlens.operators.ordered import next_in_order, running_in_order, slice_bounds
from eventlens.operators.scores import best_products
from eventlens.plans.clickstream import has_click, has_list
from eventlens.session import fresh_dir
from eventlens.sources.tables import read_table


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per day, the sessions that start on it and how many go on to click, then order, then pay.

    An order counts from the session's first click on, and a payment from such
    an order on.
    """
    time = F.col("action_time")
    sessions = actions.groupBy("session_id").agg(
        F.min(time).alias("start"), F.min(F.when(has_click(), time)).alias("first_click"),
        F.max(F.when(has_list("order_category_ids"), time)).alias("last_order"),
        F.max(F.when(has_list("pay_category_ids"), time)).alias("last_pay"))
    orders = actions.where(has_list("order_category_ids")).select("session_id", "action_time").distinct()
    paid = (orders.join(sessions.select("session_id", "first_click", "last_pay"), "session_id")
            .where(time.between(F.col("first_click"), F.col("last_pay")))
            .select("session_id", F.lit(True).alias("paid")).distinct())
    return (sessions.join(paid, "session_id", "left").groupBy(F.substring("start", 1, 10).alias("day"))
            .agg(F.count("*").alias("sessions"), F.count("first_click").alias("clicked"),
                 F.count_if(F.col("last_order") >= F.col("first_click")).alias("ordered"),
                 F.count("paid").alias("paid")))


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, tables_dir, "visit_actions"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT session_id AS s, action_time AS t, coalesce(click_category_id <> -1, false) AS c,
                  coalesce(order_category_ids <> 'null', false) AS o, coalesce(pay_category_ids <> 'null', false) AS p
           FROM visit_actions),
clicked AS (SELECT s, min(t) AS t FROM a WHERE c GROUP BY s),
ordered AS (SELECT a.s, min(a.t) AS t FROM a JOIN clicked k ON a.s = k.s AND a.t >= k.t WHERE o GROUP BY a.s),
paid AS (SELECT DISTINCT a.s FROM a JOIN ordered k ON a.s = k.s AND a.t >= k.t WHERE p)
SELECT substr(start, 1, 10) AS day, count(*) AS sessions, count(clicked.s) AS clicked, count(ordered.s) AS ordered,
       count(paid.s) AS paid
FROM (SELECT s, min(t) AS start FROM a GROUP BY s) x LEFT JOIN clicked USING (s) LEFT JOIN ordered USING (s)
LEFT JOIN paid USING (s) GROUP BY 1"""


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per search keyword, its searches and how many of them led to a click.

    A click belongs to its session's latest search at or before it.  Keywords
    are compared without outer white space and case; blank searches are left
    out but still end the search before them.
    """
    time = F.col("action_time")
    searched = F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "null")
    either = actions.where(searched | has_click()).select(
        "session_id", "action_time", (~searched).alias("only_clicked"), has_click().alias("clicked"))
    # Of actions at the same time, searches come first.
    answered = (running_in_order(either, ["session_id"], ["action_time", "only_clicked"],
                                 [("search_time", "max", F.when(~F.col("only_clicked"), time))])
                .where(F.col("clicked") & F.col("search_time").isNotNull())
                .select("session_id", F.col("search_time").alias("action_time"), F.lit(True).alias("answered"))
                .distinct())
    keyword = F.lower(F.regexp_replace("search_keyword", r"(?U)\A\s+|\s+\z", ""))
    searches = (actions.where(searched).select("session_id", "action_time", keyword.alias("keyword"))
                .where("keyword != ''"))
    return (searches.join(answered, ["session_id", "action_time"], "left").groupBy("keyword")
            .agg(F.count("*").alias("searches"), F.count("answered").alias("clicked"))
            .withColumn("click_rate", F.col("clicked") / F.col("searches")))


def search_click_through_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_click_through(read_table(spark, tables_dir, "visit_actions"))


SEARCH_CLICK_THROUGH_SQL = """
WITH s AS (SELECT session_id, action_time AS t, search_keyword AS k FROM visit_actions WHERE search_keyword <> 'null'),
n AS (SELECT session_id, t, lead(t) OVER (PARTITION BY session_id ORDER BY t) AS following
      FROM (SELECT DISTINCT session_id, t FROM s)),
c AS (SELECT DISTINCT n.session_id, n.t FROM n JOIN visit_actions v ON v.session_id = n.session_id
      AND v.click_category_id <> -1 AND v.action_time >= n.t AND (following IS NULL OR v.action_time < following))
SELECT lower(regexp_replace(k, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS keyword, count(*) AS searches,
       count(c.t) AS clicked, count(c.t) / count(*) AS click_rate
FROM s LEFT JOIN c ON s.session_id = c.session_id AND s.t = c.t GROUP BY 1 HAVING keyword <> ''"""


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Pairs of products paid for in one session, and their lift: how much more often than by chance.

    A session's basket holds each product once.  Pairs are counted before they
    are shuffled, so the output of a large basket is bounded by the catalogue.
    """
    ids = F.explode(F.split("pay_product_ids", ","))
    items = (actions.where(has_list("pay_product_ids")).select("session_id", ids.alias("id"))
             .where(F.col("id").rlike(r"\A[0-9]+\z"))
             .select("session_id", F.col("id").try_cast("bigint").alias("product")).dropna().distinct())
    sizes = items.groupBy("product").agg(F.count("*").alias("baskets"))
    side = lambda name: items.select("session_id", F.col("product").alias(f"product_{name}"))
    size = lambda name: sizes.select(F.col("product").alias(f"product_{name}"), F.col("baskets").alias(f"baskets_{name}"))
    pairs = (side("a").join(side("b"), "session_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    total = items.select(F.count_distinct("session_id")).scalar()
    return (pairs.join(size("a"), "product_a").join(size("b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                    .alias("lift")))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, tables_dir, "visit_actions"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT session_id AS s, CAST(id AS BIGINT) AS p
           FROM (SELECT session_id, unnest(string_split(pay_product_ids, ',')) AS id FROM visit_actions)
           WHERE regexp_full_match(id, '[0-9]+')),
n AS (SELECT p, count(*) AS n FROM i GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM i a JOIN i b ON a.s = b.s AND a.p < b.p GROUP BY 1, 2)
SELECT a, b, pairs.n, x.n, y.n, CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT s) FROM i) / (x.n * y.n) AS lift
FROM pairs JOIN n x ON x.p = a JOIN n y ON y.p = b"""


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many are active each number of days later."""
    days = actions.select("user_id", real_date(F.col("date")).alias("day")).where("day IS NOT NULL").distinct()
    later = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = (later.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count("*").alias("users")))
    newcomers = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("first_day_users", newcomers)
            .withColumn("rate", F.col("users") / F.col("first_day_users")))


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(read_table(spark, tables_dir, "visit_actions"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM visit_actions
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS n FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users, any_value(n) AS first_day_users,
       count(*) / any_value(n) AS rate
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY 1, 2"""


def page_stay_time(actions: DataFrame) -> DataFrame:
    """Per page, how long visitors stay until their next action: mean, median and 95th percentile in seconds.

    Equal rows count once.  The percentiles are exact: stays are counted by
    length first, so a page's window holds one row per length.  Removing copies
    shuffles whole rows, so the slices are cut by the rows before that.
    """
    time, order = F.col("action_time"), ["at", "page_id"]
    timed = (actions.withColumn("at", utc_seconds(F.substring_index(time, " ", 1), F.expr("substr(action_time, 12)")))
             .where((F.substring(time, 11, 1) == " ") & F.col("at").isNotNull() & F.col("page_id").isNotNull())
             .drop("action_time"))
    bounds = slice_bounds(timed, ["session_id", *order])
    seen = timed.distinct().select("session_id", *order)
    stays = next_in_order(seen, ["session_id"], order, "at", "left_at", bounds=bounds).where("left_at IS NOT NULL")
    lengths = stays.groupBy("page_id", (F.col("left_at") - F.col("at")).alias("seconds")).agg(F.count("*").alias("n"))
    page = Window.partitionBy("page_id")
    ranked = lengths.select("page_id", "seconds", "n", F.sum("n").over(page).alias("stays"),
                            F.sum("n").over(page.orderBy("seconds")).alias("up_to"))
    share = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("stays") * percent, F.col("seconds")))
    return ranked.groupBy("page_id").agg(
        F.sum("n").alias("stays"), (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
        share(50).alias("median_seconds"), share(95).alias("p95_seconds"))


def page_stay_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_stay_time(read_table(spark, tables_dir, "visit_actions"))


PAGE_STAY_TIME_SQL = """
WITH v AS (SELECT session_id, page_id, epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS came
           FROM (SELECT DISTINCT * FROM visit_actions)
           WHERE page_id IS NOT NULL AND length(action_time) = 19),
s AS (SELECT page_id, lead(came) OVER (PARTITION BY session_id ORDER BY came, page_id) - came AS seconds
      FROM v WHERE came IS NOT NULL)
SELECT page_id, count(*) AS stays, avg(seconds) AS mean_seconds, quantile_disc(seconds, 0.5) AS median_seconds,
       quantile_disc(seconds, 0.95) AS p95_seconds
FROM s WHERE seconds IS NOT NULL GROUP BY page_id"""


def purchases(actions: DataFrame) -> DataFrame:
    """``actions`` once per product id that they pay for, as ``product_id``."""
    return (actions.where(has_list("pay_product_ids"))
            .withColumn("product_id", F.explode(F.split("pay_product_ids", ",")))
            .where(F.col("product_id").rlike(r"\A[0-9]+\z"))
            .withColumn("product_id", F.col("product_id").try_cast("bigint")).where("product_id IS NOT NULL"))


def with_fifth(users: DataFrame, value: str, out: str) -> DataFrame:
    """Adds ``out``: 1 to 5 by the share of users whose ``value`` is strictly lower.

    Users are counted per value first, so the running total in one task sees
    only the distinct values: days, or counts that few users share at the top.
    """
    counts = users.groupBy(value).agg(F.count("*").alias("n"))
    through = F.sum("n").over(Window.orderBy(value))
    everyone = F.sum("n").over(Window.partitionBy(F.lit(1)))
    scores = counts.select(value, (F.floor(5 * (through - F.col("n")) / everyone) + 1).cast("int").alias(out))
    return users.join(scores, value)


def user_value_scores(actions: DataFrame) -> DataFrame:
    """Every buyer's last purchase day, sessions with a purchase and products, each scored from 1 to 5."""
    users = (purchases(actions).groupBy("user_id", "session_id", "product_id").agg(F.max("date").alias("date"))
             .groupBy("user_id").agg(F.max("date").alias("last_day"), F.count_distinct("session_id").alias("sessions"),
                                     F.count_distinct("product_id").alias("products")))
    for value, out in (("last_day", "recency_score"), ("sessions", "frequency_score"), ("products", "breadth_score")):
        users = with_fifth(users, value, out)
    return users.select("user_id", "last_day", "sessions", "products", "recency_score", "frequency_score", "breadth_score")


def user_value_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_value_scores(read_table(spark, tables_dir, "visit_actions"))


_PURCHASES_SQL = """
p AS (SELECT * REPLACE (CAST(product_id AS BIGINT) AS product_id)
      FROM (SELECT user_id, session_id, date, unnest(string_split(pay_product_ids, ',')) AS product_id FROM visit_actions)
      WHERE regexp_full_match(product_id, '[0-9]+'))"""

USER_VALUE_SCORES_SQL = f"""
WITH {_PURCHASES_SQL},
u AS (SELECT user_id, max(date) AS d, count(DISTINCT session_id) AS s, count(DISTINCT product_id) AS n FROM p GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY d) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY s) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER) FROM u"""


def product_recommendations(actions: DataFrame, k: int = 10) -> DataFrame:
    """For every buyer, the ``k`` most similar products they haven't bought.

    Two products are as similar as the cosine between their sets of buyers. A
    product's score adds up its similarity to everything the user has bought,
    in whole billionths, so that the order of the sum doesn't matter.
    """
    spark = actions.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    bought = saved(purchases(actions).where("user_id IS NOT NULL").select("user_id", "product_id").distinct(), "bought")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    side = lambda df, name: df.withColumnsRenamed({"product_id": name, "buyers": f"{name}_buyers"})
    both = (side(bought, "owned").join(side(bought, "other"), "user_id").where("owned < other")
            .groupBy("owned", "other").agg(F.count("*").alias("both")))
    share = F.col("both") / F.sqrt(F.col("owned_buyers").cast("double") * F.col("other_buyers"))
    alike = (both.join(side(buyers, "owned"), "owned").join(side(buyers, "other"), "other")
             .select("owned", "other", F.round(F.round(share, 9) * 1e9).cast("int").alias("likeness")))
    either_way = F.explode(F.array(F.struct("owned", "other"), F.struct(F.col("other").alias("owned"), F.col("owned").alias("other"))))
    alike = saved(alike, "products-alike").select(either_way.alias("pair"), "likeness").select("pair.*", "likeness")
    return best_products(bought, alike, k).select("user_id", "rank", "product_id", (F.col("score") / 1e9).alias("score"))


def product_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, tables_dir, "visit_actions"))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {_PURCHASES_SQL},
b AS (SELECT DISTINCT user_id AS u, product_id AS p FROM p WHERE user_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
s AS (SELECT x.p AS a, y.p AS b, CAST(round(count(*) / sqrt(any_value(m.n) * any_value(o.n)), 9) AS DECIMAL(18, 9)) AS s
      FROM b x JOIN b y ON x.u = y.u AND x.p <> y.p JOIN n m ON m.p = x.p JOIN n o ON o.p = y.p GROUP BY 1, 2),
t AS (SELECT u, s.b AS p, sum(s) AS s FROM b JOIN s ON b.p = s.a GROUP BY 1, 2),
r AS (SELECT u, CAST(row_number() OVER (PARTITION BY u ORDER BY s DESC, p) AS INTEGER) AS r, p, CAST(s AS DOUBLE) AS s
      FROM t ANTI JOIN b USING (u, p) WHERE s > 0)
SELECT * FROM r WHERE r <= 10"""


def visitor_totals(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Actions, sessions and users per city, per area and over all places, by day and over all days.

    ``day`` is null in totals over all days; ``place`` names the level.  Actions
    without a known city have neither area nor city.  Rows are summed up per
    visitor before they are copied to the six levels.
    """
    known = cities.select("city_id", "area")
    visitors = (actions.groupBy("date", "city_id", "session_id", "user_id").agg(F.count("*").alias("actions"))
                .join(known.select(F.col("city_id").alias("known_id"), "area"), F.col("city_id") == F.col("known_id"), "left"))
    nothing = F.lit(None)

    def level(day, place: str, area, city):
        return F.struct(day.cast("string").alias("day"), F.lit(place).alias("place"), area.cast("string").alias("area"),
                        city.cast("bigint").alias("city_id"))

    levels = [level(day, *rest) for day in (F.col("date"), nothing) for rest in (
        ("city", F.col("area"), F.col("known_id")), ("area", F.col("area"), nothing), ("all", nothing, nothing))]
    return (visitors.select(F.explode(F.array(*levels)).alias("level"), "session_id", "user_id", "actions")
            .select("level.*", "session_id", "user_id", "actions").groupBy("day", "place", "area", "city_id")
            .agg(F.sum("actions").alias("actions"), F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users")))


def visitor_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_totals(read_table(spark, tables_dir, "visit_actions"), read_table(spark, tables_dir, "city_info"))


_VISITOR_COUNTS = "count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users FROM v"

VISITOR_TOTALS_SQL = f"""
WITH v AS (SELECT date, session_id, user_id, c.city_id, c.area FROM visit_actions a LEFT JOIN city_info c ON a.city_id = c.city_id)
SELECT date AS day, 'city' AS place, area, city_id, {_VISITOR_COUNTS} GROUP BY date, area, city_id
UNION ALL SELECT date, 'area', area, NULL, {_VISITOR_COUNTS} GROUP BY date, area
UNION ALL SELECT date, 'all', NULL, NULL, {_VISITOR_COUNTS} GROUP BY date
UNION ALL SELECT NULL, 'city', area, city_id, {_VISITOR_COUNTS} GROUP BY area, city_id
UNION ALL SELECT NULL, 'area', area, NULL, {_VISITOR_COUNTS} GROUP BY area
UNION ALL SELECT NULL, 'all', NULL, NULL, {_VISITOR_COUNTS} HAVING count(*) > 0"""
