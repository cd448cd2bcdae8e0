"""Clickstream analyses over user visit actions.

Each ``*_job(spark, tables_dir)`` function reads the raw tables from a tables
folder and returns the result DataFrame; the DataFrame-level function it calls
is reusable on any visit-action DataFrame (batch or, where noted, streaming).
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.aggregates import share_remark
from eventlens.operators.ordered import next_in_order
from eventlens.sources.tables import read_table

CLICK, ORDER, PAY = 0, 1, 2


def has_list(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c != F.lit("null"))


def has_click() -> Column:
    c = F.col("click_category_id")
    return c.isNotNull() & (c != -1)


def _tagged(ids: Column, kind: int) -> Column:
    return F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")))


def category_actions(actions: DataFrame, exclusive: bool, keep: list[str] | None = None) -> DataFrame:
    """One row per (category_id text, kind) occurrence of a visit action.

    ``exclusive``: a row counts as click, else order, else payment.  Otherwise
    a row counts independently on every side it carries.  Ids in a list count
    each time they appear.  ``keep`` names columns of the action to carry along.
    """
    click = F.array(F.struct(F.col("click_category_id").cast("string").alias("category_id"),
                             F.lit(CLICK).alias("kind")))
    orders = _tagged(F.split(F.col("order_category_ids"), ",", -1), ORDER)
    pays = _tagged(F.split(F.col("pay_category_ids"), ",", -1), PAY)
    empty = F.array().cast("array<struct<category_id:string,kind:int>>")
    if exclusive:
        items = (F.when(has_click(), click)
                 .when(has_list("order_category_ids"), orders)
                 .when(has_list("pay_category_ids"), pays)
                 .otherwise(empty))
    else:
        items = F.concat(F.when(has_click(), click).otherwise(empty),
                         F.when(has_list("order_category_ids"), orders).otherwise(empty),
                         F.when(has_list("pay_category_ids"), pays).otherwise(empty))
    return actions.select(*(keep or []), F.inline(items))


def category_totals(actions: DataFrame, exclusive: bool) -> DataFrame:
    """Per category id: clicks, orders and pays (0 where none)."""
    return (category_actions(actions, exclusive)
            .groupBy("category_id")
            .agg(F.count_if(F.col("kind") == CLICK).alias("clicks"),
                 F.count_if(F.col("kind") == ORDER).alias("orders"),
                 F.count_if(F.col("kind") == PAY).alias("pays")))


def rank_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows);
    numbering then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories(actions: DataFrame, n: int = 10, exclusive: bool = True) -> DataFrame:
    totals = category_totals(actions, exclusive)
    order = [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(), F.col("category_id").asc()]
    return rank_top(totals, order, n).select("category_id", "clicks", "orders", "pays", "rank")


def top_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 categories where each action row is one kind only."""
    return top_categories(read_table(spark, tables_dir, "visit_actions"), exclusive=True)


def top_categories_independent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 categories where one row can be click, order and payment at once."""
    return top_categories(read_table(spark, tables_dir, "visit_actions"), exclusive=False)


def category_action_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category seen on any side, with its click, order and pay counts."""
    return category_totals(read_table(spark, tables_dir, "visit_actions"), exclusive=False)


_CATEGORY_ITEMS_SQL = """
WITH items AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, 0 AS kind FROM visit_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1 {click_only}
  UNION ALL
  SELECT unnest(string_split(order_category_ids, ',')) AS category_id, 1 AS kind FROM visit_actions
  WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null' {order_only}
  UNION ALL
  SELECT unnest(string_split(pay_category_ids, ',')) AS category_id, 2 AS kind FROM visit_actions
  WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' {pay_only}
), totals AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE kind = 0) AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS orders,
         CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS pays
  FROM items GROUP BY category_id
)"""
_NO_CLICK = "(click_category_id IS NULL OR click_category_id = -1)"
_NO_ORDER = "(order_category_ids IS NULL OR order_category_ids = 'null')"
_EXCLUSIVE = dict(click_only="", order_only=f"AND {_NO_CLICK}",
                  pay_only=f"AND {_NO_CLICK} AND {_NO_ORDER}")
_INDEPENDENT = dict(click_only="", order_only="", pay_only="")
_TOP10 = """
SELECT category_id, clicks, orders, pays,
       CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank
FROM totals ORDER BY rank LIMIT 10"""

TOP_CATEGORIES_SQL = _CATEGORY_ITEMS_SQL.format(**_EXCLUSIVE) + _TOP10
TOP_CATEGORIES_INDEPENDENT_SQL = _CATEGORY_ITEMS_SQL.format(**_INDEPENDENT) + _TOP10
CATEGORY_ACTION_TOTALS_SQL = _CATEGORY_ITEMS_SQL.format(**_INDEPENDENT) + "\nSELECT * FROM totals"



def top_category_sessions(actions: DataFrame, n_categories: int = 10, n_sessions: int = 10) -> DataFrame:
    """For each top category, its ``n_sessions`` sessions with the most clicks on it.

    The top categories are at most ``n_categories`` rows, so broadcasting
    them is bounded by the argument, not by the data.  Clicks are counted per
    (category, session) with a map-side partial count; the per-category
    ``row_number() <= n`` lets Spark keep only the first ``n`` sessions of
    each category in every task before the shuffle (a partial window group
    limit), so a category with millions of sessions never reaches one task
    whole.  Ties in clicks go to the smaller session id.
    """
    top = top_categories(actions, n_categories).select("category_id")
    clicks = (actions.where(has_click() & F.col("session_id").isNotNull())
              .select(F.col("click_category_id").cast("string").alias("category_id"), "session_id")
              .join(F.broadcast(top), "category_id")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("session_id").asc())
    return (clicks.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n_sessions))


def top_category_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most active sessions of each of the top 10 categories."""
    return top_category_sessions(read_table(spark, tables_dir, "visit_actions"))


TOP_CATEGORY_SESSIONS_SQL = _CATEGORY_ITEMS_SQL.format(**_EXCLUSIVE) + """,
top AS (
  SELECT category_id FROM totals ORDER BY clicks DESC, orders DESC, pays DESC, category_id LIMIT 10
), sc AS (
  SELECT CAST(v.click_category_id AS VARCHAR) AS category_id, v.session_id, CAST(count(*) AS BIGINT) AS clicks
  FROM visit_actions v
  WHERE v.click_category_id IS NOT NULL AND v.click_category_id <> -1 AND v.session_id IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT sc.*, CAST(row_number() OVER (PARTITION BY sc.category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS rank
  FROM sc JOIN top USING (category_id)
)
SELECT category_id, session_id, clicks, rank FROM ranked WHERE rank <= 10"""


def top_category_sessions_independent(actions: DataFrame, n_categories: int = 10, n_sessions: int = 10) -> DataFrame:
    """The most clicking sessions of each top category, where a row counts on every side it carries.

    Also gives the sessions' orders and payments in the category.  Only clicks
    rank a session, and ties go to the smaller session id.
    """
    top = top_categories(actions, n_categories, exclusive=False).select("category_id", F.col("rank").alias("category_rank"))
    counts = (category_actions(actions.where(F.col("session_id").isNotNull()), exclusive=False, keep=["session_id"])
              .join(F.broadcast(top), "category_id").groupBy("category_id", "category_rank", "session_id")
              .agg(*[F.count_if(F.col("kind") == kind).alias(name)
                     for kind, name in ((CLICK, "clicks"), (ORDER, "orders"), (PAY, "pays"))]))
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("session_id").asc())
    return (counts.where("clicks > 0").withColumn("session_rank", F.row_number().over(w).cast("int"))
            .where(F.col("session_rank") <= n_sessions)
            .select("category_id", "category_rank", "session_id", "session_rank", "clicks", "orders", "pays"))


def top_category_sessions_independent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_sessions_independent(read_table(spark, tables_dir, "visit_actions"))


TOP_CATEGORY_SESSIONS_INDEPENDENT_SQL = _CATEGORY_ITEMS_SQL.format(**_INDEPENDENT).replace(
    " AS kind FROM", " AS kind, session_id FROM") + """,
top AS (
  SELECT category_id, CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS category_rank
  FROM totals QUALIFY category_rank <= 10
), counted AS (
  SELECT category_id, category_rank, session_id, CAST(count(*) FILTER (WHERE kind = 0) AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS pays
  FROM items JOIN top USING (category_id) WHERE session_id IS NOT NULL GROUP BY ALL
)
SELECT category_id, category_rank, session_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS session_rank,
       clicks, orders, pays
FROM counted WHERE clicks > 0 QUALIFY session_rank <= 10"""

# --- page conversion ---------------------------------------------------------

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def page_conversion(actions: DataFrame, path=DEFAULT_PATH) -> DataFrame:
    """Single-hop conversion rates along ``path``.

    Pairs are consecutive actions of a session ordered by action_time text,
    then page_id, formed over the whole session before filtering (so 1, 9, 2
    is not a 1 -> 2 hop).  The denominator counts every visit to the source
    page.  Steps without a hop give no row.
    """
    pages = actions.select("session_id", "action_time", "page_id").where(F.col("page_id").isNotNull())
    steps = list(zip(path[:-1], path[1:]))
    spark = actions.sparkSession
    step_df = spark.createDataFrame(steps, "from_page bigint, to_page bigint")
    paired = next_in_order(pages, ["session_id"], ["action_time", "page_id"], "page_id", "next_page")
    hops = (paired.where(F.col("page_id").isin(list(path[:-1])))
            .groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("hops"))
            .join(F.broadcast(step_df), ["from_page", "to_page"]))
    visits = (pages.where(F.col("page_id").isin(list(path[:-1])))
              .groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visits")))
    return (hops.join(visits, "from_page")
            .select("from_page", "to_page", "hops", "visits",
                    (F.col("hops") / F.col("visits")).cast("double").alias("rate")))


def page_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion along pages 1 -> 2 -> ... -> 7."""
    return page_conversion(read_table(spark, tables_dir, "visit_actions"))


PAGE_CONVERSION_SQL = """
WITH p AS (SELECT session_id, action_time, page_id FROM visit_actions WHERE page_id IS NOT NULL),
pairs AS (
  SELECT page_id AS a,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS b
  FROM p),
steps AS (SELECT unnest([1,2,3,4,5,6]) AS from_page, unnest([2,3,4,5,6,7]) AS to_page),
hops AS (SELECT a AS from_page, b AS to_page, count(*) AS hops FROM pairs GROUP BY a, b),
visits AS (SELECT page_id AS from_page, count(*) AS visits FROM p GROUP BY page_id)
SELECT CAST(s.from_page AS BIGINT) AS from_page, CAST(s.to_page AS BIGINT) AS to_page,
       CAST(h.hops AS BIGINT) AS hops, CAST(v.visits AS BIGINT) AS visits,
       CAST(h.hops AS DOUBLE) / v.visits AS rate
FROM steps s JOIN hops h ON h.from_page = s.from_page AND h.to_page = s.to_page
JOIN visits v ON v.from_page = s.from_page"""


# --- products per area -------------------------------------------------------

def area_product_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame,
                        by_city: bool = False) -> DataFrame:
    """Click counts per (area, product_name[, city_name]).

    Click rows join the product and city dimensions (inner: unknown products
    or cities drop out).  Spark broadcasts a dimension by its size in bytes.
    """
    clicks = (actions.select("click_product_id", "city_id")
              .where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1)))
    prod = products.select("product_id", "product_name")
    city = cities.select("city_id", "city_name", "area")
    joined = (clicks.join(prod, clicks.click_product_id == prod.product_id)
              .join(city, "city_id"))
    keys = ["area", "product_name"] + (["city_name"] if by_city else [])
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def area_top_products(actions: DataFrame, products: DataFrame, cities: DataFrame,
                      max_rank: int = 3) -> DataFrame:
    """Per area, products ranked ``max_rank`` or better; ties share a rank."""
    counts = area_product_clicks(actions, products, cities)
    w = Window.partitionBy("area").orderBy(F.col("click_count").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= max_rank))


def _dims(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "visit_actions"),
            read_table(spark, tables_dir, "product_info"),
            read_table(spark, tables_dir, "city_info"))


def area_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 products (by name) per area with shared ranks."""
    return area_top_products(*_dims(spark, tables_dir))


def area_top_products_remark(actions: DataFrame, products: DataFrame, cities: DataFrame,
                             max_rank: int = 3) -> DataFrame:
    """``area_top_products`` plus each product's city split as text."""
    top = area_top_products(actions, products, cities, max_rank)
    by_city = area_product_clicks(actions, products, cities, by_city=True)
    remarks = share_remark(by_city, ["area", "product_name"], "city_name", "click_count",
                           out="city_remark").drop("total")
    return (top.join(remarks, ["area", "product_name"])
            .select("area", "product_name", "click_count", "rank", "city_remark"))


def area_top_products_remark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_top_products_remark(*_dims(spark, tables_dir))


def product_city_remark(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (area, product_name) with its clicks and city-share remark."""
    by_city = area_product_clicks(actions, products, cities, by_city=True)
    return (share_remark(by_city, ["area", "product_name"], "city_name", "click_count", out="city_remark")
            .withColumnRenamed("total", "click_count"))


_AREA_CLICKS_SQL = """
WITH c AS (
  SELECT ci.area, p.product_name, ci.city_name
  FROM visit_actions v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info ci ON v.city_id = ci.city_id
  WHERE v.click_product_id <> -1
), counts AS (
  SELECT area, product_name, CAST(count(*) AS BIGINT) AS click_count FROM c GROUP BY area, product_name
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM counts
), city_counts AS (
  SELECT area, product_name, city_name, count(*) AS n FROM c GROUP BY area, product_name, city_name
), city_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS rn,
         sum(n) OVER (PARTITION BY area, product_name) AS total,
         count(*) OVER (PARTITION BY area, product_name) AS members
  FROM city_counts
), remarks AS (
  SELECT area, product_name,
         string_agg(city_name || ' ' || CAST((n * 100) // total AS VARCHAR) || '%', ', ' ORDER BY rn)
           || CASE WHEN max(members) > 2
                   THEN ', 其他 ' || CAST(100 - sum((n * 100) // total) AS VARCHAR) || '%' ELSE '' END
           AS city_remark
  FROM city_ranked WHERE rn <= 2 GROUP BY area, product_name
)"""

AREA_TOP_PRODUCTS_SQL = _AREA_CLICKS_SQL + """
SELECT area, product_name, click_count, rank FROM ranked WHERE rank <= 3"""

AREA_TOP_PRODUCTS_REMARK_SQL = _AREA_CLICKS_SQL + """
SELECT r.area, r.product_name, r.click_count, r.rank, m.city_remark
FROM ranked r JOIN remarks m USING (area, product_name) WHERE r.rank <= 3"""

PRODUCT_CITY_REMARK_SQL = _AREA_CLICKS_SQL + """
SELECT c.area, c.product_name, c.click_count, m.city_remark
FROM counts c JOIN remarks m USING (area, product_name)"""


# --- simple per-key counts ---------------------------------------------------

def page_visit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per page_id (null is its own group)."""
    actions = read_table(spark, tables_dir, "visit_actions")
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, CAST(count(*) AS BIGINT) AS visits FROM visit_actions GROUP BY page_id"""


def session_page_lists(actions: DataFrame) -> DataFrame:
    """Each session's sorted page list (repeats kept) and its action count.

    Rows are first counted per (session, page) with a map-side partial
    count, so what reaches a session's task is one (page, repeats) pair per
    distinct page, not one row per visit; the sorted list is then expanded
    from the pairs.  A session with millions of visits over a few pages
    costs its task a few pairs.
    """
    per_page = actions.groupBy("session_id", "page_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.sort_array(F.collect_list(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "n"))))
    per_session = per_page.groupBy("session_id").agg(pairs.alias("_pairs"), F.sum("n").alias("actions"))
    pages = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["page_id"], p["n"].cast("int"))))
    return per_session.select("session_id", pages.alias("pages"), "actions")


def session_page_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's sorted page list (repeats kept) and its action count."""
    return session_page_lists(read_table(spark, tables_dir, "visit_actions"))


SESSION_PAGE_LISTS_SQL = """
SELECT session_id, coalesce(list_sort(list(page_id) FILTER (WHERE page_id IS NOT NULL)), []) AS pages,
       CAST(count(*) AS BIGINT) AS actions
FROM visit_actions GROUP BY session_id"""


def click_rows(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1))


def click_product_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click actions inner-joined to the product catalogue."""
    actions = read_table(spark, tables_dir, "visit_actions")
    products = read_table(spark, tables_dir, "product_info")
    clicks = click_rows(actions).select("session_id", "action_time", "click_product_id")
    return (clicks.join(products, clicks.click_product_id == products.product_id)
            .select("session_id", "action_time", "product_id", "product_name", "extend_info"))


CLICK_PRODUCT_JOIN_SQL = """
SELECT v.session_id, v.action_time, p.product_id, p.product_name, p.extend_info
FROM visit_actions v JOIN product_info p ON v.click_product_id = p.product_id
WHERE v.click_product_id <> -1"""


def product_click_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per catalogue product, 0 for products never clicked.

    Click counts are aggregated first (partial aggregation bounds a hot
    product), then looked up from the product side with default 0.
    """
    actions = read_table(spark, tables_dir, "visit_actions")
    products = read_table(spark, tables_dir, "product_info").select("product_id", "product_name")
    counts = (click_rows(actions).groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    return (products.join(counts, "product_id", "left")
            .select("product_id", "product_name", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")))


PRODUCT_CLICK_COUNTS_SQL = """
SELECT p.product_id, p.product_name, CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks
FROM product_info p LEFT JOIN (
  SELECT click_product_id, count(*) AS clicks FROM visit_actions
  WHERE click_product_id <> -1 GROUP BY click_product_id) c
ON p.product_id = c.click_product_id"""


def city_visits_right_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per city for every dimension city, plus unknown cities as extra rows."""
    actions = read_table(spark, tables_dir, "visit_actions")
    cities = read_table(spark, tables_dir, "city_info")
    visits = actions.groupBy("city_id").agg(F.count(F.lit(1)).alias("visits"))
    known = visits.join(cities, "city_id", "right").select("city_id", "city_name", "area", "visits")
    unknown = (visits.join(cities, "city_id", "left_anti")
               .select("city_id", F.lit(None).cast("string").alias("city_name"),
                       F.lit(None).cast("string").alias("area"), "visits"))
    return known.unionByName(unknown)


CITY_VISITS_RIGHT_JOIN_SQL = """
WITH v AS (SELECT city_id, CAST(count(*) AS BIGINT) AS visits FROM visit_actions GROUP BY city_id)
SELECT c.city_id, c.city_name, c.area, v.visits FROM city_info c LEFT JOIN v ON v.city_id = c.city_id
UNION ALL
SELECT v.city_id, NULL, NULL, v.visits FROM v WHERE v.city_id IS NULL
   OR v.city_id NOT IN (SELECT city_id FROM city_info)"""


def category_click_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by clicks within each city; ties share a rank."""
    actions = read_table(spark, tables_dir, "visit_actions")
    counts = (actions.where(has_click() & F.col("city_id").isNotNull())
              .groupBy("city_id", F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("city_id").orderBy(F.col("clicks").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


CATEGORY_CLICK_RANK_SQL = """
WITH c AS (SELECT city_id, click_category_id AS category_id, CAST(count(*) AS BIGINT) AS clicks
           FROM visit_actions WHERE click_category_id <> -1 AND city_id IS NOT NULL
           GROUP BY city_id, click_category_id)
SELECT *, CAST(rank() OVER (PARTITION BY city_id ORDER BY clicks DESC) AS INTEGER) AS rank FROM c"""


def visit_actions_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit actions with exact duplicate rows removed."""
    return read_table(spark, tables_dir, "visit_actions").distinct()


VISIT_ACTIONS_DISTINCT_SQL = "SELECT DISTINCT * FROM visit_actions"


def visit_reuse_two_aggs(actions: DataFrame, storage_level=None) -> DataFrame:
    """Click rows computed once (persisted) and fed to two aggregations.

    The click rows are projected to the two keys before persisting, so the
    cache holds two longs per click, not whole rows.
    """
    from pyspark import StorageLevel
    clicks = (actions.where(has_click()).select("click_category_id", "city_id")
              .persist(storage_level or StorageLevel.MEMORY_AND_DISK))
    by_category = clicks.groupBy(F.col("click_category_id").alias("dim_id")).agg(
        F.count(F.lit(1)).alias("clicks")).select(F.lit("category").alias("dimension"), "dim_id", "clicks")
    by_city = clicks.groupBy(F.col("city_id").alias("dim_id")).agg(
        F.count(F.lit(1)).alias("clicks")).select(F.lit("city").alias("dimension"), "dim_id", "clicks")
    return by_category.unionByName(by_city)


def visit_reuse_two_aggs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_reuse_two_aggs(read_table(spark, tables_dir, "visit_actions"))


VISIT_REUSE_TWO_AGGS_SQL = """
WITH c AS (SELECT * FROM visit_actions WHERE click_category_id <> -1)
SELECT 'category' AS dimension, click_category_id AS dim_id, CAST(count(*) AS BIGINT) AS clicks
FROM c GROUP BY click_category_id
UNION ALL
SELECT 'city', city_id, CAST(count(*) AS BIGINT) FROM c GROUP BY city_id"""
