"""Visit-action tables: typed ingest, warehouse tables, file layouts.

Jobs that write a table return what they wrote, read back from storage.
Folders are fresh folders under the session's shared work folder.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.aggregates import OTHER_LABEL
from eventlens.operators.ingest import parse_visit_actions, quarantine_visit_actions, split_valid
from eventlens.plans.clickstream import area_product_clicks, has_click, has_list
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table


def _actions(spark, tables_dir):
    return read_table(spark, tables_dir, "visit_actions")


# --- typed ingest ----------------------------------------------------------------

def ingest_visit_actions(raw: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write valid typed rows to ``clean_dir`` and the failing raw rows to ``quarantine_dir``."""
    clean, _ = split_valid(parse_visit_actions(raw))
    clean.write.mode("overwrite").parquet(clean_dir)
    quarantine_visit_actions(raw).write.mode("overwrite").parquet(quarantine_dir)


def visit_actions_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clean visit actions (absent markers as nulls, id lists as arrays)."""
    clean_dir, bad_dir = fresh_dir(spark, "visit-clean"), fresh_dir(spark, "visit-quarantine")
    ingest_visit_actions(_actions(spark, tables_dir), clean_dir, bad_dir)
    return spark.read.parquet(clean_dir)


def visit_observed_totals(spark: SparkSession, raw: DataFrame, clean_dir: str) -> DataFrame:
    """Totals observed while the cleaned table is written: one pass over the data.

    ``observe`` attaches the aggregates to the write itself; Spark merges the
    metrics of successful task attempts only, so retried tasks count once.
    """
    obs = Observation(f"visit_totals_{uuid.uuid4().hex[:8]}")
    observed = raw.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_click()).alias("clicks"),
        F.count_if(has_list("order_category_ids")).alias("orders"),
        F.count_if(has_list("pay_category_ids")).alias("pays"))
    clean, _ = split_valid(parse_visit_actions(observed))
    clean.write.mode("overwrite").parquet(clean_dir)
    m = obs.get
    return spark.createDataFrame([(m["rows"], m["clicks"], m["orders"], m["pays"])],
                                 "rows bigint, clicks bigint, orders bigint, pays bigint")


def visit_observed_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_observed_totals(spark, _actions(spark, tables_dir), fresh_dir(spark, "visit-clean"))


VISIT_OBSERVED_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null') AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') AS BIGINT) AS pays
FROM visit_actions"""


# --- warehouse tables ---------------------------------------------------------------

NULL_MARK = "\ue000"  # a private-use character, which no public text holds

TEXT_TABLE_OPTIONS = {
    "sep": "\t", "nullValue": NULL_MARK, "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "header": "false",
}


def _sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def warehouse_load(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Create ``database`` and one tab-delimited text table per input, load, list.

    Tables are ``USING csv`` with a tab separator and ``NULL_MARK`` for null, so no
    Hive support is needed; values with tabs, quotes or newlines are quoted.  A
    text that equals the mark raises an error instead of turning into null.
    Loading overwrites, so a repeated load gives the same tables.  Returns one
    row per listed table with the row count read back from it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    opts = ", ".join(f"'{k}' {_sql_text(v)}" for k, v in TEXT_TABLE_OPTIONS.items())
    for name, df in tables.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING csv OPTIONS ({opts})")
        checked = df.select(*[
            F.when(F.col(f.name) == NULL_MARK, F.raise_error(F.lit(f"{name}.{f.name} holds the mark for null")))
            .otherwise(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else f.name
            for f in df.schema.fields])
        checked.write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    # SHOW TABLES also lists the session's temporary views; keep the database's own.
    listed = [r.tableName for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()
              if not r.isTemporary]
    counts = [spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in listed]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def visit_warehouse_load_job(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    db = database or f"eventlens_{uuid.uuid4().hex[:10]}"
    tables = {"user_visit_action": _actions(spark, tables_dir),
              "product_info": read_table(spark, tables_dir, "product_info"),
              "city_info": read_table(spark, tables_dir, "city_info")}
    return warehouse_load(spark, tables, db, fresh_dir(spark, "warehouse"))


VISIT_WAREHOUSE_LOAD_SQL = """
SELECT 'user_visit_action' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM visit_actions
UNION ALL SELECT 'product_info', CAST(count(*) AS BIGINT) FROM product_info
UNION ALL SELECT 'city_info', CAST(count(*) AS BIGINT) FROM city_info"""


# --- layouts --------------------------------------------------------------------------

def write_sorted(df: DataFrame, folder: str, ascending: bool = True) -> str:
    """Total order by action_time, session_id, page_id (nulls first when ascending).

    ``orderBy`` range-partitions and sorts, so part files in name order hold
    consecutive key ranges.
    """
    keys = ["action_time", "session_id", "page_id"]
    order = [F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k in keys]
    df.orderBy(*order).write.mode("overwrite").parquet(folder)
    return folder


def visit_actions_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(write_sorted(_actions(spark, tables_dir), fresh_dir(spark, "visit-sorted")))


def write_files(df: DataFrame, folder: str, files: int, number) -> None:
    """One file for each value from 0 to ``files - 1`` that column ``number`` takes.

    Every task first deals its rows to small Parquet files.  The task that writes
    a whole file then reads columns that are already compressed, a fraction of the
    bytes that shuffled rows take.  This suits few large files: there is a small
    one for every input partition and every file.
    """
    spark, dealt = df.sparkSession, fresh_dir(df.sparkSession, "dealt-rows")
    df.select(F.struct("*").alias("row"), number.cast("int").alias("file_no")).write.partitionBy("file_no").parquet(dealt)
    rows = spark.read.schema(T.StructType([T.StructField("row", df.schema), T.StructField("file_no", T.IntegerType())])).parquet(dealt)
    # A union of nothing but single partitions would have one partition, so it starts with an input that has none.
    whole = rows.where("file_no < 0")
    for i in range(files):
        whole = whole.union(rows.where(F.col("file_no") == i).coalesce(1))
    whole.select("row.*").write.mode("overwrite").parquet(folder)


def write_rebalanced(df: DataFrame, folder: str, files: int) -> str:
    """Exactly ``files`` files of similar size (rows are dealt out in turn)."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within its input partition
    turn = place + F.spark_partition_id()
    write_files(df, folder, files, F.pmod(turn, F.lit(files)))
    return folder


def visit_actions_rebalance_job(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    return spark.read.parquet(write_rebalanced(_actions(spark, tables_dir), fresh_dir(spark, "visit-rebal"), files))


def write_by_key(df: DataFrame, folder: str, files: int, key: str = "user_id") -> str:
    """At most ``files`` files, every key's rows in one file (hash partitioning)."""
    write_files(df, folder, files, F.pmod(F.hash(key), F.lit(files)))
    return folder


def visit_actions_by_user_layout_job(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    folder = write_by_key(_actions(spark, tables_dir), fresh_dir(spark, "visit-by-user"), files)
    return spark.read.parquet(folder).select("user_id", "session_id", "action_time", "page_id")


def write_city_outputs(df: DataFrame, folder: str, cities=(1, 2, 3)) -> str:
    """Listed cities to outputs 0..k-1, everything else (null included) to output k.

    Each output is its own ``out_no=<i>`` folder; rows are written unchanged.
    """
    out = F.lit(len(cities))
    for i, c in reversed(list(enumerate(cities))):
        out = F.when(F.col("city_id") == c, F.lit(i)).otherwise(out)
    df.withColumn("out_no", out.cast("int")).write.mode("overwrite").partitionBy("out_no").parquet(folder)
    return folder


def visit_actions_city_layout_job(spark: SparkSession, tables_dir: str, cities=(1, 2, 3)) -> DataFrame:
    folder = write_city_outputs(_actions(spark, tables_dir), fresh_dir(spark, "visit-city"), cities)
    written = spark.read.parquet(folder).groupBy("out_no").agg(F.count(F.lit(1)).alias("rows"))
    outputs = spark.range(0, len(cities) + 1).select(F.col("id").cast("int").alias("out_no"))
    return (outputs.join(written, "out_no", "left")
            .select("out_no", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


VISIT_ACTIONS_CITY_LAYOUT_SQL = """
WITH o AS (SELECT unnest([0, 1, 2, 3]) AS out_no),
c AS (SELECT CASE WHEN city_id = 1 THEN 0 WHEN city_id = 2 THEN 1 WHEN city_id = 3 THEN 2 ELSE 3 END AS out_no,
             count(*) AS n FROM visit_actions GROUP BY 1)
SELECT CAST(o.out_no AS INTEGER) AS out_no, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM o LEFT JOIN c USING (out_no)"""


def partition_tag(df: DataFrame, partitions: int = 8, key: str = "session_id", pick: int = 0) -> DataFrame:
    """Rows tagged with the partition that holds them, and one partition selected.

    Hash partitioning on ``key`` makes the tag a function of the key, so the
    selection is repeatable.
    """
    tagged = df.repartition(partitions, key).withColumn("partition_id", F.spark_partition_id())
    return tagged.where(F.col("partition_id") == pick)


def partition_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_tag(_actions(spark, tables_dir))


# --- city-share remark as a named aggregate -----------------------------------------------

REMARK_AGGREGATE = "city_remark"


def remark_text(names: list, counts: list, top: int = 2) -> str:
    """'<city> <n>%' for the top cities, plus '其他 <rest>%' when there are more.

    Runs once per group, so it sums and sorts plain Python values instead of
    building a frame for each of the (many, small) groups.  Rows with a null
    city name are left out.
    """
    per_city: dict[str, int] = {}
    for name, n in zip(names, counts):
        if name is None or n is None:
            continue
        per_city[name] = per_city.get(name, 0) + int(n)
    total = sum(per_city.values())
    ranked = sorted(per_city.items(), key=lambda kv: (-kv[1], kv[0]))
    parts, used = [], 0
    for name, n in ranked[:top]:
        pct = (n * 100) // total
        used += pct
        parts.append(f"{name} {pct}%")
    if len(ranked) > top:
        parts.append(f"{OTHER_LABEL} {100 - used}%")
    return ", ".join(parts)


def register_remark_aggregate(spark: SparkSession, name: str = REMARK_AGGREGATE) -> str:
    """Register ``name(city_name, clicks)``: a named aggregate usable in SQL.

    It is meant over rows already counted per (group, city), so each group it
    sees has at most one row per city however many clicks lie behind them.
    An Arrow aggregate hands each group over as Arrow arrays, with no pandas
    conversion per group.
    """
    ship_package(spark)

    @F.arrow_udf("string")
    def city_remark(names: pa.Array, clicks: pa.Array) -> str:
        return remark_text(names.to_pylist(), clicks.to_pylist())

    spark.udf.register(name, city_remark)
    return name


def product_city_remark(spark: SparkSession, actions: DataFrame, products: DataFrame,
                        cities: DataFrame) -> DataFrame:
    fn = register_remark_aggregate(spark)
    view = f"area_product_city_{uuid.uuid4().hex[:8]}"
    # The per-city counts are small, and adaptive execution would merge them
    # into a single task, leaving one Python worker to run every group.  An
    # explicit hash partitioning on the group keys keeps the Python aggregate
    # spread over all cores and already satisfies both GROUP BYs and the join.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (area_product_clicks(actions, products, cities, by_city=True)
     .repartition(parts, "area", "product_name").createOrReplaceTempView(view))
    # A Python aggregate cannot share a GROUP BY with built-in aggregates, so
    # the total and the remark are two aggregations over the same view.
    return spark.sql(f"""
        SELECT t.area, t.product_name, t.click_count, r.city_remark
        FROM (SELECT area, product_name, CAST(sum(click_count) AS BIGINT) AS click_count
              FROM {view} GROUP BY area, product_name) t
        JOIN (SELECT area, product_name, {fn}(city_name, click_count) AS city_remark
              FROM {view} GROUP BY area, product_name) r
        ON t.area = r.area AND t.product_name = r.product_name""")


def product_city_remark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_city_remark(spark, _actions(spark, tables_dir), read_table(spark, tables_dir, "product_info"),
                               read_table(spark, tables_dir, "city_info"))



def _list_sql(c: str) -> str:
    return f"list_filter(string_split({c}, ','), lambda p: p <> '')"


def _list_ok_sql(c: str) -> str:
    return (f"({c} IS NULL OR {c} = 'null' OR coalesce(list_bool_and(list_transform({_list_sql(c)}, "
            f"lambda p: regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)), true))")


def _list_value_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 'null' THEN NULL "
            f"ELSE list_transform({_list_sql(c)}, lambda p: CAST(p AS BIGINT)) END AS {c}")


_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

VISIT_ACTIONS_INGEST_SQL = f"""
SELECT date, user_id, session_id, page_id, action_time,
       strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts,
       CASE WHEN search_keyword = 'null' THEN NULL ELSE search_keyword END AS search_keyword,
       CASE WHEN click_category_id = -1 THEN NULL ELSE click_category_id END AS click_category_id,
       CASE WHEN click_product_id = -1 THEN NULL ELSE click_product_id END AS click_product_id,
       {", ".join(_list_value_sql(c) for c in _LISTS)},
       city_id
FROM visit_actions
WHERE regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND {" AND ".join(_list_ok_sql(c) for c in _LISTS)}"""
