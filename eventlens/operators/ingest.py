"""Ingest: raw rows or text lines in, typed rows (and quarantined rows) out.

Each parser is a pure column-expression transform, so the same function serves
a batch DataFrame and a streaming one, and all of it runs inside whole-stage
codegen.  Parsers return a DataFrame with a boolean ``_valid`` column;
``split_valid`` turns that into the clean rows and the quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_all

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ACTION_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_integer_text(c: Column) -> Column:
    """True when ``c`` is an optionally signed integer that fits in a long."""
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT) & c.try_cast("double").isNotNull()


def utc_timestamp_of(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC instant, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def split_valid(df: DataFrame, flag: str = "_valid") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows), both without the flag column."""
    good = df.where(F.col(flag)).drop(flag)
    bad = df.where(~F.col(flag)).drop(flag)
    return good, bad


# --- visit actions -----------------------------------------------------------

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _list_absent(c: Column) -> Column:
    return c.isNull() | (c == F.lit("null"))


def _list_pieces(c: Column) -> Column:
    return F.filter(F.split(c, ",", -1), lambda p: p != F.lit(""))


def parse_visit_actions(raw: DataFrame) -> DataFrame:
    """Typed visit actions with a ``_valid`` flag; see ``clean_visit_actions``.

    Absent markers become nulls (-1 in the click columns, the text ``null`` in
    the keyword and list columns), id lists become arrays of longs in list
    order, and ``action_ts`` is ``action_time`` read as UTC.  A row is valid
    when ``action_time`` is a real ``yyyy-MM-dd HH:mm:ss`` time and every list
    is absent or made only of integers.
    """
    action_ts = utc_timestamp_of(F.col("action_time"))
    valid = F.col("action_time").rlike(ACTION_TIME_TEXT) & action_ts.isNotNull()
    lists = {}
    for name in LIST_COLUMNS:
        c = F.col(name)
        pieces = _list_pieces(c)
        ok = _list_absent(c) | F.forall(pieces, lambda p: p.rlike(INTEGER_TEXT) & p.try_cast("bigint").isNotNull())
        valid = valid & ok
        lists[name] = F.when(_list_absent(c) | ~ok, F.lit(None).cast("array<bigint>")) \
            .otherwise(F.transform(pieces, lambda p: p.try_cast("bigint")))

    def click(name: str) -> Column:
        return F.when(F.col(name) == -1, F.lit(None).cast("bigint")).otherwise(F.col(name))

    kw = F.col("search_keyword")
    return raw.select(
        "date", "user_id", "session_id", "page_id", "action_time",
        action_ts.alias("action_ts"),
        F.when(kw == F.lit("null"), F.lit(None).cast("string")).otherwise(kw).alias("search_keyword"),
        click("click_category_id").alias("click_category_id"),
        click("click_product_id").alias("click_product_id"),
        *[lists[n].alias(n) for n in LIST_COLUMNS],
        "city_id",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )


def clean_visit_actions(raw: DataFrame) -> DataFrame:
    """Only the valid typed rows of ``parse_visit_actions``."""
    return split_valid(parse_visit_actions(raw))[0]


def quarantine_visit_actions(raw: DataFrame) -> DataFrame:
    """The raw input rows that fail validation, unchanged."""
    action_ts = utc_timestamp_of(F.col("action_time"))
    valid = F.col("action_time").rlike(ACTION_TIME_TEXT) & action_ts.isNotNull()
    for name in LIST_COLUMNS:
        c = F.col(name)
        valid = valid & (_list_absent(c) | F.forall(
            _list_pieces(c), lambda p: p.rlike(INTEGER_TEXT) & p.try_cast("bigint").isNotNull()))
    return raw.where(~F.coalesce(valid, F.lit(False)))


# --- ad clicks ---------------------------------------------------------------

MOST_MILLIS = (2 ** 63 - 1) // 1000  # a timestamp holds microseconds in 64 bits


def dedupe_log(log: DataFrame, keys=("topic_partition", "log_offset")) -> DataFrame:
    """One row per log position; re-delivered copies are identical rows."""
    return log.dropDuplicates(list(keys))


def parse_ad_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks from ``ts_ms area city user_id ad_id`` messages, with ``_valid``.

    A message is valid when it is not null and splits on single spaces into
    exactly five fields, fields 1, 4 and 5 integers and fields 2, 3 non-empty,
    and when its time fits a timestamp.
    """
    f = split_all(F.col("value"), " ")
    ms, area, city, user, ad = (F.get(f, i) for i in range(5))
    valid = (F.col("value").isNotNull() & (F.size(f) == 5)
             & is_integer_text(ms) & is_integer_text(user) & is_integer_text(ad)
             & (area != F.lit("")) & (city != F.lit(""))
             & ms.try_cast("bigint").between(-MOST_MILLIS, MOST_MILLIS))
    valid = F.coalesce(valid, F.lit(False))

    def ok(c: Column) -> Column:
        return F.when(valid, c)

    return log.select(
        "topic_partition", "log_offset", "arrival_ts",
        ok(F.timestamp_millis(ms.try_cast("bigint"))).alias("click_ts"),
        ok(area).alias("area"), ok(city).alias("city"),
        ok(user.try_cast("bigint")).alias("user_id"),
        ok(ad.try_cast("bigint")).alias("ad_id"),
        valid.alias("_valid"),
    )


def ad_clicks(log: DataFrame) -> DataFrame:
    """Valid, de-duplicated clicks of an ad-click log."""
    return split_valid(parse_ad_clicks(dedupe_log(log)))[0]


# --- sensor text lines -------------------------------------------------------

def parse_sensor_lines(lines: DataFrame, keep=("line_no",)) -> DataFrame:
    """``id,ts,temperature`` lines -> typed readings, with ``_valid``.

    Exactly three comma-separated fields; after trimming spaces the id is
    non-empty, ts an integer and temperature a decimal number.
    """
    f = split_all(F.col("value"), ",")
    sid, ts, temp = (F.trim(F.get(f, i)) for i in range(3))
    valid = (F.size(f) == 3) & (sid != F.lit("")) & is_integer_text(ts) & is_decimal_text(temp)
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        *keep,
        F.when(valid, sid).alias("id"),
        F.when(valid, ts.try_cast("bigint")).alias("ts"),
        F.when(valid, temp.try_cast("double")).alias("temperature"),
        valid.alias("_valid"),
    )


def sensor_file_readings(lines: DataFrame) -> DataFrame:
    """Valid typed readings of a sensor text file: line_no, id, ts, temperature."""
    return split_valid(parse_sensor_lines(lines))[0]


# --- web server log ----------------------------------------------------------

def access_log_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``: the line split on single spaces, every piece kept."""
    return lines.withColumn("fields", split_all(F.col("value"), " "))
