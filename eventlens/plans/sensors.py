"""Sensor monitoring: statistics, ordered per-sensor operators, event-time windows.

Readings carry an arrival order ``seq``, an event time ``ts`` (epoch seconds)
and an ``arrival_ts``.  Ordered operators follow ``seq`` per sensor; event-time
operators follow ``ts`` with a watermark derived from the arrival order.  The
``*_SQL`` constants state each result in plain SQL over the raw tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.ingest import sensor_file_readings
from eventlens.operators.ordered import (global_positions, global_running_max_before, next_in_order,
                                        previous_in_order, running_in_order, slice_bounds, trailing_rows, zip_in_order)
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def with_temperature(df: DataFrame) -> DataFrame:
    return df.where(F.col("temperature").isNotNull())


# --- whole-table and bucket statistics ----------------------------------------

def global_stats(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("readings"),
                  F.count("temperature").alias("temp_count"),
                  F.sum("temperature").alias("temp_sum"),
                  F.avg("temperature").alias("temp_mean"))


def sensor_global_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null temperatures, their sum and mean over the whole table."""
    return global_stats(readings(spark, tables_dir))


SENSOR_GLOBAL_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS readings, CAST(count(temperature) AS BIGINT) AS temp_count,
       sum(temperature) AS temp_sum, avg(temperature) AS temp_mean FROM sensor_readings"""


def bucket_fold(df: DataFrame, seed: float = 10.0, buckets: int = 2) -> DataFrame:
    """Fold of all temperatures with the seed applied once per bucket and once to merge.

    The answer is ``sum + seed * (buckets + 1)`` whatever the cluster layout:
    the bucket count is a parameter, not the number of partitions.
    """
    return with_temperature(df).agg(
        (F.coalesce(F.sum("temperature"), F.lit(0.0)) + F.lit(float(seed)) * (buckets + 1)).alias("value"))


def sensor_bucket_fold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucket_fold(readings(spark, tables_dir))


SENSOR_BUCKET_FOLD_SQL = """
SELECT coalesce(sum(temperature), 0) + 10.0 * 3 AS value FROM sensor_readings WHERE temperature IS NOT NULL"""


def two_level_max(df: DataFrame, seed: float = 0.0, buckets: int = 2) -> DataFrame:
    """Per sensor: seeded max within each bucket (seq mod buckets), summed."""
    per_bucket = (with_temperature(df)
                  .groupBy("id", F.pmod("seq", F.lit(buckets)).alias("bucket"))
                  .agg(F.greatest(F.max("temperature"), F.lit(float(seed))).alias("m")))
    return per_bucket.groupBy("id").agg(F.sum("m").alias("value"))


def sensor_two_level_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_level_max(readings(spark, tables_dir))


SENSOR_TWO_LEVEL_MAX_SQL = """
SELECT id, sum(m) AS value FROM (
  SELECT id, seq % 2 AS bucket, greatest(max(temperature), 0.0) AS m
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id, seq % 2) GROUP BY id"""


def bucket_max(df: DataFrame, buckets: int = 2) -> DataFrame:
    """Per bucket (seq mod n): readings and max temperature, plus the sum of maxima."""
    per = (with_temperature(df).groupBy(F.pmod("seq", F.lit(buckets)).alias("bucket"))
           .agg(F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temp")))
    # At most ``buckets`` rows: the total is a window over a bounded table.
    return per.withColumn("sum_of_max", F.sum("max_temp").over(Window.partitionBy()))


def sensor_bucket_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bucket_max(readings(spark, tables_dir))


SENSOR_BUCKET_MAX_SQL = """
WITH b AS (SELECT seq % 2 AS bucket, CAST(count(*) AS BIGINT) AS readings, max(temperature) AS max_temp
           FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY seq % 2)
SELECT bucket, readings, max_temp, sum(max_temp) OVER () AS sum_of_max FROM b"""


def mean_by_id(df: DataFrame) -> DataFrame:
    return with_temperature(df).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


MEAN_AGGREGATE_NAME = "mean_temp"


def register_mean_aggregate(spark: SparkSession, name: str = MEAN_AGGREGATE_NAME) -> str:
    """Register ``name(x DOUBLE)`` as a named aggregate callable from SQL.

    A grouped-aggregate pandas UDF: Spark ships each group's values to Python
    in Arrow batches.  Grouping queries that only need a mean should prefer
    the built-in ``avg``, which aggregates partially before the shuffle.
    """
    ship_package(spark)
    @F.pandas_udf("double")
    def mean_temp(values: pd.Series) -> float:
        values = values.dropna()
        return float(values.mean()) if len(values) else None

    spark.udf.register(name, mean_temp)
    return name


def sensor_mean_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean per sensor; the mean is also registered as ``mean_temp``."""
    register_mean_aggregate(spark)
    return mean_by_id(readings(spark, tables_dir))


SENSOR_MEAN_BY_ID_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS cnt, avg(temperature) AS avg_temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id"""


# --- routing -----------------------------------------------------------------

def threshold_split(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tags each reading ``high`` (temperature > threshold) or ``low``."""
    return with_temperature(df).select(
        "seq", "id", "ts", "temperature",
        F.when(F.col("temperature") > threshold, F.lit("high")).otherwise(F.lit("low")).alias("tag"))


def write_split(tagged: DataFrame, folder: str) -> None:
    """Write ``high`` and ``low`` readings as two outputs, ``tag=high`` and ``tag=low``, in one pass."""
    tagged.write.partitionBy("tag").parquet(folder)


def sensor_threshold_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings routed to a high and a low output; both read back."""
    folder = fresh_dir(spark, "temperature-split")
    tagged = threshold_split(readings(spark, tables_dir))
    write_split(tagged, folder)
    return spark.read.schema(tagged.schema).parquet(folder)


SENSOR_THRESHOLD_SPLIT_SQL = """
SELECT seq, id, ts, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL"""


def connect_warnings(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """High readings as (id, temperature, warning), low ones as (id, status)."""
    tagged = threshold_split(df, threshold)
    high = tagged.where(F.col("tag") == "high").select(
        "seq", "id", "temperature", F.lit("high temp warning").alias("status"))
    low = tagged.where(F.col("tag") == "low").select("seq", "id", F.lit("normal").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select("seq", "id", "temperature", "status")


def sensor_connect_warnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connect_warnings(readings(spark, tables_dir))


SENSOR_CONNECT_WARNINGS_SQL = """
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL"""


# --- ordered per-sensor operators ---------------------------------------------

def jump_alerts(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous one by >= threshold.

    The previous reading comes from the sliced ``previous_in_order``, so a
    sensor with a large share of all readings is spread over many tasks.
    """
    prev = previous_in_order(with_temperature(df), ["id"], ["seq"], "temperature", "previous_temp")
    return (prev.where(F.abs(F.col("temperature") - F.col("previous_temp")) >= threshold)
            .select("seq", "id", "previous_temp", F.col("temperature").alias("current_temp")))


def sensor_jump_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jump_alerts(readings(spark, tables_dir))


SENSOR_JUMP_ALERTS_SQL = """
SELECT seq, id, previous_temp, temperature AS current_temp FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - previous_temp) >= 10"""


def running_max_row(df: DataFrame) -> DataFrame:
    """Per reading, the sensor's hottest reading so far (earliest on ties)."""
    best = F.struct(F.col("temperature"), (-F.col("seq")).alias("neg_seq"), F.col("seq"), F.col("ts"))
    return (running_in_order(with_temperature(df), ["id"], ["seq"], [("_best", "max", best)])
            .select("seq", "id", F.col("_best.seq").alias("max_seq"), F.col("_best.ts").alias("max_ts"),
                    F.col("_best.temperature").alias("max_temp")))


def sensor_running_max_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_max_row(readings(spark, tables_dir))


SENSOR_RUNNING_MAX_ROW_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
b AS (SELECT seq, id,
        max({'t': temperature, 'n': -seq, 's': seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM r)
SELECT seq, id, best.s AS max_seq, best.ts AS max_ts, best.t AS max_temp FROM b"""


def running_reduce(df: DataFrame) -> DataFrame:
    """Per reading: its own ts with the sensor's highest temperature so far."""
    running = running_in_order(with_temperature(df), ["id"], ["seq"],
                               [("max_temp", "max", F.col("temperature"))])
    return running.select("seq", "id", "ts", "max_temp")


def sensor_running_reduce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_reduce(readings(spark, tables_dir))


SENSOR_RUNNING_REDUCE_SQL = """
SELECT seq, id, ts, max(temperature) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM sensor_readings WHERE temperature IS NOT NULL"""


def count_window_avg(df: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    framed = trailing_rows(with_temperature(df), ["id"], ["seq"], size,
                           [("avg_temp", "avg", F.col("temperature"))], ordinal="row_no")
    return (framed.where(F.col("row_no") % slide == 0)
            .select("id", F.col("row_no").cast("bigint"), "avg_temp"))


def sensor_count_window_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_window_avg(readings(spark, tables_dir))


SENSOR_COUNT_WINDOW_AVG_SQL = """
SELECT id, row_no, avg_temp FROM (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS row_no,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE row_no % 2 = 0"""


def moving_avg(df: DataFrame, previous: int = 2) -> DataFrame:
    """Count and mean of each reading and up to ``previous`` earlier ones, by (ts, seq)."""
    framed = trailing_rows(with_temperature(df), ["id"], ["ts", "seq"], previous + 1,
                           [("cnt", "count", F.lit(1)), ("avg_temp", "avg", F.col("temperature"))])
    return framed.select("seq", "id", "ts", "cnt", "avg_temp")


def sensor_moving_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moving_avg(readings(spark, tables_dir))


SENSOR_MOVING_AVG_SQL = """
SELECT seq, id, ts,
  CAST(count(*) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt,
  avg(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_temp
FROM sensor_readings WHERE temperature IS NOT NULL"""


def running_totals(df: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per reading, the sensor's count, sum (``total``) and mean up to it, and the count and mean before it.

    ``before`` holds the sensors' ``cnt``, ``total`` and ``avg_temp`` from earlier readings.
    """
    running = running_in_order(with_temperature(df).select("seq", "id", "temperature"), ["id"], ["seq"],
                               [("_cnt", "count", F.lit(1)), ("_sum", "sum", F.col("temperature"))])
    if before is None:
        before = df.sparkSession.createDataFrame([], "id string, cnt long, total double, avg_temp double")
    earlier = before.select("id", F.struct("cnt", "total", "avg_temp").alias("_b"))
    totals = running.join(earlier, "id", "left").select(
        "seq", "id", (F.col("_cnt") + F.coalesce("_b.cnt", F.lit(0))).alias("cnt"),
        (F.col("_sum") + F.coalesce("_b.total", F.lit(0.0))).alias("total"), F.col("_b.avg_temp").alias("_stored"))
    # A retraction carries the mean that the reading before added, not a new division.
    means = totals.withColumn("avg_temp", F.col("total") / F.col("cnt"))
    return (previous_in_order(means, ["id"], ["seq"], "avg_temp", "_previous")
            .select("seq", "id", "cnt", "total", "avg_temp", (F.col("cnt") - 1).alias("old_cnt"),
                    F.coalesce("_previous", "_stored").alias("old_avg")))


def changes(totals: DataFrame) -> DataFrame:
    """(retract old, add new) changes of ``running_totals``; a sensor's first reading only adds."""
    both = F.array(
        F.struct(F.lit(0).alias("change_no"), F.lit(False).alias("is_add"),
                 F.col("old_cnt").alias("cnt"), F.col("old_avg").alias("avg_temp")),
        F.struct(F.lit(1).alias("change_no"), F.lit(True).alias("is_add"), "cnt", "avg_temp"))
    shown = F.when(F.col("old_cnt") == 0, F.slice(both, 2, 1)).otherwise(both)
    return (totals.select("seq", "id", F.inline(shown))
            .select("seq", "change_no", "is_add", "id", "cnt", "avg_temp"))


def changelog(df: DataFrame) -> DataFrame:
    """Per reading, (retract old, add new) changes of the sensor's count and mean."""
    return changes(running_totals(df))


def sensor_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog(readings(spark, tables_dir))


SENSOR_CHANGELOG_SQL = """
WITH s AS (
  SELECT seq, id,
    count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_cnt,
    avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_avg,
    count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_cnt,
    avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_avg
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT seq, 0 AS change_no, false AS is_add, id, CAST(old_cnt AS BIGINT) AS cnt, old_avg AS avg_temp
FROM s WHERE old_cnt > 0
UNION ALL
SELECT seq, 1, true, id, CAST(new_cnt AS BIGINT), new_avg FROM s"""


def keyed_ordinal(df: DataFrame) -> DataFrame:
    """Each reading's 1-based position among its sensor's readings in seq order."""
    ordinal = running_in_order(df.select("seq", "id"), ["id"], ["seq"], [("ordinal", "count", F.lit(1))])
    return ordinal.select("seq", "id", F.col("ordinal").cast("bigint"))


def sensor_keyed_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_ordinal(readings(spark, tables_dir))


SENSOR_KEYED_ORDINAL_SQL = """
SELECT seq, id, CAST(row_number() OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS ordinal FROM sensor_readings"""


# --- rising-temperature alerts -------------------------------------------------

SMALLEST_POSITIVE_DOUBLE = 4.9e-324  # initial "last" value: a first reading above 0 is a rise

_TIMER_STATE = ("struct<pending:bigint,armed:bigint,"
                "fired:array<struct<armed_at:bigint,fired_at:bigint>>>")


def rising_alerts(df: DataFrame, interval: int = 10) -> DataFrame:
    """Timers armed by a rise and cancelled by a fall; those that fire.

    Per sensor in seq order: before each reading a pending timer whose
    deadline <= the reading's ts fires; a rise (temperature > last) arms a
    timer at ts + interval when none is pending; a fall cancels it.  A fall
    resets all state, so readings are cut into runs that each start at a fall;
    each run is folded in order by ``aggregate`` (JVM-side), and a run's last
    pending timer fires when the next run's first reading is at or after the
    deadline, or at the end of input.
    """
    r = with_temperature(df).select("id", "seq", "ts", "temperature")
    # The previous reading, the run number (falls so far) and the next run's
    # first ts come from sliced operators, so no sensor sits in one task; a
    # run (from one fall to the next) is folded in one piece.
    bounds = slice_bounds(r, ["id", "seq"], int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    r = previous_in_order(r, ["id"], ["seq"], "temperature", "_before", bounds=bounds)
    last = F.coalesce(F.col("_before"), F.lit(SMALLEST_POSITIVE_DOUBLE))
    r = (r.withColumn("_rise", F.col("temperature") > last)
         .withColumn("_fall", (F.col("temperature") < last).cast("int")))
    r = running_in_order(r, ["id"], ["seq"], [("_run", "sum", F.col("_fall"))], bounds=bounds)
    runs = r.groupBy("id", "_run").agg(
        F.array_sort(F.collect_list(F.struct("seq", "ts", "_rise"))).alias("_rows"))
    runs = next_in_order(runs.withColumn("_first_ts", F.col("_rows")[0]["ts"]),
                         ["id"], ["_run"], "_first_ts", "_next_ts")

    def step(state, row):
        fire = state["pending"].isNotNull() & (state["pending"] <= row["ts"])
        fired = F.when(fire, F.concat(state["fired"], F.array(
            F.struct(state["armed"].alias("armed_at"), state["pending"].alias("fired_at"))))) \
            .otherwise(state["fired"])
        pending = F.when(fire, F.lit(None).cast("bigint")).otherwise(state["pending"])
        armed = F.when(fire, F.lit(None).cast("bigint")).otherwise(state["armed"])
        arm = row["_rise"] & pending.isNull()
        return F.struct(F.when(arm, row["ts"] + interval).otherwise(pending).alias("pending"),
                        F.when(arm, row["ts"]).otherwise(armed).alias("armed"),
                        fired.alias("fired"))

    init = F.struct(F.lit(None).cast("bigint").alias("pending"), F.lit(None).cast("bigint").alias("armed"),
                    F.array().cast("array<struct<armed_at:bigint,fired_at:bigint>>").alias("fired"))
    folded = runs.withColumn("_s", F.aggregate("_rows", init, step))
    last_fires = F.col("_s.pending").isNotNull() & (F.col("_next_ts").isNull()
                                                     | (F.col("_s.pending") <= F.col("_next_ts")))
    tail = F.when(last_fires, F.array(F.struct(F.col("_s.armed").alias("armed_at"),
                                              F.col("_s.pending").alias("fired_at")))) \
        .otherwise(F.array().cast("array<struct<armed_at:bigint,fired_at:bigint>>"))
    return folded.select("id", F.inline(F.concat(F.col("_s.fired"), tail)))


def sensor_rising_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rising_alerts(readings(spark, tables_dir))


# --- arrival-time windows -------------------------------------------------------

def tumbling_counts(df: DataFrame, seconds: int = 15) -> DataFrame:
    """Readings and temperature sum per sensor and arrival-time window."""
    return (df.groupBy("id", F.window("arrival_ts", f"{seconds} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "temp_sum"))


def sensor_tumbling_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_counts(readings(spark, tables_dir))


SENSOR_TUMBLING_COUNTS_SQL = """
SELECT id, to_timestamp(floor(epoch(arrival_ts) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(arrival_ts) / 15) * 15 + 15) AS window_end,
       CAST(count(*) AS BIGINT) AS readings, sum(temperature) AS temp_sum
FROM sensor_readings GROUP BY 1, 2, 3"""


def window_end_counts(df: DataFrame, seconds: int = 15) -> DataFrame:
    """Per sensor and arrival window: window end in epoch ms and reading count."""
    return (df.groupBy("id", F.window("arrival_ts", f"{seconds} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("id", F.unix_millis(F.col("w.end")).alias("window_end_ms"), "readings"))


def sensor_window_end_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_end_counts(readings(spark, tables_dir))


SENSOR_WINDOW_END_COUNTS_SQL = """
SELECT id, CAST((floor(epoch(arrival_ts) / 15) * 15 + 15) * 1000 AS BIGINT) AS window_end_ms,
       CAST(count(*) AS BIGINT) AS readings
FROM sensor_readings GROUP BY 1, 2"""


# --- event-time windows with a watermark -------------------------------------------

def with_watermark(df: DataFrame, delay: int = 2, largest_before: int | None = None) -> DataFrame:
    """Adds ``watermark``: largest ts of all earlier readings (by seq) minus ``delay``.

    ``largest_before`` is the largest ts of readings that came before ``df``.
    """
    before = F.greatest(F.col("_max_before"), F.lit(largest_before).cast("bigint"))
    return (global_running_max_before(df, ["seq"], "ts", "_max_before")
            .withColumn("watermark", before - delay).drop("_max_before"))


def _window_start(seconds: int) -> Column:
    return F.col("ts") - F.pmod(F.col("ts"), F.lit(seconds))


def event_time_tumble(df: DataFrame, seconds: int = 10, delay: int = 2) -> DataFrame:
    """Count, mean and end per sensor and event-time window, late readings dropped."""
    w = with_watermark(df, delay).withColumn("_start", _window_start(seconds))
    kept = w.where(F.col("watermark").isNull() | (F.col("_start") + seconds > F.col("watermark")))
    return (with_temperature(kept).groupBy("id", "_start")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select("id", F.timestamp_seconds(F.col("_start") + seconds).alias("window_end"), "cnt", "avg_temp"))


def sensor_event_time_tumble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_time_tumble(readings(spark, tables_dir))


_WATERMARK_SQL = """
WITH wm AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark,
         CAST(floor(ts / {size}) AS BIGINT) * {size} AS window_start
  FROM sensor_readings)"""

SENSOR_EVENT_TIME_TUMBLE_SQL = _WATERMARK_SQL.format(size=10) + """
SELECT id, to_timestamp(window_start + 10) AS window_end, CAST(count(*) AS BIGINT) AS cnt,
       avg(temperature) AS avg_temp
FROM wm WHERE (watermark IS NULL OR window_start + 10 > watermark) AND temperature IS NOT NULL
GROUP BY id, window_start"""


def late_status(df: DataFrame, seconds: int = 15, delay: int = 2, lateness: int = 60,
                largest_before: int | None = None) -> DataFrame:
    """Tags each reading on_time, late (accepted into a fired window) or dropped."""
    w = with_watermark(df, delay, largest_before).withColumn("window_start", _window_start(seconds))
    end = F.col("window_start") + seconds
    wm = F.col("watermark")
    status = (F.when(wm.isNull() | (end > wm), F.lit("on_time"))
              .when(end + lateness > wm, F.lit("late"))
              .otherwise(F.lit("dropped")))
    return w.withColumn("status", status)


def sensor_late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_status(readings(spark, tables_dir)).select("seq", "id", "ts", "window_start", "status")


SENSOR_LATE_ROWS_SQL = _WATERMARK_SQL.format(size=15) + """
SELECT seq, id, ts, window_start,
  CASE WHEN watermark IS NULL OR window_start + 15 > watermark THEN 'on_time'
       WHEN window_start + 15 + 60 > watermark THEN 'late' ELSE 'dropped' END AS status
FROM wm"""


def window_min_row(df: DataFrame, seconds: int = 15, delay: int = 2, lateness: int = 60) -> DataFrame:
    """Coldest accepted reading per sensor and event-time window (smallest seq on ties)."""
    tagged = with_temperature(late_status(df, seconds, delay, lateness)).where(F.col("status") != "dropped")
    best = F.min(F.struct("temperature", "seq", "ts")).alias("b")
    return (tagged.groupBy("id", "window_start").agg(best)
            .select("id", "window_start", F.col("b.seq").alias("min_seq"), F.col("b.ts").alias("min_ts"),
                    F.col("b.temperature").alias("min_temp")))


def sensor_window_min_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_min_row(readings(spark, tables_dir))


SENSOR_WINDOW_MIN_ROW_SQL = _WATERMARK_SQL.format(size=15) + """
SELECT id, window_start, min({'t': temperature, 's': seq, 'ts': ts}).s AS min_seq,
       min({'t': temperature, 's': seq, 'ts': ts}).ts AS min_ts, min(temperature) AS min_temp
FROM wm WHERE temperature IS NOT NULL AND (watermark IS NULL OR window_start + 75 > watermark)
GROUP BY id, window_start"""


def allowed_lateness(df: DataFrame, seconds: int = 15, delay: int = 2, lateness: int = 60) -> DataFrame:
    """Final minimum per sensor and window, and how many versions were emitted.

    A window emits once when the watermark first reaches its end (if it holds
    an on-time reading) and once more for every accepted late reading.
    """
    tagged = with_temperature(late_status(df, seconds, delay, lateness)).where(F.col("status") != "dropped")
    return tagged.groupBy("id", "window_start").agg(
        F.min("temperature").alias("min_temp"),
        (F.max((F.col("status") == "on_time").cast("bigint")) + F.count_if(F.col("status") == "late"))
        .alias("versions"))


def sensor_allowed_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allowed_lateness(readings(spark, tables_dir))


SENSOR_ALLOWED_LATENESS_SQL = _WATERMARK_SQL.format(size=15) + """,
t AS (SELECT *, CASE WHEN watermark IS NULL OR window_start + 15 > watermark THEN 'on_time'
                     WHEN window_start + 75 > watermark THEN 'late' ELSE 'dropped' END AS status
      FROM wm WHERE temperature IS NOT NULL)
SELECT id, window_start, min(temperature) AS min_temp,
       CAST(max(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) + count(*) FILTER (WHERE status = 'late') AS BIGINT)
         AS versions
FROM t WHERE status <> 'dropped' GROUP BY id, window_start"""


# --- first rows, top-k, sampling ---------------------------------------------------

def take_first(df: DataFrame, n: int = 10) -> DataFrame:
    return df.orderBy("seq").limit(n)


def sensor_take_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return take_first(readings(spark, tables_dir))


SENSOR_TAKE_FIRST_SQL = "SELECT * FROM sensor_readings ORDER BY seq LIMIT 10"


def top_k(df: DataFrame, n: int = 10) -> DataFrame:
    """The n hottest readings (smaller seq first on ties) with rank 1..n."""
    order = [F.col("temperature").desc(), F.col("seq").asc()]
    top = with_temperature(df).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "seq", "id", "ts", "temperature")


def sensor_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k(readings(spark, tables_dir))


SENSOR_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, seq) AS INTEGER) AS rank, seq, id, ts, temperature
FROM sensor_readings WHERE temperature IS NOT NULL ORDER BY temperature DESC, seq LIMIT 10"""


def sample_rows(df: DataFrame, fraction: float = 0.1, with_replacement: bool = False,
                seed: int = 42) -> DataFrame:
    """Seeded sample; with replacement each row repeats Poisson(fraction) times."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sensor_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_rows(readings(spark, tables_dir))


# --- two sources ------------------------------------------------------------------

def file_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_file_readings(read_table(spark, tables_dir, "sensor_file_lines"))


def union_sources(stream_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
    a = stream_rows.select(F.lit("stream").alias("source"), F.col("seq").alias("ref"), "id", "ts", "temperature")
    b = file_rows.select(F.lit("file").alias("source"), F.col("line_no").alias("ref"), "id", "ts", "temperature")
    return a.unionByName(b)


def sensor_union_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_sources(readings(spark, tables_dir), file_readings(spark, tables_dir))


_FILE_READINGS_SQL = """
WITH f AS (SELECT line_no, string_split(value, ',') AS p FROM sensor_file_lines),
g AS (SELECT line_no, len(p) AS n, trim(p[1], ' ') AS id, trim(p[2], ' ') AS ts_t, trim(p[3], ' ') AS t_t FROM f),
file_readings AS (
  SELECT line_no, id, CAST(ts_t AS BIGINT) AS ts, CAST(t_t AS DOUBLE) AS temperature FROM g
  WHERE n = 3 AND id <> '' AND regexp_full_match(ts_t, '[+-]?[0-9]+')
    AND regexp_full_match(t_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"""

SENSOR_UNION_SOURCES_SQL = _FILE_READINGS_SQL + """
SELECT 'stream' AS source, seq AS ref, id, ts, temperature FROM sensor_readings
UNION ALL SELECT 'file', line_no, id, ts, temperature FROM file_readings"""


def sensor_ids_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (readings(spark, tables_dir).select("id")
            .union(file_readings(spark, tables_dir).select("id")).distinct())


SENSOR_IDS_UNION_SQL = _FILE_READINGS_SQL + """
SELECT id FROM sensor_readings UNION SELECT id FROM file_readings"""


def sensor_ids_both_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir).select("id").intersect(file_readings(spark, tables_dir).select("id"))


SENSOR_IDS_BOTH_SQL = _FILE_READINGS_SQL + """
SELECT id FROM sensor_readings INTERSECT SELECT id FROM file_readings"""


def readings_without_file_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sensor never appears in the file; duplicates kept (left anti join)."""
    ids = file_readings(spark, tables_dir).select("id").distinct()
    return readings(spark, tables_dir).select("seq", "id").join(ids, "id", "left_anti").select("seq", "id")


READINGS_WITHOUT_FILE_ID_SQL = _FILE_READINGS_SQL + """
SELECT seq, id FROM sensor_readings WHERE id NOT IN (SELECT id FROM file_readings)"""


def reading_order_zip(df: DataFrame) -> DataFrame:
    """Pairs the i-th reading by arrival (seq) with the i-th by event time (ts, seq).

    Both orders get global positions without a single-task window, then a
    full outer join on position; a missing side raises, since zipping needs
    inputs of equal length.
    """
    a = global_positions(df.select("seq"), ["seq"]).select("position", F.col("seq").alias("arrival_seq"))
    b = global_positions(df.select("seq", "ts"), ["ts", "seq"]).select(
        F.col("position").alias("_p"), F.col("seq").alias("event_seq"))
    z = a.join(b, a.position == b._p, "full_outer")
    check = F.when(F.col("arrival_seq").isNull() | F.col("event_seq").isNull(),
                   F.raise_error(F.lit("zip: inputs differ in length")))
    return z.select(F.coalesce("position", "_p").alias("position"), "arrival_seq", "event_seq",
                    (F.coalesce(check.cast("boolean"), F.col("arrival_seq") != F.col("event_seq")))
                    .alias("displaced"))


def reading_order_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_order_zip(readings(spark, tables_dir))


READING_ORDER_ZIP_SQL = """
WITH a AS (SELECT row_number() OVER (ORDER BY seq) AS position, seq FROM sensor_readings),
b AS (SELECT row_number() OVER (ORDER BY ts, seq) AS position, seq FROM sensor_readings)
SELECT CAST(a.position AS BIGINT) AS position, a.seq AS arrival_seq, b.seq AS event_seq,
       a.seq <> b.seq AS displaced FROM a JOIN b USING (position)"""


def sensor_columns_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings put together from two inputs without a common key, ids and temperatures, by position."""
    df = readings(spark, tables_dir)
    return zip_in_order(df.select("id", F.col("seq").alias("id_place")), ["id_place"],
                        df.select("temperature", F.col("seq").alias("temperature_place")), ["temperature_place"])


SENSOR_COLUMNS_ZIP_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS position, id, temperature FROM sensor_readings"""


def stream_join(stream_rows: DataFrame, file_rows: DataFrame, seconds: int = 5) -> DataFrame:
    """Pairs with equal id and equal ``floor(ts / seconds)`` bucket."""
    a = stream_rows.select("seq", "id", F.floor(F.col("ts") / seconds).alias("_b"), "temperature")
    b = file_rows.select("line_no", F.col("id").alias("_fid"), F.floor(F.col("ts") / seconds).alias("_fb"),
                         F.col("temperature").alias("file_temperature"))
    j = a.join(b, (a.id == b._fid) & (a._b == b._fb))
    return j.select("seq", "line_no", "id", (F.col("_b") * seconds).cast("bigint").alias("bucket_start"),
                    "temperature", "file_temperature")


def sensor_stream_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_join(readings(spark, tables_dir), file_readings(spark, tables_dir))


SENSOR_STREAM_JOIN_SQL = _FILE_READINGS_SQL + """
SELECT r.seq, f.line_no, r.id, CAST(floor(r.ts / 5) * 5 AS BIGINT) AS bucket_start, r.temperature,
       f.temperature AS file_temperature
FROM sensor_readings r JOIN file_readings f ON r.id = f.id AND floor(r.ts / 5) = floor(f.ts / 5)"""


# --- timers -----------------------------------------------------------------------

def timer_callbacks(df: DataFrame, delay: int = 5) -> DataFrame:
    """Callbacks registered at ts + delay per reading, merged per (id, time)."""
    return (df.groupBy("id", (F.col("ts") + delay).alias("fire_ts"))
            .agg(F.count(F.lit(1)).alias("registrations"))
            .select("id", "fire_ts", F.length("id").alias("id_length"), "registrations"))


def sensor_timer_callbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timer_callbacks(readings(spark, tables_dir))


SENSOR_TIMER_CALLBACKS_SQL = """
SELECT id, ts + 5 AS fire_ts, CAST(length(id) AS INTEGER) AS id_length, CAST(count(*) AS BIGINT) AS registrations
FROM sensor_readings GROUP BY id, ts + 5"""


# --- silent sensors --------------------------------------------------------------

def idle_gaps(df: DataFrame, threshold: int = 5) -> DataFrame:
    """Silences of more than ``threshold`` seconds between a sensor's readings in event time.

    Every reading is a sign of life, also one without a temperature.  The time
    before the first and after the last reading is no gap.
    """
    times = next_in_order(df.select("id", "ts").distinct(), ["id"], ["ts"], "ts", "next_ts")
    return (times.select("id", F.col("ts").alias("gap_start"), (F.col("next_ts") - F.col("ts")).alias("gap_seconds"))
            .where(F.col("gap_seconds") > threshold))


def sensor_idle_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_gaps(readings(spark, tables_dir))


SENSOR_IDLE_GAPS_SQL = """
SELECT id, ts AS gap_start, next_ts - ts AS gap_seconds
FROM (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT id, ts FROM sensor_readings))
WHERE next_ts - ts > 5"""


# --- common time grid -----------------------------------------------------------

def minute_series(df: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Every sensor's temperature at full minutes, on straight lines between its readings.

    Of readings in the same second the last to arrive counts.  Minutes within a
    silence of more than ``max_gap`` seconds get no row, unless a reading falls
    on one.  A pair of readings makes at most ``max_gap / 60 + 1`` rows.
    """
    second = with_temperature(df).groupBy("id", "ts").agg(F.max_by("temperature", "seq").alias("temperature"))
    point = second.withColumn("point", F.struct("ts", "temperature"))
    paired = next_in_order(point, ["id"], ["ts"], "point", "following")
    ts, later = F.col("ts"), F.col("following.ts")
    first = F.ceil(ts / 60).cast("bigint") * 60
    last = F.when(later - ts <= max_gap, F.floor((later - 1) / 60).cast("bigint") * 60).otherwise(ts)
    minutes = F.when(first <= last, F.sequence(first, last, F.lit(60).cast("bigint")))
    slope = (F.col("following.temperature") - F.col("temperature")) / (later - ts)
    passed = F.col("minute_ts") - ts
    return (paired.withColumn("minute_ts", F.explode(minutes))
            .select("id", "minute_ts", F.when(passed == 0, F.col("temperature"))
                    .otherwise(F.col("temperature") + slope * passed).alias("temperature")))


def sensor_minute_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minute_series(readings(spark, tables_dir))


SENSOR_MINUTE_SERIES_SQL = """
WITH r AS (SELECT id, ts, max_by(temperature, seq) AS v FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2),
span AS (SELECT id, min(ts) AS a, max(ts) AS b FROM r GROUP BY id),
m AS (SELECT id, unnest(range(CAST(ceil(a / 60) AS BIGINT) * 60, b + 1, 60)) AS m FROM span),
x AS (SELECT m.id, m, r.ts AS ta, r.v AS va FROM m ASOF JOIN r ON m.id = r.id AND m.m >= r.ts),
y AS (SELECT x.*, r.ts AS tb, r.v AS vb FROM x ASOF JOIN r ON x.id = r.id AND x.m <= r.ts)
SELECT id, m AS minute_ts, CASE WHEN ta = tb THEN va ELSE va + (vb - va) * (m - ta) / (tb - ta) END AS temperature
FROM y WHERE tb - ta <= 3600"""
