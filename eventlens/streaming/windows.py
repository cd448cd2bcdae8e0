"""Arrival-time windows and joins of two streams, with state that a watermark clears.

The aggregations are those of the batch jobs, run on a stream.  A window is
written once, when the watermark has passed its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ingest import sensor_file_readings
from eventlens.plans.sensors import tumbling_counts, window_end_counts
from eventlens.plans.text import sliding_word_counts
from eventlens.session import fresh_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import LAST_SECOND, end_marks, end_stream, run_available_now

#: The columns that each stream's windows need, and its last row: far ahead, with values that filters keep.
READINGS = "id string, temperature double, arrival_ts timestamp"
LINES = "value string, arrival_ts timestamp"

SLIDING = "word string, window_start timestamp, window_end timestamp, count long"
TUMBLING = "id string, window_start timestamp, window_end timestamp, readings long, temp_sum double"
ENDS = "id string, window_end_ms long, readings long"
PAIRS = "seq long, line_no long, id string, bucket_start long, temperature double, file_temperature double"


def end_rows(spark: SparkSession, folder: str, columns: str) -> None:
    """Declare that no more rows come, so that the next run writes all open windows."""
    from datetime import datetime, timezone
    last = {"arrival_ts": datetime.fromtimestamp(LAST_SECOND, timezone.utc), "value": "", "id": "", "temperature": 0.0}
    end_stream(spark, f"{folder}/marks", columns, {c.split()[0]: last[c.split()[0]] for c in columns.split(", ")})


def run_windows(rows: DataFrame, columns: str, aggregate: Callable[[DataFrame], DataFrame], folder: str,
                checkpoint: str, delay: int = 60) -> None:
    """Append the windows of ``aggregate`` to ``folder/windows``; rows over ``delay`` seconds late are left out."""
    marks = end_marks(rows.sparkSession, f"{folder}/marks", columns)
    timed = rows.select(marks.columns).union(marks).withWatermark("arrival_ts", f"{delay} seconds")
    run_available_now(aggregate(timed).writeStream.format("parquet").outputMode("append")
                      .option("path", f"{folder}/windows"), checkpoint)


def _windows(spark: SparkSession, tables_dir: str, table: str, columns: str,
             aggregate: Callable[[DataFrame], DataFrame], result: str) -> DataFrame:
    folder = fresh_dir(spark, "windows")
    end_rows(spark, folder, columns)
    run_windows(stream_table(spark, tables_dir, table), columns, aggregate, folder, fresh_dir(spark, "windows-checkpoint"))
    return spark.read.schema(result).parquet(f"{folder}/windows")


def word_sliding_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the last 9 seconds of the text stream, every 3 seconds."""
    return _windows(spark, tables_dir, "word_lines", LINES, sliding_word_counts, SLIDING)


def sensor_tumbling_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and temperature sum per sensor in 15-second arrival windows of the stream."""
    return _windows(spark, tables_dir, "sensor_readings", READINGS, tumbling_counts, TUMBLING)


def sensor_window_end_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and arrival window of the stream, with the window's end in milliseconds."""
    return _windows(spark, tables_dir, "sensor_readings", READINGS, window_end_counts, ENDS)


def event_time(ts: Column) -> Column:
    """Epoch seconds as a timestamp; null for times that none can hold."""
    return F.when(F.abs(ts) <= LAST_SECOND, F.timestamp_seconds(ts))


def run_stream_join(readings: DataFrame, lines: DataFrame, out: str, checkpoint: str, seconds: int = 5,
                    delay: int = 600) -> None:
    """Append every pair of a reading and a sensor file line with equal id and time bucket to ``out``.

    Either row waits for the other, until the watermark, ``delay`` seconds behind the slower
    of the two streams, has passed their bucket.
    """
    def side(rows: DataFrame, *columns: Column) -> DataFrame:
        timed = rows.withColumn("time", event_time(F.col("ts"))).withWatermark("time", f"{delay} seconds")
        return timed.select(*columns, "id", F.window("time", f"{seconds} seconds").alias("bucket"))

    left = side(readings, F.col("seq"), F.col("temperature"))
    right = side(sensor_file_readings(lines), F.col("line_no"), F.col("temperature").alias("file_temperature"))
    pairs = left.join(right, ["id", "bucket"]).select(
        "seq", "line_no", "id", F.unix_seconds("bucket.start").alias("bucket_start"), "temperature", "file_temperature")
    run_available_now(pairs.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def sensor_stream_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings stream joined with the stream of sensor file lines."""
    out = fresh_dir(spark, "stream-join")
    run_stream_join(stream_table(spark, tables_dir, "sensor_readings"), stream_table(spark, tables_dir, "sensor_file_lines"),
                    out, fresh_dir(spark, "stream-join-checkpoint"))
    return spark.read.schema(PAIRS).parquet(out)
