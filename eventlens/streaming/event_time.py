"""Event-time windows over the readings stream, with late readings set apart.

The work takes two streams.  The first compares every reading with the largest
event time before it, across micro-batches and restarts.  It writes readings that
still count to one output and dropped ones to another.  The second groups the accepted
readings into windows under Spark's watermark, which frees a window's state once
no accepted reading can fall into it any more.

Readings must arrive in ``seq`` order from one micro-batch to the next.  Within a
micro-batch their order and number of files don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.sensors import late_status
from eventlens.session import fresh_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import LAST_SECOND, end_stream, read_epochs, read_written, run_available_now, write_epoch

TAGGED = "seq long, id string, ts long, temperature double, window_start long, status string"
CLOCK = "largest long, epoch long"
WINDOW_ROWS = "id string, window_end timestamp, cnt long, avg_temp double"
VERSIONS = "id string, window_start long, coldest struct<temperature:double,seq:long,ts:long>, versions long, epoch long"


def run_late_routing(readings: DataFrame, folder: str, checkpoint: str, seconds: int, delay: int = 2,
                     lateness: int = 0) -> None:
    """Write readings to ``folder/accepted`` or ``folder/dropped``, with their window and status.

    The watermark of a reading is the largest event time before it minus
    ``delay``.  A reading is dropped if the watermark has passed the end of its window of
    ``seconds`` by ``lateness`` or more, and ``late`` if it has passed the end.
    """
    def route(batch: DataFrame, epoch: int) -> None:
        clock = read_written(batch.sparkSession, f"{folder}/clock", CLOCK)
        before = None if clock is None else clock.where(F.col("epoch") < epoch).agg(F.max("largest")).first()[0]
        tagged = late_status(batch, seconds, delay, lateness, before).select(
            "seq", "id", "ts", "temperature", "window_start", "status").persist()
        try:
            write_epoch(tagged.where("status != 'dropped'"), f"{folder}/accepted", epoch)
            write_epoch(tagged.where("status = 'dropped'"), f"{folder}/dropped", epoch)
            write_epoch(tagged.agg(F.max("ts").alias("largest")), f"{folder}/clock", epoch)
        finally:
            tagged.unpersist()

    run_available_now(readings.writeStream.foreachBatch(route), checkpoint)


def read_routed(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The readings written to the ``accepted`` or ``dropped`` output so far."""
    return read_epochs(spark, f"{folder}/{output}", TAGGED)


def end_readings(spark: SparkSession, folder: str) -> None:
    """Declare that no more readings come, so that the next run closes all open windows."""
    end_stream(spark, f"{folder}/accepted", TAGGED,
               {"seq": -1, "ts": LAST_SECOND, "temperature": 0.0, "window_start": LAST_SECOND, "status": "end"})


def accepted_stream(spark: SparkSession, folder: str, delay: int) -> DataFrame:
    """The accepted readings as a stream, with ``time`` under a watermark ``delay`` seconds behind."""
    rows = spark.readStream.schema(TAGGED).option("recursiveFileLookup", "true").parquet(f"{folder}/accepted")
    return rows.withColumn("time", F.timestamp_seconds("ts")).withWatermark("time", f"{delay} seconds")


def run_window_means(spark: SparkSession, folder: str, out: str, checkpoint: str, seconds: int = 10,
                     delay: int = 2) -> None:
    """Append count and mean temperature of each sensor's windows to ``out`` once they are final."""
    means = (accepted_stream(spark, folder, delay).where("temperature is not null")
             .groupBy("id", F.window("time", f"{seconds} seconds").alias("w"))
             .agg(F.count("*").alias("cnt"), F.avg("temperature").alias("avg_temp"))
             .select("id", F.col("w.end").alias("window_end"), "cnt", "avg_temp"))
    run_available_now(means.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def run_window_minimums(spark: SparkSession, folder: str, out: str, checkpoint: str, seconds: int = 15,
                        delay: int = 2, lateness: int = 60) -> None:
    """Publish the coldest reading of each sensor's windows, and again for every late reading.

    Each micro-batch writes the windows it changed.  ``versions`` counts the
    publications: one when the watermark reaches the window's end, one per late
    reading after that.  State is kept for ``lateness`` seconds longer than the window.
    """
    coldest = (accepted_stream(spark, folder, delay + lateness).where("temperature is not null")
               .groupBy("id", F.window("time", f"{seconds} seconds").alias("w"))
               .agg(F.min(F.struct("temperature", "seq", "ts")).alias("coldest"),
                    (F.max((F.col("status") == "on_time").cast("long")) + F.count_if(F.col("status") == "late"))
                    .alias("versions"))
               .select("id", F.unix_seconds("w.start").alias("window_start"), "coldest", "versions"))
    run_available_now(coldest.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: write_epoch(batch, out, epoch)), checkpoint)


def read_window_minimums(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every window."""
    written = read_written(spark, out, VERSIONS)
    rows = spark.createDataFrame([], VERSIONS) if written is None else written
    return (rows.groupBy("id", "window_start").agg(F.max_by(F.struct("coldest", "versions"), "epoch").alias("last"))
            .select("id", "window_start", "last.*"))


def _routed(spark: SparkSession, tables_dir: str, seconds: int, lateness: int) -> str:
    folder = fresh_dir(spark, "routed-readings")
    run_late_routing(stream_table(spark, tables_dir, "sensor_readings"), folder,
                     fresh_dir(spark, "routing-checkpoint"), seconds, lateness=lateness)
    return folder


def sensor_event_time_tumble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of every sensor's 10-second windows, streamed without late readings."""
    folder, out = _routed(spark, tables_dir, 10, 0), fresh_dir(spark, "window-means")
    end_readings(spark, folder)
    run_window_means(spark, folder, out, fresh_dir(spark, "window-means-checkpoint"))
    return spark.read.schema(WINDOW_ROWS).parquet(out)


def sensor_late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs of the routing stream together: accepted readings and dropped ones."""
    folder = _routed(spark, tables_dir, 15, 60)
    return read_routed(spark, folder, "accepted").union(read_routed(spark, folder, "dropped")).select(
        "seq", "id", "ts", "window_start", "status")


def _minimums(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, out = _routed(spark, tables_dir, 15, 60), fresh_dir(spark, "window-minimums")
    run_window_minimums(spark, folder, out, fresh_dir(spark, "window-minimums-checkpoint"))
    return read_window_minimums(spark, out)


def sensor_allowed_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature of every sensor's 15-second windows after all revisions, and their number."""
    return _minimums(spark, tables_dir).select("id", "window_start", F.col("coldest.temperature").alias("min_temp"),
                                               "versions")


def sensor_window_min_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coldest reading of every sensor's 15-second windows after all revisions."""
    return _minimums(spark, tables_dir).select(
        "id", "window_start", F.col("coldest.seq").alias("min_seq"), F.col("coldest.ts").alias("min_ts"),
        F.col("coldest.temperature").alias("min_temp"))
