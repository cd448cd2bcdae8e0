"""Timers on the readings stream: callbacks per reading, alerts for rising temperatures.

Each sensor keeps its own state and timers (``transformWithStateInPandas``).  A
timer fires when the watermark passes it, so a sensor that falls silent still
gets its callback or alert as soon as other sensors' readings move time on.
``end_readings`` moves time to its end, which fires all timers still set.

A run keeps its rows in ``folder``, every ``kind`` in an output of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import LAST_SECOND, end_marks, end_stream, run_available_now

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
TIMER_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SMALLEST_POSITIVE_DOUBLE = 4.9e-324

READINGS = "seq long, id string, ts long, temperature double"
CALLBACKS = "id string, ts long, id_length int, registrations long, kind string"
ALERTS = "id string, armed_at long, fired_at long, kind string"


def in_order(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, float]]:
    """Time and temperature of a sensor's readings by ``seq``; holds 24 bytes a reading."""
    rows = pd.concat([f[["seq", "ts", "temperature"]].dropna() for f in frames]).sort_values("seq")
    for start in range(0, len(rows), 10_000):
        part = rows.iloc[start:start + 10_000]
        yield from zip(part["ts"].tolist(), part["temperature"].tolist())


class DelayedCallbacks(StatefulProcessor):
    """Emits ``length`` per reading and ``callback`` once event time is ``delay`` seconds past it.

    A sensor's callbacks wait in one value, and one timer is set for the earliest,
    so the number of calls to the state store doesn't grow with the readings.
    """

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "due array<long>, readings array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        old, counts = self.waiting.get() if self.waiting.exists() else ([], [])
        due, readings = [np.array(old, np.int64)], [np.array(counts, np.int64)]
        for frame in rows:
            for part, new in zip((due, readings), np.unique(frame["ts"].to_numpy() + self.delay, return_counts=True)):
                part.append(new)
            yield pd.DataFrame({"id": key[0], "ts": frame["ts"], "id_length": len(key[0]), "registrations": 0,
                                "kind": "length"})
        if len(old):
            self.handle.deleteTimer(old[0] * 1000)
        times, place = np.unique(np.concatenate(due), return_inverse=True)
        yield self.fire(key, times, np.bincount(place, np.concatenate(readings)).astype(np.int64), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self.fire(key, *(np.array(values, np.int64) for values in self.waiting.get()), timerValues)

    def fire(self, key, due: np.ndarray, readings: np.ndarray, time) -> pd.DataFrame:
        """The callbacks that are due; the others (``due`` ascends) stay, with a timer for the first."""
        n = int(np.searchsorted(due * 1000, time.getCurrentWatermarkInMs(), "right"))
        if n < len(due):
            self.waiting.update((due[n:].tolist(), readings[n:].tolist()))
            self.handle.registerTimer(int(due[n]) * 1000)
        else:
            self.waiting.clear()
        return pd.DataFrame({"id": key[0], "ts": due[:n], "id_length": len(key[0]), "registrations": readings[:n],
                             "kind": "callback"})


class RisingAlerts(StatefulProcessor):
    """Alerts when a temperature has risen and not fallen again for ``interval`` seconds.

    A rise sets a timer unless one is pending, and a fall cancels it.  It fires at the sensor's
    first reading on or after the deadline, or else when the watermark reaches it.
    """

    def __init__(self, interval: int):
        self.interval = interval

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("sensor", "last double, armed_at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        last, armed = self.state.get() if self.state.exists() else (SMALLEST_POSITIVE_DOUBLE, None)
        before, fired = armed, []
        for ts, temperature in in_order(rows):
            if armed is not None and armed + self.interval <= ts:
                fired.append(armed)
                armed = None
            if temperature > last and armed is None:
                armed = ts
            elif temperature < last:
                armed = None
            last = temperature
        if armed != before:
            if before is not None:
                self.handle.deleteTimer((before + self.interval) * 1000)
            if armed is not None:
                self.handle.registerTimer((armed + self.interval) * 1000)
        self.state.update((last, armed))
        yield self.alerts(key, fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, armed = self.state.get()
        self.state.update((last, None))
        yield self.alerts(key, [armed])

    def alerts(self, key, armed: list[int]) -> pd.DataFrame:
        armed_at = np.array(armed, np.int64)
        return pd.DataFrame({"id": key[0], "armed_at": armed_at, "fired_at": armed_at + self.interval, "kind": "alert"})


def end_readings(spark: SparkSession, folder: str) -> None:
    """Declare that no more readings come, so that the next run fires all timers."""
    end_stream(spark, f"{folder}/marks", READINGS, {"seq": -1, "ts": LAST_SECOND})


def run_timers(readings: DataFrame, processor: StatefulProcessor, columns: str, folder: str, checkpoint: str,
               delay: int) -> None:
    """Run ``processor`` for every sensor and append its rows to ``folder``.

    The watermark is ``delay`` seconds behind the largest event time of earlier
    micro-batches.  Readings older than that are left out, as their timers may
    have fired.
    """
    spark = readings.sparkSession
    ship_package(spark)
    marks = end_marks(spark, f"{folder}/marks", READINGS)
    timed = (readings.select("seq", "id", "ts", "temperature").union(marks).withColumn("time", F.timestamp_seconds("ts"))
             .withWatermark("time", f"{delay} seconds"))
    rows = timed.groupBy("id").transformWithStateInPandas(processor, columns, "append", "EventTime")
    before = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, TIMER_STORE)
    try:
        run_available_now(rows.writeStream.format("parquet").partitionBy("kind").outputMode("append")
                          .option("path", f"{folder}/rows"), checkpoint)
    finally:
        spark.conf.set(STORE_CONF, before)


def read_kind(spark: SparkSession, folder: str, columns: str, kind: str) -> DataFrame:
    """One output of a run."""
    return spark.read.schema(columns).parquet(f"{folder}/rows").where(F.col("kind") == kind).drop("kind")


def run_callbacks(readings: DataFrame, folder: str, checkpoint: str, after: int = 5, delay: int = 600) -> None:
    """Emit every reading's id length, and a callback ``after`` seconds later in event time."""
    run_timers(readings, DelayedCallbacks(after), CALLBACKS, folder, checkpoint, delay)


def read_callbacks(spark: SparkSession, folder: str) -> DataFrame:
    """The callbacks fired so far, with the number of readings that registered each."""
    return read_kind(spark, folder, CALLBACKS, "callback").withColumnRenamed("ts", "fire_ts")


def run_rising_alerts(readings: DataFrame, folder: str, checkpoint: str, interval: int = 10, delay: int = 600) -> None:
    """Alert when a sensor's temperature rises and doesn't fall for ``interval`` seconds of event time."""
    run_timers(readings, RisingAlerts(interval), ALERTS, folder, checkpoint, delay)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_kind(spark, folder, ALERTS, "alert")


def sensor_timer_callbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callbacks 5 seconds after each reading, fired by timers on the stream."""
    folder = fresh_dir(spark, "callbacks")
    end_readings(spark, folder)
    run_callbacks(stream_table(spark, tables_dir, "sensor_readings"), folder, fresh_dir(spark, "callbacks-checkpoint"))
    return read_callbacks(spark, folder)


def sensor_rising_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures that rose and didn't fall for 10 seconds, from timers on the stream."""
    folder = fresh_dir(spark, "rising-alerts")
    end_readings(spark, folder)
    run_rising_alerts(stream_table(spark, tables_dir, "sensor_readings"), folder,
                      fresh_dir(spark, "rising-alerts-checkpoint"))
    return read_alerts(spark, folder)
