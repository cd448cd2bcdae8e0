"""Per-sensor results that continue from one micro-batch to the next.

Ordinals, temperature jumps, running means and sliding means all need only a few
values of a sensor's earlier readings.  Those are kept as one row per
sensor in a table of their own.  A micro-batch reads them, works with the
ordered operators, which spread a busy sensor over many tasks, and writes
its rows and the sensors' new values as one epoch each.  A retried micro-batch
replaces both, so a restart from the checkpoint loses and repeats nothing.

Readings must arrive in ``seq`` order from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import previous_in_order, running_in_order
from eventlens.plans.sensors import changes, count_window_avg, running_totals, with_temperature
from eventlens.session import fresh_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import read_epochs, read_written, run_available_now, write_epoch

FULL_EVERY = 10

ORDINALS = "seq long, id string, ordinal long"
JUMPS = "seq long, id string, previous_temp double, current_temp double"
CHANGES = "seq long, change_no int, is_add boolean, id string, cnt long, avg_temp double"
MEANS = "id string, row_no long, avg_temp double"

#: Takes a micro-batch and the sensors' values, returns the rows to emit and the new values.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


class SensorValues:
    """One row of values per sensor, by epoch.

    An epoch holds the sensors it changed; every ``FULL_EVERY``-th holds all, so a
    read never goes back further than that.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark, self.root, self.columns = spark, root, columns

    def before(self, epoch: int) -> DataFrame:
        """Every sensor's newest values from the epochs before ``epoch``."""
        written = read_written(self.spark, self.root, f"id string, {self.columns}, epoch long")
        if written is None:
            return self.spark.createDataFrame([], f"id string, {self.columns}")
        values = [c for c in written.columns if c not in ("id", "epoch")]
        recent = written.where((F.col("epoch") < epoch) & (F.col("epoch") >= (epoch - 1) // FULL_EVERY * FULL_EVERY))
        return recent.groupBy("id").agg(F.max_by(F.struct(*values), "epoch").alias("v")).select("id", "v.*")

    def write(self, changed: DataFrame, epoch: int) -> None:
        if epoch % FULL_EVERY == 0:
            changed = changed.unionByName(self.before(epoch).join(changed, "id", "left_anti"))
        write_epoch(changed, self.root, epoch)


def run_steps(readings: DataFrame, step: Step, columns: str, folder: str, checkpoint: str) -> None:
    """Apply ``step`` to every micro-batch; rows go to ``folder/rows``, values (``columns``) to ``folder/values``."""
    values = SensorValues(readings.sparkSession, f"{folder}/values", columns)

    def handle(batch: DataFrame, epoch: int) -> None:
        rows, changed = step(batch, values.before(epoch))
        write_epoch(rows, f"{folder}/rows", epoch)
        values.write(changed, epoch)

    run_available_now(readings.writeStream.foreachBatch(handle), checkpoint)


def number_readings(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each reading's ordinal within its sensor, counted on from earlier micro-batches."""
    local = running_in_order(batch.select("seq", "id"), ["id"], ["seq"], [("n", "count", F.lit(1))])
    rows = local.join(before, "id", "left").select(
        "seq", "id", (F.col("n") + F.coalesce("readings", F.lit(0))).alias("ordinal"))
    counts = batch.groupBy("id").agg(F.count("*").alias("n")).join(before, "id", "left").select(
        "id", (F.col("n") + F.coalesce("readings", F.lit(0))).alias("readings"))
    return rows, counts


def find_jumps(threshold: float) -> Step:
    """Readings that differ from the sensor's one before by ``threshold`` or more."""
    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        measured = with_temperature(batch).select("seq", "id", "temperature")
        local = previous_in_order(measured, ["id"], ["seq"], "temperature", "earlier").join(before, "id", "left")
        previous = F.coalesce("earlier", "last")
        jumps = local.where(F.abs(F.col("temperature") - previous) >= threshold)
        return (jumps.select("seq", "id", previous.alias("previous_temp"), F.col("temperature").alias("current_temp")),
                measured.groupBy("id").agg(F.max_by("temperature", "seq").alias("last")))
    return step


def change_log(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per reading, the sensor's count and mean: the published ones retracted, the new ones added."""
    totals = running_totals(batch, before)
    newest = totals.groupBy("id").agg(F.max_by(F.struct("cnt", "total", "avg_temp"), "seq").alias("v"))
    return changes(totals), newest.select("id", "v.*")


def sliding_means(size: int, slide: int) -> Step:
    """On every ``slide``-th reading of a sensor the mean of its last ``size``, of which it keeps ``size - 1``."""
    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        new = with_temperature(batch).select("id", "seq", "temperature")
        held = before.select("id", F.inline("last"))
        both = held.union(new)
        skipped = before.select("id", (F.col("readings") - F.size("last")).alias("skipped"), "readings")
        means = count_window_avg(both, size, 1).join(skipped, "id", "left").select(
            "id", (F.col("row_no") + F.coalesce("skipped", F.lit(0))).alias("row_no"), "avg_temp",
            F.coalesce("readings", F.lit(0)).alias("seen"))
        rows = means.where((F.col("row_no") > F.col("seen")) & (F.col("row_no") % slide == 0)).drop("seen")
        numbered = running_in_order(both, ["id"], ["seq"], [("n", "count", F.lit(1))])
        totals = both.groupBy("id").agg(F.count("*").alias("total"))
        last = (numbered.join(totals, "id").where(F.col("n") > F.col("total") - (size - 1))
                .groupBy("id", "total").agg(F.array_sort(F.collect_list(F.struct("seq", "temperature"))).alias("last")))
        return rows, last.join(skipped, "id", "left").select(
            "id", (F.col("total") + F.coalesce("skipped", F.lit(0))).alias("readings"), "last")
    return step


def run_keyed_ordinal(readings: DataFrame, folder: str, checkpoint: str) -> None:
    run_steps(readings, number_readings, "readings long", folder, checkpoint)


def run_jump_alerts(readings: DataFrame, folder: str, checkpoint: str, threshold: float = 10.0) -> None:
    run_steps(readings, find_jumps(threshold), "last double", folder, checkpoint)


def run_changelog(readings: DataFrame, folder: str, checkpoint: str) -> None:
    run_steps(readings, change_log, "cnt long, total double, avg_temp double", folder, checkpoint)


def run_count_windows(readings: DataFrame, folder: str, checkpoint: str, size: int = 10, slide: int = 2) -> None:
    run_steps(readings, sliding_means(size, slide), "readings long, last array<struct<seq:long,temperature:double>>",
              folder, checkpoint)


def read_rows(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """The rows that a run has emitted so far."""
    return read_epochs(spark, f"{folder}/rows", columns)


def _streamed(spark: SparkSession, tables_dir: str, run: Callable[[DataFrame, str, str], None],
              columns: str) -> DataFrame:
    folder = fresh_dir(spark, "sensor-stream")
    run(stream_table(spark, tables_dir, "sensor_readings"), folder, fresh_dir(spark, "sensor-stream-checkpoint"))
    return read_rows(spark, folder, columns)


def sensor_keyed_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings stream numbered per sensor."""
    return _streamed(spark, tables_dir, run_keyed_ordinal, ORDINALS)


def sensor_jump_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps of 10 degrees or more between a sensor's consecutive readings, from the stream."""
    return _streamed(spark, tables_dir, run_jump_alerts, JUMPS)


def sensor_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a sensor's running count and mean, from the stream."""
    return _streamed(spark, tables_dir, run_changelog, CHANGES)


def sensor_count_window_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every second reading of a sensor the mean of its last ten, from the stream."""
    return _streamed(spark, tables_dir, run_count_windows, MEANS)
