"""Streaming ad-click blacklist with state kept in tables.

Clicks are grouped into logical batches by arrival time (``batch``, 3 s by
default).  Per logical batch, in order: clicks of users banned in an earlier
batch are dropped; the rest are counted per (day, user, ad); a batch count at
or above the threshold bans the user at once and is not stored, a smaller one
is added to the stored counter, and a counter that reaches the threshold bans
the user.  Bans never expire and take effect from the next batch.

Spark micro-batches need not line up with logical batches, so each
micro-batch (epoch) handles only the logical batches it has seen completely:
rows of its newest logical batch are held back in a *pending* table until a
later epoch brings a newer batch, or the stream ends (``flush``).  Arrival
order is assumed, as for a topic read in order.

State lives in Parquet tables versioned by epoch: epoch ``e`` reads the
tables of the newest complete epoch before it and writes its own, so a
retried epoch rewrites the same tables and nothing is counted twice.  An
epoch without new rows writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventlens.operators.ingest import parse_ad_clicks, split_valid
from eventlens.plans.ads import BAN_THRESHOLD, with_day_and_batch
from eventlens.session import fresh_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.ingest import dedupe_stream
from eventlens.streaming.runner import run_available_now

BANS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("ban_batch", T.LongType())])
COUNTERS = T.StructType([T.StructField("day", T.DateType()), T.StructField("user_id", T.LongType()),
                         T.StructField("ad_id", T.LongType()), T.StructField("clicks", T.LongType())])
CLICK_ROWS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("click_ts", T.TimestampType()),
    T.StructField("area", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
KEPT = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
                     T.StructField("click_ts", T.TimestampType()), T.StructField("user_id", T.LongType()),
                     T.StructField("ad_id", T.LongType())])
KEY = ["day", "user_id", "ad_id"]
DONE = T.StructType([T.StructField("epoch", T.LongType())])


class BlacklistState:
    """Versioned state tables under one root folder (any Hadoop file system).

    An epoch is complete once its marker under ``done/`` is written, after
    all its tables; markers are read with Spark, so the root can be shared
    storage on a cluster.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, epoch: int, table: str) -> str:
        return f"{self.root}/epoch={epoch}/{table}"

    def _done(self) -> list[int]:
        try:
            markers = self.spark.read.schema(DONE).parquet(f"{self.root}/done")
        except AnalysisException:
            return []
        return [r.epoch for r in markers.select("epoch").distinct().collect()]

    def _exists(self, epoch: int) -> bool:
        return epoch in self._done()

    def latest_before(self, epoch: int) -> int:
        """The newest complete epoch older than ``epoch`` (-1 if none)."""
        return max((e for e in self._done() if e < epoch), default=-1)

    def read(self, epoch: int, table: str, schema: T.StructType, complete: bool = False) -> DataFrame:
        """Table ``table`` of ``epoch``; ``complete`` skips the marker check for a known-done epoch."""
        if epoch < 0 or not (complete or self._exists(epoch)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(epoch, table))

    def write(self, epoch: int, bans: DataFrame, counters: DataFrame, pending: DataFrame, kept: DataFrame) -> None:
        for name, df in (("counters", counters), ("pending", pending), ("kept", kept), ("bans", bans)):
            df.write.mode("overwrite").parquet(self.path(epoch, name))
        # The marker is written last: it makes the epoch visible to readers.
        (self.spark.createDataFrame([(epoch,)], DONE)
         .write.mode("overwrite").parquet(f"{self.root}/done/part={epoch}"))

    def latest_epoch(self) -> int:
        return max(self._done(), default=-1)


def apply_batches(rows: DataFrame, bans: DataFrame, counters: DataFrame, threshold: int):
    """Apply complete logical batches to the stored bans and counters.

    Returns (bans, counters, kept clicks, shared).  Inside the call the same
    rule as the batch form holds: the first trigger per user, counted from the
    stored counter, is that user's ban batch; later batches of the user are
    dropped.  ``shared`` is the persisted per-(key, batch) table all three
    outputs read; the caller unpersists it once they are written.
    """
    live = rows.join(bans.select("user_id"), "user_id", "left_anti")
    per = live.groupBy(*KEY, "batch").agg(F.count(F.lit(1)).alias("cnt"))
    per = per.join(counters.withColumnRenamed("clicks", "base"), KEY, "left")
    w = Window.partitionBy(*KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = (per.withColumn("added", F.when(F.col("cnt") < threshold, F.col("cnt")).otherwise(F.lit(0)))
           .withColumn("running", F.coalesce("base", F.lit(0)) + F.sum("added").over(w))
           .persist())
    new_bans = (per.where((F.col("cnt") >= threshold) | (F.col("running") >= threshold))
                .groupBy("user_id").agg(F.min("batch").alias("ban_batch")))
    counted = (per.join(new_bans, "user_id", "left")
               .where((F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
                      & (F.col("cnt") < threshold))
               .groupBy(*KEY).agg(F.sum("added").alias("delta")))
    merged = (counters.join(counted, KEY, "full_outer")
              .select(*KEY, (F.coalesce("clicks", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("clicks")))
    all_bans = bans.unionByName(new_bans.join(bans.select("user_id"), "user_id", "left_anti"))
    kept = (live.join(new_bans, "user_id", "left")
            .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
            .select(*KEPT.fieldNames()))
    return all_bans, merged, kept, per


def _handler(state: BlacklistState, threshold: int, seconds: int):
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        parsed, _ = split_valid(parse_ad_clicks(batch))
        fresh = with_day_and_batch(parsed, seconds).select(*CLICK_ROWS.fieldNames())
        # The micro-batch (parse, de-duplication) is evaluated once, into this
        # epoch's own table; every later step reads that table.
        fresh_path = state.path(epoch, "fresh")
        fresh.write.mode("overwrite").parquet(fresh_path)
        fresh = spark.read.schema(CLICK_ROWS).parquet(fresh_path)
        if fresh.isEmpty():
            # Nothing new (e.g. a batch that only advances the watermark): the
            # newest complete epoch stays the state, and the next epoch reads it.
            return
        prev = state.latest_before(epoch)
        rows = fresh.unionByName(state.read(prev, "pending", CLICK_ROWS, complete=True))
        newest = rows.agg(F.max("batch")).collect()[0][0]
        bans = state.read(prev, "bans", BANS, complete=True)
        counters = state.read(prev, "counters", COUNTERS, complete=True)
        if newest is None:
            state.write(epoch, bans, counters, rows, rows.select(*KEPT.fieldNames()).limit(0))
            return
        complete = rows.where(F.col("batch") < newest)
        pending = rows.where(F.col("batch") == newest)
        # Epoch e writes its own folders and reads only an older epoch's, so
        # the new tables can be written straight from the old ones.
        bans2, counters2, kept, shared = apply_batches(complete, bans, counters, threshold)
        state.write(epoch, bans2, counters2, pending, kept)
        shared.unpersist()
    return handle


def flush(spark: SparkSession, state: BlacklistState, threshold: int) -> int:
    """Apply the held-back newest batch once the stream has ended; returns the final epoch."""
    last = state.latest_epoch()
    pending = state.read(last, "pending", CLICK_ROWS, complete=True)
    bans, counters, kept, shared = apply_batches(pending, state.read(last, "bans", BANS, complete=True),
                                                 state.read(last, "counters", COUNTERS, complete=True),
                                                 threshold)
    final = last + 1
    state.write(final, bans, counters, pending.limit(0), kept)
    shared.unpersist()
    return final


def run_blacklist(spark: SparkSession, log: DataFrame, root: str, checkpoint: str,
                  threshold: int = BAN_THRESHOLD, seconds: int = 3) -> BlacklistState:
    """Consume a streaming ad-click log to its end and settle the state tables."""
    state = BlacklistState(spark, root)
    writer = dedupe_stream(log).writeStream.foreachBatch(_handler(state, threshold, seconds))
    run_available_now(writer, checkpoint)
    flush(spark, state, threshold)
    return state


def kept_clicks(state: BlacklistState) -> DataFrame:
    """Clicks that passed the ban filter, over all epochs."""
    epochs = sorted(state._done())
    parts = [state.spark.read.schema(KEPT).parquet(state.path(e, "kept")) for e in epochs]
    out = state.spark.createDataFrame([], KEPT)
    for p in parts:
        out = out.unionByName(p)
    return out


def _run(spark: SparkSession, tables_dir: str) -> BlacklistState:
    return run_blacklist(spark, stream_table(spark, tables_dir, "ad_click_log"),
                         fresh_dir(spark, "blacklist-state"), fresh_dir(spark, "blacklist-checkpoint"))


def ad_blacklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned users and their ban batch, from the click stream."""
    state = _run(spark, tables_dir)
    return state.read(state.latest_epoch(), "bans", BANS)


def ad_user_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-(day, user, ad) counters after the whole stream."""
    state = _run(spark, tables_dir)
    return state.read(state.latest_epoch(), "counters", COUNTERS)


def ad_clicks_unbanned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click stream without clicks of users banned in an earlier batch."""
    return kept_clicks(_run(spark, tables_dir))
