"""Topic-to-topic relays with folder-backed topics.

A folder of Parquet message files (``key`` plus ``value`` text) stands in for
a topic where no broker is at hand: producers append files, a consumer reads
the folder as a file stream, and the Parquet file sink's commit log makes
each relayed message appear exactly once, also across restarts from the
checkpoint.  With a broker, ``connectors.read_topic`` and
``connectors.publish_to_topic`` take the place of the two folders; the
transformation in between is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.ingest import sensor_file_readings
from eventlens.session import fresh_dir
from eventlens.sinks.connectors import csv_messages, record_messages
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import run_available_now

MESSAGES = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])


def publish(messages: DataFrame, topic: str, checkpoint: str) -> None:
    """Append a stream of ``(key, value)`` messages to a folder-backed topic."""
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("path", topic).option("checkpointLocation", checkpoint))
    run_available_now(writer, checkpoint)


def consume(spark: SparkSession, topic: str) -> DataFrame:
    """A folder-backed topic as a stream of ``(key, value)`` messages."""
    return spark.readStream.schema(MESSAGES).parquet(topic)


def read_topic_folder(spark: SparkSession, topic: str) -> DataFrame:
    """Everything published to a folder-backed topic so far (committed files only)."""
    return spark.read.schema(MESSAGES).parquet(topic)


def relay_sensor_csv(lines: DataFrame, out_topic: str, checkpoint: str, sensor_id: str = "sensor_6") -> None:
    """Valid sensor CSV lines of one sensor, republished as ``id,temperature`` messages."""
    readings = sensor_file_readings(lines.select(F.col("key").alias("line_no"), "value"))
    messages = csv_messages(readings.where(F.col("id") == sensor_id)).withColumnRenamed("line_no", "key")
    publish(messages, out_topic, checkpoint)


def sensor_csv_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines published to an input topic, relayed through a stream to an output topic."""
    in_topic, out_topic = fresh_dir(spark, "topic-sensor-lines"), fresh_dir(spark, "topic-sensor-csv")
    lines = stream_table(spark, tables_dir, "sensor_file_lines").select(
        F.col("line_no").alias("key"), "value")
    publish(lines, in_topic, fresh_dir(spark, "topic-lines-checkpoint"))
    relay_sensor_csv(consume(spark, in_topic), out_topic, fresh_dir(spark, "topic-relay-checkpoint"))
    return read_topic_folder(spark, out_topic).select(F.col("key").alias("line_no"), "value")


def sensor_record_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading published as a text record to a topic; the topic read back."""
    topic = fresh_dir(spark, "topic-sensor-records")
    records = record_messages(stream_table(spark, tables_dir, "sensor_readings")).withColumnRenamed("seq", "key")
    publish(records, topic, fresh_dir(spark, "topic-records-checkpoint"))
    return read_topic_folder(spark, topic).select(F.col("key").alias("seq"), "value")
