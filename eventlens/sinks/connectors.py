"""Sinks to external systems: message topics, key-value hashes, search indexes.

Each sink is split into a *payload* (a DataFrame built from column
expressions, testable anywhere) and a *transport*.  Topics use Spark's own
Kafka sink when the Kafka connector is on the classpath.  Key-value stores and
search indexes are written through ``eventlens.sinks.stores``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.formatting import decimal_text, sensor_record_text

# --- payloads ---------------------------------------------------------------------

def latest_by_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Value of each key's row with the largest ``order``; nulls in ``value`` skipped.

    ``max_by`` aggregates partially on every task, so a hot key costs one
    partial row per task.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.max_by(value, order).alias(value), F.max(order).alias(order)))


def hash_entries(latest: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """(field, value) entries of a key-value hash; values as shortest decimal text."""
    return latest.select(F.col(key).alias("field"), decimal_text(value).alias("value"))


def search_documents(df: DataFrame) -> DataFrame:
    """One JSON document ``{id, temp, ts}`` per reading, every value as text."""
    doc = F.to_json(F.struct(F.col("id").alias("id"), decimal_text("temperature").alias("temp"),
                             F.col("ts").cast("string").alias("ts")))
    return df.where(F.col("temperature").isNotNull()).select("seq", doc.alias("doc"))


def record_messages(df: DataFrame) -> DataFrame:
    """One text message per reading: ``SensorReading{id='..', timestamp=.., temperature=..}``."""
    return df.select("seq", sensor_record_text().alias("value"))


def csv_messages(df: DataFrame, key_col: str = "line_no") -> DataFrame:
    """``id,temperature`` CSV messages, temperature as shortest decimal text."""
    return df.select(key_col, F.concat(F.col("id"), F.lit(","), decimal_text("temperature")).alias("value"))


# --- transports -----------------------------------------------------------------------

def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str,
                     checkpoint: str | None = None):
    """Write a ``value`` column to a Kafka topic (batch or streaming DataFrame)."""
    out = messages.select(F.col("value").cast("string"))
    if messages.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None


def read_topic(spark, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of text values."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).load()
            .select(F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp"))


def csv_relay(messages: DataFrame, schema: str, condition: Column | None = None,
              columns: list[str] | None = None, options: dict | None = None) -> DataFrame:
    """Decode CSV ``value`` messages, filter and project them, encode the result as CSV.

    ``schema`` is the DDL of the incoming fields; ``condition`` filters the
    decoded rows (messages that do not decode leave null fields, which a
    condition on those fields drops); ``columns`` picks and orders the
    outgoing fields.  Works on a batch or a streaming DataFrame, so it sits
    between ``read_topic`` and ``publish_to_topic``.
    """
    opts = options or {}
    decoded = messages.select(F.from_csv(F.col("value"), schema, opts).alias("_m")).select("_m.*")
    if condition is not None:
        decoded = decoded.where(condition)
    picked = decoded.select(*(columns or decoded.columns))
    return picked.select(F.to_csv(F.struct(*picked.columns), opts).alias("value"))


def to_console(df: DataFrame, label: str, rows: int = 20):
    """Print ``df`` under ``label``: each micro-batch of a stream, or a batch once.

    For a stream the running query is returned; stop it when done.
    """
    if df.isStreaming:
        return (df.writeStream.format("console").queryName(label)
                .option("numRows", rows).option("truncate", False).start())
    print(f"{label}>")
    df.show(rows, truncate=False)
    return None


def iterate_rows(df: DataFrame):
    """Rows of ``df`` on the driver, fetched one partition at a time.

    Driver memory holds one partition, not the result; for results meant to
    stay distributed use a sink instead.
    """
    return df.toLocalIterator(prefetchPartitions=False)
