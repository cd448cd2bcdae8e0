"""File sinks and their read-back: text, CSV, Hadoop sequence files, Parquet.

Every writer takes the destination folder as an argument; jobs pass a fresh
folder under the session's shared work folder (``eventlens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_text(lines: DataFrame, folder: str, column: str = "value") -> str:
    """One line per row of the single string ``column``."""
    lines.select(column).write.mode("overwrite").text(folder)
    return folder


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder)


def write_csv(df: DataFrame, folder: str, columns: list[str] | None = None) -> str:
    """Header-less CSV; columns are matched by position, as a CSV table does."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("header", False).csv(folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", False).csv(folder)


def write_sequence_file(df: DataFrame, key: str, value: str, folder: str) -> str:
    """(key, value) records as a Hadoop SequenceFile folder.

    SequenceFiles have no DataFrame writer; this is the one place the RDD API
    is used.  Rows cross into Python to become Writable pairs.
    """
    df.select(key, value).rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(folder)
    return folder


def read_sequence_file(spark: SparkSession, folder: str, key_type: str = "string",
                       value_type: str = "double") -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(folder)
    return spark.createDataFrame(rdd, f"key {key_type}, value {value_type}")


def write_typed(df: DataFrame, folder: str) -> str:
    """Lossless typed save: Parquet keeps names, types, nulls and microseconds."""
    df.write.mode("overwrite").parquet(folder)
    return folder


def read_typed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
