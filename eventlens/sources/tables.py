"""Reading the raw tables of a tables folder, in batch or as a stream.

Every table is one Parquet file or folder named ``<table>.parquet`` inside a
tables folder.  Reads declare the schema, so Spark skips inference, prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table consumed as a stream of Parquet files.

    A table that is a folder is watched itself, so files added to it become new
    micro-batches.  Spark can't stream a single file by its path; there the
    tables folder is watched for exactly that file name.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_folder(spark, path, name, max_files_per_trigger)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir.rstrip("/"))


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A folder of Parquet files holding rows of table ``name``, as a stream.

    With ``recursive``, files in sub-folders are read too (each delivery may
    arrive as its own sub-folder).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as a stream with one ``value`` column.

    The same shape as a text-file stream, so every line-based job runs on it
    unchanged.  Spark's socket source keeps no replayable log: use it for
    trying jobs out, and a file folder or a topic where a restart must not
    lose lines.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
