"""A user-written, partitioned, replayable stream source over ordered Parquet tables.

``spark.readStream.format("ordered_table")`` serves the rows of a Parquet file
or folder whose rows carry a unique, increasing integer position (the
sensor readings' ``seq``) to any streaming query:

* an **offset** is a position: ``{"position": p}`` means "every row with
  position <= p"; the newest offset is the largest position present now;
* a micro-batch ``(start, end]`` is cut into ``partitions`` position ranges,
  each read by its own task straight from the Parquet files with the range
  pushed into the scan (row groups outside it are skipped by their
  statistics), and returned as Arrow record batches;
* reading the same range again gives the same rows, so after a failure or a
  restart Spark replays uncommitted batches from the checkpointed offsets.
  Files added later with larger positions become new micro-batches.

Rows with a null position are never served.  Options: ``path`` (required),
``position_column`` (default ``seq``), ``partitions`` (default 8).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "ordered_table"


def _dataset(path: str):
    import pyarrow.dataset as ds
    return ds.dataset(path, format="parquet")


def position_bounds(path: str, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest non-null ``column`` value.

    Taken from Parquet footer statistics, so only row groups written without
    statistics are read.
    """
    import pyarrow.compute as pc
    lo = hi = None
    for fragment in _dataset(path).get_fragments():
        meta = fragment.metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(idx).statistics
            if stats is not None and stats.has_min_max:
                g_lo, g_hi = stats.min, stats.max
            else:
                values = fragment.subset(row_group_ids=[g]).to_table(columns=[column]).column(column)
                g_lo, g_hi = pc.min(values).as_py(), pc.max(values).as_py()
            if g_lo is not None and (lo is None or g_lo < lo):
                lo = g_lo
            if g_hi is not None and (hi is None or g_hi > hi):
                hi = g_hi
    return lo, hi


class PositionRange(InputPartition):
    """Rows with ``lo < position <= hi``."""

    def __init__(self, lo: int | None, hi: int):
        self.lo = lo
        self.hi = hi


def split_range(lo: int | None, hi: int, floor: int, parts: int) -> list[PositionRange]:
    """Cut ``(lo, hi]`` into at most ``parts`` contiguous ranges.

    ``floor`` stands in for an open start (the smallest position minus one).
    """
    start = floor if lo is None else lo
    width = hi - start
    if width <= 0:
        return []
    parts = max(1, min(parts, width))
    cuts = [start + (width * i) // parts for i in range(parts + 1)]
    ranges = [PositionRange(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    if lo is None:
        ranges[0] = PositionRange(None, ranges[0].hi)
    return ranges


class OrderedTableStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.column = options.get("position_column", "seq")
        self.parts = int(options.get("partitions", 8))
        self.columns = [f.name for f in schema.fields]
        self.schema = schema

    def initialOffset(self) -> dict:
        return {"position": None}

    def latestOffset(self) -> dict:
        return {"position": position_bounds(self.path, self.column)[1]}

    def partitions(self, start: dict, end: dict) -> list[PositionRange]:
        hi = end.get("position")
        if hi is None:
            return []
        lo = start.get("position")
        floor = lo if lo is not None else position_bounds(self.path, self.column)[0] - 1
        return split_range(lo, hi, floor, self.parts)

    def read(self, partition: PositionRange) -> Iterator:
        import pyarrow.dataset as ds
        field = ds.field(self.column)
        cond = field <= partition.hi
        if partition.lo is not None:
            cond = cond & (field > partition.lo)
        # Files may store a type differently (Spark's default INT96 timestamps
        # read as naive nanoseconds); every batch is cast to the declared schema.
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(self.schema)
        for batch in _dataset(self.path).to_batches(columns=self.columns, filter=cond):
            if batch.num_rows:
                yield from pa.Table.from_batches([batch]).cast(target).to_batches()

    def commit(self, end: dict) -> None:
        # The Parquet files are the durable log; nothing to release.
        return None


class OrderedTableSource(DataSource):
    """Stream source ``ordered_table``: Parquet rows served in position order."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        from pyspark.sql.pandas.types import from_arrow_schema
        return from_arrow_schema(_dataset(self.options["path"]).schema)

    def streamReader(self, schema: StructType) -> OrderedTableStreamReader:
        return OrderedTableStreamReader(self.options, schema)


def register(spark: SparkSession) -> str:
    """Register the source with ``spark`` (workers import it from the shipped package)."""
    from eventlens.session import ship_package
    ship_package(spark)
    spark.dataSource.register(OrderedTableSource)
    return FORMAT


def read_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                position_column: str = "seq", partitions: int | None = None):
    """``path`` as a stream through the ``ordered_table`` source."""
    register(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    reader = (spark.readStream.format(FORMAT).option("path", path)
              .option("position_column", position_column).option("partitions", str(partitions)))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
