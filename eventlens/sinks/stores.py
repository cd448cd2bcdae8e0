"""Writes tables to key-value stores and search indexes, all rows or none.

Spark's tasks hand their rows to a *store*, which keeps each attempt's rows apart.
When all tasks are done, the driver publishes the parts of the attempts that
counted.  If the job fails, it publishes none.  So a task that runs twice doesn't send
its rows twice, even where they have no id.

A store wraps the caller's client.  ``HashStore`` and ``SearchStore`` serve clients
with the usual methods of key-value and search servers; ``FolderStore`` keeps
hashes and indexes in a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from eventlens.session import ship_package


class Store(Protocol):
    """Where rows go.  ``send`` runs in tasks, the other two on the driver."""

    def send(self, part: str, rows: list[dict]) -> None:
        """Keep some rows of a task attempt; never called without rows."""

    def publish(self, parts: list[str]) -> None:
        """Make these parts visible."""

    def discard(self, parts: list[str]) -> None:
        """Forget these parts."""


@dataclass
class PartWritten(WriterCommitMessage):
    part: str
    rows: int


class StoreWriter(DataSourceArrowWriter):
    def __init__(self, store: Store):
        self.store = store

    def write(self, iterator) -> PartWritten:
        part, rows = uuid.uuid4().hex, 0
        for batch in iterator:
            if batch.num_rows:
                self.store.send(part, batch.to_pylist())
                rows += batch.num_rows
        return PartWritten(part, rows)

    def commit(self, messages) -> None:
        self.store.publish([m.part for m in messages if m.rows])

    def abort(self, messages) -> None:
        self.store.discard([m.part for m in messages if m and m.rows])


def write_to_store(df: DataFrame, store: Store) -> None:
    """Send all rows of ``df`` to ``store``, then publish them."""
    ship_package(df.sparkSession)
    name = f"store_{uuid.uuid4().hex}"

    class StoreSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite):
            return StoreWriter(store)

    df.sparkSession.dataSource.register(StoreSource)
    df.write.format(name).mode("append").save()


class HashStore:
    """Rows ``(field, value)`` into hash ``name`` of a client with ``hset(name, mapping=...)``.

    A field sent twice has one value, so rows go straight to the hash.
    """

    def __init__(self, connect: Callable[[], object], name: str):
        self.connect, self.name = connect, name

    def send(self, part: str, rows: list[dict]) -> None:
        self.connect().hset(self.name, mapping={row["field"]: row["value"] for row in rows})

    def publish(self, parts: list[str]) -> None:
        """Nothing is left to do."""

    def discard(self, parts: list[str]) -> None:
        """Fields already set keep their values; the next successful run replaces them."""


class SearchStore:
    """Documents (JSON in ``doc``) into an index, through a client with ``bulk``, ``reindex`` and ``indices.delete``.

    Documents have no ids, so each part goes to an index of its own, which the
    search server copies into the final one.
    """

    def __init__(self, connect: Callable[[], object], index: str):
        self.connect, self.index = connect, index

    def send(self, part: str, rows: list[dict]) -> None:
        self.connect().bulk(operations=[line for row in rows for line in (
            {"index": {"_index": f"{self.index}-{part}"}}, json.loads(row["doc"]))])

    def publish(self, parts: list[str]) -> None:
        for part in parts:
            self.connect().reindex(source={"index": f"{self.index}-{part}"}, dest={"index": self.index})
        self.discard(parts)

    def discard(self, parts: list[str]) -> None:
        for part in parts:
            self.connect().indices.delete(index=f"{self.index}-{part}", ignore_unavailable=True)


class FolderStore:
    """Rows as JSON lines in ``folder/name``, a file per part and batch, listed once published."""

    def __init__(self, folder: str, name: str):
        self.root = f"{folder}/{name}"

    def _write(self, path: str, lines: list[str]) -> None:
        store, root = pyarrow.fs.FileSystem.from_uri(self.root)
        store.create_dir(f"{root}/{path.rpartition('/')[0]}")
        with store.open_output_stream(f"{root}/{path}") as out:
            out.write("".join(line + "\n" for line in lines).encode())

    def send(self, part: str, rows: list[dict]) -> None:
        self._write(f"parts/{part}/{uuid.uuid4().hex}.json", [json.dumps(row, default=str) for row in rows])

    def publish(self, parts: list[str]) -> None:
        self._write(f"published/{uuid.uuid4().hex}.txt", parts)

    def discard(self, parts: list[str]) -> None:
        """Parts that aren't listed are never read."""

    def read(self, spark: SparkSession, columns: str) -> DataFrame:
        """All published rows."""
        parts = [row.value for row in spark.read.text(f"{self.root}/published").collect()]
        if not parts:
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).json([f"{self.root}/parts/{part}" for part in parts])
