"""Writing to key-value and search stores; the clients are stand-ins that keep everything in files."""

import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventlens.session import fresh_dir, local_path
from eventlens.sinks.stores import FolderStore, HashStore, SearchStore, write_to_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers can't import test modules


class FileClient:
    """Has the methods of key-value and search clients that the stores call; one file per call or index."""

    def __init__(self, folder):
        self.folder, self.indices = folder, self

    def lines(self, name):
        found = [f for f in sorted(os.listdir(self.folder)) if f.split("~")[0] == name]
        return [json.loads(line) for f in found for line in open(os.path.join(self.folder, f))]

    def add(self, name, values):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, prefix=f"{name}~", delete=False) as out:
            out.writelines(json.dumps(value) + "\n" for value in values)

    def hset(self, name, mapping):
        self.add(name, list(mapping.items()))

    def bulk(self, operations):
        self.add(operations[0]["index"]["_index"], operations[1::2])

    def reindex(self, source, dest):
        self.add(dest["index"], self.lines(source["index"]))

    def delete(self, index, ignore_unavailable):
        self.add("deleted", [index])


def failing(df):
    """``df`` with one row that ends the job after others have been sent."""
    return df.withColumn("x", F.when(F.col("n") == 90, F.raise_error(F.lit("stop"))).otherwise(F.lit(""))).drop("n")


def test_hash_and_index(spark, tmp_path):
    rows = spark.range(100).repartition(5).select(F.col("id").cast("string").alias("field"), F.lit("1.5").alias("value"))
    folder = str(tmp_path)
    write_to_store(rows, HashStore(lambda: FileClient(folder), "sensor_temp"))
    assert dict(FileClient(folder).lines("sensor_temp")) == {str(i): "1.5" for i in range(100)}
    docs = rows.select(F.to_json(F.struct("field")).alias("doc"))
    write_to_store(docs.union(docs), SearchStore(lambda: FileClient(folder), "sensor"))
    found = FileClient(folder).lines("sensor")
    assert sorted(int(d["field"]) for d in found) == sorted([*range(100)] * 2)


def test_folder_store_shows_only_finished_writes(spark):
    root = fresh_dir(spark, "t-store")
    store = FolderStore(root, "sensor")
    rows = spark.range(100).repartition(4).select(F.col("id").alias("n"), F.lit("é\n").alias("value"))
    write_to_store(rows, store)
    with pytest.raises(Exception, match="stop"):
        write_to_store(failing(rows), store)
    write_to_store(rows.limit(0), store)
    assert store.read(spark, "n long, value string").orderBy("n").collect() == rows.orderBy("n").collect()
    assert len(os.listdir(local_path(f"{root}/sensor/published"))) == 2
