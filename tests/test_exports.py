import pytest


def test_csv_relay_decodes_filters_and_encodes(spark):
    from pyspark.sql import functions as F
    from eventlens.sinks.connectors import csv_relay
    # Made-up sensor messages, one not decodable as numbers.
    msgs = spark.createDataFrame([("sensor_1,100,21.5",), ("sensor_6,101,30.25",), ("sensor_6,oops,x",),
                                  ("sensor_6,102,-1.0",)], "value string")
    out = csv_relay(msgs, "id string, ts bigint, temperature double",
                    (F.col("id") == "sensor_6") & F.col("temperature").isNotNull(), ["id", "temperature"])
    assert sorted(r.value for r in out.collect()) == ["sensor_6,-1.0", "sensor_6,30.25"]


def test_iterate_rows_and_console(spark, capsys):
    from eventlens.sinks.connectors import iterate_rows, to_console
    df = spark.range(0, 50, numPartitions=5)
    assert sorted(r.id for r in iterate_rows(df)) == list(range(50))
    to_console(df.limit(3), "ids")
    assert "ids>" in capsys.readouterr().out
