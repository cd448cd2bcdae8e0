"""Arrival windows and stream joins over several micro-batches and restarts."""

import pytest
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from staging import ordered_drops

from eventlens.plans import sensors, text
from eventlens.session import fresh_dir
from eventlens.streaming import windows as w


@pytest.mark.parametrize("table, order, columns, aggregate, result, sql", [
    ("word_lines", "line_no", w.LINES, text.sliding_word_counts, w.SLIDING, text.WORD_SLIDING_COUNTS_SQL),
    ("sensor_readings", "seq", w.READINGS, sensors.tumbling_counts, w.TUMBLING, sensors.SENSOR_TUMBLING_COUNTS_SQL)],
    ids=["sliding", "tumbling"])
def test_windows_over_restarts(spark, odd_dir, table, order, columns, aggregate, result, sql):
    folder, checkpoint, written = fresh_dir(spark, "t-w"), fresh_dir(spark, "t-w-ck"), []
    for stream in ordered_drops(spark, odd_dir, table, order, 3):
        w.run_windows(stream, columns, aggregate, folder, checkpoint)
        written.append(spark.read.schema(result).parquet(f"{folder}/windows").count())
    w.end_rows(spark, folder, columns)
    w.run_windows(stream, columns, aggregate, folder, checkpoint)
    got = rows_of_spark(spark.read.schema(result).parquet(f"{folder}/windows"))
    assert_same_rows(got, rows_of_duck(duck(odd_dir), sql))
    assert 0 < written[0] < written[1] < written[2] < len(got)


def test_window_ends(spark, odd_dir):
    assert_same_rows(rows_of_spark(w.sensor_window_end_counts_job(spark, odd_dir)),
                     rows_of_duck(duck(odd_dir), sensors.SENSOR_WINDOW_END_COUNTS_SQL))


def test_join_over_restarts(spark, odd_dir):
    expected = rows_of_duck(duck(odd_dir), sensors.SENSOR_STREAM_JOIN_SQL)
    assert expected
    assert_same_rows(rows_of_spark(w.sensor_stream_join_job(spark, odd_dir)), expected)
    out, checkpoint = fresh_dir(spark, "t-sj"), fresh_dir(spark, "t-sj-ck")
    drops = [ordered_drops(spark, odd_dir, "sensor_readings", "seq", 3),
             ordered_drops(spark, odd_dir, "sensor_file_lines", "line_no", 3)]
    for readings, lines in zip(*drops):
        w.run_stream_join(readings, lines, out, checkpoint, delay=3600)
    assert_same_rows(rows_of_spark(spark.read.schema(w.PAIRS).parquet(out)), expected)
