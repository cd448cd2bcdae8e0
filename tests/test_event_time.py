"""Event-time streams over several micro-batches and restarts, against SQL over the whole table."""

import pytest
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from staging import ordered_drops

from eventlens.plans import sensors
from eventlens.session import fresh_dir
from eventlens.streaming import event_time as et


@pytest.mark.parametrize("job, sql", [
    (et.sensor_event_time_tumble_job, sensors.SENSOR_EVENT_TIME_TUMBLE_SQL),
    (et.sensor_late_rows_job, sensors.SENSOR_LATE_ROWS_SQL),
    (et.sensor_allowed_lateness_job, sensors.SENSOR_ALLOWED_LATENESS_SQL),
    (et.sensor_window_min_row_job, sensors.SENSOR_WINDOW_MIN_ROW_SQL)])
def test_jobs(spark, odd_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def test_windows_close_and_free_their_state(spark, odd_dir):
    folder, out, checks = fresh_dir(spark, "t-et"), fresh_dir(spark, "t-et-out"), fresh_dir(spark, "t-et-ck")
    windows = []
    for stream in ordered_drops(spark, odd_dir, "sensor_readings", "seq", 4):
        et.run_late_routing(stream, folder, f"{checks}/routing", 10)
        et.run_window_means(spark, folder, out, f"{checks}/means")
        windows.append(spark.read.parquet(out).count())
    open_windows = spark.read.format("statestore").load(f"{checks}/means").count()
    et.end_readings(spark, folder)
    et.run_window_means(spark, folder, out, f"{checks}/means")
    got = rows_of_spark(spark.read.schema(et.WINDOW_ROWS).parquet(out))
    assert_same_rows(got, rows_of_duck(duck(odd_dir), sensors.SENSOR_EVENT_TIME_TUMBLE_SQL))
    assert windows == sorted(set(windows)) and 0 < open_windows < len(got) / 10


def test_late_readings_revise_windows(spark, odd_dir):
    folder, out, checks = fresh_dir(spark, "t-al"), fresh_dir(spark, "t-al-out"), fresh_dir(spark, "t-al-ck")
    for stream in ordered_drops(spark, odd_dir, "sensor_readings", "seq", 4):
        et.run_late_routing(stream, folder, f"{checks}/routing", 15, lateness=60)
        et.run_window_minimums(spark, folder, out, f"{checks}/minimums")
    con = duck(odd_dir)
    rows = et.read_window_minimums(spark, out)
    assert_same_rows(rows_of_spark(rows.select("id", "window_start", "coldest.temperature", "versions")),
                     rows_of_duck(con, sensors.SENSOR_ALLOWED_LATENESS_SQL))
    dropped = "SELECT seq, id, ts, window_start, status FROM ({}) WHERE status = 'dropped'"
    expected = rows_of_duck(con, dropped.format(sensors.SENSOR_LATE_ROWS_SQL))
    assert expected
    assert_same_rows(rows_of_spark(et.read_routed(spark, folder, "dropped").drop("temperature")), expected)
