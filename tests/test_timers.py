"""Timers on the readings stream over several micro-batches and restarts."""

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from staging import ordered_drops

from eventlens.plans import sensors
from eventlens.session import fresh_dir
from eventlens.sources.tables import read_table, stream_folder
from eventlens.streaming import timers


def test_callbacks(spark, odd_dir):
    con = duck(odd_dir)
    expected = rows_of_duck(con, sensors.SENSOR_TIMER_CALLBACKS_SQL)
    assert_same_rows(rows_of_spark(timers.sensor_timer_callbacks_job(spark, odd_dir)), expected)
    folder, checkpoint, fired = fresh_dir(spark, "t-cb"), fresh_dir(spark, "t-cb-ck"), []
    for stream in ordered_drops(spark, odd_dir, "sensor_readings", "seq", 3):
        timers.run_callbacks(stream, folder, checkpoint)
        fired.append(timers.read_callbacks(spark, folder).count())
    timers.end_readings(spark, folder)
    timers.run_callbacks(stream, folder, checkpoint)
    assert_same_rows(rows_of_spark(timers.read_callbacks(spark, folder)), expected)
    assert 0 < fired[0] < fired[1] < fired[2] < len(expected)
    lengths = timers.read_kind(spark, folder, timers.CALLBACKS, "length").select("id", "ts", "id_length")
    assert_same_rows(rows_of_spark(lengths), rows_of_duck(con, "SELECT id, ts, length(id) FROM sensor_readings"))


def test_rising_alerts(spark, odd_dir):
    expected = rows_of_spark(sensors.rising_alerts(read_table(spark, odd_dir, "sensor_readings")))
    assert_same_rows(rows_of_spark(timers.sensor_rising_alerts_job(spark, odd_dir)), expected)
    folder, checkpoint = fresh_dir(spark, "t-ra"), fresh_dir(spark, "t-ra-ck")
    for stream in ordered_drops(spark, odd_dir, "sensor_readings", "seq", 3):
        timers.run_rising_alerts(stream, folder, checkpoint)
    timers.end_readings(spark, folder)
    timers.run_rising_alerts(stream, folder, checkpoint)
    assert_same_rows(rows_of_spark(timers.read_alerts(spark, folder)), expected)


def test_silent_sensor_alerts(spark):
    """Sensor a rises and falls silent; readings of b alone let its alert fire.  (The readings are made up.)"""
    source, folder, checkpoint = fresh_dir(spark, "t-s"), fresh_dir(spark, "t-so"), fresh_dir(spark, "t-sck")
    drops = [[(1, "a", 100, 20.0), (2, "b", 101, 5.0), (3, "b", 102, 4.0)], [(4, "b", 112, 3.0)], [(5, "b", 113, 2.0)]]
    seen = []
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, "seq long, id string, ts long, temperature double").write.parquet(f"{source}/{i}")
        timers.run_rising_alerts(stream_folder(spark, source, "sensor_readings", recursive=True), folder, checkpoint,
                                 delay=1)
        seen.append([tuple(r) for r in timers.read_alerts(spark, folder).collect()])
    assert seen == [[], [("a", 100, 110)], [("a", 100, 110)]]
