"""Per-sensor streams over several micro-batches and restarts, against SQL over the whole table."""

import pytest
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from staging import ordered_drops

from eventlens.plans import sensors
from eventlens.session import fresh_dir
from eventlens.streaming import keyed


@pytest.mark.parametrize("run, columns, sql", [
    (keyed.run_keyed_ordinal, keyed.ORDINALS, sensors.SENSOR_KEYED_ORDINAL_SQL),
    (keyed.run_jump_alerts, keyed.JUMPS, sensors.SENSOR_JUMP_ALERTS_SQL),
    (keyed.run_changelog, keyed.CHANGES, sensors.SENSOR_CHANGELOG_SQL),
    (keyed.run_count_windows, keyed.MEANS, sensors.SENSOR_COUNT_WINDOW_AVG_SQL)],
    ids=["ordinals", "jumps", "changes", "count windows"])
def test_continues_across_batches_and_restarts(spark, odd_dir, monkeypatch, run, columns, sql):
    monkeypatch.setattr(keyed, "FULL_EVERY", 2)
    folder, checkpoint = fresh_dir(spark, "t-keyed"), fresh_dir(spark, "t-keyed-ck")
    for stream in ordered_drops(spark, odd_dir, "sensor_readings", "seq", 5):
        run(stream, folder, checkpoint)
    assert_same_rows(rows_of_spark(keyed.read_rows(spark, folder, columns)), rows_of_duck(duck(odd_dir), sql))
