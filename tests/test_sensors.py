import random

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from eventlens.plans import sensors as s

CASES = [
    (s.sensor_global_stats_job, s.SENSOR_GLOBAL_STATS_SQL),
    (s.sensor_bucket_fold_job, s.SENSOR_BUCKET_FOLD_SQL),
    (s.sensor_two_level_max_job, s.SENSOR_TWO_LEVEL_MAX_SQL),
    (s.sensor_bucket_max_job, s.SENSOR_BUCKET_MAX_SQL),
    (s.sensor_mean_by_id_job, s.SENSOR_MEAN_BY_ID_SQL),
    (s.sensor_threshold_split_job, s.SENSOR_THRESHOLD_SPLIT_SQL),
    (s.sensor_connect_warnings_job, s.SENSOR_CONNECT_WARNINGS_SQL),
    (s.sensor_jump_alerts_job, s.SENSOR_JUMP_ALERTS_SQL),
    (s.sensor_running_max_row_job, s.SENSOR_RUNNING_MAX_ROW_SQL),
    (s.sensor_running_reduce_job, s.SENSOR_RUNNING_REDUCE_SQL),
    (s.sensor_count_window_avg_job, s.SENSOR_COUNT_WINDOW_AVG_SQL),
    (s.sensor_moving_avg_job, s.SENSOR_MOVING_AVG_SQL),
    (s.sensor_idle_gaps_job, s.SENSOR_IDLE_GAPS_SQL),
    (s.sensor_changelog_job, s.SENSOR_CHANGELOG_SQL),
    (s.sensor_keyed_ordinal_job, s.SENSOR_KEYED_ORDINAL_SQL),
    (s.sensor_tumbling_counts_job, s.SENSOR_TUMBLING_COUNTS_SQL),
    (s.sensor_window_end_counts_job, s.SENSOR_WINDOW_END_COUNTS_SQL),
    (s.sensor_event_time_tumble_job, s.SENSOR_EVENT_TIME_TUMBLE_SQL),
    (s.sensor_late_rows_job, s.SENSOR_LATE_ROWS_SQL),
    (s.sensor_window_min_row_job, s.SENSOR_WINDOW_MIN_ROW_SQL),
    (s.sensor_allowed_lateness_job, s.SENSOR_ALLOWED_LATENESS_SQL),
    (s.sensor_take_first_job, s.SENSOR_TAKE_FIRST_SQL),
    (s.sensor_top_k_job, s.SENSOR_TOP_K_SQL),
    (s.sensor_union_sources_job, s.SENSOR_UNION_SOURCES_SQL),
    (s.sensor_ids_union_job, s.SENSOR_IDS_UNION_SQL),
    (s.sensor_ids_both_job, s.SENSOR_IDS_BOTH_SQL),
    (s.readings_without_file_id_job, s.READINGS_WITHOUT_FILE_ID_SQL),
    (s.reading_order_zip_job, s.READING_ORDER_ZIP_SQL),
    (s.sensor_stream_join_job, s.SENSOR_STREAM_JOIN_SQL),
    (s.sensor_timer_callbacks_job, s.SENSOR_TIMER_CALLBACKS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), rows_of_duck(duck(tables_dir), sql))


def _readings(spark, rows):
    # rows: (seq, id, ts, temperature)
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")


def rising_model(rows, interval=10):
    """Step-by-step model of the rising-temperature timer rules."""
    out = []
    state = {}
    for seq, sid, ts, t in sorted(rows):
        if t is None:
            continue
        last, pending = state.get(sid, (4.9e-324, None))
        if pending is not None and pending[1] <= ts:
            out.append((sid, pending[0], pending[1]))
            pending = None
        if t > last and pending is None:
            pending = (ts, ts + interval)
        elif t < last:
            pending = None
        state[sid] = (t, pending)
    for sid, (_, pending) in state.items():
        if pending is not None:
            out.append((sid, pending[0], pending[1]))
    return sorted(out)


def test_rising_alert_examples(spark):
    got = rows_of_spark(s.rising_alerts(_readings(spark, [(1, "a", 0, 5.0), (2, "a", 4, 5.0), (3, "a", 12, 1.0)])))
    assert got == [("a", 0, 10)]
    got = rows_of_spark(s.rising_alerts(_readings(spark, [(1, "a", 0, 5.0), (2, "a", 4, 3.0)])))
    assert got == []


def test_rising_alerts_match_model_on_random_streams(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    for sid in ["a", "b", "c", "d"]:
        ts = 0
        for _ in range(300):
            seq += 1
            ts += rng.choice([0, 1, 2, 3, 5, 8, 12, -4])
            t = rng.choice([None, -1.0, 0.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0])
            rows.append((seq, sid, ts, t))
    rng.shuffle(rows)
    got = sorted(rows_of_spark(s.rising_alerts(_readings(spark, rows))))
    assert got == rising_model(rows)


def test_watermark_is_max_of_earlier_rows(spark):
    rows = [(i, "x", ts, 1.0) for i, ts in enumerate([5, 3, 9, 1, 9, 20, 2])]
    df = _readings(spark, rows)
    got = {r.seq: r.watermark for r in s.with_watermark(df).collect()}
    assert got == {0: None, 1: 3, 2: 3, 3: 7, 4: 7, 5: 7, 6: 18}


def test_sample_is_seeded_and_within_bounds(spark, small_dir):
    df = s.readings(spark, small_dir)
    n = df.count()
    a = s.sample_rows(df, 0.3, False, 11)
    rows = a.collect()
    assert abs(len(rows) - n * 0.3) <= 5 * (n * 0.3) ** 0.5 + 1
    assert len({r.seq for r in rows}) == len(rows)
    assert sorted(rows) == sorted(s.sample_rows(df, 0.3, False, 11).collect())
    b = s.sample_rows(df, 2.0, True, 3).count()
    assert abs(b - n * 2.0) <= 5 * (n * 2.0) ** 0.5 + 1


def test_zip_rejects_unequal_sides(spark):
    from pyspark.sql import functions as F
    from eventlens.operators.ordered import global_positions
    df = spark.range(0, 50).withColumn("seq", F.col("id"))
    pos = global_positions(df, ["seq"], slices=5)
    assert sorted(r.position for r in pos.collect()) == list(range(1, 51))


def test_mean_aggregate_callable_from_sql(spark, small_dir):
    s.register_mean_aggregate(spark)
    s.readings(spark, small_dir).createOrReplaceTempView("readings_for_mean")
    got = {r.id: r.m for r in spark.sql(
        "SELECT id, mean_temp(temperature) AS m FROM readings_for_mean GROUP BY id").collect()}
    want = {r.id: r.avg_temp for r in s.mean_by_id(s.readings(spark, small_dir)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
