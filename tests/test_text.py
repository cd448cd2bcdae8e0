import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from eventlens.plans import text as tx

CASES = [
    (tx.word_count_job, tx.WORD_COUNT_SQL),
    (tx.word_frequency_map_job, tx.WORD_FREQUENCY_MAP_SQL),
    (tx.word_initial_counts_job, tx.WORD_INITIAL_COUNTS_SQL),
    (tx.stream_batch_word_count_job, tx.STREAM_BATCH_WORD_COUNT_SQL),
    (tx.stream_running_word_count_batch_job, tx.STREAM_RUNNING_WORD_COUNT_SQL),
    (tx.word_sliding_counts_job, tx.WORD_SLIDING_COUNTS_SQL),
    (tx.access_log_urls_job, tx.ACCESS_LOG_URLS_SQL),
    (tx.access_log_on_day_job, tx.ACCESS_LOG_ON_DAY_SQL),
    (tx.hourly_traffic_job, tx.HOURLY_TRAFFIC_SQL),
    (tx.url_traffic_job, tx.URL_TRAFFIC_SQL),
    (tx.web_client_visits_job, tx.WEB_CLIENT_VISITS_SQL),
    (tx.user_mean_age_job, tx.USER_MEAN_AGE_SQL),
    (tx.user_name_prefix_job, tx.USER_NAME_PREFIX_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), rows_of_duck(duck(tables_dir), sql))


def test_jvm_split_rules(spark):
    lines = spark.createDataFrame([("a  b ",), ("",), ("   ",), (" x",), ("t\tab",)], "value string")
    got = sorted((r.word, r["count"]) for r in tx.word_count(lines).collect())
    assert got == sorted([("a", 1), ("", 3), ("b", 1), ("x", 1), ("t\tab", 1)])


def test_user_lines(spark):
    # Made-up user lines covering integer, quoted, missing, fractional and broken ages.
    lines = spark.createDataFrame([
        (1, '{"username":"a","age":30}'), (2, '{"username":"b","age":"31"}'), (3, '{"username":"c"}'),
        (4, '{"username":"d","age":-5}'), (5, '{"username":"e","age":'), (6, '{"age":7,"username":9}'),
        (7, '{"username":"f","age":2.5}')], "line_no bigint, value string")
    users = tx.parse_users(lines)
    row = tx.user_mean_age(users).collect()[0]
    assert (row.users, row.mean_age) == (3, 10)
    tx.register_name_label(spark)
    got = sorted(tuple(r) for r in tx.name_prefix(lines).collect())
    assert got == [(1, "Name: a"), (2, "Name: b"), (3, "Name: c"), (4, "Name: d"), (7, "Name: f")]
