"""Text analyses: word counts over line streams, web-server logs, JSON user files.

Tokens follow the JVM ``split(" ")`` rule (see ``functions.text.jvm_split``):
case-sensitive, empty inner tokens kept, trailing ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.text import jvm_split, split_all
from eventlens.functions.times import utc_seconds
from eventlens.operators.ordered import previous_in_order, running_in_order
from eventlens.sources.tables import read_table

BATCH_ORIGIN = "2024-03-04 00:00:00"  # micro-batch numbering starts here (UTC)
BATCH_SECONDS = 3


def tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token of ``value``, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(jvm_split(F.col("value"), " ")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token counts over all text lines."""
    return word_count(read_table(spark, tables_dir, "word_lines"))


_TOKENS_SQL = """
WITH t AS (SELECT *, regexp_replace(value, ' +$', '') AS tr FROM word_lines),
tok AS (SELECT *, unnest(CASE WHEN value = '' THEN [''] WHEN tr = '' THEN CAST([] AS VARCHAR[])
                              ELSE string_split(tr, ' ') END) AS word FROM t)"""

WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tok GROUP BY word"""


def word_frequency_map(lines: DataFrame) -> DataFrame:
    """One row: a map from every distinct token to its count, and its size.

    Counts are aggregated per word first (partial aggregation on every task);
    only the (word, count) pairs are folded into the single map value, whose
    size is the vocabulary, not the text.
    """
    counts = word_count(lines)
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts"),
                      F.count(F.lit(1)).alias("entries"))


def word_frequency_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_frequency_map(read_table(spark, tables_dir, "word_lines"))


WORD_FREQUENCY_MAP_SQL = _TOKENS_SQL + """,
c AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY word)
SELECT map_from_entries(list({'k': word, 'v': n})) AS counts, CAST(count(*) AS BIGINT) AS entries FROM c"""


def word_initial_counts(lines: DataFrame) -> DataFrame:
    """Per first character of non-empty tokens: occurrences and distinct tokens."""
    per_word = (tokens(lines).where(F.col("word") != "")
                .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return (per_word.groupBy(F.substring("word", 1, 1).alias("initial"))
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")))


def word_initial_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_initial_counts(read_table(spark, tables_dir, "word_lines"))


WORD_INITIAL_COUNTS_SQL = _TOKENS_SQL + """
SELECT substr(word, 1, 1) AS initial, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM tok WHERE word <> '' GROUP BY 1"""


def batch_number(ts: Column, seconds: int = BATCH_SECONDS, origin: str = BATCH_ORIGIN) -> Column:
    """Micro-batch number of an arrival time: whole ``seconds`` since ``origin`` (UTC)."""
    origin_us = F.unix_micros(F.to_timestamp(F.lit(origin + " +0000"), "yyyy-MM-dd HH:mm:ss Z"))
    return F.floor((F.unix_micros(ts) - origin_us) / F.lit(seconds * 1_000_000)).cast("bigint")


def batch_word_count(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Word counts within each arrival micro-batch, no carry-over."""
    return (tokens(lines.withColumn("batch_no", batch_number(F.col("arrival_ts"), seconds)), "batch_no")
            .groupBy("batch_no", "word").agg(F.count(F.lit(1)).alias("count")))


def stream_batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_word_count(read_table(spark, tables_dir, "word_lines"))


_BATCH_NO_SQL = "CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2024-03-04 00:00:00+00')) / 3000000) AS BIGINT)"

STREAM_BATCH_WORD_COUNT_SQL = _TOKENS_SQL + f"""
SELECT {_BATCH_NO_SQL} AS batch_no, word, CAST(count(*) AS BIGINT) AS count FROM tok GROUP BY 1, 2"""


def running_word_count(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Total occurrences per word and the last micro-batch it occurred in."""
    return (tokens(lines.withColumn("batch_no", batch_number(F.col("arrival_ts"), seconds)), "batch_no")
            .groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.max("batch_no").alias("last_batch")))


def stream_running_word_count_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_word_count(read_table(spark, tables_dir, "word_lines"))


STREAM_RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + f"""
SELECT word, CAST(count(*) AS BIGINT) AS count, max({_BATCH_NO_SQL}) AS last_batch FROM tok GROUP BY word"""


def sliding_word_counts(lines: DataFrame, length: int = 9, slide: int = 3) -> DataFrame:
    """Word counts per sliding arrival window (each line falls in length/slide windows).

    Tokens are counted per (word, slide-sized step) first, so each input row is
    expanded into windows only after aggregation.  Works on a stream whose
    ``arrival_ts`` has a watermark, too.
    """
    step = F.window("arrival_ts", f"{slide} seconds")
    per_step = (tokens(lines, "arrival_ts").groupBy("word", step.alias("s"))
                .agg(F.count(F.lit(1)).alias("n")))
    win = F.window(F.col("s"), f"{length} seconds", f"{slide} seconds")
    return (per_step.groupBy("word", win.alias("w")).agg(F.sum("n").alias("count"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))


def word_sliding_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_word_counts(read_table(spark, tables_dir, "word_lines"))


WORD_SLIDING_COUNTS_SQL = _TOKENS_SQL + """,
w AS (SELECT word, CAST(floor(epoch(arrival_ts) / 3) AS BIGINT) * 3 - k * 3 AS ws
      FROM tok, (SELECT unnest([0, 1, 2]) AS k))
SELECT word, to_timestamp(ws) AS window_start, to_timestamp(ws + 9) AS window_end, CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY word, ws"""


# --- web server log ---------------------------------------------------------------

def access_log_urls(lines: DataFrame) -> DataFrame:
    """URL (field 6) of every log line with at least 7 space-separated fields."""
    f = split_all(F.col("value"), " ")
    return lines.where(F.size(f) >= 7).select("line_no", F.get(f, 6).alias("url"))


def access_log_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_urls(read_table(spark, tables_dir, "access_log"))


ACCESS_LOG_URLS_SQL = """
SELECT line_no, string_split(value, ' ')[7] AS url FROM access_log WHERE len(string_split(value, ' ')) >= 7"""


def access_log_on_day(lines: DataFrame, day: str = "05/03/2024") -> DataFrame:
    """Whole lines whose time field (field 3) starts with ``day``."""
    f = split_all(F.col("value"), " ")
    return lines.where((F.size(f) >= 4) & F.startswith(F.get(f, 3), F.lit(day))).select("line_no", "value")


def access_log_on_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log_on_day(read_table(spark, tables_dir, "access_log"))


ACCESS_LOG_ON_DAY_SQL = """
SELECT line_no, value FROM access_log
WHERE len(string_split(value, ' ')) >= 4 AND starts_with(string_split(value, ' ')[4], '05/03/2024')"""

LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests per two-digit hour of day, over lines with a valid time field."""
    f = split_all(F.col("value"), " ")
    t = F.get(f, 3)
    valid = (F.size(f) >= 7) & t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$") \
        & F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)).isNotNull()
    return (lines.where(valid).groupBy(F.substring(t, 12, 2).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests")))


def hourly_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_traffic(read_table(spark, tables_dir, "access_log"))


HOURLY_TRAFFIC_SQL = """
WITH f AS (SELECT string_split(value, ' ') AS p FROM access_log)
SELECT substr(p[4], 12, 2) AS hour, CAST(count(*) AS BIGINT) AS requests FROM f
WHERE len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
GROUP BY 1"""


def url_traffic(lines: DataFrame) -> DataFrame:
    """Requests, errors and response sizes per URL path, without its query part.

    Lines need exactly 9 fields and a numeric status and size.
    """
    f = split_all(F.col("value"), " ")
    number = lambda i: F.when(F.get(f, i).rlike(r"\A[0-9]+\z"), F.get(f, i).try_cast("bigint"))
    requests = lines.where(F.size(f) == 9).select(
        F.substring_index(F.get(f, 6), "?", 1).alias("path"), number(7).alias("status"), number(8).alias("bytes"))
    return (requests.dropna().groupBy("path")
            .agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
                 F.sum("bytes").alias("total_bytes"))
            .withColumn("mean_bytes", F.expr("total_bytes div requests")))


def url_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_traffic(read_table(spark, tables_dir, "access_log"))


URL_TRAFFIC_SQL = """
WITH f AS (SELECT string_split(value, ' ') AS p FROM access_log)
SELECT string_split(p[7], '?')[1] AS path, count(*) AS requests, count(*) FILTER (WHERE CAST(p[8] AS BIGINT) >= 400) AS errors,
       CAST(sum(CAST(p[9] AS BIGINT)) AS BIGINT) AS total_bytes, CAST(sum(CAST(p[9] AS BIGINT)) // count(*) AS BIGINT) AS mean_bytes
FROM f WHERE len(p) = 9 AND regexp_full_match(p[8], '[0-9]+') AND regexp_full_match(p[9], '[0-9]+') GROUP BY 1"""


def client_visits(lines: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Visits of each client address: its requests with no pause of more than ``pause_seconds``.

    Requests of one second are counted first.  The order within an address is
    handled in slices, so a crawler's requests don't meet in one task.
    """
    f = split_all(F.col("value"), " ")
    t = F.get(f, 3)
    day = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    valid = (F.size(f) >= 7) & t.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    seconds = (lines.where(valid).select(F.get(f, 0).alias("address"), utc_seconds(day, F.substring(t, 12, 8)).alias("at"))
               .where("at IS NOT NULL").groupBy("address", "at").agg(F.count("*").alias("n")))
    after = previous_in_order(seconds, ["address"], ["at"], "at", "before")
    first = F.col("before").isNull() | (F.col("at") - F.col("before") > pause_seconds)
    return (running_in_order(after, ["address"], ["at"], [("start", "max", F.when(first, F.col("at")))])
            .groupBy("address", "start").agg(F.max("at").alias("end"), F.sum("n").alias("requests"))
            .select("address", F.timestamp_seconds("start").alias("visit_start"),
                    F.timestamp_seconds("end").alias("visit_end"), "requests"))


def web_client_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_visits(read_table(spark, tables_dir, "access_log"))


WEB_CLIENT_VISITS_SQL = """
WITH f AS (SELECT string_split(value, ' ') AS p FROM access_log),
r AS (SELECT p[1] AS address, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS t FROM f
      WHERE len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY address ORDER BY t) > INTERVAL 30 MINUTE, true) AS starts
      FROM r WHERE t IS NOT NULL),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY address ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT address, min(t) AT TIME ZONE 'UTC' AS visit_start, max(t) AT TIME ZONE 'UTC' AS visit_end, count(*) AS requests
FROM v GROUP BY address, visit"""


# --- JSON user lines -----------------------------------------------------------------

USER_SCHEMA = T.StructType([T.StructField("username", T.StringType()), T.StructField("age", T.LongType())])


def infer_json_schema(spark: SparkSession, lines: DataFrame, folder: str) -> T.StructType:
    """Schema inferred by Spark's JSON reader over the lines, written as text first."""
    lines.select("value").where(F.col("value").isNotNull()).write.mode("overwrite").text(folder)
    return spark.read.json(folder).schema


def parse_users(lines: DataFrame, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Lines parsed as JSON objects; ``age`` counts only when it is a JSON integer.

    ``age`` is read as a long: quoted, fractional or missing ages become null,
    as do all fields of an unparsable line.
    """
    fields = {f.name: f for f in schema.fields}
    fields["age"] = T.StructField("age", T.LongType())
    fields.setdefault("username", T.StructField("username", T.StringType()))
    parsed = F.from_json(F.col("value"), T.StructType(list(fields.values())), {"mode": "PERMISSIVE"})
    return lines.select("line_no", parsed.alias("u")).select("line_no", "u.*")


def user_mean_age(users: DataFrame) -> DataFrame:
    """Users with an integer age and their mean age truncated toward zero.

    ``sum`` and ``count`` are mergeable partial aggregates: each task folds its
    rows, the partials merge after one small shuffle.
    """
    valid = users.where(F.col("age").isNotNull())
    n = F.count(F.lit(1))
    return valid.agg(n.alias("users"),
                     F.when(n > 0, F.call_function("div", F.sum("age"), n)).alias("mean_age"))


def user_mean_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventlens.session import fresh_dir
    lines = read_table(spark, tables_dir, "user_json_lines")
    schema = infer_json_schema(spark, lines, fresh_dir(spark, "user-json"))
    return user_mean_age(parse_users(lines, schema))


USER_MEAN_AGE_SQL = """
WITH j AS (SELECT TRY_CAST(value AS JSON) AS v FROM user_json_lines),
a AS (SELECT CAST(json_extract(v, '$.age') AS BIGINT) AS age FROM j
      WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.age')) IN ('BIGINT', 'UBIGINT'))
SELECT CAST(count(*) AS BIGINT) AS users,
       CASE WHEN count(*) > 0 THEN CAST(trunc(sum(age) / count(*)) AS BIGINT) END AS mean_age FROM a"""

NAME_LABEL_FUNCTION = "name_label"


def register_name_label(spark: SparkSession, name: str = NAME_LABEL_FUNCTION) -> str:
    """Register ``name(username STRING) RETURNS STRING`` = 'Name: ' || username."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(username STRING) RETURNS STRING "
              "RETURN concat('Name: ', username)")
    return name


def name_prefix(lines: DataFrame, fn: str = NAME_LABEL_FUNCTION) -> DataFrame:
    """``line_no`` and ``fn(username)`` for lines that are JSON objects with a string username.

    Lines are parsed once into VARIANT values; the username's own JSON type is
    checked, so a numeric username is not mistaken for text.
    """
    v = F.try_parse_json(F.col("value"))
    name = F.try_variant_get(v, "$.username", "variant")
    is_text = F.startswith(F.schema_of_variant(v), F.lit("OBJECT<")) & (F.schema_of_variant(name) == "STRING")
    return (lines.where(F.coalesce(is_text, F.lit(False)))
            .select("line_no", F.call_function(fn, F.try_variant_get(v, "$.username", "string")).alias("labelled")))


def user_name_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Name: <username>' per JSON line with a string username, via a SQL function."""
    return name_prefix(read_table(spark, tables_dir, "user_json_lines"), register_name_label(spark))


USER_NAME_PREFIX_SQL = """
WITH j AS (SELECT line_no, TRY_CAST(value AS JSON) AS v FROM user_json_lines)
SELECT line_no, 'Name: ' || (v ->> '$.username') AS labelled FROM j
WHERE json_type(v) = 'OBJECT' AND json_type(v -> '$.username') = 'VARCHAR'"""
