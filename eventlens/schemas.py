"""Declared schemas of the raw tables and of the typed records derived from them.

Raw tables are read with these schemas rather than by inference, so a file
with a missing or extra column fails at read time instead of deep inside a
job.
"""

from pyspark.sql import types as T

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

# One row per user action, as the warehouse holds it: "absent" is -1 in the
# click columns and the text "null" in the keyword and list columns.
VISIT_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

NUMBERED_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Typed click after parsing an ad-click message.
AD_CLICK = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("click_ts", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])

# Typed reading parsed from a sensor text line.
SENSOR_FILE_READING = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "visit_actions": VISIT_ACTIONS,
    "ad_click_log": AD_CLICK_LOG,
    "sensor_readings": SENSOR_READINGS,
    "sensor_file_lines": NUMBERED_LINES,
    "access_log": NUMBERED_LINES,
    "word_lines": WORD_LINES,
    "user_json_lines": NUMBERED_LINES,
}
