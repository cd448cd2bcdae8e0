"""DuckDB views over the test tables."""

import os

TABLES = ["city_info", "product_info", "visit_actions", "ad_click_log", "sensor_readings",
          "sensor_file_lines", "access_log", "word_lines", "user_json_lines"]


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
