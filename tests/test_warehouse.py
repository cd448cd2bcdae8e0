import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from duck_tables import duck
from eventlens.plans import clickstream as cs
from eventlens.plans import warehouse as wh
from eventlens.session import fresh_dir, local_path

CASES = [
    (wh.visit_actions_ingest_job, wh.VISIT_ACTIONS_INGEST_SQL),
    (wh.visit_observed_totals_job, wh.VISIT_OBSERVED_TOTALS_SQL),
    (wh.visit_warehouse_load_job, wh.VISIT_WAREHOUSE_LOAD_SQL),
    (wh.visit_actions_city_layout_job, wh.VISIT_ACTIONS_CITY_LAYOUT_SQL),
    (wh.product_city_remark_job, cs.PRODUCT_CITY_REMARK_SQL),
    (wh.visit_actions_sorted_job, "SELECT * FROM visit_actions"),
    (wh.visit_actions_rebalance_job, "SELECT * FROM visit_actions"),
    (wh.visit_actions_by_user_layout_job, "SELECT user_id, session_id, action_time, page_id FROM visit_actions"),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), rows_of_duck(duck(tables_dir), sql))


def _parts(folder):
    return sorted(f for f in os.listdir(local_path(folder)) if f.startswith("part-"))


def test_ingest_quarantine_complements_clean(spark, odd_dir):
    raw = wh._actions(spark, odd_dir)
    clean, bad = fresh_dir(spark, "t-clean"), fresh_dir(spark, "t-bad")
    wh.ingest_visit_actions(raw, clean, bad)
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == raw.count()


def test_warehouse_tables_read_back_unchanged(spark, odd_dir):
    db = "eventlens_test_wh"
    wh.visit_warehouse_load_job(spark, odd_dir, db)
    back = spark.table(f"{db}.user_visit_action")
    assert_same_rows(rows_of_spark(back), rows_of_spark(wh._actions(spark, odd_dir)))
    again = {r.table_name: r.row_count for r in wh.visit_warehouse_load_job(spark, odd_dir, db).collect()}
    assert again["user_visit_action"] == back.count()


def test_sorted_files_in_name_order(spark, small_dir):
    folder = wh.write_sorted(wh._actions(spark, small_dir).repartition(5), fresh_dir(spark, "t-sorted"))
    keys = []
    for part in _parts(folder):
        pdf = spark.read.parquet(os.path.join(folder, part)).toPandas()
        keys.extend(zip(pdf.action_time, pdf.session_id, pdf.page_id.fillna(-1)))
    assert keys == sorted(keys)


def test_rebalance_writes_exactly_n_files(spark, small_dir):
    folder = wh.write_rebalanced(wh._actions(spark, small_dir), fresh_dir(spark, "t-rebal"), 3)
    assert len(_parts(folder)) == 3


def stages_per_job(spark, work) -> set[int]:
    group = f"layout-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return {len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)}


def test_rebalance_shuffles_no_rows(spark, small_dir):
    actions = wh._actions(spark, small_dir)
    assert stages_per_job(spark, lambda: wh.write_rebalanced(actions, fresh_dir(spark, "t-rebal"), 3)) == {1}


def test_rebalance_fills_every_file_from_tiny_partitions(spark):
    folder = wh.write_rebalanced(spark.range(0, 6, 1, 6).toDF("file_no"), fresh_dir(spark, "t-rebal"), 3)
    assert sorted(spark.read.parquet(os.path.join(folder, part)).count() for part in _parts(folder)) == [2, 2, 2]


def test_by_user_layout_shuffles_no_rows(spark, small_dir):
    actions = wh._actions(spark, small_dir)
    assert stages_per_job(spark, lambda: wh.write_by_key(actions, fresh_dir(spark, "t-user"), 4)) == {1}


def test_by_user_layout_keeps_users_together(spark, small_dir):
    folder = wh.write_by_key(wh._actions(spark, small_dir), fresh_dir(spark, "t-user"), 4)
    df = spark.read.parquet(folder).withColumn("f", F.input_file_name())
    assert df.groupBy("user_id").agg(F.countDistinct("f").alias("n")).where("n > 1").count() == 0
    assert len(_parts(folder)) <= 4


def test_partition_tag_selects_one_partition(spark, small_dir):
    df = wh._actions(spark, small_dir)
    tagged = wh.partition_tag(df, 4, pick=1)
    rows = tagged.collect()
    assert rows and {r.partition_id for r in rows} == {1}
    total = sum(wh.partition_tag(df, 4, pick=p).count() for p in range(4))
    assert total == df.count()
