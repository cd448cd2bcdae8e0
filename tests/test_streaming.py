from compare import assert_same_rows, rows_of_spark


def test_blacklist_epoch_retry_and_empty_epoch(spark, odd_dir):
    from eventlens.session import fresh_dir
    from eventlens.sources.tables import read_table
    from eventlens.streaming import blacklist as bl
    log = read_table(spark, odd_dir, "ad_click_log").dropDuplicates(["topic_partition", "log_offset"])
    state = bl.BlacklistState(spark, fresh_dir(spark, "t-bl-retry"))
    handle = bl._handler(state, bl.BAN_THRESHOLD, 3)
    handle(log, 0)
    first = {t: rows_of_spark(state.read(0, t, s)) for t, s in
             (("bans", bl.BANS), ("counters", bl.COUNTERS), ("kept", bl.KEPT), ("pending", bl.CLICK_ROWS))}
    handle(log, 0)
    for t, s in (("bans", bl.BANS), ("counters", bl.COUNTERS), ("kept", bl.KEPT), ("pending", bl.CLICK_ROWS)):
        assert_same_rows(rows_of_spark(state.read(0, t, s)), first[t])
    handle(log.limit(0), 1)
    assert state.latest_epoch() == 0
