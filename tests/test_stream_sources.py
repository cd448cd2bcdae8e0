"""The ordered-table stream source and the keyed upsert sink."""

READINGS_SQL = "SELECT seq, id, ts, temperature, arrival_ts FROM sensor_readings"


def _reader(path, parts=3):
    from eventlens.schemas import TABLE_SCHEMAS
    from eventlens.sources.ordered_stream import OrderedTableStreamReader
    return OrderedTableStreamReader({"path": path, "partitions": str(parts)}, TABLE_SCHEMAS["sensor_readings"])


def _rows(reader, start, end):
    rows = []
    for part in reader.partitions(start, end):
        for batch in reader.read(part):
            rows.extend(batch.column("seq").to_pylist())
    return rows


def test_split_range_covers_without_overlap():
    from eventlens.sources.ordered_stream import split_range
    for lo, hi, parts in [(None, 10, 3), (4, 5, 8), (0, 100, 7), (-3, 2, 2)]:
        floor = 0 if lo is None else lo
        ranges = split_range(lo, hi, floor, parts)
        covered = [x for r in ranges for x in range(floor if r.lo is None else r.lo, r.hi)]
        assert sorted(covered) == list(range(floor, hi))


def test_source_ranges_replay_identically(odd_dir):
    import pyarrow.parquet as pq
    path = f"{odd_dir}/sensor_readings.parquet"
    reader = _reader(path)
    start, end = reader.initialOffset(), reader.latestOffset()
    first, again = _rows(reader, start, end), _rows(reader, start, end)
    assert first == again
    seqs = [s for s in pq.read_table(path, columns=["seq"]).column("seq").to_pylist() if s is not None]
    assert sorted(first) == sorted(seqs)
    mid = {"position": sorted(seqs)[len(seqs) // 2]}
    assert sorted(_rows(reader, start, mid) + _rows(reader, mid, end)) == sorted(seqs)
