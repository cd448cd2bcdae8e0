"""Archives read back and compared with the pages they were written from."""

import gzip
import hashlib

import pyarrow.fs
import pytest

from eventlens.llm.warc import (deduplicate_archives, page_records_job, read_archives, resolved_records,
                                write_archives)
from eventlens.session import fresh_dir

SAME, SHORT = "<p>\r\n\r\nWARC/1.1 é</p>" * 60, "x" * 999
PAGES = ([(i, f"http://a.org/{i}", SAME) for i in range(300)] + [(i, "http://b.org/\r\n?\x00", SHORT) for i in range(5)]
         + [(7, None, "x" * 1000), (7, "http://c.org/ü", "x" * 1000), (None, "http://d.org", "x" * 1000),
            (None, None, None), (8, "", ""), (9, "u", "y" * 3_000_000), (10, "u", "y" * 3_000_000), (11, "u", "é" * 500)])


def brute(pages):
    best = {}
    for page, _, html in pages:
        best[html or ""] = max(best.get(html or "", (-1, None)), (-1 if page is None else page, page), key=lambda b: b[0])
    out, responses = [], set()
    for page, _, html in pages:
        data = (html or "").encode()
        first = len(data) < 1000 or (page == best[html or ""][1] and data not in responses)
        if first:
            responses.add(data)
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "response" if first else "revisit",
                    None if first else best[html or ""][1]))
    return sorted(out, key=repr)


def table(spark, pages):
    return spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)


@pytest.mark.parametrize("pages", [PAGES, [], PAGES[:1]])
def test_report_of_all_pages(spark, tmp_path, pages):
    table(spark, pages).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, page_records_job(spark, str(tmp_path)).collect()), key=repr) == brute(pages)


def test_payloads_survive_two_rounds_and_merging(spark):
    halves = [deduplicate_archives(write_archives(table(spark, part), fresh_dir(spark, "w")), fresh_dir(spark, "d"))
              for part in (PAGES[:100], PAGES[100:])]
    merged = deduplicate_archives(halves[0].union(halves[1]), fresh_dir(spark, "m"))
    got = resolved_records(merged, payload=True)
    assert got.where("record_type = 'response'").count() == len(brute(PAGES)) - 299 - 2 - 1
    url = lambda u: u and u.replace("\r", "%0D").replace("\n", "%0A").replace("\x00", "%00")
    assert (sorted(((r.page_id, r.url, bytes(r.payload)) for r in got.collect()), key=repr)
            == sorted(((p, url(u), (h or "").encode()) for p, u, h in PAGES), key=repr))


def test_other_tools_read_an_archive_and_damage_is_found(spark):
    archives = write_archives(table(spark, PAGES[-1:]), fresh_dir(spark, "w"))
    row = archives.first()
    store, root = pyarrow.fs.FileSystem.from_uri(row.folder)
    with store.open_input_stream(f"{root}/{row.archive}", compression=None) as source:
        packed = source.read()
    text = gzip.decompress(packed)
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith("é\r\n\r\n".encode())
    with store.open_output_stream(f"{root}/{row.archive}", compression=None) as out:
        out.write(gzip.compress(text.replace("éé".encode(), b"abcd", 1)))
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_archives(archives).collect()
