"""WARC files of made-up pages, written, read back and damaged."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chirpwork.llm import web_archives as wa

SCHEMA = "page_id long, url string, html string, digest string, first string, number string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def stored(spark, rows, folder, **settings):
    wa.write_archives(pages(spark, rows), f"{folder}/a", **settings)
    return wa.read_records(spark, f"{folder}/a")


def test_payloads_come_back_whole_in_any_segment_size(spark, scratch_dir):
    rng = random.Random(1)
    mark = wa.VERSION.decode()
    texts = ["", None, "é\r\n\r\n" * 3000, mark, f"\r\n\r\n{mark}WARC-Type: response\r\n\r\n" * 50]
    texts += ["".join(rng.choices(["<p>", "ü", "\r\n", mark, "text "], k=rng.randrange(3000))) for _ in range(40)]
    rows = [(i, f"http://example.com/{i}", t) for i, t in enumerate(texts)]
    for size in (100, 5000, 1 << 20):
        found = wa.reassemble(stored(spark, rows, f"{scratch_dir}/{size}", segment_bytes=size, revisit_bytes=1 << 30))
        got = {r[0]: r for r in found.select(wa.page_of("record_id"), "payload", "complete", "target_uri", "payload_digest").collect()}
        for i, url, text in rows:
            data = (text or "").encode()
            assert tuple(got[i]) == (i, data, True, url, wa.digest_of(data))


def test_equal_pages_revisit_the_smallest_id(spark, scratch_dir):
    same, odd_url = "<p>same</p>" * 3000, "http://example.com/\r\nWARC-Type: none"
    rows = [(5, None, same), (3, odd_url, same), (3, odd_url, same), (None, "u", same), (7, "u", "short"), (8, "u", "short"), (None, None, "")]
    records = stored(spark, rows, scratch_dir, revisit_bytes=100)
    found = wa.reassemble(records).select(wa.page_of("record_id"), "record_type", wa.page_of("refers_to"), "payload_bytes", "complete")
    want = [(3, "response", None, 33000, True)] * 2 + [(n, "revisit", 3, 33000, True) for n in (5, None)]
    want += [(7, "response", None, 5, True), (8, "response", None, 5, True), (None, "response", None, 0, True)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert wa.reassemble(stored(spark, [], f"{scratch_dir}/none")).count() == 0


def test_missing_segments_and_broken_chunks_are_told(spark, scratch_dir):
    records = stored(spark, [(1, "u", "text " * 5000), (2, "u", "brief")], scratch_dir)
    number = F.col("headers")["WARC-Segment-Number"]
    last = records.filter(F.coalesce(number, F.lit("1")) != "2")
    assert {r.complete for r in wa.reassemble(last).filter(wa.page_of("record_id") == 1).collect()} == {False}
    assert wa.dechunked(b"5\r\nbri") is None and wa.dechunked(b"zz\r\n") is None and wa.dechunked(b"") is None
    assert wa.dechunked(b"2;x=1\r\nab\r\n0\r\n\r\n") == b"ab"


def test_records_of_other_writers_may_hold_a_first_line(spark):
    block = b"before" + wa.VERSION + b"after"
    record = b"WARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(block) + block + wa.HEAD_END
    pieces = [b"", *record.split(wa.VERSION), record.split(wa.VERSION)[0], b"after"]
    assert [b for _, b in wa.split_records(iter(pieces))] == [block, block]
