"""Web archives: exact round trips and damaged records."""

from __future__ import annotations

import io
import os

import pytest

from gaugeline.llm import warc
from gaugeline.session import ship_package


def test_pages_come_back(spark, scratch_dir):
    ship_package(spark)
    long = "<p>made-up page</p>" * 20
    pages = [(3, "http://a.example/ü\r\nX: y", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", long), (6, "u", "")]
    folder = os.path.join(scratch_dir, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).write.parquet(scratch_dir + "/written")
    rows = warc.read_archives(spark.read.parquet(scratch_dir + "/written"), folder).collect()
    told = {r.page_id: (r.record_type, r.refers_to, None if r.payload is None else r.payload.decode(), r.payload_bytes) for r in rows}
    assert told == {
        3: ("revisit", 1, None, len(long)), 1: ("response", None, long, len(long)), None: ("response", None, long, len(long)),
        2: ("response", None, "", 0), 4: ("response", None, "short", 5), 5: ("response", None, "short", 5), 6: ("response", None, "", 0),
    }


def test_damage_is_found():
    good = warc.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2026-01-01T00:00:00Z"}, b"block")
    assert warc.parse(good)[1] == b"block"
    for bad in (good[:-5], good.replace(b"WARC-Date", b"Date"), b"text", good.replace(b"Length: 5", b"Length: 4")):
        with pytest.raises(ValueError):
            warc.parse(bad)
    out = io.BytesIO()
    warc.write_archive(iter([good] * 3), out)
    assert list(warc.frames(io.BytesIO(out.getvalue()))) == [good] * 3
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(out.getvalue()[:-3])))
