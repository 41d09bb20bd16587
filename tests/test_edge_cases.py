"""Hand-built inputs for each decoding, conversion, list and endpoint rule.

Every datagram, text value, list line and URL here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.functions import ber_arrow, numbers, oidurl
from gaugeline.operators import catalog, gauges, responses
from gaugeline.sources.tables import CAPTURES, POLLS
from tests import bruteforce


def tlv(tag: int, content: bytes) -> bytes:
    n = len(content)
    if n < 0x80:
        head = bytes([n])
    else:
        size = n.to_bytes((n.bit_length() + 7) // 8, "big")
        head = bytes([0x80 | len(size)]) + size
    return bytes([tag]) + head + content


def integer(v: int) -> bytes:
    n = max(1, (v + (v < 0)).bit_length() // 8 + 1)
    return tlv(0x02, v.to_bytes(n, "big", signed=True))


SYS_UPTIME = bytes.fromhex("2B06010201010300")


def datagram(value: bytes = bytes.fromhex("43036F5614"), oid: bytes = SYS_UPTIME, version: int = 1,
             pdu_tag: int = 0xA2, request_id: int = 16777216, error_status: int = 0) -> bytes:
    varbind = tlv(0x30, tlv(0x06, oid) + value)
    pdu = tlv(pdu_tag, integer(request_id) + integer(error_status) + integer(0) + tlv(0x30, varbind))
    return tlv(0x30, integer(version) + tlv(0x04, b"public") + pdu)


BASE = bytes.fromhex(
    "302C02010104067075626C6963A21F0204010000000201000201003011300F06082B0601020101030043036F5614"
)


def test_template_matches_the_documented_bytes():
    assert datagram() == BASE


CASES = [
    ("base", BASE, "ok", 67, 7296532, "1.3.6.1.2.1.1.3.0"),
    ("int", datagram(bytes.fromhex("02023039")), "ok", 2, 12345, None),
    ("negative", datagram(bytes.fromhex("0201FB")), "ok", 2, -5, None),
    ("ticks high bit", datagram(bytes.fromhex("4304FFFFFFFF")), "ok", 67, -1, None),
    ("ticks five bytes", datagram(bytes.fromhex("430500FFFFFFFF")), "ok", 67, 4294967295, None),
    ("empty int", datagram(bytes.fromhex("0200")), "ok", 2, 0, None),
    ("nine-byte int", datagram(tlv(0x02, bytes(9))), "ok", 2, 0, None),
    ("long string", datagram(tlv(0x04, b"7" * 130)), "ok", 4, 0, None),
    ("counter", datagram(bytes.fromhex("410107")), "ok", 65, 0, None),
    ("exception", datagram(bytes.fromhex("8000")), "ok", 128, 0, None),
    ("error status", datagram(bytes.fromhex("020107"), error_status=5), "ok", 2, 7, None),
    ("enterprise oid", datagram(oid=bytes.fromhex("2B060104018F6500")), "ok", 67, 7296532, "1.3.6.1.4.1.2021.0"),
    ("first byte over 80", datagram(oid=bytes.fromhex("883700")), "ok", 67, 7296532, "3.16.55.0"),
    ("unfinished arc", datagram(oid=bytes.fromhex("2B8F")), "ok", 67, 7296532, "1.3.15"),
    ("one-byte oid", datagram(oid=bytes.fromhex("2B")), "ok", 67, 7296532, "1.3"),
    ("version 0", datagram(version=0), "version_mismatch", None, None, None),
    ("get request", datagram(pdu_tag=0xA0), "bad_pdu_tag", None, None, None),
    ("cut short", BASE[:-1], "bad_message", None, None, None),
    ("indefinite length", bytes([0x30, 0x80]) + BASE[2:], "bad_message", None, None, None),
    ("empty", b"", "bad_message", None, None, None),
    ("no value", tlv(0x30, integer(1) + tlv(0x04, b"public") + tlv(0xA2, integer(16777216) + integer(0) + integer(0)
                                                                  + tlv(0x30, tlv(0x30, tlv(0x06, SYS_UPTIME))))),
     "no_value", None, None, None),
    ("empty oid", datagram(oid=b""), "bad_oid", None, None, None),
    ("trailing bytes", BASE + b"\x00\x01", "ok", 67, 7296532, None),
]


def test_datagrams(spark):
    rows = [(i, 0, 1, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2), bytearray(c[1])) for i, c in enumerate(CASES)]
    rows.append((len(CASES), 0, 1, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2), None))
    df = spark.createDataFrame(rows, CAPTURES)
    got = {r["poll_id"]: r for r in responses.decode_payloads(df).collect()}
    for i, (label, _, status, tag, value, oid) in enumerate(CASES):
        r = got[i]
        assert r["status"] == status, label
        if status == "ok":
            assert r["value_tag"] == tag, label
            assert r["int_value"] == value, label
            assert r["response_id"] == 16777216, label
            if oid:
                assert r["oid"] == oid, label
        else:
            assert r["oid"] is None and r["raw_value"] is None, label
    assert got[len(CASES)]["status"] == "timeout"


def test_broken_datagrams_decode_like_a_plain_walk():
    rnd = random.Random(7)
    payloads = [None, b"", BASE]
    for i in range(20_000):
        b = bytearray(rnd.choice(CASES)[1] or BASE)
        for _ in range(rnd.randint(1, 6)):
            b[rnd.randrange(len(b))] = rnd.choice([rnd.randrange(256), 0x80, 0x84, 0x88, 0x89, 0xFF, 0])
        payloads.append(rnd.randbytes(rnd.randint(0, 40)) if i % 5 == 0 else bytes(b[: rnd.choice([len(b), rnd.randrange(len(b))])]))
    for batch in (pa.array(payloads, pa.binary()), pa.array(payloads, pa.binary()).slice(1, 50)):
        decoded = {name: column.to_pylist() for name, column in ber_arrow.decode(batch).items()}
        for i, payload in enumerate(batch.to_pylist()):
            expected = bruteforce.decode(payload)
            assert all(decoded[name][i] == expected[name] for name in responses.DECODED_COLUMNS), payload


TEXTS = [
    (b"  -1e3x", -1000.0), (b".5", 0.5), (b"1e", 1.0), (b"1,5", 1.0), (b"1d", 1.0),
    (b"12\x0034", 12.0), (b"7\xff", 7.0), (b"Linux", 0.0), (b"", 0.0), (b"0x1A", 26.0),
    (b"23.5 C", 23.5), (b"-0x10", -16.0), (b"\t+4", 4.0), (b"0x", 0.0),
    (b"inf", None), (b"Information", None), (b"nan", None), (b"1e999", None), (b"-INF", None),
    (b"1" * 130, float("1" * 127)),
]


def test_text_values(spark):
    df = spark.createDataFrame([(i, bytearray(t)) for i, (t, _) in enumerate(TEXTS)], "i int, raw binary")
    v = numbers.leading_number(numbers.octet_text(F.col("raw")))
    got = {r["i"]: r["v"] for r in df.select("i", F.when(numbers.is_finite(v), v).alias("v")).collect()}
    for i, (text, want) in enumerate(TEXTS):
        assert got[i] == want, text


def test_textless_detection(spark):
    df = spark.createDataFrame([("Linux",), ("0",), ("0.0",), ("",), ("  x1",), ("0x",)], "t string")
    got = [r[0] for r in df.select(numbers.has_leading_number(F.col("t"))).collect()]
    assert got == [False, True, True, False, False, True]


LINES = [
    ("", None, None), ("# note", None, None), ("\t1.3.6.0", "1.3.6.0", None), ("01.03.6.00", "1.3.6.0", None),
    ("1.3.6.1", None, "not_scalar"), ("1.3.6.10", None, "not_scalar"), (".1.3.0", None, "invalid_oid"),
    ("1..0", None, "invalid_oid"), ("1.3.0.", None, "invalid_oid"), ("1.3.0 # note", None, "invalid_oid"),
    ("sysUpTime.0", None, "invalid_oid"), ("1.3.0 ", None, "invalid_oid"),
    ("1.3.4294967295.0", "1.3.4294967295.0", None), ("1.3.4294967296.0", None, "invalid_oid"),
    (".".join(["1"] * 64 + ["0"]), None, "invalid_oid"), (".".join(["1"] * 63 + ["0"]), ".".join(["1"] * 63 + ["0"]), None),
    ("1.3.6.0\r", "1.3.6.0", None), ("0", None, "invalid_oid"), ("1.\u0663.0", None, "invalid_oid"),
    ("   ", None, None), ("\u00a01.3.0", None, "invalid_oid"), ("1.3.0\r\r", None, "invalid_oid"),
]


def test_watchlist_lines(spark):
    df = spark.createDataFrame([("l", i + 1, t) for i, (t, _, _) in enumerate(LINES)], "watchlist_id string, line_no int, line string")
    got = {r["line_no"]: r for r in catalog.oid_validate(catalog.watchlist_scan(df)).collect()}
    for i, (text, oid, reason) in enumerate(LINES):
        if oid is None and reason is None:
            assert i + 1 not in got, repr(text)
        else:
            assert got[i + 1]["oid"] == oid and got[i + 1]["reason"] == reason, repr(text)


def test_watchlist_cap_and_overflow(spark):
    lines = [("big", i + 1, f"1.3.6.1.2.1.{i}.0") for i in range(130)] + [("big", 131, "bad")]
    df = spark.createDataFrame(lines, "watchlist_id string, line_no int, line string")
    v = catalog.oid_validate(catalog.watchlist_scan(df))
    kept = catalog.watchlist_cap(v)
    assert sorted(r["ordinal"] for r in kept.collect()) == list(range(1, 129))
    assert sorted(r["line_no"] for r in catalog.watchlist_overflow_lines(v).collect()) == [129, 130]


URLS = [
    ("http://localhost:4318/v1/metrics", ("http", "localhost", 4318, "/v1/metrics")),
    ("https://h", ("https", "h", 443, "/")),
    ("HTTPS://h", ("HTTPS", "h", 80, "/")),
    ("ftp://h", ("ftp", "h", 80, "/")),
    ("http://h:80x/a?b=1", ("http", "h", 80, "/a?b=1")),
    ("http://h?x", ("http", "h?x", 80, "/")),
    ("h:4318", None), ("http://:1/", None), ("http://h:0/", None), ("http://h:65536/", None),
    ("http://[::1]:4318/", None), ("toolongsc://h/", None), ("http://h:/", None),
]


def test_endpoints(spark):
    df = spark.createDataFrame([(u,) for u, _ in URLS], "u string")
    got = [r[0] for r in df.select(oidurl.split_endpoint(F.col("u"))).collect()]
    for (url, want), r in zip(URLS, got):
        assert (tuple(r) if r else None) == want, url


TARGET_ROWS = [
    (1, "h", None, None, "l", None, "http://c:4318/v1", None, None, None),
    (2, "", 161, "x", "l", None, "http://c/", 10, 2, 1000),
    (3, "h", 161, "x", None, None, "http://c/", 10, 2, 1000),
    (4, "h", 161, "x", "l", None, "", 10, 2, 1000),
    (5, "h", 161, "x", "l", None, "http://c/", 0, 2, 1000),
    (6, "h", 161, "x", "l", None, "c:80", 10, 2, 1000),
]


def test_target_resolve(spark):
    df = spark.createDataFrame(TARGET_ROWS, "target_id long, host string, port int, community string, watchlist_id string, mapping_id string, endpoint_url string, interval_s int, retries int, timeout_ms int")
    got = {r["target_id"]: r for r in catalog.target_resolve(df).collect()}
    assert (got[1]["port"], got[1]["community"], got[1]["interval_s"], got[1]["retries"], got[1]["timeout_ms"]) == (161, "public", 10, 2, 1000)
    assert got[1]["endpoint_port"] == 4318 and got[1]["reason"] is None
    assert [got[i]["reason"] for i in range(2, 7)] == [
        "missing_host", "missing_watchlist", "missing_endpoint", "bad_interval", "invalid_endpoint",
    ]
    assert got[6]["endpoint_host"] is None


MAPPING_FILES = [
    ("m1", '{"1.3.0": {"name": "a", "unit": "u", "type": "gauge"}, "1.3.0": {"name": "b"}, "1.4.0": {"unit": "only"},'
           ' "1.5.0": {"name": "x", "name": "y", "tags": [1, {"k": 2}], "n": 5}, "1.6.0": {"name": "\\u00b0C"}}'),
    ("empty", "{}"),
    ("trailing", '{"1.3.0": {"name": "a"},}'),
    ("cut", '{"1.3.0": {"name": "a"}'),
    ("array", '[{"1.3.0": {"name": "a"}}]'),
    ("blank", ""),
    ("numeric name", '{"1.3.0": {"name": 5}}'),
    ("not object entry", '{"1.3.0": "a"}'),
    ("null entry", '{"1.3.0": null}'),
    ("null name", '{"1.3.0": {"name": null}}'),
    ("single quotes", "{'1.3.0': {'name': 'a'}}"),
    ("trailing text", '{"1.3.0": {"name": "a"}} x'),
    ("two objects", '{"1.3.0": {"name": "a"}}, {}'),
    ("padded", ' \n{"1.9.0": {"name": "p"}}\n\n'),
]


def test_mapping_scan(spark):
    df = spark.createDataFrame(MAPPING_FILES, "mapping_id string, body string")
    rows = {(r["mapping_id"], r["oid"]): (r["name"], r["unit"]) for r in catalog.mapping_scan(df).collect()}
    assert rows == {("m1", "1.3.0"): ("a", "u"), ("m1", "1.4.0"): ("", "only"), ("m1", "1.5.0"): ("y", ""),
                    ("m1", "1.6.0"): ("\u00b0C", ""), ("padded", "1.9.0"): ("p", "")}
    bad = {r["mapping_id"] for r in catalog.bad_mapping_files(df).collect()}
    assert bad == {"trailing", "cut", "array", "blank", "numeric name", "not object entry", "null entry", "null name",
                   "single quotes", "trailing text", "two objects"}


NAMING = [
    (None, None, 67, "snmp.1.3.0", "ms"), ("", "", 67, "snmp.1.3.0", "ms"), ("n", "u", 67, "n", "u"),
    ("n", "", 67, "n", "ms"), ("n", None, 2, "n", ""), ("", "u", 67, "snmp.1.3.0", ""), ("", "u", 2, "snmp.1.3.0", ""),
    ("n", "u", 2, "n", "u"),
]


def test_metric_naming(spark):
    df = spark.createDataFrame([(n, u, t, "1.3.0") for n, u, t, _, _ in NAMING], "mapped_name string, mapped_unit string, value_tag int, oid string")
    got = gauges.with_metric_naming(df).collect()
    for (n, u, t, name, unit), r in zip(NAMING, got):
        assert (r["name"], r["unit"]) == (name, unit), (n, u, t)


# Ticks and receive times of eight documents as a collector logged them from a single-device exporter.
GOLDEN = [
    (7296532, 1759500732003603000), (7297533, 1759500742014181000), (7298534, 1759500752021713000),
    (7299535, 1759500762028939000), (7300536, 1759500772037354000), (7301536, 1759500782043293000),
    (7302537, 1759500792049580000), (7303538, 1759500802058429000),
]
GOLDEN_BODY = ('{"resourceMetrics":[{"scopeMetrics":[{"metrics":[{"name":"snmp.1.3.6.1.2.1.1.3.0","unit":"ms",'
               '"gauge":{"dataPoints":[{"asDouble":%d,"timeUnixNano":"%d"}]}}]}]}]}')


def test_first_decisive_attempt_wins(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    polls = spark.createDataFrame([(p, 1, None, "1.3.6.1.2.1.1.3.0", 16777216, 2, t0) for p in range(1, 6)], POLLS)
    stale = datagram(request_id=16777217)
    good = datagram()
    bad = datagram(version=0)
    broken_stale = datagram(oid=b"", request_id=5)
    caps = [
        (1, 0, None), (1, 1, good),
        (2, 0, stale), (2, 1, good),
        (3, 0, bad), (3, 1, good),
        (4, 0, None), (4, 1, broken_stale), (4, 2, None),
    ]
    rows = [(p, a, 1, t0 + dt.timedelta(seconds=a), t0, bytearray(b) if b is not None else None) for p, a, b in caps]
    captures = spark.createDataFrame(rows + rows[:1], CAPTURES)
    got = {r["poll_id"]: r for r in responses.resolve_matched(responses.match_attempts(polls, responses.decoded_captures(captures))).collect()}
    assert (got[1]["outcome"], got[1]["winning_attempt"], got[1]["attempts"]) == ("ok", 1, 2)
    assert (got[2]["outcome"], got[2]["winning_attempt"], got[2]["stale_replies"]) == ("ok", 1, 1)
    assert (got[3]["outcome"], got[3]["winning_attempt"]) == ("version_mismatch", 0)
    assert (got[4]["outcome"], got[4]["winning_attempt"], got[4]["timeouts"]) == ("exhausted", None, 2)
    assert (got[5]["outcome"], got[5]["attempts"]) == ("no_capture", 0)


def test_configuration_files(spark, scratch_dir):
    from gaugeline.sources import files

    lists = os.path.join(scratch_dir, "lists")
    maps = os.path.join(scratch_dir, "maps")
    os.makedirs(lists)
    os.makedirs(maps)
    # Made-up configuration files for the test.
    with open(os.path.join(lists, "core.oids"), "w", newline="") as fh:
        fh.write("# core\r\n1.3.6.1.2.1.1.3.0\r\n\r\n\t1.3.6.1.2.1.1.5.0\r\n")
    with open(os.path.join(maps, "m.json"), "w") as fh:
        fh.write('{"1.3.6.1.2.1.1.3.0": {"name": "uptime", "unit": "ms"}}\n')
    lines = files.watchlist_lines_from_files(spark, lists)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    kept = catalog.watchlist_cap(catalog.oid_validate(catalog.watchlist_scan(lines)))
    assert [r["oid"] for r in kept.orderBy("ordinal").collect()] == ["1.3.6.1.2.1.1.3.0", "1.3.6.1.2.1.1.5.0"]
    scanned = catalog.mapping_scan(files.mapping_files_from_files(spark, maps)).collect()
    assert [(r["oid"], r["name"], r["unit"]) for r in scanned] == [("1.3.6.1.2.1.1.3.0", "uptime", "ms")]
