"""Counters, device texts, renamed series and losses against loops over a row-by-row pipeline."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from gaugeline.operators import readings
from gaugeline.plans import publishing
from gaugeline.plans import queries as q
from tests import bruteforce
from tests.helpers import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    resolved = bruteforce.resolved_table(path)
    points = {p[0]: p for p in bruteforce.pipeline(path)[0]}
    table, _ = bruteforce.mapping_table(pd.read_parquet(os.path.join(path, "mapping_files.parquet")))
    return path, resolved, points, table


def micros(time) -> int:
    return pd.Timestamp(time).value // 1000


def plain(value):
    return None if value is None or value != value else value


def in_order(rows: pd.DataFrame) -> list:
    return sorted(rows.itertuples(index=False), key=lambda r: (micros(r.recv_ts), r.poll_id))


def test_counter_rates(spark, data):
    path, resolved, _, table = data
    series, want = defaultdict(list), []
    for r in in_order(resolved[(resolved.outcome == "ok") & resolved.value_tag.isin([65, 70])]):
        value = int.from_bytes(r.raw_value, "big")
        if r.raw_value and value < (1 << (32 if r.value_tag == 65 else 64)):
            series[r.target_id, r.oid, int(r.value_tag)].append((r.poll_id, plain(r.mapping_id), micros(r.recv_ts), value))
    for (target, oid, tag), read in series.items():
        for (_, _, before, was), (poll, mapping, now, value) in zip(read, read[1:]):
            delta = value - was
            if delta < 0:
                delta = delta + (1 << 32) if tag == 65 else None
            seconds = (now - before) / 1e6
            rate = None if delta is None or not seconds else float(f"{delta / seconds:.9g}")
            name = table.get((mapping, oid), ("", ""))[0] or f"snmp.{oid}"
            want.append((poll, target, oid, tag, name, now * 1000, float(f"{seconds:.9g}"), delta, rate))
    got = spark_rows(publishing.counter_rates_at(spark, path))
    assert got == sorted(want, key=repr) and got


def test_counter_readings(spark):
    cases = [(65, b"", None), (65, b"\x00" * 9, 0), (65, b"\xff" * 4, (1 << 32) - 1), (65, b"\x01" + bytes(4), None),
             (70, b"\x00" + b"\xff" * 8, (1 << 64) - 1), (70, b"\x01" + bytes(8), None), (70, None, None)]
    df = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)], "id int, tag int, raw binary")
    got = df.select("id", readings.counter_reading(df.tag, df.raw).alias("n")).orderBy("id").collect()
    assert [r.n and int(r.n) for r in got] == [n for *_, n in cases]


def test_device_history(spark, data):
    path, resolved, _, _ = data
    fields = {"1.3.6.1.2.1.1.1.0": "descr", "1.3.6.1.2.1.1.5.0": "sys_name", "1.3.6.1.2.1.1.6.0": "location", "1.3.6.1.2.1.1.4.0": "contact"}
    stretches: dict = defaultdict(list)
    for r in in_order(resolved[(resolved.outcome == "ok") & (resolved.value_tag == 4) & resolved.oid.isin(list(fields))]):
        try:
            text = r.raw_value.decode()
        except UnicodeDecodeError:
            text = r.raw_value.decode("latin-1")
        log, now = stretches[r.target_id, fields[r.oid]], micros(r.recv_ts)
        if log and log[-1][1] == text:
            log[-1][3:] = [now, None, log[-1][5] + 1]
        else:
            if log:
                log[-1][4] = now
            log.append([r.poll_id, text, now, now, None, 1])
    want = [(*key, *row) for key, log in stretches.items() for row in log]
    got = publishing.device_history_at(spark, path)
    assert spark_rows(got) == sorted(want, key=repr)
    current = {(r.target_id, r.field): r.text for r in got.filter("to_ts IS NULL").collect()}
    for r in q.device_descriptions(spark, path).collect():
        assert [r.descr, r.sys_name, r.location] == [current.get((r.target_id, f)) for f in ("descr", "sys_name", "location")]


def test_mapping_preview(spark, data):
    path, resolved, points, table = data
    files = {mapping for mapping, _ in table}
    busiest = Counter(mapping for mapping, _ in table).most_common(1)[0][0]
    polls = {r.poll_id: r for r in resolved.itertuples(index=False)}
    for candidate in {"maps/site-overrides.json", busiest}:
        rows, names = defaultdict(lambda: [0, set()]), defaultdict(set)
        for poll, target, name, unit, *_ in points.values():
            oid, new = polls[poll].oid, (name, unit)
            if (candidate, oid) in table:
                mapped, mapped_unit = table[candidate, oid]
                ticks = polls[poll].value_tag == 67
                new = (mapped or f"snmp.{oid}", (mapped_unit if mapped else "") or ("ms" if ticks else ""))
                if ticks and mapped_unit and not mapped:
                    new = (new[0], "")
            names[target].add((oid, name, new[0]))
            if new != (name, unit):
                rows[oid, name, unit, *new][0] += 1
                rows[oid, name, unit, *new][1].add(target)
        merged = lambda oid, name, new, targets: sum(any(o != oid and n != name and m == new for o, n, m in names[t]) for t in targets)
        want = [(*key, n, len(targets), merged(key[0], key[1], key[3], targets)) for key, (n, targets) in rows.items()]
        assert spark_rows(q.mapping_preview(spark, path, candidate)) == sorted(want, key=repr)
    assert want or busiest not in files
    assert q.mapping_preview(spark, path, "no such file").count() == 0


# Made-up answers of a collector, and whether they refuse points.
ANSWERS = [
    ('{"partialSuccess":{"rejectedDataPoints":"3","errorMessage":"x"}}', True), ('{"partialSuccess":{"rejectedDataPoints":1}}', True),
    ('{"partialSuccess":{"rejectedDataPoints":0}}', False), ('{"partialSuccess":{}}', False), ('{"partialSuccess":5}', False), ("{}", False), ("", False),
    ('{"partialSuccess":{"rejectedDataPoints":3}', False), ('{"partialSuccess":{"rejectedDataPoints":3}} x', False),
    ('[{"partialSuccess":{"rejectedDataPoints":3}}]', False), ('{"partialSuccess":{"rejectedDataPoints":"many"}}', False),
    ('{"note":"\r\n\r\n"}', False), (' {"partialSuccess" : {"rejectedDataPoints" : 2}}\n', True),
]


def test_refused_points(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: application/json\r\n\r\n"
    df = spark.createDataFrame([(i, head + body.encode()) for i, (body, _) in enumerate(ANSWERS)] + [(99, b"HTTP/1.1 200 OK"), (100, None)], "id int, response binary")
    got = {r.id: r.refused for r in df.select("id", readings.refused_points(df.response).alias("refused")).collect()}
    assert got == {i: refused for i, (_, refused) in enumerate(ANSWERS)} | {99: False, 100: False}


def test_reading_loss_daily(spark, data):
    path, resolved, points, _ = data
    receipts = {r.poll_id: r.delivered for r in publishing.otlp_delivery_at(spark, path).collect()}
    answers = pd.read_parquet(os.path.join(path, "collector_replies.parquet")).drop_duplicates("poll_id").set_index("poll_id").response.to_dict()

    def refuses(poll) -> bool:
        try:
            body = json.loads((answers.get(poll) or b"").partition(b"\r\n\r\n")[2])
            return float(body["partialSuccess"]["rejectedDataPoints"]) > 0
        except (ValueError, KeyError, TypeError):
            return False

    want = defaultdict(Counter)
    for r in resolved.itertuples(index=False):
        step = (
            "unanswered" if r.outcome != "ok" else "unusable" if r.poll_id not in points else "unaddressed" if r.poll_id not in receipts
            else "undelivered" if not receipts[r.poll_id] else "refused" if refuses(r.poll_id) else "accepted"
        )
        want[r.target_id, pd.Timestamp(r.poll_ts).date().isoformat()][step] += 1
    rows = [(*key, n.total(), *[n[s] for s in readings.LOSSES], float(f"{n['accepted'] / n.total():.9g}")) for key, n in want.items()]
    assert spark_rows(q.reading_loss_daily(spark, path)) == sorted(rows, key=repr)
