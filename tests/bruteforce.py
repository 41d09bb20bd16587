"""A slow, obvious, single-machine rendering of the gauge pipeline, for tests only.

It walks every datagram byte by byte, settles attempts with plain loops,
reads mapping files with Python's own JSON parser and builds points row by
row.  It shares no code with the library, so agreement between the two is
evidence for both.
"""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd

HEADER_FAILS = {"bad_message", "no_version", "version_mismatch", "no_community", "no_pdu", "bad_pdu_tag", "bad_pdu_header"}
MATCHED = {"ok", "bad_varbind_list", "bad_varbind", "bad_oid", "no_value"}


class Bad(Exception):
    pass


def read_tlv(data: bytes, at: int):
    if at + 2 > len(data):
        raise Bad
    tag, first = data[at], data[at + 1]
    at += 2
    if first & 0x80:
        n = first & 0x7F
        if not 1 <= n <= 8 or at + n > len(data):
            raise Bad
        size = 0
        for b in data[at:at + n]:
            size = size * 256 + b
        at += n
    else:
        size = first
    if at + size > len(data):
        raise Bad
    return tag, data[at:at + size], at + size, at


def as_int(content: bytes) -> int:
    v = -1 if content[0] & 0x80 else 0
    for b in content:
        v = v * 256 + b
    return v


def decode(payload):
    out = {"status": None, "response_id": None, "error_status": None, "error_index": None,
           "oid": None, "value_tag": None, "int_value": None, "raw_value": None}
    if payload is None:
        out["status"] = "timeout"
        return out
    data = bytes(payload)
    step = "bad_message"
    try:
        tag, _, _, inner = read_tlv(data, 0)
        if tag != 0x30:
            raise Bad
        step = "no_version"
        tag, content, nxt, _ = read_tlv(data, inner)
        if tag != 2 or not 1 <= len(content) <= 8:
            raise Bad
        if as_int(content) != 1:
            step = "version_mismatch"
            raise Bad
        step = "no_community"
        tag, community, nxt, _ = read_tlv(data, nxt)
        if tag != 4:
            raise Bad
        out["community"] = community
        step = "no_pdu"
        tag, _, _, inner = read_tlv(data, nxt)
        step = "bad_pdu_tag"
        if tag != 0xA2:
            raise Bad
        step = "bad_pdu_header"
        pos = inner
        for field in ("response_id", "error_status", "error_index"):
            tag, content, pos, _ = read_tlv(data, pos)
            if tag != 2 or not 1 <= len(content) <= 8:
                raise Bad
            out[field] = as_int(content)
        step = "bad_varbind_list"
        tag, _, _, inner = read_tlv(data, pos)
        if tag != 0x30:
            raise Bad
        step = "bad_varbind"
        tag, _, _, inner = read_tlv(data, inner)
        if tag != 0x30:
            raise Bad
        step = "bad_oid"
        tag, content, nxt, _ = read_tlv(data, inner)
        if tag != 6 or not content:
            raise Bad
        arcs = [content[0] // 40, content[0] % 40]
        acc, open_arc = 0, False
        for b in content[1:]:
            acc = (acc * 128 + (b & 0x7F)) % (1 << 32)
            open_arc = True
            if b < 0x80:
                arcs.append(acc)
                acc, open_arc = 0, False
        if open_arc:
            arcs.append(acc)
        step = "no_value"
        tag, content, _, _ = read_tlv(data, nxt)
    except Bad:
        out["status"] = step
        return out
    out.update(status="ok", oid=".".join(map(str, arcs)), value_tag=tag, raw_value=content,
               int_value=as_int(content) if tag in (2, 67) and 1 <= len(content) <= 8 else 0)
    return out


NUM = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")
HEXNUM = re.compile(r"([+-]?)0[xX]([0-9A-Fa-f]+)")


def text_number(raw: bytes):
    """(value, has_number) as C's atof sees the first 127 bytes up to a NUL."""
    text = raw[:127].split(b"\x00")[0].decode("latin-1").lstrip(" \t\n\r\x0b\x0c")
    m = HEXNUM.match(text)
    if m:
        v = float(int(m.group(2), 16))
        return (-v if m.group(1) == "-" else v), True
    if re.match(r"(?i)[+-]?(inf|nan)", text):
        return float("nan"), True
    m = NUM.match(text)
    if m:
        return float(m.group(0)), True
    return 0.0, False


def mapping_table(files: pd.DataFrame) -> tuple[dict, set]:
    table, bad = {}, set()

    def no_constants(name):
        raise ValueError(name)

    for mid, body in zip(files["mapping_id"], files["body"]):
        try:
            pairs = json.loads(body, object_pairs_hook=lambda kv: ("obj", kv), parse_constant=no_constants)
            if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
                raise ValueError
            entries = []
            for key, val in pairs[1]:
                if not (isinstance(val, tuple) and val[0] == "obj"):
                    raise ValueError
                fields = {}
                for fk, fv in val[1]:
                    fields[fk] = fv
                for f in ("name", "unit"):
                    if f in fields and not isinstance(fields[f], str):
                        raise ValueError
                entries.append((key, fields.get("name", ""), fields.get("unit", "")))
        except ValueError:
            bad.add(mid)
            continue
        for key, name, unit in entries:
            table.setdefault((mid, key), (name, unit))
    return table, bad


def pipeline(folder: str):
    """(points, poll ledger rows) of a fleet folder, computed row by row."""
    polls = pd.read_parquet(os.path.join(folder, "polls.parquet")).drop_duplicates("poll_id")
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    caps = caps.drop_duplicates(["poll_id", "attempt"])
    files = pd.read_parquet(os.path.join(folder, "mapping_files.parquet"))
    table, _ = mapping_table(files)
    by_poll = {}
    for r in caps.itertuples(index=False):
        by_poll.setdefault(r.poll_id, []).append(r)
    points, ledger = [], []
    for p in polls.itertuples(index=False):
        attempts = sorted(by_poll.get(p.poll_id, []), key=lambda r: r.attempt)
        if not attempts:
            ledger.append((p.poll_id, "no_capture"))
            continue
        win = None
        for a in attempts:
            d = decode(a.payload)
            match = d["response_id"] is not None and d["response_id"] == p.request_id
            if d["status"] in HEADER_FAILS or (match and d["status"] in MATCHED):
                win = (a, d)
                break
        if win is None:
            ledger.append((p.poll_id, "exhausted"))
            continue
        a, d = win
        if d["status"] != "ok":
            ledger.append((p.poll_id, d["status"]))
            continue
        tag = d["value_tag"]
        if tag not in (2, 4, 67):
            ledger.append((p.poll_id, "unsupported_type"))
            continue
        if tag == 67:
            value = float(d["int_value"]) * 10
        elif tag == 2:
            value = float(d["int_value"])
        else:
            value, _ = text_number(d["raw_value"])
        if math.isnan(value) or math.isinf(value):
            ledger.append((p.poll_id, "non_finite"))
            continue
        name, unit = table.get((p.mapping_id, d["oid"]), ("", ""))
        if name:
            unit_out = "ms" if tag == 67 and unit == "" else unit
        else:
            name = "snmp." + d["oid"]
            unit_out = "ms" if tag == 67 and unit == "" else ""
        micros = int(pd.Timestamp(a.recv_ts).value // 1000)
        points.append((int(p.poll_id), int(p.target_id), name, unit_out, value, micros * 1000))
    return points, ledger


def resolved_table(folder: str) -> pd.DataFrame:
    """One row per distinct poll: outcome, winning attempt and its decoded fields, attempt counters."""
    polls = pd.read_parquet(os.path.join(folder, "polls.parquet")).drop_duplicates("poll_id")
    caps = pd.read_parquet(os.path.join(folder, "captures.parquet")).drop_duplicates(["poll_id", "attempt"])
    by_poll = {}
    for r in caps.itertuples(index=False):
        by_poll.setdefault(r.poll_id, []).append(r)
    rows = []
    for p in polls.itertuples(index=False):
        attempts = sorted(by_poll.get(p.poll_id, []), key=lambda r: r.attempt)
        timeouts = stale = 0
        win = None
        for a in attempts:
            d = decode(a.payload)
            timeouts += d["status"] == "timeout"
            if d["response_id"] is not None and d["response_id"] != p.request_id:
                stale += 1
            match = d["response_id"] is not None and d["response_id"] == p.request_id
            if win is None and (d["status"] in HEADER_FAILS or (match and d["status"] in MATCHED)):
                win = (a, d)
        outcome = win[1]["status"] if win else ("exhausted" if attempts else "no_capture")
        d = win[1] if win else {}
        rows.append({
            "poll_id": p.poll_id, "target_id": p.target_id, "requested_oid": p.requested_oid,
            "mapping_id": p.mapping_id, "poll_ts": p.poll_ts, "outcome": outcome,
            "winning_attempt": win[0].attempt if win else None, "recv_ts": win[0].recv_ts if win else None,
            "attempts": len(attempts), "timeouts": timeouts, "stale_replies": stale,
            "oid": d.get("oid"), "value_tag": d.get("value_tag"), "error_status": d.get("error_status"),
            "error_index": d.get("error_index"), "raw_value": d.get("raw_value"),
        })
    return pd.DataFrame(rows)
