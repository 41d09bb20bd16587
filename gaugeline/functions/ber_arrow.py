"""Decode the SNMP datagrams of a whole Arrow batch at a time.

All datagrams of a batch lie in one buffer.  Each step reads the next item
(tag, length, content) of every datagram together, at the places where the last
step left them, so the number of steps depends on the message layout and not on
the number of datagrams.  A datagram that fails a check keeps its status and
takes no part in what follows.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTEGER, OCTET_STRING, OID, SEQUENCE, TIMETICKS, RESPONSE_PDU = 0x02, 0x04, 0x06, 0x30, 0x43, 0xA2


class Items(NamedTuple):
    """One item of every datagram: whether there is one, its tag, and where its content starts and ends."""

    there: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def having(self, tag: int) -> Items:
        return self._replace(there=self.there & (self.tag == tag))


class Buffer:
    """The datagrams of a batch in one array; places are positions in it."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset : payloads.offset + len(payloads) + 1]
        self.begin, self.end = offsets[:-1], offsets[1:]
        self.there = payloads.is_valid().to_numpy(zero_copy_only=False)
        # Reads past the last datagram meet zeros; the length checks then reject them.
        self.data = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(16, np.uint8)])

    def byte(self, place: np.ndarray) -> np.ndarray:
        return self.data[np.minimum(place, len(self.data) - 1)]

    def number(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each place as an unsigned number, the highest first."""
        value = np.zeros(len(start), np.uint64)
        for k in range(int(size.max(initial=0))):
            more = size > k
            value[more] = (value[more] << np.uint64(8)) | self.byte(start[more] + k)
        return value

    def item(self, there: np.ndarray, place: np.ndarray) -> Items:
        """The item at ``place`` of each datagram, if it lies inside the datagram."""
        first = self.byte(place + 1).astype(np.int64)
        extra = np.where(first < 0x80, 0, first & 0x7F)
        start = place + 2 + extra
        there = there & (start <= self.end) & (first != 0x80) & (extra <= 8)
        size = np.where(extra > 0, self.number(place + 2, np.where(there, extra, 0)), first.astype(np.uint64))
        there &= size <= np.maximum(self.end - start, 0).astype(np.uint64)
        size = np.where(there, size, np.uint64(0)).astype(np.int64)
        return Items(there, self.byte(place), start, start + size)

    def integer(self, item: Items) -> tuple[np.ndarray, np.ndarray]:
        """Whether each item is an INTEGER of one to eight bytes, and its signed value."""
        size = item.end - item.start
        there = item.there & (item.tag == INTEGER) & (size >= 1) & (size <= 8)
        return there, self.signed(item.start, np.where(there, size, 0))

    def signed(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        unused = (np.uint64(64) - np.uint64(8) * size.astype(np.uint64)) % np.uint64(64)
        return (self.number(start, size) << unused).view(np.int64) >> unused.view(np.int64)

    def contents(self, item: Items) -> pa.Array:
        """The bytes of each item; null where there is none."""
        size = np.where(item.there, item.end - item.start, 0)
        offsets = np.concatenate([[0], np.cumsum(size)])
        places = np.repeat(item.start - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.Array.from_buffers(
            pa.large_binary(), len(size), [validity(item.there), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[places])]
        ).cast(pa.binary())


def validity(there: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(there, bitorder="little"))


def oid_text(oid: bytes) -> str:
    """Dotted text of an encoded object identifier; arcs wrap at 32 bits."""
    arcs, value, open_ = [oid[0] // 40, oid[0] % 40], 0, False
    for byte in oid[1:]:
        value, open_ = (value << 7 | byte & 0x7F) & 0xFFFFFFFF, byte >= 0x80
        if not open_:
            arcs.append(value)
            value = 0
    return ".".join(map(str, [*arcs, value] if open_ else arcs))


def oid_texts(oids: pa.Array) -> pa.Array:
    """Each distinct identifier is spelled out once."""
    known = oids.dictionary_encode()
    return pa.array([oid_text(o) for o in known.dictionary.to_pylist()], pa.string()).take(known.indices)


def community(buffer: Buffer) -> tuple[Items, list[tuple[str, np.ndarray]]]:
    """The community's item, and the checks on the way there with the datagrams that pass each."""
    message = buffer.item(buffer.there, buffer.begin).having(SEQUENCE)
    version = buffer.item(message.there, message.start)
    numbered, number = buffer.integer(version)
    second = numbered & (number == 1)
    name = buffer.item(second, version.end).having(OCTET_STRING)
    return name, [("bad_message", message.there), ("no_version", numbered), ("version_mismatch", second), ("no_community", name.there)]


def mask_community(payloads: pa.Array) -> pa.Array:
    """Datagrams with each byte of their community turned into ``*``; null where it can't be found."""
    buffer = Buffer(payloads)
    name, _ = community(buffer)
    size = np.where(name.there, name.end - name.start, 0)
    buffer.data[np.repeat(name.start - np.cumsum(size) + size, size) + np.arange(size.sum())] = ord("*")
    return buffer.contents(Items(name.there, name.tag, buffer.begin, buffer.end))


def decode(payloads: pa.Array) -> dict[str, pa.Array]:
    """Decoded fields of every datagram; a missing one is a timeout.

    Header fields are set as soon as they are read, fields of the varbind only
    when the status is ``ok``.  No byte string makes it fail.
    """
    buffer = Buffer(payloads)
    name, checks = community(buffer)
    pdu = buffer.item(name.there, name.end)
    response = pdu.having(RESPONSE_PDU)
    headers, there, place = [], response.there, response.start
    for _ in ("request id", "error status", "error index"):
        item = buffer.item(there, place)
        there, value = buffer.integer(item)
        headers.append(pa.array(value, mask=~there))
        place = item.end
    varbinds = buffer.item(there, place).having(SEQUENCE)
    varbind = buffer.item(varbinds.there, varbinds.start).having(SEQUENCE)
    oid = buffer.item(varbind.there, varbind.start).having(OID)
    oid = oid._replace(there=oid.there & (oid.end > oid.start))
    value = buffer.item(oid.there, oid.end)
    checks += [
        ("no_pdu", pdu.there), ("bad_pdu_tag", response.there), ("bad_pdu_header", there), ("bad_varbind_list", varbinds.there),
        ("bad_varbind", varbind.there), ("bad_oid", oid.there), ("no_value", value.there),
    ]
    passed = np.sum([ok for _, ok in checks], axis=0)
    status = np.where(buffer.there, passed, len(checks) + 1)
    names = pa.array([check for check, _ in checks] + ["ok", "timeout"])

    size = value.end - value.start
    whole = value.there & ((value.tag == INTEGER) | (value.tag == TIMETICKS)) & (size >= 1) & (size <= 8)
    return {
        "status": names.take(pa.array(status)),
        **dict(zip(("response_id", "error_status", "error_index"), headers)),
        "oid": oid_texts(buffer.contents(oid._replace(there=value.there))),
        "value_tag": pa.array(value.tag.astype(np.int32), mask=~value.there),
        "int_value": pa.array(buffer.signed(value.start, np.where(whole, size, 0)), mask=~value.there),
        "raw_value": buffer.contents(value),
        "community": buffer.contents(name),
    }


def decode_struct(payloads: pa.Array, fields: list[str]) -> pa.StructArray:
    """The named decoded fields of every datagram as one column."""
    decoded = decode(payloads)
    return pa.StructArray.from_arrays([decoded[name] for name in fields], fields)
