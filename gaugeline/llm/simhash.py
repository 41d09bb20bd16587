"""Near duplicates by SimHash, found with unequal pigeonholes.

Fingerprints within a few bits of each other must agree closely on at least
one group of bits.  Bits that go together are put in one group, and each
group gets its own number of differing bits to allow, chosen by dynamic
programming so that the expected work is least.  Fingerprints that may match
meet under a shared key and are compared in full there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.components import connected_components
from gaugeline.session import ensure_checkpointing

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 15
#: Rows of shared keys compared at a time; a key with more rows is still compared whole.
ROWS = 1 << 20
#: How much longer it takes to ship a key than to compare two fingerprints.
SHIP_COST = 100.0


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    A-Z is lower-cased; words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])[: len(words) - width + 1].tolist()
    hash_, stops = xxhash.xxh64_intdigest, stops[width - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([hash_(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, *, shingle: int, text_col: str = "text") -> DataFrame:
    """The table with each text's ``fingerprint`` added."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn("fingerprint", F.arrow_udf(fingerprints, "bigint")(F.col(text_col)))


@dataclass(frozen=True)
class Hole:
    """A group of bits and how many of them may differ; below 0 the group isn't searched."""

    bits: tuple[int, ...]
    allowed: int


def correlated_groups(bits: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Split bit positions into equal groups, each bit joining those it goes with most.

    ``bits`` holds a sample of fingerprints, one per row.
    """
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    related = np.abs((spread / scale).T @ (spread / scale))
    free, out = set(range(BITS)), []
    for k in range(groups):
        size = len(free) // (groups - k)
        start = max(sorted(free), key=lambda b: related[b, sorted(free)].sum())
        group = [start]
        free.remove(start)
        while len(group) < size:
            best = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(best)
            free.remove(best)
        out.append(tuple(sorted(group)))
    return out


def plan_holes(sample: np.ndarray, total: int, distance: int) -> list[Hole]:
    """The groups and allowances expected to cost least for ``total`` fingerprints.

    With m groups, allowances that add up to ``distance - m + 1`` miss no
    pair.  A group's cost is the keys it ships plus the pairs that share one,
    estimated from how often groups of sampled fingerprints are that close.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, max(len(sample), 1), (2, 200_000 if len(sample) else 0))
    differ = bits[left[left != right]] != bits[right[left != right]]
    best: tuple[float, list[Hole]] = (np.inf, [])
    for groups in range(1, distance + 2):
        # Least cost by the sum of allowances so far.
        states: dict[int, tuple[float, list[Hole]]] = {0: (0.0, [])}
        for group in correlated_groups(bits, groups) if len(sample) else np.array_split(np.arange(BITS), groups):
            near = differ[:, list(group)].sum(axis=1)
            step: dict[int, tuple[float, list[Hole]]] = {}
            for allowed in range(-1, distance + 1):
                keys = sum(comb(len(group), k) for k in range(allowed + 1))
                # A sample can't show that chance matches are rarer than evenly spread bits make them.
                share = max((near <= allowed).mean() if len(near) else 0.0, keys / 2.0 ** len(group))
                cost = (total * keys * SHIP_COST + total**2 * share / 2) if allowed >= 0 else 0.0
                for spent, (so_far, holes) in states.items():
                    if so_far + cost < step.get(spent + allowed, (np.inf,))[0]:
                        step[spent + allowed] = (so_far + cost, [*holes, Hole(tuple(int(b) for b in group), allowed)])
            states = step
        best = min(best, states.get(distance - groups + 1, (np.inf, [])), key=lambda s: s[0])
    return [hole for hole in best[1] if hole.allowed >= 0]


def hole_keys(fingerprints: np.ndarray, holes: list[Hole]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys under which each fingerprint looks for others, with a mark for its own, unchanged ones."""
    for n, hole in enumerate(holes):
        mask = np.uint64(sum(1 << b for b in hole.bits))
        label = np.uint64((n + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for k in range(hole.allowed + 1):
            for flipped in combinations(hole.bits, k):
                change = np.uint64(sum(1 << b for b in flipped))
                # Mixing in the group keeps keys of different groups apart.
                yield ((fingerprints & mask) ^ change) * np.uint64(0xD6E8FEB86659FD93) + label, np.full(len(fingerprints), k == 0)


def linked(keys: np.ndarray, fingerprints: np.ndarray, own: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect all close fingerprints sharing a key; rows come sorted by key.

    Each row is compared with the next one under its key, then with the one
    after, and so on.  Only links between groups not yet connected are
    returned, so that a crowd of near copies gives one link each.
    """
    distinct, node = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(distinct))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links, rows, gap = [], np.arange(len(keys)), 0
    while len(rows):
        gap += 1
        rows = rows[rows + gap < len(keys)]
        rows = rows[keys[rows] == keys[rows + gap]]
        other = rows + gap
        near = (own[rows] | own[other]) & (parent[node[rows]] != parent[node[other]])
        near[near] = np.bitwise_count(fingerprints[rows[near]] ^ fingerprints[other[near]]) <= distance
        joined = False
        for a, b in zip(node[rows[near]].tolist(), node[other[near]].tolist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, b))
                joined = True
        while joined:
            up = parent[parent]
            joined = bool((up != parent).any())
            parent = up
    return distinct[np.array(links, np.int64).reshape(-1, 2)]


def close_links(fingerprints: DataFrame, distance: int, *, sample_rows: int = 5000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``fingerprints`` has one column of distinct values.  Up to ``sample_rows``
    of them shape the search, which is complete whatever the sample.
    """
    column = fingerprints.columns[0]
    total = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64(column)).limit(sample_rows).toPandas()[column]
    holes = plan_holes(sample.to_numpy(np.int64).view(np.uint64), total, distance)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for keys, own in hole_keys(values, holes):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0), pa.array(own)], ["key", "value", "own"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            keys, values, own = (table[c].to_numpy() for c in ("key", "value", "own"))
            found = linked(keys, values.view(np.uint64), own, distance).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= ROWS:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                # The last key may go on in the next batch.
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield links(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    keys = fingerprints.mapInArrow(spread, "key bigint, value bigint, own boolean")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, *, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` and
    ``component_id``, the smallest id of the group.  Missing and empty texts
    share fingerprint 0 and link like any other.  Rows without an id belong
    to a group but never name it.
    """
    ensure_checkpointing(docs.sparkSession)
    prints = with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle=shingle, text_col="text")
    prints = prints.select("id", "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_links(classes.select("fingerprint"), distance), "a", "b")
    labelled = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
