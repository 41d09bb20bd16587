"""Each corpus operator against a plain rendering of its rule, on small made-up documents.

The documents hold missing and empty texts, odd white space, repeated rows,
lines and passages, near copies, junk, and columns whose names the operators
might use themselves.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import blocks, bpe, exact_dedup, katz, license_scan, line_dedup, mixing, quality_rules, simhash, substring_dedup
from gaugeline.session import ship_package

SCHEMA = "doc_id long, text string, source string, size string, row int, id string, lines int, text_hash string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up() -> list[tuple]:
    rng = random.Random(7)
    vocabulary = ["the", "of", "Über", "naïve", "x\x1cy", "日本"] + ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    notice, passage = "All rights reserved by the made-up company of this test", prose(45)
    texts = [None, "", " \t\n ", "one", "a b two", prose(3000)]
    for k in range(40):
        base = prose(120)
        texts += [base, base if k % 4 == 0 else base + " end", f"{prose(30)}\n  {notice.upper() if k % 2 else notice}\t\n{passage}\n{prose(9)}"]
    texts += ["spam ham " * 40, "a# b$ c% " * 3 + prose(30), "Released under the MIT License. mit license", "GNU  General\nPublic-License, version 3; cc by"]
    return [(i, t, ["a", "b", None, "c"][i % 4], "x", 1, "y", 2, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in made_up()}


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in texts.items()}


def test_shared_lines_stay_once(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    cut = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.doc_id", "kept_text", "n_dropped").collect()
    assert {r.doc_id: r.kept_text for r in cut} == {i: "\n".join(x for x in t.split("\n") if not goes(i, x)) for i, t in texts.items()}
    assert sum(r.n_dropped for r in cut) == 78


def test_text_statistics(docs, texts):
    stats = docs.select("doc_id", *[c.alias(n) for n, c in quality_rules.text_statistics(F.col("text")).items()])
    for r in stats.collect():
        w = words(texts[r.doc_id])
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_rule_order_never_changes_the_verdict(docs):
    kept = {r.doc_id for r in quality_rules.quality_filter(docs).collect()}
    stats = quality_rules.text_statistics(F.col("text"))
    rules = quality_rules.base_rules(stats["n_words"], stats["n_repeat_words"]) + quality_rules.content_rules(
        F.col("text"), stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"]
    )
    for order in (rules, rules[::-1]):
        assert {r.doc_id for r in docs.where(quality_rules.first_rejection(order).isNull()).collect()} == kept
    assert 6 in kept and not kept & {0, 1, 2, 3}


def test_clean_pages_pass_the_quality_rules(spark):
    # Made-up pages.
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    unspaced = lambda first, n: "".join(chr(first + rng.randrange(40)) for _ in range(n))
    pages = {
        "header and footer": f"Made-up Gazette\n{prose(80)}\nMade-up Gazette",
        "mostly one line": "\n".join([prose(30), *[prose(6)] * 2, *["the same line of this page again"] * 12]),
        "chinese": " ".join(unspaced(0x4E00, 60) + "。" for _ in range(30)),
        "chinese, word by word": " ".join(unspaced(0x4E00, 1) for _ in range(60)),
        "thai": " ".join(unspaced(0x0E01, 50) for _ in range(30)),
        "blobs": " ".join("".join(rng.choices("abcdefgh0123", k=60)) for _ in range(30)),
        "single letters": " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)),
    }
    kept = quality_rules.quality_filter(spark.createDataFrame(list(pages.items()), "name string, text string"))
    assert {r.name for r in kept.collect()} == {"header and footer", "chinese", "chinese, word by word", "thai"}


def test_near_copies_are_grouped(docs, texts):
    prints = {i: simhash.fingerprint(t, 3) & (2**64 - 1) for i, t in texts.items()}
    group = {i: i for i in texts}
    while True:
        new = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, shingle=3, distance=3).collect()} == group


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_pigeonholes_miss_no_link(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))) for c in centres for _ in range(12)]
    prints = np.unique(np.array([*centres, *near], np.uint64))
    holes = simhash.plan_holes(prints[:200], 10**6, distance)
    keys, own = zip(*simhash.hole_keys(prints, holes))
    order = np.argsort(np.concatenate(keys), kind="stable")
    links = simhash.linked(np.concatenate(keys)[order], np.tile(prints, len(keys))[order], np.concatenate(own)[order], distance)
    assert all(int(a ^ b).bit_count() <= distance for a, b in links)

    def groups(pairs):
        name = {int(p): int(p) for p in prints}
        for _ in range(len(prints)):
            before = dict(name)
            for a, b in pairs:
                name[int(a)] = name[int(b)] = min(name[int(a)], name[int(b)])
            if name == before:
                return name

    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    assert groups(links) == groups(zip(*(prints[i] for i in np.nonzero(close))))


def test_mix_meets_its_targets(docs, texts):
    mixed = mixing.mix(docs, F.size(F.split("text", " ")), importance=F.log1p).select("row.source", "size", "source_size", "target", "copies").collect()
    assert len(mixed) == len(texts)
    total = {r.source: r.source_size for r in mixed}
    target = {r.source: r.target for r in mixed}
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    for source in target:
        taken = sum(r.size * r.copies for r in mixed if r.source == source)
        assert target[source] <= 2 * total[source] and abs(taken - target[source]) <= max(r.size for r in mixed) / 2
    assert max(r.copies for r in mixed) <= 2


def test_encoding_equals_the_tokenizers_library(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mine, library = bpe.Tokenizer(spark, path), Tokenizer.from_file(path)
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), mine).withColumn("decoded", mine.decode(F.col("ids")))
    for r in encoded.collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    encoder = bpe.encoder(mine.spec.value)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("aabeeehinorstt'.!? \n\tÉΣ<|startoftext|>9", k=rng.randint(1, 40)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_licence_notices(docs, texts):
    found = {r.doc_id: r.licences for r in license_scan.scan_documents(docs.select("doc_id", "text")).collect()}
    mit, gnu = found[len(texts) - 2], found[len(texts) - 1]
    assert [(d.label, d.first_word) for d in mit.detections] == [("mit", 0), ("mit", 5)]
    assert sorted((p.label, p.first_word) for p in gnu.phrases) == [("cc-by", 6), ("gpl", 0)]
    assert {d.label for d in gnu.detections} == {"gpl-3.0", "cc-by"}
    assert found[0].n_words == 0 and not found[0].detections


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice."""
ENDORSE = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, and to permit persons to whom the Software is furnished to do so"""
FSF = "under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize("text, label", [
    ("BSD License", "bsd"), ("3-clause BSD License", "bsd-3-clause"), ("GPLv3", "gpl-3.0"), ("GNU GPL v2 or later", "gpl-2.0"), ("LGPLv2.1+", "lgpl-2.1"),
    (FSF.format("General Public", "3"), "gpl-3.0"), (FSF.format("Lesser General Public", "2.1"), "lgpl-2.1"), (FSF.format("Affero General Public", "3"), "agpl-3.0"),
    ("Expat License", "mit"), ("Open RAIL-M", "openrail"), ('license = "MIT"', "mit"), ("Apache License, Version 2.0", "apache-2.0"),
    (MIT + ", subject to the following conditions", "mit"), (MIT + '. THE SOFTWARE IS PROVIDED "AS IS"', "mit-0"),
    (BSD, "bsd-2-clause"), (BSD + ENDORSE, "bsd-3-clause"), (BSD + " All advertising materials mentioning features or use of this software must display this." + ENDORSE, "bsd-4-clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
    ("Apache 2 license", "apache-2.0"), ("We submit the list to a committee and run Apache 2.4.", None),
])
def test_usual_licence_wordings(text, label):
    assert {d["label"] for d in license_scan.scan_text(text)["detections"]} == ({label} if label else set())


def test_licence_rules_pass_their_own_keywords():
    rng = random.Random(1)

    def example(parsed) -> str:
        """A text that the parsed expression matches, choices taken at random."""
        text = ""
        for kind, value in parsed:
            kind = str(kind)
            if kind == "LITERAL":
                text += chr(value)
            elif kind == "IN":
                text += "x" if str(value[0][0]) == "NEGATE" else chr(rng.choice(value)[1])
            elif kind == "NOT_LITERAL":
                text += "x"
            elif kind == "BRANCH":
                text += example(rng.choice(value[1]))
            elif kind == "SUBPATTERN":
                text += example(value[3])
            elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
                text += "".join(example(value[2]) for _ in range(rng.randint(value[0], min(int(value[1]), value[0] + 1))))
            else:
                assert kind == "ASSERT_NOT"
        return text

    for rule in license_scan.signature_rules():
        for _ in range(40):
            text = example(re._parser.parse(rule.pattern))
            assert re.fullmatch(rule.pattern, text) and any(keyword in text for keyword in rule.keywords), (rule.label, text)


def test_passages_stay_where_they_come_first(docs, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(substring_dedup, "OWNER_BYTES", 20_000)
    seen, left = set(), {}
    for i, t in sorted(texts.items()):
        w, gone = words(t), set()
        for k in range(len(w) - 19):
            run = tuple(w[k : k + 20])
            if run in seen:
                gone.update(range(k, k + 20))
            seen.add(run)
        left[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    assert {r.doc_id: r.kept_text for r in substring_dedup.remove_repeated(docs, scratch_dir).collect()} == left


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model(docs, texts, scratch_dir, monkeypatch, order):
    monkeypatch.setattr(katz, "OWNER_BYTES", 20_000)
    scored = {r.doc_id: r for r in katz.score(docs, F.col("doc_id") % 10 != 0, scratch_dir, order=order).collect()}
    tokens = {i: ["^", *words(t.translate(LOWER)), None] for i, t in texts.items()}
    learned = [t for i, t in tokens.items() if i % 10]
    single = Counter(x for t in learned for x in t[1:])
    size = sum(single.values()) + katz.ADDED * (len(single) + 1)
    unigram = lambda w: (single[w] + katz.ADDED) / size
    after = defaultdict(dict)
    for n in range(2, order + 1):
        grams = Counter(tuple(t[k : k + n]) for t in learned for k in range(len(t) - n + 1))
        factors = katz.discounts(np.array([sum(c == k for c in grams.values()) for k in range(1, katz.DISCOUNTED + 2)], float))
        for (*h, w), c in grams.items():
            after[tuple(h)][w] = (c, c * (factors[c - 1] if c <= katz.DISCOUNTED else 1))

    @cache
    def left(h):
        """What each word not seen after the history gets of its probability after the shorter one."""
        total = sum(c for c, _ in after[h].values()) + katz.ASIDE
        return total, (total - sum(d for _, d in after[h].values())) / total / (1 - sum(probability(h[1:], w) for w in after[h]))

    def probability(h, w):
        if not h:
            return unigram(w)
        return after[h][w][1] / left(h)[0] if w in after[h] else left(h)[1] * probability(h[1:], w)

    often = max((h for h in after if len(h) == order - 1), key=lambda h: len(after[h]))
    for h in [("^",), ("the",), ("never seen",), often]:
        assert sum(probability(h, w) for w in [*single, "unknown"]) == pytest.approx(1)
    for i in (0, 5, 10, 20, 33, 60):
        t = tokens[i]
        expected = sum(math.log10(probability(tuple(t[max(0, k - order + 1) : k]), t[k])) for k in range(1, len(t)))
        assert scored[i].score == pytest.approx(expected)
        assert scored[i].base_score == pytest.approx(sum(math.log10(unigram(w)) for w in t[1:]))


def test_ngrams_travel_in_little_space(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["a b c b a b", "c b " * 50], "learn": [True, True]})
    monkeypatch.setattr(blocks, "read_block", lambda folder, path: (batch.column(0), katz.pack_documents(batch)))
    block = katz.Block("", "")
    (owner, at), = block.words_of(1)
    assert np.all(np.diff(block.hashes[at].astype(object)) > 0)
    block.counts, block.numbers = block.word_counts(), np.arange(len(block.hashes))
    (_, asked), = katz.Grams(block).asked(1, block.counts.sum())
    assert len(asked["word"]) > len(asked["count"]) == len(set(asked["word"].tolist()))

    triples = katz.Grams(block)
    triples.counts, triples.probability = triples.learned, np.ones(len(triples.word))
    triples = katz.Grams(block, triples)
    dealt = triples.dealt(1000, 1e9)
    assert len(set(dealt.tolist())) == len(set(triples.last.tolist())) < len(dealt)

    given = []
    katz.count_pairs([asked], lambda counts: given.append(counts) or np.zeros(len(counts)))
    assert given[0].tolist() == [block.counts[w] if w < len(block.counts) else 0 for w in asked["word"].tolist()]


def test_copies_leave_good_turing_discounts():
    # Made-up texts with rare and frequent words; every tenth stands there five times.
    rng = random.Random(5)
    texts = [[f"w{int(rng.paretovariate(0.8))}" for _ in range(60)] for _ in range(400)]
    pairs = Counter(p for k, t in enumerate(texts) for p in zip(t, t[1:]) for _ in range(1 if k % 10 else 5))
    seen = np.array([sum(n == k for n in pairs.values()) for k in range(1, katz.DISCOUNTED + 2)], float)
    assert seen[4] > seen[3]
    factors = katz.discounts(seen)
    assert np.all((factors > 0) & (factors < 1)) and np.all(np.diff(factors) > 0)
    assert not np.allclose(factors, [(r - 0.5) / r for r in range(1, katz.DISCOUNTED + 1)])


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact_dedup.exact_duplicates(none), line_dedup.apply_bitmaps(none, line_dedup.keep_bitmaps(none)), quality_rules.quality_filter(none),
        simhash.near_duplicates(none, shingle=3, distance=3), mixing.mix(none, F.lit(1)), bpe.encode_documents(none, bpe.Tokenizer(spark, path)),
        license_scan.scan_documents(none), substring_dedup.remove_repeated(none, scratch_dir + "/a"), katz.score(none, F.lit(True), scratch_dir + "/b"),
    ):
        assert result.count() == 0


def test_sorted_keys_take_less_room():
    """Histories of n-grams travel sorted; two words make a key."""
    rng = np.random.default_rng(5)
    last, first = (rng.zipf(1.3, 30_000).clip(max=10**6).astype(np.uint64) for _ in range(2))
    keys = last << np.uint64(32) | first
    assert len(blocks.pack(np.sort(keys))) < 0.32 * len(blocks.pack(keys))
    edges = np.array([0, 0, 7, 2**32 - 1, 2**32, 2**32, 2**32 + 5, 2**63, 2**64 - 1, 2**64 - 1], np.uint64)
    counts = np.array([3, 0, 70_000])
    for some in (keys, np.sort(keys), edges, edges[:1], edges[-1:], edges[:0], counts, -counts, counts / 7, counts.astype(np.uint32), counts[1:2], counts[:0]):
        assert np.array_equal(blocks.unpack(blocks.pack(some)), some)
