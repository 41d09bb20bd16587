"""Aligned tokens against a walk along both tokenizers' tokens of the whole text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import token_alignment
from gaugeline.session import ship_package

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts() -> list[str | None]:
    rng = random.Random(6)
    parts = [
        " ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "　", " ", "a", "the", "Zürich", "日本語", "12", ".", "'s", "<s>",
        "<|endoftext|>", "\x00", "é", "​", "😀", "{", "tokenization", " alignment",
    ]
    odd = [None, "", " ", "\n", "a▁b", "x" * 5000, " the" * 5000]
    rows = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]
    return odd + rows + rows[:20]


def walk(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links of tokens given with their bytes."""
    groups, links, i, j, end_a, end_b = [[[], []]], [], 0, 0, len(a[0][1]), len(b[0][1])
    groups[-1][0].append(a[0][0])
    groups[-1][1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            if i + 1 == len(a):
                spelled = ("|".join(",".join(map(str, side)) for side in group) for group in groups)
                return ";".join(spelled), links
            groups.append([[], []])
        if step_a:
            i += 1
            end_a += len(a[i][1])
            groups[-1][0].append(a[i][0])
        if step_b:
            j += 1
            end_b += len(b[j][1])
            groups[-1][1].append(b[j][0])


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR has no vocabulary files")
def test_groups_links_and_counts(spark, scratch_dir):
    ship_package(spark)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts())], "doc_id long, text string, id string, block int")
    found = {row.doc_id: row for row in token_alignment.align(docs.repartition(4), *FILES, scratch_dir).collect()}
    assert set(found) == set(range(len(texts())))

    with open(FILES[0], encoding="utf-8") as spec, open(FILES[1], "rb") as model:
        bytes_side, piece_side = token_alignment.tokenizers(spec.read(), model.read())
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    expected, counts = {}, Counter()
    for i, text in enumerate(texts()):
        a = [(t, bytes_side.tokens[t]) for t in library.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(t, piece_side.tokens[t]) for t in piece_side.processor.encode(text or "")]
        if text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b)):
            groups, links = walk(a, b)
            counts.update(links)
            expected[i] = len(a), len(b), groups, links
    assert len(expected) > 300
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, row in found.items():
        n_a, n_b, groups, links = expected.get(i, (0, 0, "", []))
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR has no vocabulary files")
def test_empty_table(spark, scratch_dir):
    ship_package(spark)
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES, scratch_dir).count() == 0


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR has no vocabulary files")
def test_rows_of_a_large_block_come_in_parts(monkeypatch):
    with open(FILES[0], encoding="utf-8") as spec, open(FILES[1], "rb") as model:
        sides = token_alignment.tokenizers(spec.read(), model.read())
    rng = random.Random(7)
    rows = [" ".join(f"{rng.randrange(10**6):x}" for _ in range(1500)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"id": range(len(rows)), "text": rows})
    *of_texts, of_links = token_alignment.align_block(0, batch, sides)
    assert pa.chunked_array([part["id"] for part in of_texts]).to_pylist() == list(range(len(rows)))
    assert len(of_texts) > 3 and max(part["groups"].nbytes for part in of_texts) < 10 << 20
    assert len({p for pieces in of_links["pieces"].to_pylist() for p in pieces}) > token_alignment.ALIGNED

    monkeypatch.setattr(token_alignment, "ALIGNED", 10**9)
    monkeypatch.setattr(token_alignment, "PART_BYTES", 10**9)
    at_once, links = token_alignment.align_block(0, batch, sides)
    assert links == of_links
    for name, column in at_once.items():
        assert pa.chunked_array([part[name] for part in of_texts]).to_pylist() == column.to_pylist()
