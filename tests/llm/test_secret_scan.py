"""Credential rules against plain searches, and learned formats on strings that they never saw.

All credentials here are random characters made up for the test.
"""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from gaugeline.llm import secret_scan
from gaugeline.session import ship_package

CAPITALS = string.ascii_uppercase + string.digits


def made_up_key(rng: random.Random) -> str:
    return "AKIA" + "".join(rng.choices(CAPITALS, k=16))


def made_up_token(rng: random.Random) -> str:
    return "".join(rng.choices("0123456789abcdef", k=40))


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.choice([2, 4, 7, 18]))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    odd = [
        None, "", "token", "token =", "Token: abcde", 'TOKEN = "abcdef"', "api_key:x=y=z.z-_/+", "ſecret=abcdefgh", "ä secret  :   '12345678' x",
        "AKIA" + "A" * 15, "AKIA" + "A" * 16, "a" * 23, "a" * 24, "Z" + "0" * 30 + "g", "token=" + "f" * 50_000, "password=secret=token=abcdef",
    ]
    rows = [f"{prose(rng, 20)} token = \"{made_up_token(rng)}\" {prose(rng, 20)}" for _ in range(150)]
    rows += [f"{prose(rng, 10)} {made_up_key(rng)} {prose(rng, 30)}" for _ in range(150)]
    return odd + rows + rows[:10]


@pytest.fixture(scope="module")
def found(spark, texts):
    ship_package(spark)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    folder = spark.conf.get("spark.checkpoint.dir") + "/secrets"
    return secret_scan.scan_documents(docs.repartition(4), folder).collect()


def test_rules_find_what_a_plain_search_finds(found, texts):
    keyword = "".join
    either = lambda word: keyword(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(either, ["password", "passwd", "secret", "token", "api_key", "apikey"]))
    plain = {
        "assign": (rf"(?:{names})[\"']?[ ]*[:=][ ]*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    assert len(found) == len(texts)
    for doc_id, rules, inferred in found:
        text = texts[doc_id] or ""
        expected = [
            (m.start(), list(plain).index(kind), kind, m.end(), m[group])
            for kind, (pattern, group, shortest) in plain.items() for m in re.finditer(pattern, text) if len(m[group]) >= shortest
        ]
        assert [(s.kind, s.start, s.end, s.value) for s in rules] == [(k, a, b, v) for a, _, k, b, v in sorted(expected)]
        assert all(text[s.start : s.end] == s.value for s in inferred)


def test_prose_holds_no_inferred_credentials(found, texts):
    assert sum(len(row.inferred) for row in found) <= 0.01 * sum(len(re.findall(r"\b\w{16,}", t or "")) for t in texts)


def test_formats_recognise_new_strings(spark):
    rng = random.Random(9)
    handle = lambda: "hnd_" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))
    word = lambda: "".join(rng.choices(["ung", "heit", "tion", "ment", "er", "ing"], k=7))
    labelled = spark.createDataFrame([("handle", handle()) for _ in range(500)] + [("hex", made_up_token(rng)) for _ in range(500)], "kind string, value string")
    ordinary = spark.createDataFrame([(word(),) for _ in range(500)], "value string")
    formats = secret_scan.learn_formats(labelled, ordinary, ["handle", "hex", "unseen"])
    assert set(formats.kinds) == {"handle", "hex"}
    kind = lambda text: (formats.score(text) or (0, None))[1]
    assert sum(kind(handle()) == "handle" for _ in range(300)) >= 0.9 * 300
    assert sum(kind(made_up_token(rng)) == "hex" for _ in range(300)) >= 0.9 * 300
    assert sum(kind(word()) is not None for _ in range(300)) <= 0.02 * 300


def test_empty_table(spark):
    ship_package(spark)
    folder = spark.conf.get("spark.checkpoint.dir") + "/no-secrets"
    empty = secret_scan.scan_documents(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert empty.where(F.size("found") >= 0).count() == 0
