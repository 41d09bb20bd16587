"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gaugeline.llm import periodic_runs
from gaugeline.session import ship_package


def plain_runs(words: list, min_periods: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, min_periods * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(400):
        texts = [np.array(rng.choices(range(rng.choice([1, 2, 3])), k=rng.randrange(1, 40))) for _ in range(rng.randrange(1, 4))]
        periods = rng.choice([2, 3, 4])
        expected = [(k, *run) for k, t in enumerate(texts) for run in plain_runs(t.tolist(), periods, 2 * periods)]
        assert [tuple(r) for r in periodic_runs.runs(texts, periods, 2 * periods).tolist()] == expected


def made_up() -> list[str | None]:
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "A a " * 9, "\x1cä\x0b日本 ä 日本 ä 日本 ä 日本", "x y z " * 3000 + "end"]
    for _ in range(200):
        words = rng.choices("abcdefgh"[: rng.choice([2, 3, 8])], k=rng.randrange(60))
        texts.append(rng.choice(["", "before "]) + "  ".join(words * rng.choice([1, 1, 4, 5])))
    return texts + texts[20:40]


def test_runs_and_collapsed_texts(spark):
    ship_package(spark)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made_up())], "doc_id long, text string, runs string, start int")
    found = periodic_runs.find_runs(docs.repartition(3))
    assert found.columns == [*docs.columns, "periodic"]
    strongest = periodic_runs.strongest(F.col("periodic.runs"))
    rows = found.select("doc_id", "periodic", strongest.alias("best")).collect()
    assert len(rows) == docs.count()
    for doc_id, result, best in rows:
        words = (made_up()[doc_id] or "").replace("\x0b", " ").split(" ")
        words = [w.strip("\t\n") for w in words if w.strip("\t\n")]
        expected = plain_runs(words[:300])
        if len(words) > 300:
            expected = [(0, 9000, 3)]
        assert result.n_words == len(words)
        assert [tuple(r) for r in result.runs] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert result.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (best and tuple(best)) == min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)


def test_empty_table(spark):
    ship_package(spark)
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
