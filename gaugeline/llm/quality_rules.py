"""Quality rules as a short-circuit cascade.

Each rule rejects documents by one cheap-to-state property.  A bounded
sample shows how long each rule takes and how much it rejects; rules then
run in order of rejections per second, and a document leaves at the first
one that rejects it, so costly rules see only what the others let through.
The order changes the cost, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.text import let, whole, words

SYMBOLS = r"[#*$%&|<>]"
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\p{IsJavanese}\p{IsBalinese}]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents that fail the rule."""

    name: str
    rejects: Column


def symbol_count(text: Column) -> Column:
    """Characters that mark-up and junk are rich in."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_line_chars(text: Column) -> Column:
    """Characters in lines with a word that equal an earlier line."""
    chars = lambda lines: F.char_length(F.array_join(lines, ""))
    return let(lines_with_words(text), lambda x: chars(x) - chars(F.array_distinct(x))).cast("long")


def repeated_word_count(words_: Column, window: int = WINDOW) -> Column:
    """Words covered by runs of ``window`` words that the text holds more than once.

    Runs are compared by hash.  Most texts repeat none, which the number of
    distinct hashes shows at once; only for the others are runs sorted by
    hash, so that equal ones are neighbours, and their stretches added up.
    """

    def covered(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            by_hash,
            lambda s: F.filter(
                s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, j + 1)["h"]).eqNullSafe(True)
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, start: F.struct(
                (acc["n"] + window - F.greatest(acc["end"] - start, F.lit(0))).alias("n"), (start + window).alias("end")
            ),
            lambda acc: acc["n"],
        )

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - window + 1)
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))
        some = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))
        return F.when(F.size(hashes) < window, F.lit(0)).otherwise(some)

    return let(F.transform(words_, lambda w: F.xxhash64(w)), count).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """The counts that rules are made of; a missing text counts as empty."""
    text = whole(text)
    split = words(text)
    return {
        "n_words": F.size(split).cast("long"),
        "word_chars": F.char_length(F.array_join(split, "")).cast("long"),
        "n_symbols": symbol_count(text),
        "n_dup_lines": repeated_line_count(text),
        "n_repeat_words": repeated_word_count(split),
    }


def base_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too short to judge, or made of repeated passages."""
    return [Rule("short", n_words < 20), Rule("repetitive", 100 * n_repeat_words > 30 * n_words)]


def content_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column) -> list[Rule]:
    """Mark-up debris, shouting, repeated lines, and words too short or long for prose.

    Repeated lines count by the characters they hold, so a page whose header
    returns as its footer passes.  Letter case and word length are judged the
    same way in any language with an alphabet.  Texts in other scripts have
    no capitals; where a script puts no spaces between words, each letter
    passes for a word of ordinary length.
    """
    text = whole(text)
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}", ""))
    unspaced = F.char_length(text) - F.char_length(F.regexp_replace(text, UNSPACED, ""))
    too_short = (word_chars < 2 * n_words) & (word_chars + unspaced < 2 * n_words)
    too_long = (word_chars > 15 * n_words) & (word_chars > 15 * (n_words + unspaced))
    return [
        Rule("symbols", 10 * n_symbols > n_words),
        Rule("repeated_lines", (n_dup_lines > 0) & (10 * repeated_line_chars(text) > 3 * F.char_length(text))),
        Rule("word_length", too_short | too_long),
        Rule("capitals", 2 * capitals > word_chars),
    ]


def cheapest_first(docs: DataFrame, rules: Sequence[Rule], *, sample_rows: int = 500) -> list[Rule]:
    """Rules by documents rejected per second, measured on ``sample_rows`` rows.

    Rules that reject nothing there come last, the quickest first.  On an
    empty table the order is as given.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        if not sample.count():
            return list(rules)
        measured = []
        for rule in rules:
            begin = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            seconds = time.perf_counter() - begin
            measured.append((-rejected / seconds, seconds, rule))
        return [rule for *_, rule in sorted(measured, key=lambda m: m[:2])]
    finally:
        sample.unpersist()


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The first rule in the list that rejects the document, or null; later ones aren't evaluated."""
    return F.coalesce(*[F.when(rule.rejects, F.lit(rule.name)) for rule in rules], F.lit(None).cast("string"))


def quality_filter(docs: DataFrame, *, text_col: str = "text", sample_rows: int = 500) -> DataFrame:
    """The documents that every rule lets through, with their columns unchanged.

    Empty and missing texts are rejected as short.  Repeated rows are judged
    alike.
    """
    text = F.col(text_col)
    stats = text_statistics(text)
    rules = [
        *base_rules(stats["n_words"], stats["n_repeat_words"]),
        *content_rules(text, stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"]),
    ]
    ordered = cheapest_first(docs.select(text_col), rules, sample_rows=sample_rows)
    return docs.where(first_rejection(ordered).isNull())
