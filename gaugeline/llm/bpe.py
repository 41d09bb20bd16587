"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that its encoding can
end with.  It is found among the tokens that match there, which an automaton
lists: the one that fits behind the last token of the remaining, shorter
prefix.  Following these last tokens back from the end of the word gives the
ids.  Two tokens fit together if merging their characters would never join
characters across the border between them.

Vocabularies are the JSON files of the ``tokenizers`` library with word ends
marked by a suffix; the encoding equals that library's, but for code points
that Unicode has not assigned.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Chunks of text whose ids a worker remembers; it starts afresh when they are full.
REMEMBERED = 400_000
#: Texts turned into Arrow data at a time, which keeps Python's copies few.
TEXTS = 500
NEVER = 1 << 60


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with one vocabulary file's contents."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex

        parsed = json.loads(spec)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        patterns = [p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(patterns[0])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.bytes = byte_characters()

        # How each token is merged: the order of the merge and its two halves.
        self.joined: dict[tuple[int, int], int] = {}
        self.born = {i: -1 for i in self.ids.values()}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, token = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.joined[pair] = rank
            self.born[token] = rank
            self.halves[token] = pair
        # A token counts only if merging its own characters yields it.
        self.whole: set[int] = set()
        for token in sorted(self.born, key=self.born.get):
            if token not in self.halves or (
                self.whole.issuperset(self.halves[token]) and self.fit(*self.halves[token], before=self.born[token])
            ):
                self.whole.add(token)

        # The word end is one more character, so that it matches like any other.
        self.matches = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if i in self.whole:
                plain = text.removesuffix(self.end) if len(text) > len(self.end) else text
                key = plain + "\n" if plain != text else text
                self.matches.add_word(key, (len(key), i))
        self.matches.make_automaton()
        self.fits: dict[int, bool] = {}
        self.seen: dict[str, bytes] = {}

    def fit(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether merging up to rank ``before`` keeps the two tokens apart.

        Only the last part of ``left`` and the first part of ``right`` touch.
        Walking both back in time, each pair that existed together is tested:
        a merge across the border happens if it ranks before either part is
        merged into something longer on its own side; of equal merges the
        leftmost goes first.
        """
        left_until = right_until = before
        while True:
            rank = self.joined.get((left, right), NEVER)
            if rank < left_until and (rank < right_until or rank == right_until < before):
                return False
            if self.born[left] > self.born[right]:
                left_until, left = self.born[left], self.halves[left][1]
            elif right in self.halves:
                right_until, right = self.born[right], self.halves[right][0]
            else:
                return True

    def piece(self, text: str) -> list[int]:
        """Ids of one word or run of signs."""
        chars = "".join(map(self.bytes.__getitem__, text.encode()))
        known = self.ids.get(chars + self.end)
        if known in self.whole:
            return [known]
        # By the number of characters in the prefix: its last token, and that token's length.
        last = [-1] * (len(chars) + 2)
        length = last[:]
        fits = self.fits
        done = 0
        for at, (size, token) in self.matches.iter(chars + "\n"):
            if at < done:
                continue
            start = at + 1 - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 20 | token
                good = fits.get(pair)
                if good is None:
                    if len(fits) >= REMEMBERED:
                        fits.clear()
                    good = fits[pair] = self.fit(before, token)
                if not good:
                    continue
            done = at + 1
            last[done], length[done] = token, size
        ids, at = [], len(chars) + 1
        while at:
            ids.append(last[at])
            at -= length[at]
        ids.reverse()
        return ids

    def chunk(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of text without white space between words."""
        pieces = self.pieces.findall(text)
        if pieces == [text]:
            packed = array("i", self.piece(text)).tobytes()
        else:
            packed = b"".join([self.seen.get(piece) or self.chunk(piece) for piece in pieces])
        if len(self.seen) >= REMEMBERED:
            self.seen.clear()
        self.seen[text] = packed
        return packed

    def plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter, so a final sigma isn't special.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        seen, chunk = self.seen, self.chunk
        parts = []
        for line in text.split("\n"):
            for word in line.split(" "):
                if word:
                    packed = seen.get(word)
                    parts.append(chunk(word) if packed is None else packed)
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        if self.specials is None or not self.specials.search(text):
            return self.plain(text)
        parts, at = [], 0
        for found in self.specials.finditer(text):
            parts += [self.plain(text[at : found.start()]), array("i", [self.special[found[0]]]).tobytes()]
            at = found.end()
        return b"".join([*parts, self.plain(text[at:])])


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """A worker's encoder, built once per vocabulary."""
    return Encoder(spec)


@lru_cache(maxsize=2)
def token_texts(spec: str) -> np.ndarray:
    """Token texts in UTF-8 by id."""
    parsed = json.loads(spec)
    by_id = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return np.array([by_id.get(i, "").encode() for i in range(max(by_id) + 1)], object)


def in_parts(values: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    return pa.concat_arrays([convert(values.slice(at, TEXTS)) for at in range(0, max(len(values), 1), TEXTS)])


def encode_texts(spec: str, texts: pa.Array) -> pa.Array:
    encode = encoder(spec).encode

    def part(some: pa.Array) -> pa.Array:
        packed = [encode(t.as_py() or "") for t in some]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return in_parts(texts, part)


def decode_ids(spec: str, lists: pa.Array) -> pa.Array:
    known = token_texts(spec)

    def part(some: pa.Array) -> pa.Array:
        ids, offsets = some.flatten().to_numpy(), some.offsets.to_numpy()
        stops = (offsets - offsets[0]).tolist()
        return pa.array([b" ".join(known[ids[a:b]].tolist()) for a, b in zip(stops, stops[1:])], pa.binary()).cast(pa.string())

    return in_parts(lists, part)


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file.

    The file is read once and sent to the workers; its size is fixed.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids as an array; missing and empty texts have none."""
        spec = self.spec

        def ids(texts: pa.Array) -> pa.Array:
            return encode_texts(spec.value, texts)

        return F.arrow_udf(ids, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Token texts joined by spaces, as the vocabulary names no decoder."""
        spec = self.spec

        def texts(lists: pa.Array) -> pa.Array:
            return decode_ids(spec.value, lists)

        return F.arrow_udf(texts, "string")(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """``ids`` and what they decode to as ``decoded``, in one struct and one pass through Python."""
        spec = self.spec

        def both(texts: pa.Array) -> pa.Array:
            ids = encode_texts(spec.value, texts)
            return pa.StructArray.from_arrays([ids, decode_ids(spec.value, ids)], ["ids", "decoded"])

        return F.arrow_udf(both, "ids array<int>, decoded string")(text)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The table with each text's token ids added."""
    return docs.withColumn(ids_col, tokenizer.encode(F.col(text_col)))
