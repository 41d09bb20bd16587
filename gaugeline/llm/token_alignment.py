"""Align the tokens that two tokenizers make of the same texts.

Tokens of both sides that overlap belong together, and so do tokens linked
through others: a text falls into groups that begin and end where both sides
do.  To find them, every token points to the farthest token on the right that
it overlaps, and jumps double until each token points to its group's last one.

Which tokens match best is a question to the whole corpus: a link counts as
often as its two ids are linked anywhere.

Neither side joins what stands before a space to the space.  So texts are cut
there, and each distinct piece of a block of texts is encoded and aligned once.
Blocks are written out, their links counted by joins of typed rows, and the
counts brought back to the block's texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20

#: Bytes of text whose rows are made at a time.
PART_BYTES = 1 << 20

#: From a space up to the next one that follows anything but white space.
PIECE = re.compile(r" (?:[^ ]+|(?<!\S) )*")


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` between offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


#: Pieces that are encoded together, as one text, and those that are aligned together.
TOGETHER = 2000
ALIGNED = 10 * TOGETHER


class Side:
    """A tokenizer with its tokens' bytes, their lengths, and their ids as text after a comma or after ``opens``."""

    opens = ""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.names = np.array([[f"{mark}{i}" for i in range(len(tokens))] for mark in (",", self.opens)], object)

    def ids(self, text: str) -> list[int]:
        """Token ids of a text that begins with a space."""
        raise NotImplementedError

    def give_back(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces, how many each has, and whether they give it back."""
        found, counts, exact = [np.zeros(0, np.int32)], np.zeros(len(pieces), np.int64), np.ones(len(pieces), bool)
        # What follows white space at a piece's end would change its tokens.
        breaks = [k for k, p in enumerate(pieces, 1) if k % TOGETHER == 0 or p[-1].isspace()]
        for start, stop in zip([0, *breaks], [*breaks, len(pieces)]):
            text = "".join(pieces[start:stop])
            ids = self.ids(text) if text else []
            if self.give_back(ids, text.encode()):
                found.append(np.array(ids, np.int32))
                ends = np.cumsum([len(p.encode()) for p in pieces[start:stop]])
                counts[start:stop] = np.diff(np.searchsorted(np.cumsum(self.sizes[found[-1]]), ends) + 1, prepend=0)
            else:
                for k, piece in enumerate(pieces[start:stop], start):
                    ids = self.ids(piece)
                    found.append(np.array(ids, np.int32))
                    counts[k], exact[k] = len(ids), self.give_back(ids, piece.encode())
        return np.concatenate(found), counts, exact


class ByteLevel(Side):
    """A byte-level vocabulary; its entries spell each byte as one printable character."""

    opens = ";"
    #: Contractions, and runs of letters, digits, other signs and white space.
    words = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, spec: str):
        from tiktoken import Encoding

        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        model = json.loads(spec)["model"]
        special = {t["content"] for t in json.loads(spec)["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.encoding = Encoding("bytes", pat_str=self.words, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)

    def ids(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class Pieces(Side):
    """A vocabulary of text pieces that falls back to bytes."""

    opens = "|"

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        super().__init__([self.token(self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size())])

    @staticmethod
    def token(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> list[int]:
        # The tokenizer puts a space before a text.  A letter up front takes it, as one token.
        return self.processor.encode("a" + text)[1:]


@lru_cache(maxsize=1)
def tokenizers(spec: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    """A worker's two tokenizers, built once."""
    return ByteLevel(spec), Pieces(model)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The last A token of every A token's group, given where the tokens of both sides end."""
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    itself = np.arange(len(a_ends))
    farthest = np.concatenate([np.where(b_ends[over_a] > a_ends, len(a_ends) + over_a, itself), over_b])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest[: len(a_ends)]
        farthest = doubled


class Alignment:
    """Tokens of distinct pieces, their groups and links.

    ``tokens_a``, ``tokens_b``, ``groups`` and ``links`` count them by piece;
    ``texts`` spells the groups.  ``link_piece``, ``link_a`` and ``link_b``
    list all links.  A piece that one side doesn't give back byte by byte isn't
    ``exact`` and has no tokens.
    """

    @classmethod
    def of_all(cls, pieces: list[str], sides: tuple[ByteLevel, Pieces]) -> Alignment:
        """Like ``Alignment(pieces, sides)``, but some pieces at a time, to save memory."""
        whole, parts = cls([], sides), []
        for start in range(0, len(pieces), ALIGNED):
            part = vars(cls(pieces[start : start + ALIGNED], sides))
            part["link_piece"] += np.int32(start)
            whole.texts += part.pop("texts")
            parts.append(part)
        for name in parts[0] if parts else ():
            setattr(whole, name, np.concatenate([part[name] for part in parts]))
        return whole

    def __init__(self, pieces: list[str], sides: tuple[ByteLevel, Pieces]):
        (ids_a, self.tokens_a, exact_a), (ids_b, self.tokens_b, exact_b) = (side.encode(pieces) for side in sides)
        self.exact = exact_a & exact_b
        ids_a, ids_b = ids_a[np.repeat(self.exact, self.tokens_a)], ids_b[np.repeat(self.exact, self.tokens_b)]
        self.tokens_a *= self.exact
        self.tokens_b *= self.exact
        size_a, size_b = sides[0].sizes[ids_a], sides[1].sizes[ids_b]
        ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
        piece_a = np.repeat(np.arange(len(pieces), dtype=np.int32), self.tokens_a)

        last = np.unique(group_ends(ends_a, ends_b)) if len(ids_a) else np.zeros(0, np.int64)
        self.groups = np.bincount(piece_a[last], minlength=len(pieces))
        self.texts = self.spell((ids_a, ids_b), (last + 1, np.searchsorted(ends_b, ends_a[last]) + 1), sides)

        first = np.searchsorted(ends_b, ends_a - size_a, side="right")
        n = np.searchsorted(ends_b, ends_a) + 1 - first
        self.link_a, self.link_piece = np.repeat(ids_a, n), np.repeat(piece_a, n)
        self.link_b = ids_b[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        self.links = np.bincount(self.link_piece, minlength=len(pieces))

    def spell(self, ids: tuple, stops: tuple, sides: tuple) -> list[str]:
        """Each piece's groups as ``;a1,a2|b1;a3|b2``."""
        total = len(ids[0]) + len(ids[1])
        parts = np.empty(total, object)
        for side, own, own_stops, other_stops in zip(sides, ids, stops, stops[::-1]):
            # A token comes after the tokens of its side and those of the other side's groups before it.
            starts = np.concatenate([[0], own_stops[:-1]]) if len(own_stops) else own_stops
            before = other_stops if side is sides[1] else np.concatenate([[0], other_stops[:-1]]) if len(other_stops) else other_stops
            place = np.arange(len(own)) + np.repeat(before, own_stops - starts)
            opens = np.zeros(len(own), np.int64)
            opens[starts] = 1
            parts[place] = side.names[opens, own]
        parts = parts.tolist()
        ends = np.cumsum(self.tokens_a + self.tokens_b).tolist()
        return ["".join(parts[a:b]) for a, b in zip([0, *ends], ends)]


#: Rows of texts, and rows of id pairs with how often a block links them and in which pieces.
BLOCK_ROWS = (
    "block bigint, id {id}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "a int, b int, n bigint, pieces array<int>"
)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def cuts(texts: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Rows in a row with about ``size`` bytes of text; a longer text stands alone or ends its part."""
    sizes = pc.fill_null(pc.binary_length(texts.column(1)), 0).to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1).tolist(), len(texts)]
    for start, stop in zip(edges, edges[1:]):
        if start < stop:
            yield texts.slice(start, stop - start)


def align_block(block: int, texts: pa.RecordBatch, sides: tuple[ByteLevel, Pieces]) -> Iterator[dict[str, pa.Array]]:
    """The rows of one block, texts first and those in parts, because spelled groups take several times a text's space."""
    number: defaultdict[str, int] = defaultdict(count().__next__)
    cut = [array("i", map(number.__getitem__, PIECE.findall(" " + t) if t else [])) for part in cuts(texts, PART_BYTES) for t in part.column(1).to_pylist()]
    found = Alignment.of_all(list(number), sides)

    often, done = np.zeros(len(number), np.int64), 0
    for part in cuts(texts, PART_BYTES):
        own = cut[done : done + len(part)]
        done += len(part)
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in own])]).astype(np.int64)
        pieces = np.frombuffer(b"".join(own), np.int32)
        whole = sums(~found.exact[pieces], offsets) == 0
        spelled = ["".join([found.texts[p] for p in c])[1:] if ok else "" for c, ok in zip(own, whole.tolist())]
        pieces = pieces[np.repeat(whole, np.diff(offsets))]
        offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) * whole)])
        often += np.bincount(pieces, minlength=len(number))
        yield {
            "id": part.column(0),
            **{
                name: pa.array(sums(values[pieces], offsets))
                for name, values in (("n_a", found.tokens_a), ("n_b", found.tokens_b), ("n_groups", found.groups), ("n_links", found.links))
            },
            "groups": pa.array(spelled, pa.string()),
            "pieces": lists(pieces, offsets),
        }
    order = np.lexsort((found.link_b, found.link_a))
    a, b, piece = found.link_a[order], found.link_b[order], found.link_piece[order]
    starts = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
    stops = np.concatenate([starts, [len(a)]])
    yield {
        "a": pa.array(a[starts], pa.int32()), "b": pa.array(b[starts], pa.int32()),
        "n": pa.array(sums(often[piece], stops)), "pieces": lists(piece, stops),
    }


def align(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text",
    describe: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Groups and links of every text's tokens under two tokenizer files.

    Returns ``id_col``; the numbers of tokens on either side, ``n_a`` and
    ``n_b``; ``n_groups`` and ``n_links``; ``groups``, spelled ``a1,a2|b1;a3|b2``
    with token ids; ``count_sum``, over all links the number of links in the
    corpus between the same two ids; and ``n_best``, the links whose number is
    the highest of their B id.  ``describe`` may turn the groups into something
    shorter before they are stored.

    Tokens cover a space and the text.  A text that is missing, empty or not
    given back byte by byte by both sides has no tokens, no groups and zeros.
    Repeated rows count as often as they stand.  Blocks are written to
    ``work_dir``.
    """
    with open(byte_vocabulary, encoding="utf-8") as spec, open(piece_model, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.sparkSession.createDataFrame([], BLOCK_ROWS.format(id=rows.schema["id"].dataType.simpleString())).schema

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizers(*files.value)
        first = TaskContext.get().partitionId() << 32
        for block, texts in enumerate((texts for batch in batches for texts in cuts(batch, BLOCK_BYTES)), first):
            for columns in align_block(block, texts, sides):
                size = len(columns["pieces"])
                kinds = {"groups": pa.string(), "a": pa.int32(), "b": pa.int32(), "id": texts.schema.field(0).type}
                columns["block"] = pa.array(np.full(size, block))
                yield pa.RecordBatch.from_pydict({f: columns[f] if f in columns else pa.nulls(size, kinds.get(f, pa.int64())) for f in schema.names})

    # Later steps take a block's rows from one and the same run of its task.
    path = os.path.join(work_dir, "blocks")
    rows.mapInArrow(aligned, schema).withColumn("groups", describe(F.col("groups"))).write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path).where(F.col("a").isNotNull()).select("block", "a", "b", "n")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # At most a row for each entry of the piece vocabulary.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    counted = pairs.join(counts, ["a", "b"]).join(highest, "b")
    told = counted.select("block", "a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    stored = docs.sparkSession.read.parquet(path).drop("n")
    kept = stored.drop("block", "a", "b", "pieces").schema

    def summed(rows: pa.Table, told: pa.Table) -> pa.Table:
        of_text = pc.is_null(rows.column("a"))
        texts, linked = rows.filter(of_text), rows.filter(pc.invert(of_text)).sort_by([("a", "ascending"), ("b", "ascending")])
        told = told.sort_by([("a", "ascending"), ("b", "ascending")])
        pieces, of_piece = (t.column("pieces").combine_chunks() for t in (texts, linked))
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())]).astype(np.int64)
        times = pc.list_value_length(of_piece).to_numpy()
        pieces, of_piece = pieces.flatten().to_numpy(), of_piece.flatten().to_numpy()
        result = texts.select(kept.names)
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            value = np.zeros(max(pieces.max(initial=-1), of_piece.max(initial=-1)) + 1, np.int64)
            np.add.at(value, of_piece, np.repeat(told.column(column).to_numpy().astype(np.int64), times))
            result = result.append_column(name, pa.array(sums(value[pieces], offsets)))
        return result

    result = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint"
    return stored.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(summed, result).withColumnRenamed("id", id_col)
