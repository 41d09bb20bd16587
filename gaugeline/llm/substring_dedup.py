"""Remove passages that an earlier document, or the same one earlier on, already holds.

Every run of ``window`` words is a key.  A block of documents knows which of
its own windows repeat; it asks the owner of each remaining key whether an
earlier document has it too.  Words covered by a repeated window go.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import blocks

#: Bytes of text whose windows one owner compares.
OWNER_BYTES = 16 << 20
#: Odd multiplier of the rolling hash.
BASE = np.uint64(0x9E3779B97F4A7C15)
LAST = np.iinfo(np.int64).max


def pack_documents(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    codes, lengths, dictionary = blocks.words(batch.column(1), lower=False)
    # Words hold no spaces, so one space between them is enough to find them again.
    text = b" ".join(dictionary.cast(pa.binary()).to_pylist())
    return {
        "tokens": codes.astype(np.uint32), "lengths": lengths, "hashes": blocks.hashes(dictionary), "words": np.frombuffer(text, np.uint8),
    }


class Block:
    """One block's tokens and distinct windows."""

    def __init__(self, folder: str, path: str, window: int):
        ids, packed = blocks.read_block(folder, path)
        self.ids, self.tokens, self.lengths, self.words = ids, packed["tokens"], packed["lengths"], packed["words"]
        self.window = window
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        starts = np.arange(max(len(self.tokens) - window + 1, 0))
        starts = starts[text[starts] == text[starts + window - 1]]
        hashes, keys = packed["hashes"][self.tokens], np.zeros(len(starts), np.uint64)
        for k in range(window):
            keys = keys * BASE + hashes[starts + k]
        # In order of documents, then of places, the first of equal windows stays.
        order = np.argsort(ids.fill_null(LAST).to_numpy()[text[starts]], kind="stable")
        self.starts = starts[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.first_ids = ids.fill_null(LAST).to_numpy()[text[self.starts[self.first]]]

    def kept(self, told: list[dict], owners: int) -> np.ndarray:
        """Which words stay, given for each distinct window whether an earlier block has it."""
        again = np.ones(len(self.starts), bool)
        answers = {one["owner"]: dict(one["arrays"]) for one in told}
        for owner, at in blocks.split(self.keys % np.uint64(owners)):
            again[self.first[at]] = blocks.unpack(answers[owner]["earlier"])
        change = np.zeros(len(self.tokens) + 1, np.int32)
        change[self.starts[again]] += 1
        change[self.starts[again] + self.window] -= 1
        return np.cumsum(change[:-1]) == 0


def find_earlier(asking: list[dict[str, np.ndarray]]):
    """For each block's windows, whether a document with a smaller id has them.

    Of rows with the same id in different blocks, one counts as earlier.
    """
    keys = np.concatenate([np.cumsum(one["steps"], dtype=np.uint64) for one in asking])
    ids = np.concatenate([one["ids"] for one in asking])
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    shared = shared[np.lexsort((ids[shared], keys[shared]))]
    earlier = np.zeros(len(keys), bool)
    earlier[shared[1:]] = keys[shared[1:]] == keys[shared[:-1]]
    told = np.split(earlier.astype(np.uint8), np.cumsum([len(one["ids"]) for one in asking])[:-1])
    return [{"earlier": one} for one in told], {}, np.array([earlier.sum()])


def remove_repeated(
    docs: DataFrame, folder: str, *, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Runs are judged on the texts as they come in, not on what is left of
    them, and compared by 64-bit hash.  Returns one row per input row: the id,
    which must be an integer, ``n_words``, ``n_removed`` and ``kept_text``,
    the remaining words joined by single spaces.  Missing and empty texts have
    no words; documents without an id come last.

    ``folder``, which all executors must reach, receives the packed texts.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    packed, listed, told = (os.path.join(folder, name) for name in ("blocks", "listed", "windows"))
    blocks.write_blocks(docs, packed, pack_documents, id_col=id_col, text_col=text_col, extra=F.lit(None).cast("int")).write.parquet(listed)
    known = spark.read.parquet(listed)
    n_blocks, n_bytes = known.agg(F.greatest(F.count("*"), F.lit(1)), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    owners = n_bytes // OWNER_BYTES + 1

    def ask_windows(path: str, _: list[dict]) -> Iterable[blocks.Question]:
        block = Block(packed, path, window)
        for owner, at in blocks.split(block.keys % np.uint64(owners)):
            yield owner, {"steps": np.diff(block.keys[at], prepend=np.uint64(0)), "ids": block.first_ids[at]}

    blocks.answer(blocks.ask(known, n_blocks, ask_windows), owners, lambda asking, _: find_earlier(asking)).write.parquet(told)
    answers = spark.read.schema(blocks.TOLD).parquet(told).where("kind = 'answer'").select("block", "owner", "arrays")
    # Blocks too short for any window get no answer but are written out all the same.
    everything = answers.unionByName(known.select("block"), allowMissingColumns=True)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, rows in blocks.gathered(batches, "block"):
            block = Block(packed, path, window)
            kept = block.kept([one for one in rows if one["arrays"] is not None], owners)
            words = np.array(block.words.tobytes().split(b" "), object)
            stops = np.cumsum(block.lengths)
            for at in range(0, len(stops), 1000):
                texts, removed = [], []
                for start, stop in zip((stops - block.lengths)[at : at + 1000], stops[at : at + 1000]):
                    stay = kept[start:stop]
                    texts.append(b" ".join(words[block.tokens[start:stop][stay]].tolist()).decode())
                    removed.append(len(stay) - int(stay.sum()))
                yield pa.RecordBatch.from_arrays(
                    [block.ids[at : at + 1000], pa.array(block.lengths[at : at + 1000]), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    return (
        blocks.by_block(everything, n_blocks)
        .mapInArrow(cut, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("id", id_col)
    )
