"""Documents packed into blocks of integers.

Counting every n-gram or window of a corpus row by row would ship each of
them with all the overhead of a row.  Here a block of documents lies in one
file of packed arrays, and what travels between tasks are arrays of keys:
every block asks the partition that owns a key, which sees the keys of all
blocks at once and answers each block in the order of its question.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 16 << 20

Question = tuple[int, dict[str, np.ndarray]]


#: Marks packed arrays of sorted keys, of which only the steps are kept.
SORTED = b"+"


def steps(keys: np.ndarray) -> np.ndarray:
    """From each sorted 64-bit key to the next: the step of its upper half and, where that is 0, of its lower half."""
    upper, lower = np.diff(keys >> np.uint64(32), prepend=np.uint64(0)), keys & np.uint64(2**32 - 1)
    return upper << np.uint64(32) | np.where(upper == 0, np.diff(lower, prepend=np.uint64(0)), lower)


def keys_of(steps: np.ndarray) -> np.ndarray:
    """The keys that have these ``steps``."""
    upper, lower = steps >> np.uint64(32), steps & np.uint64(2**32 - 1)
    added = np.cumsum(lower)
    # What was added before a new upper half doesn't count; the sum never falls, so its maximum finds it.
    before = np.maximum.accumulate(np.where(upper > 0, added - lower, 0))
    return np.cumsum(upper) << np.uint64(32) | added - before


def pack(values: np.ndarray) -> bytes:
    """Compress an array, bytes of equal weight together and without the upper bytes that no number needs."""
    import zstandard

    values = np.ascontiguousarray(values)
    mark = values.dtype.char.encode()
    if values.dtype == np.uint64 and len(values) and (values[1:] >= values[:-1]).all():
        mark, values = SORTED, steps(values)
    width = values.itemsize
    if len(values) and values.dtype.kind in "iu" and values.min() >= 0:
        width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T
    return mark + bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    import zstandard

    in_order = data[:1] == SORTED
    kind = np.dtype(np.uint64 if in_order else data[:1].decode())
    planes = np.frombuffer(zstandard.decompress(data[2:]), np.uint8).reshape(data[1], -1)
    values = np.zeros((planes.shape[1], kind.itemsize), np.uint8)
    values[:, : data[1]] = planes.T
    values = values.view(kind).ravel()
    return keys_of(values) if in_order else values


def words(texts: pa.Array, *, lower: bool) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the words as positions in a dictionary, the number of words of
    each text, and the dictionary, which may hold an unused empty word.
    """
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = split.flatten().dictionary_encode()
    codes, offsets = encoded.indices.to_numpy(), split.offsets.to_numpy()
    full = codes != encoded.dictionary.index("").as_py()
    before = np.concatenate([[0], np.cumsum(full)])
    return codes[full].astype(np.int64), np.diff(before[offsets - offsets[0]]), encoded.dictionary


def hashes(dictionary: pa.Array) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(dictionary))


def write_blocks(
    docs: DataFrame, folder: str, make: Callable[[pa.RecordBatch], dict[str, np.ndarray]], *, id_col: str, text_col: str, extra: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents into files under ``folder``.

    ``make`` turns a batch of ``id``, ``text`` and ``extra`` into named
    arrays; the ids are stored beside them.  Returns ``block`` (the file) and
    ``n_docs`` and ``n_bytes``, which must be written to a table before use:
    a task that is run again makes new files.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            starts = np.unique(np.concatenate([[0], np.cumsum(sizes) // block_bytes]), return_index=True)[1]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                arrays = {name: pa.array([pack(values)]) for name, values in make(part).items()}
                ids = pa.ListArray.from_arrays([0, len(part)], part.column(0))
                row = pa.RecordBatch.from_pydict({"ids": ids, **arrays})
                path = f"{root}/{uuid.uuid4().hex}"
                with system.open_output_stream(path) as out, pa.ipc.new_stream(out, row.schema) as stream:
                    stream.write_batch(row)
                yield pa.RecordBatch.from_pylist([{"block": path, "n_docs": len(part), "n_bytes": int(sizes[start:stop].sum())}])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), extra.alias("extra"))
    return rows.mapInArrow(write, "block string, n_docs bigint, n_bytes bigint")


def read_block(folder: str, path: str) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """A block's document ids and its arrays."""
    system, _ = fs.FileSystem.from_uri(folder)
    with system.open_input_stream(path) as source, pa.ipc.open_stream(source) as stream:
        row = stream.read_next_batch()
    return row.column(0).flatten(), {name: unpack(row.column(name)[0].as_py()) for name in row.schema.names[1:]}


def gathered(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[dict]]]:
    """Rows that follow each other with the same key."""
    rows = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
    for value, group in groupby(rows, lambda row: row[key]):
        yield value, list(group)


ASKED = "owner int, block string, arrays map<string, binary>"
#: ``kind`` is "answer" for a block, or "table" for what the owner keeps, with ``sums`` to add up over owners.
TOLD = "kind string, owner int, block string, arrays map<string, binary>, sums array<double>"


def row(kind: str, owner: int, block: str | None, arrays: dict[str, np.ndarray], sums: np.ndarray | None = None) -> pa.RecordBatch:
    packed = [(name, pack(values)) for name, values in arrays.items()]
    columns = {
        "kind": pa.array([kind]), "owner": pa.array([owner], pa.int32()), "block": pa.array([block], pa.string()),
        "arrays": pa.array([packed], pa.map_(pa.string(), pa.binary())),
        "sums": pa.array([None if sums is None else [float(s) for s in sums]], pa.list_(pa.float64())),
    }
    return pa.RecordBatch.from_pydict(columns)


def by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """All rows of a block together; the number is given so that few small rows still make many tasks."""
    return rows.repartition(n_blocks, "block").sortWithinPartitions("block")


def ask(rows: DataFrame, n_blocks: int, question: Callable[[str, list[dict]], Iterable[Question]]) -> DataFrame:
    """Let every block put its questions.

    ``rows`` are what is known of the blocks so far, one or more rows each;
    ``question`` gets a block and its rows and yields (owner, arrays).
    """

    def questions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, known in gathered(batches, "block"):
            for owner, arrays in question(block, known):
                yield row("", owner, block, arrays).select(["owner", "block", "arrays"])

    return by_block(rows, n_blocks).mapInArrow(questions, ASKED)


Reply = tuple[list[dict[str, np.ndarray]], dict[str, np.ndarray], np.ndarray]


def answer(asked: DataFrame, owners: int, reply: Callable[[list[dict[str, np.ndarray]], int], Reply]) -> DataFrame:
    """Answer all blocks' questions, owner by owner.

    ``reply`` gets the arrays of every block that asks an owner, and the
    owner's number; it returns one answer for each block, what the owner
    keeps as its part of the table, and sums.
    """

    def answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, asking in gathered(batches, "owner"):
            told, table, sums = reply([{name: unpack(data) for name, data in one["arrays"]} for one in asking], owner)
            yield row("table", owner, None, table, sums)
            for one, arrays in zip(asking, told):
                yield row("answer", owner, one["block"], arrays)

    return asked.repartitionById(owners, "owner").sortWithinPartitions("owner").mapInArrow(answers, TOLD)


def split(owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions that go to each owner, in a fixed order."""
    # Numbers of 16 bits are sorted several times as fast.
    order = np.argsort(owners.astype(np.uint16) if owners.max(initial=0) < 2**16 else owners, kind="stable")
    found, starts = np.unique(owners[order], return_index=True)
    for owner, positions in zip(found.tolist(), np.split(order, starts[1:])):
        yield owner, positions
