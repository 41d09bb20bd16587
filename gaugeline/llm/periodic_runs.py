"""Find passages that repeat one phrase over and over.

A run is a stretch of words in which the words ``period`` apart are the same,
and which neither neighbour prolongs.  Runs of at least four periods come from
stuck generators, copied menus and templates filled in a loop.

Every run has a Lyndon word of one period that is the longest one starting at
its place, in the given or in the reversed order of words.  So two candidates
a place are enough.  Each is prolonged to the right and to the left by the
longest common extension of two places: the depth of two leaves' common
ancestor in a suffix tree of the text, and of the text read backwards.

In such a run every three words in a row occur three times or more.  Trees are
built of the stretches where that holds; the rest of a text can't hold a run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import blocks

MIN_PERIODS = 4
MIN_WORDS = 6

#: Words in one pair of trees; a longer stretch has trees of its own.
TREE_WORDS = 1 << 16


def suffix_tree(text: Sequence[int]) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of a text whose last symbol occurs once.

    Returns, by node, the children by first symbol, where the edge into the
    node starts and how long it is, and the suffix that a leaf stands for (-1
    for inner nodes).
    """
    size = len(text)
    children: list[dict[int, int]] = [{}]
    start, length, suffix, link = [0], [0], [-1], [0]
    node = depth = waiting = 0  # the longest suffix that isn't a leaf yet: its node, symbols below it, and how many wait
    for end, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            first = text[end - depth]
            child = children[node].get(first)
            if child is None:
                children[node][first] = len(start)
                if unlinked:
                    link[unlinked] = node
                unlinked = 0
            else:
                if depth >= length[child]:
                    depth -= length[child]
                    node = child
                    continue
                begin = start[child]
                if text[begin + depth] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    depth += 1
                    break
                split = len(start)
                children[node][first] = split
                children.append({text[begin + depth]: child, symbol: split + 1})
                start.append(begin)
                length.append(depth)
                suffix.append(-1)
                link.append(0)
                start[child] = begin + depth
                length[child] -= depth
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            children.append({})
            start.append(end)
            length.append(size - end)
            suffix.append(end - waiting + 1)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
    return children, start, length, suffix


def leaf_tour(tree: tuple, order: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in an Euler tour that visits children by ``order`` of their first symbol.

    Returns each suffix's place in the tour and, by place, the depth of the
    branch between a leaf and the one before it.
    """
    children, _, length, suffix = tree
    leaves, branches = [], []
    stack = [(0, 0, 0)]
    while stack:
        node, above, branch = stack.pop()
        if suffix[node] >= 0:
            leaves.append(suffix[node])
            branches.append(branch)
            continue
        depth = above + length[node]
        below = children[node]
        symbols = sorted(below, key=order.__getitem__, reverse=True)
        first = symbols.pop()
        stack += [(below[s], depth, depth) for s in symbols]
        stack.append((below[first], depth, branch))
    place = np.empty(len(leaves), np.int64)
    place[leaves] = np.arange(len(leaves))
    return place, np.array(branches)


def smallest_between(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of ``values[left + 1 : right + 1]`` for each pair, left being below right.

    Two overlapping powers of two cover a range, so a pair takes constant
    time; one power's minima are kept at a time.
    """
    found = np.empty(len(left), values.dtype)
    level = np.frexp((right - left).astype(float))[1] - 1
    for k in range(level.max(initial=-1) + 1):
        at = np.flatnonzero(level == k)
        found[at] = np.minimum(values[left[at] + 1], values[right[at] + 1 - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return found


def extensions(tour: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are the same from places ``a`` and ``b`` on."""
    place, branches = tour
    a, b = place[a], place[b]
    return smallest_between(branches, np.minimum(a, b), np.maximum(a, b))


def next_smaller(place: np.ndarray) -> np.ndarray:
    """For each suffix the next one to its right that comes before it in the tour."""
    found, open_ = np.empty(len(place), np.int64), []
    for at, value in enumerate(place.tolist()):
        while open_ and open_[-1][1] > value:
            found[open_.pop()[0]] = at
        open_.append((at, value))
    found[[at for at, _ in open_]] = len(place)
    return found


def runs(texts: Sequence[np.ndarray], min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in texts given as word numbers from 0: rows of text, start, length and period, in this order."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    words = max((int(t.max(initial=-1)) for t in texts), default=-1) + 1
    # A symbol of its own ends each text.  It comes before all words, so an end makes a suffix the smaller one.
    joined = np.concatenate([part for k, t in enumerate(texts) for part in (t, [words + k])])
    symbols, joined = np.unique(joined, return_inverse=True)
    last, n, enders = len(joined) - 1, len(symbols), len(texts)
    forwards = [*range(enders, n), *range(enders)]
    backwards = [*range(n, enders, -1), *range(enders)]
    tree = suffix_tree(joined.tolist())
    ahead = leaf_tour(tree, forwards)
    behind = leaf_tour(suffix_tree([*joined[:-1][::-1].tolist(), n]), range(n + 1))

    found = []
    for place in (ahead[0], leaf_tour(tree, backwards)[0]):
        begin, follow = np.arange(last), next_smaller(place)[:last]
        inside = (joined[begin] < n - enders) & (joined[np.minimum(follow, last)] < n - enders)
        begin, follow = begin[inside], follow[inside]
        right = extensions(ahead, begin, follow)
        left = np.zeros_like(right)
        inner = begin > 0
        left[inner] = extensions(behind, last - begin[inner], last - follow[inner])
        period = follow - begin
        length = left + period + right
        long = (length >= min_periods * period) & (length >= min_words)
        found.append(np.stack([begin - left, length, period], axis=1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    text = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= (ends - sizes)[text]
    found = np.column_stack([text, found])
    return found[np.lexsort((found[:, 3], found[:, 1], text))]


def repetitive_stretches(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches in which every three words in a row occur three times in their text.

    Threes are counted by hash.  Two that share one can only add a stretch,
    never hide one.
    """
    if len(codes) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    word = codes.astype(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    key = ((text[2:] * odd + word[:-2]) * odd + word[1:-1]) * odd + word[2:]
    slots = len(key).bit_length() + 2
    key = ((key ^ (key >> np.uint64(29))) * odd >> np.uint64(64 - slots)).astype(np.int64)
    often = (np.bincount(key)[key] >= 3) & (text[2:] == text[:-2])
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2] + 2
    # Neighbouring texts' stretches can touch, but a three never lies in both.
    long = ends - starts >= MIN_WORDS
    return starts[long], ends[long]


def batches(starts: np.ndarray, ends: np.ndarray) -> Iterator[slice]:
    """Stretches that go into one pair of trees."""
    groups = np.cumsum(ends - starts) // TREE_WORDS
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(starts)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield slice(a, b)


RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def collapse(texts: pa.Array) -> pa.StructArray:
    """The runs of each text, and its words without those that only repeat a run's first period."""
    codes, counts, dictionary = blocks.words(texts, lower=False)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    starts, ends = repetitive_stretches(codes, counts)
    found = [np.zeros((0, 3), np.int64)]
    for group in batches(starts, ends):
        rows = runs([codes[a:b] for a, b in zip(starts[group], ends[group])])
        rows[:, 1] += starts[group][rows[:, 0]]
        found.append(rows[:, 1:])
    start, length, period = np.concatenate(found).T
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    keep = np.cumsum(repeated[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]

    text = np.searchsorted(offsets, start, side="right") - 1
    order = np.lexsort((period, start))
    fields = [pa.array(v[order]) for v in (start - offsets[text], length, period)]
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))])
    listed = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    words = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), dictionary.take(pa.array(codes[keep])))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), listed, pc.binary_join(words, " ")], ["n_words", "runs", "collapsed"])


def collapse_slices(texts: pa.Array) -> pa.Array:
    """``collapse`` over a few megabytes of text at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // blocks.BLOCK_BYTES)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([collapse(texts.slice(a, b - a)) for a, b in zip(edges, edges[1:])])


def find_runs(docs: DataFrame, *, text_col: str = "text", result_col: str = "periodic") -> DataFrame:
    """The table with each text's number of words, its runs and its collapsed text, as one struct column.

    ``result_col`` takes the place of a column of that name.  Missing, empty
    and blank texts have no words, no runs and an empty collapsed text.
    Repeated rows are treated alike.  Memory grows with the longest stretch
    of one text that repeats itself, by about a kilobyte a word.
    """
    return docs.withColumn(result_col, F.arrow_udf(collapse_slices, RESULT)(F.col(text_col)))


def strongest(runs_: Column) -> Column:
    """The run with the most periods; of equals the first, then the one with the shortest period."""

    def compare(a: Column, b: Column) -> Column:
        before = lambda x, y: F.when(x < y, F.lit(-1)).when(x > y, F.lit(1))
        return F.coalesce(
            before(b["length"] * a["period"], a["length"] * b["period"]),
            before(a["start"], b["start"]),
            before(a["period"], b["period"]),
            F.lit(0),
        )

    return F.get(F.array_sort(runs_, compare), F.lit(0))
