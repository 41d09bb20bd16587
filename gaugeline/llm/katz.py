"""An n-gram language model with Katz backoff, trained and applied in one go.

A word seen after a history gets its Good-Turing discounted share of that
history's count.  What discounting sets free goes to the words never seen
there, in proportion to their probability after the history without its first
word, and so on down to single words; dividing by the mass of exactly those
words makes each history's probabilities add up to one.

Counts are kept in tables dealt out by word and by history.  Frequent
histories are dealt out over several owners.  Documents ask the owners for
the counts of their own words and n-grams, order by order, and work out each
token's probability from the answers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import blocks

END, START = 0, 1
#: Stand-ins for the hashes of the two marks around a text.
MARKS = np.array([2**64 - 1, 2**64 - 2], np.uint64)
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Added to every word's count, so that a word never seen has a probability.
ADDED = 0.1
#: Count that every history sets aside for new words on top of discounts.
ASIDE = 0.5
#: Bytes of text whose distinct keys one owner holds.
OWNER_BYTES = 12 << 20
#: Bytes of text in a block, whose n-grams of two orders stand in memory together.
BLOCK_BYTES = 8 << 20
NO_WORD = 2**32 - 1


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 1 to k, from how many n-grams occur 1 to k + 1 times.

    A group of copies gives all its n-grams the same count, which puts bumps
    into these numbers.  As in Simple Good-Turing a straight line is laid
    through their logarithms, each number first being spread over the empty
    counts around it.  Any line steeper than -1 gives factors between 0 and 1;
    where the numbers fall more slowly or there is only one, half a count is
    taken off instead.
    """
    k = len(seen) - 1
    r = np.arange(1, k + 1)
    found = np.flatnonzero(seen) + 1
    if len(found) > 1:
        before = np.concatenate([[0], found[:-1]])
        after = np.concatenate([found[1:], [2 * found[-1] - found[-2]]])
        slope = np.polyfit(np.log(found), np.log(2 * seen[found - 1] / (after - before)), 1)[0]
        if slope < -1:
            common = (k + 1) ** (slope + 1)
            return ((1 + 1 / r) ** (slope + 1) - common) / (1 - common)
    return (r - 0.5) / r


@dataclass(frozen=True)
class Totals:
    """What training adds up to: tokens, distinct words, and the discount factors of each order from 2."""

    tokens: float
    distinct: float
    factors: tuple[np.ndarray, ...] = ()

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; all unknown words share one class."""
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def share(self, order: int, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Discounted probability of n-grams with these counts, their histories having those."""
        return np.concatenate([[0], self.factors[order - 2], [1]])[counts.clip(max=DISCOUNTED + 1)] * counts / (totals + ASIDE)


def pack_documents(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Word codes with an end mark after each text; the extra column says which texts to learn from."""
    codes, lengths, dictionary = blocks.words(batch.column(1), lower=True)
    ends = np.cumsum(lengths + 1) - 1
    tokens = np.full(len(codes) + len(lengths), END, np.int64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = codes + 2
    return {
        "tokens": tokens.astype(np.uint32), "lengths": lengths + 1, "hashes": np.concatenate([MARKS, blocks.hashes(dictionary)]),
        "learn": batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8),
    }


class Block:
    """One block's tokens, and the corpus counts of its words."""

    def __init__(self, folder: str, path: str):
        self.ids, packed = blocks.read_block(folder, path)
        self.hashes, self.lengths = packed["hashes"], packed["lengths"]
        self.tokens = packed["tokens"].astype(np.int64)
        self.learn = np.repeat(packed["learn"], self.lengths)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens, self.learn, len(self.hashes)).astype(np.int64)

    def words_of(self, owners: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each owner its words, by hash: sorted hashes pack better."""
        for owner, at in blocks.split(self.hashes % np.uint64(owners)):
            yield owner, at[np.argsort(self.hashes[at], kind="stable")]

    def know_words(self, told: list[dict], owners: int) -> None:
        """Take in the corpus counts and numbers of the block's words."""
        self.counts, self.numbers = np.zeros((2, len(self.hashes)), np.int64)
        answers = {one["owner"]: dict(one["arrays"]) for one in told}
        for owner, at in self.words_of(owners):
            self.counts[at] = blocks.unpack(answers[owner]["counts"])
            self.numbers[at] = blocks.unpack(answers[owner]["numbers"])
        # A text's start comes before as many words as there are ends.
        self.counts[START] = self.counts[END]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with their bits spread evenly."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class Grams:
    """A block's distinct n-grams of one order.

    ``at`` are the tokens that have a history this long, the text's start
    being its first word, and ``gram`` the n-gram that ends at each of them.
    """

    def __init__(self, block: Block, shorter: Grams | None = None):
        self.block, words = block, len(block.hashes)
        starts = np.cumsum(block.lengths) - block.lengths
        if shorter is None:
            self.order, self.at = 2, np.arange(len(block.tokens))
            before = np.empty_like(block.tokens)
            before[1:] = block.tokens[:-1]
            before[starts] = START
            self.totals, self.keys = block.counts, block.numbers.astype(np.uint64)
        else:
            self.order = shorter.order + 1
            place = self.at = shorter.at[shorter.at - np.repeat(starts, block.lengths)[shorter.at] >= shorter.order - 1]
            ending = np.zeros(len(block.tokens), np.int64)
            ending[shorter.at] = shorter.gram
            before = ending[place - 1]
            self.totals = shorter.counts
            # The last word stands first in a key, so histories that share it lie together.
            self.last = shorter.word
            first, word = shorter.keys[shorter.history], block.numbers[shorter.word].astype(np.uint64)
            self.keys = (first if shorter.order == 2 else mixed(first)) ^ word << np.uint64(32)
        found, self.gram = np.unique(before * words + block.tokens[self.at], return_inverse=True)
        self.learned = np.bincount(self.gram, block.learn[self.at], len(found)).astype(np.int64)
        self.history, self.word = np.divmod(found, words)
        # Owners work out the probabilities after the shorter history from counts, which pack better.
        if shorter is None:
            self.lower, self.below = None, {"count": block.counts[self.word]}
        else:
            of = np.empty(len(found), np.int64)
            of[self.gram] = ending[self.at]
            self.lower = shorter.probability[of]
            self.below = {"count": shorter.counts[of], "total": shorter.totals[shorter.history[of]]}

    def dealt(self, owners: int, tokens: float) -> np.ndarray:
        """The first owner of each history.

        Histories that end in the same word go to one owner, or to several in a
        row if the word is frequent.  Sorted keys that lie close together pack
        much better than ones dealt out at random.
        """
        if self.order == 2:
            return (self.keys % np.uint64(owners)).astype(np.int64)
        spread = np.minimum(1 + (16 * self.block.counts[self.last] * owners // max(int(tokens), 1)), owners)
        return self.block.numbers[self.last] % owners + (mixed(self.keys) % spread.astype(np.uint64)).astype(np.int64)

    def questions(self, owners: int, tokens: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each owner: histories, words and positions of the n-grams it is asked for.

        A history with many tokens is dealt out by word.  All its owners are
        asked about it, at position -1 and without a word, as each knows only
        a part of what follows it.
        """
        numbers = self.block.numbers
        spread = np.minimum(1 + (4 * self.totals * owners // max(int(tokens), 1)), owners)
        wide = np.unique(self.history[spread[self.history] > 1])
        times = spread[wide]
        share = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        history = np.concatenate([self.history, np.repeat(wide, times)])
        word = np.concatenate([self.word, np.full(len(share), -1)])
        share = np.concatenate([numbers[self.word] % spread[self.history], share])
        position = np.where(word < 0, -1, np.arange(len(word)))
        # By history's key, then by word, both in one number; sorting all together is faster than owner by owner.
        place = np.empty(len(self.keys), np.int64)
        place[np.argsort(self.keys, kind="stable")] = np.arange(len(self.keys))
        order = np.argsort(place[history] << 32 | np.where(word < 0, NO_WORD, numbers[word]))
        owner_of = (self.dealt(owners, tokens)[history] + share) % owners
        for owner, at in blocks.split(owner_of[order]):
            at = order[at]
            yield owner, history[at], word[at], position[at]

    def asked(self, owners: int, tokens: float) -> Iterator[blocks.Question]:
        """The questions as they travel: corpus-wide keys instead of places in the block, and the counts below each n-gram."""
        for owner, history, word, position in self.questions(owners, tokens):
            none = position < 0
            numbers = np.where(none, NO_WORD, self.block.numbers[word]).astype(np.uint64)
            below = {name: np.where(none, 0, values[position]) for name, values in self.below.items()}
            if self.order == 2:
                # Below a pair is its word alone, whose count is sent once for all its pairs.
                below["count"] = below["count"][np.unique(numbers, return_index=True)[1]]
            yield owner, {"history": self.keys[history], "word": numbers, "learned": np.where(none, 0, self.learned[position]), **below}

    def know(self, told: list[dict], owners: int, totals: Totals) -> None:
        """Take in the corpus counts of the n-grams and work out their probabilities."""
        answers = {one["owner"]: one["arrays"] for one in told}
        counts = np.zeros(len(self.word), np.int64)
        follow = np.zeros((DISCOUNTED + 2, len(self.totals)))
        for owner, history, _, position in self.questions(owners, totals.tokens):
            answer = {name: blocks.unpack(data) for name, data in answers[owner]}
            counts[position[position >= 0]] = answer["counts"][position >= 0]
            # Keys order the answers, as they did the question.
            new = history[answer["counts"] == 0]
            new = new[np.unique(self.keys[new], return_index=True)[1]]
            for k in range(DISCOUNTED + 2):
                follow[k, new] += answer[f"follow{k}"]

        discount = totals.factors[self.order - 2]
        tokens = self.totals + ASIDE
        shares = totals.share(self.order, counts, self.totals[self.history])
        kept = (discount * np.arange(1, DISCOUNTED + 1)) @ follow[:DISCOUNTED] + follow[DISCOUNTED]
        backoff = (tokens - kept) / tokens / (1 - follow[-1])
        lower = totals.unigram(self.below["count"]) if self.lower is None else self.lower
        self.counts, self.probability = counts, np.where(counts > 0, shares, backoff[self.history] * lower)


def count_words(asking: list[dict[str, np.ndarray]], owner: int, owners: int):
    """Corpus counts of words, and numbers that are small for frequent words."""
    found, place = np.unique(np.concatenate([one["hashes"] for one in asking]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([one["counts"] for one in asking]), len(found)).astype(np.int64)
    numbers = np.empty_like(counts)
    numbers[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * owners + owner
    if numbers.max(initial=0) >= NO_WORD:
        raise OverflowError("more distinct words than 32 bits can number")
    places = np.split(place, np.cumsum([len(one["hashes"]) for one in asking])[:-1])
    known = counts > 0
    table = {"hashes": found[known], "numbers": numbers[known], "counts": counts[known]}
    return [{"counts": counts[at], "numbers": numbers[at]} for at in places], table, np.array([counts.sum(), known.sum()])


def count_pairs(asking: list[dict[str, np.ndarray]], probability: Callable[..., np.ndarray]):
    """``count_grams`` for pairs, which come with one count for each distinct word."""
    each = [one | {"count": one["count"][np.unique(one["word"], return_inverse=True)[1]]} for one in asking]
    return count_grams(each, probability)


def count_grams(asking: list[dict[str, np.ndarray]], probability: Callable[..., np.ndarray]):
    """Corpus counts of n-grams, and what follows each history altogether.

    Every asking block learns about the histories of which it has an n-gram
    that was never seen: how many following words have each discounted count,
    the tokens of the others, and the ``probability`` of all of them after
    the shorter history, worked out from the counts there.
    """
    together = {name: np.concatenate([one[name] for one in asking]) for name in asking[0]}
    histories, of = np.unique(together.pop("history"), return_inverse=True)
    grams, place = np.unique(of.astype(np.uint64) << np.uint64(32) | together.pop("word"), return_inverse=True)
    counts = np.bincount(place, together.pop("learned"), len(grams)).astype(np.int64)
    lower = np.zeros(len(grams))
    lower[place] = probability(*together.values())
    of = (grams >> np.uint64(32)).astype(np.int64)
    seen = counts > 0
    total = lambda weights: np.bincount(of[seen], weights[seen], len(histories))
    follow = [total((counts == r).astype(float)) for r in range(1, DISCOUNTED + 1)]
    follow += [total(np.where(counts > DISCOUNTED, counts, 0).astype(float)), total(lower)]
    told = []
    for at, one in zip(np.split(place, np.cumsum([len(one["word"]) for one in asking])[:-1]), asking):
        row = np.searchsorted(histories, np.unique(one["history"][counts[at] == 0]))
        told.append({"counts": counts[at]} | {f"follow{k}": values[row] for k, values in enumerate(follow)})
    table = {"history": histories[of[seen]], "word": (grams[seen] & np.uint64(NO_WORD)).astype(np.uint32), "counts": counts[seen]}
    return told, table, np.bincount(counts[seen].clip(max=DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]


def score(docs: DataFrame, learn: Column, folder: str, *, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where ``learn`` is true and score all of them.

    ``order``, 2 or more, is the length of the longest n-grams: each token is
    judged by up to ``order - 1`` tokens before it.

    A-Z is lower-cased; tokens are words between ASCII white space and one
    end per text.  Returns one row per input row: the id, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed unigrams) and ``score`` (by the model).
    Missing texts count as empty, a missing ``learn`` as false; with nothing
    to learn from, every token is unknown and all words are equally likely.

    ``folder``, which all executors must reach, receives the packed texts
    and the model's tables ``words``, ``grams2``, ``grams3`` and so on.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    packed, listed, told_words = (os.path.join(folder, name) for name in ("blocks", "listed", "words"))

    blocks.write_blocks(
        docs, packed, pack_documents, id_col=id_col, text_col=text_col, extra=F.coalesce(learn, F.lit(False)), block_bytes=BLOCK_BYTES,
    ).write.parquet(listed)
    known = spark.read.parquet(listed)
    n_blocks, n_bytes = known.agg(F.greatest(F.count("*"), F.lit(1)), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    owners = n_bytes // OWNER_BYTES + 1

    def ask_words(path: str, _: list[dict]) -> Iterable[blocks.Question]:
        block = Block(packed, path)
        counts = block.word_counts()
        for owner, at in block.words_of(owners):
            yield owner, {"hashes": block.hashes[at], "counts": counts[at]}

    blocks.answer(blocks.ask(known, n_blocks, ask_words), owners, lambda asking, owner: count_words(asking, owner, owners)).write.partitionBy("kind").parquet(told_words)
    words = spark.read.schema(blocks.TOLD).parquet(told_words)
    sums = words.where("kind = 'table'").agg(F.sum(F.col("sums")[0]), F.sum(F.col("sums")[1])).first()
    totals = Totals(sums[0] or 0.0, sums[1] or 0.0)

    def known_grams(path: str, told: list[dict], totals: Totals) -> Iterator[Grams]:
        """The block's n-grams from order 2 to the last that was told of, and those of the next order."""
        block = Block(packed, path)
        block.know_words([one for one in told if one["n"] == 1], owners)
        grams = Grams(block)
        yield grams
        for n in range(2, len(totals.factors) + 2):
            grams.know([one for one in told if one["n"] == n], owners, totals)
            if n < order:
                grams = Grams(block, grams)
                yield grams

    def ask_grams(totals: Totals) -> Callable[[str, list[dict]], Iterable[blocks.Question]]:
        def ask(path: str, told: list[dict]) -> Iterable[blocks.Question]:
            for grams in known_grams(path, told, totals):
                pass  # only the last are asked about; earlier ones needn't stay in memory
            yield from grams.asked(owners, totals.tokens)

        return ask

    def count(totals: Totals, n: int) -> Callable:
        if n == 2:
            return lambda asking, _: count_pairs(asking, totals.unigram)
        return lambda asking, _: count_grams(asking, partial(totals.share, n - 1))

    answers = words.where("kind = 'answer'").withColumn("n", F.lit(1))
    for n in range(2, order + 1):
        told_grams = os.path.join(folder, f"grams{n}")
        blocks.answer(blocks.ask(answers, n_blocks, ask_grams(totals)), owners, count(totals, n)).write.partitionBy("kind").parquet(told_grams)
        grams = spark.read.schema(blocks.TOLD).parquet(told_grams)
        seen = grams.where("kind = 'table'").agg(*[F.sum(F.col("sums")[k]) for k in range(DISCOUNTED + 1)]).first()
        totals = replace(totals, factors=(*totals.factors, discounts(np.array([x or 0 for x in seen], float))))
        answers = answers.union(grams.where("kind = 'answer'").withColumn("n", F.lit(n)))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, told in blocks.gathered(batches, "block"):
            by_token = None
            for grams in known_grams(path, told, totals):
                if by_token is not None:
                    by_token[shorter.at] = shorter.probability[shorter.gram]
                else:
                    by_token = np.empty(len(grams.block.tokens))
                shorter = grams
            by_token[shorter.at] = shorter.probability[shorter.gram]
            by_token, block = np.log10(by_token), shorter.block
            starts = np.cumsum(block.lengths) - block.lengths
            by_text = lambda values: pa.array(np.add.reduceat(values, starts))
            seen_before = block.counts[block.tokens]
            yield pa.RecordBatch.from_arrays(
                [
                    block.ids, pa.array(block.lengths), by_text((seen_before > 0).astype(np.int64)),
                    pa.array(np.full(len(starts), int(totals.tokens))),
                    by_text(np.log10(totals.unigram(seen_before))), by_text(by_token),
                ],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return (
        blocks.by_block(answers, n_blocks)
        .mapInArrow(scores, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
        .withColumnRenamed("id", id_col)
    )
