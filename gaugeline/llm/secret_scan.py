"""Find credentials in texts, also where nothing around them says so.

Three plain rules find credentials by their surroundings or their spelling.
What they find is labelled by kind and teaches a probabilistic automaton for
each kind: states of the tree of all prefixes are merged where their
continuations don't differ significantly (Hoeffding's bound), so the automaton
also accepts strings that it never saw.  Another one learns from long words that
no rule finds.  Every such word is then scored by both, and it is reported where
it is at least as likely as nearly all labelled credentials of a kind, and
clearly likelier than an ordinary word.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that holds the credential, and its shortest length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in RULES)

#: Words that might be credentials.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Distinct strings that teach an automaton, and the longest that do.
SAMPLE, LONGEST = 1000, 200


class Automaton:
    """A probabilistic automaton inferred from strings.

    By state, ``steps`` maps a symbol to the next state and how often it was
    taken, ``ends`` counts strings that end there, and ``visits`` all that pass.
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.steps: list[dict[str, list[int]]] = [{}]
        self.ends, self.visits = [0], [0]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for text in strings:
            self.add(text)
        self.merge_states()

    def add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for symbol in text:
            step = self.steps[state].get(symbol)
            if step is None:
                step = self.steps[state][symbol] = [len(self.steps), 0]
                self.steps.append({})
                self.ends.append(0)
                self.visits.append(0)
            step[1] += 1
            state = step[0]
            self.visits[state] += 1
        self.ends[state] += 1

    def differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(self, state: int, other: int) -> bool:
        """Whether two states, and those that follow, continue alike; ``other`` is the root of a tree."""
        pairs = [(state, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if self.differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                after_a, after_b = self.steps[a].get(symbol), self.steps[b].get(symbol)
                if self.differ(after_a[1] if after_a else 0, n, after_b[1] if after_b else 0, m):
                    return False
                if after_a and after_b:
                    pairs.append((after_a[0], after_b[0]))
        return True

    def fold(self, state: int, other: int) -> None:
        """Add the tree below ``other`` to ``state``."""
        pairs = [(state, other)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (after, times) in self.steps[b].items():
                step = self.steps[a].get(symbol)
                if step is None:
                    self.steps[a][symbol] = [after, times]
                else:
                    step[1] += times
                    pairs.append((step[0], after))

    def merge_states(self) -> None:
        """Fold each state into the first settled one that it is compatible with; others settle, the busiest first."""
        settled = [0]
        while True:
            known = set(settled)
            open_ = [step for state in settled for step in self.steps[state].values() if step[0] not in known]
            if not open_:
                return self.keep(settled)
            step = max(open_, key=lambda s: self.visits[s[0]])
            other = step[0]
            match = next((state for state in settled if self.compatible(state, other)), None)
            if match is None:
                settled.append(other)
            else:
                step[0] = match
                self.fold(match, other)

    def keep(self, states: list[int]) -> None:
        """Forget all other states."""
        number = {state: k for k, state in enumerate(states)}
        self.steps = [{symbol: [number[after], times] for symbol, (after, times) in self.steps[state].items()} for state in states]
        self.ends, self.visits = [self.ends[s] for s in states], [self.visits[s] for s in states]

    def likelihood(self, text: str) -> float:
        """Mean log2 probability of the text's symbols and its end; minus infinity if the automaton can't spell it."""
        state, bits = 0, 0.0
        for symbol in text:
            step = self.steps[state].get(symbol)
            if step is None:
                return -math.inf
            bits += math.log2(step[1] / self.visits[state])
            state = step[0]
        return (bits + math.log2(self.ends[state] / self.visits[state])) / (len(text) + 1) if self.ends[state] else -math.inf


@dataclass(frozen=True)
class Formats:
    """Automata by kind with the least likelihood that counts, and the one of ordinary words."""

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton
    margin: float = 0.25

    def score(self, text: str) -> tuple[float, str] | None:
        """How many bits a symbol the text is likelier as a credential than as a word, and its kind; None if it isn't one."""
        likely = [(bits, kind) for kind, (a, least) in self.kinds.items() if (bits := a.likelihood(text)) >= least]
        if not likely:
            return None
        best, kind = max(likely)
        # An automaton that can't spell a text gives it less than any that can: the bits of one byte a symbol.
        gain = best - max(self.ordinary.likelihood(text), -8.0)
        return (gain, kind) if gain > self.margin else None


def sampled(values: DataFrame, sample: int) -> list[str]:
    """A fixed random choice of distinct values."""
    some = values.where(F.char_length("value") <= LONGEST).distinct().orderBy(F.xxhash64("value"), "value").limit(sample)
    return [row.value for row in some.collect()]


def learn_formats(labelled: DataFrame, ordinary: DataFrame, kinds: Sequence[str] = KINDS, *, sample: int = SAMPLE, missed: float = 0.01) -> Formats:
    """Automata for labelled credentials (``kind``, ``value``) and ordinary words (``value``).

    Each learns from at most ``sample`` distinct values of up to 200
    characters, the same ones in every run.  A kind without values is left out.
    ``missed`` is the share of its own values that a kind's threshold gives up.
    """
    found = {}
    for kind in kinds:
        values = sampled(labelled.where(F.col("kind") == kind).select("value"), sample)
        if values:
            automaton = Automaton(values)
            found[kind] = automaton, sorted(map(automaton.likelihood, values))[int(missed * len(values))]
    return Formats(found, Automaton(sampled(ordinary.select("value"), sample)))


SPAN = "struct<kind: string, start: int, end: int, value: string>"
ARROW_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()})


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """What the rules find, by start, then in the order of the rules: kind, start, end and the credential itself."""
    found = [
        (m.start(), order, (kind, m.start(), m.end(), m[group]))
        for order, (kind, pattern, group, shortest) in enumerate(RULES)
        for m in pattern.finditer(text)
        if len(m[group]) >= shortest
    ]
    return [span for *_, span in sorted(found)]


def spans(text: str | None) -> list[dict]:
    """What the rules find, and the long words beside it, which have no kind."""
    text = text or ""
    found = rule_spans(text)
    covered = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, end in covered[at : at + len(RULES)]):
            found.append((None, m.start(), m.end(), m[0]))
    return [dict(zip(("kind", "start", "end", "value"), span)) for span in found]


def scan_documents(docs: DataFrame, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text", formats: Formats | None = None) -> DataFrame:
    """Credentials in every text: ``id_col``, ``found`` and ``inferred``.

    Both are arrays of kind, start, end (exclusive, in code points) and value, by
    start: what the rules find, and long words that ``formats`` recognises.
    By default the formats are learned from the texts themselves.  Missing and
    empty texts have none.  Repeated rows are treated alike.  The spans of all
    texts are written to ``work_dir`` between the two steps.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([spans(t.as_py()) for t in texts], pa.list_(ARROW_SPAN))

    path = os.path.join(work_dir, "spans")
    docs.select(F.col(id_col), F.arrow_udf(scan, f"array<{SPAN}>")(F.col(text_col)).alias("spans")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    if formats is None:
        each = stored.select(F.inline("spans"))
        formats = learn_formats(each, each.where(F.col("kind").isNull()))

    def infer(found: pa.Array) -> pa.Array:
        named = [[span | {"kind": scored[1]} for span in one if span["kind"] is None and (scored := formats.score(span["value"]))] for one in found.to_pylist()]
        return pa.array(named, pa.list_(ARROW_SPAN))

    return stored.select(
        id_col,
        F.filter("spans", lambda s: s["kind"].isNotNull()).alias("found"),
        F.arrow_udf(infer, f"array<{SPAN}>")(F.col("spans")).alias("inferred"),
    )
