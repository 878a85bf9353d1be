"""Repairing the structure of conversations at the least cost.

A conversation should hold an optional system turn, then user and assistant turns
in alternation. Each turn becomes a symbol for its role and fault, and each symbol
a matrix: what it costs to get from one state of that grammar to another over the
turn, and the edits that do it. Matrices of neighbours multiply (a min-plus
product), and conversations share most of their stretches. So Re-Pair (N. J.
Larsson, A. Moffat, 1999) replaces the pairs of symbols that occur most over all
conversations of a batch by rules, and every rule's matrix is worked out once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.llm.batches import text_slices
from ctsentry.session import pickle_by_value

KEEP, REROLE, DELETE, INSERT = "KRDI"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states in which a conversation may end.
COMPLETE = (START, ASSISTANT)
#: Which turn may follow in each state, and the state after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_BLANKS = "\x20\x09\x0A\x0B\x0C\x0D"

#: Edits as a string, or as two such parts one after the other.
Rope = str | tuple
#: For each pair of states the cost and the edits, or nothing if there is no way.
Matrix = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> Iterator[str]:
    """The parts of a rope from left to right."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        else:
            waiting += [part[1], part[0]]


def earlier(one: Rope, other: Rope) -> bool:
    """Whether ``one`` comes before ``other`` in the order of characters."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:  # shared by both: nothing to compare
            continue
        if isinstance(a, str) and isinstance(b, str):
            size = min(len(a), len(b))
            if a[:size] != b[:size]:
                return a[:size] < b[:size]
            left += [a[size:]] if len(a) > size else []
            right += [b[size:]] if len(b) > size else []
            continue
        left += [a] if isinstance(a, str) else [a[1], a[0]]
        right += [b] if isinstance(b, str) else [b[1], b[0]]
    return bool(right) and not left


def better(one: tuple[int, Rope] | None, other: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper way; of two equally cheap ones that with the earlier edits."""
    if one is None or other[0] < one[0] or other[0] == one[0] and earlier(other[1], one[1]):
        return other
    return one


def product(left: Matrix, right: Matrix) -> Matrix:
    """The best ways over two neighbouring stretches.

    Two equally cheap lists of edits for one stretch never begin with one another,
    since the longer one would cost more. So the earliest parts make the earliest whole.
    """
    out: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        for middle, one in enumerate(left[start]):
            if one is None:
                continue
            for end, other in enumerate(right[middle]):
                if other is not None:
                    edits = (one[1], other[1]) if one[1] and other[1] else one[1] or other[1]
                    out[start][end] = better(out[start][end], (one[0] + other[0], edits))
    return out


def insertions() -> Matrix:
    """Getting from state to state by inserted turns alone."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, count = start, 0
        while out[start][state] is None:
            out[start][state] = (count * INSERT_COST, INSERT * count)
            state, count = NEXT[state][1], count + 1
    return out


def turn_matrix(symbol: str) -> Matrix:
    """What can be done with one turn, after any inserted ones.

    Symbols are ``x`` for a turn that must go, else the role's first letter (``o`` for
    other roles), as a capital if the text is cut off.
    """
    out: Matrix = [[None] * 4 for _ in range(4)]
    role, extra = symbol.lower(), TRUNCATED_COST if symbol.isupper() else 0
    for state in range(4):
        out[state][state] = (DELETE_COST, DELETE)
        if symbol == "x":
            continue
        wanted, after = NEXT[state]
        out[state][after] = ((KEEP_COST + extra, KEEP) if role == wanted
                             else (REROLE_COST + extra, REROLE))
        if state == START and role == "s":
            out[state][SYSTEM] = (KEEP_COST + extra, KEEP)
    return product(insertions(), out)


class Grammar:
    """Re-Pair rules over many sequences of symbols, with a matrix for each symbol and rule."""

    def __init__(self, sequences: list[str], least_uses: int = 8):
        names = sorted(set("".join(sequences)))
        self.matrices = [turn_matrix(name) for name in names]
        code = {name: i for i, name in enumerate(names)}
        self.bounds = np.cumsum([0, *[len(s) + 1 for s in sequences]])
        text = np.full(self.bounds[-1], -1, np.int64)  # -1 ends a sequence
        for start, sequence in zip(self.bounds, sequences):
            text[start:start + len(sequence)] = [code[c] for c in sequence]
        self.symbols = self._compress(text, least_uses)

    def _compress(self, text: np.ndarray, least_uses: int) -> np.ndarray:
        """``text`` with its most frequent pair replaced by a rule, again and again."""
        while len(text) > 1:
            inside = (text[:-1] >= 0) & (text[1:] >= 0)
            pairs = np.where(inside, text[:-1] * len(self.matrices) + text[1:], -1)
            found, uses = np.unique(pairs[inside], return_counts=True)
            if not len(found) or uses.max() < least_uses:
                break
            best = int(found[uses.argmax()])
            left, right = divmod(best, len(self.matrices))
            at = np.flatnonzero(pairs == best)
            if left == right:  # in a run of one symbol every second pair counts
                run = np.cumsum(np.diff(at, prepend=-2) != 1)
                starts = np.flatnonzero(np.diff(run, prepend=0))
                at = at[(np.arange(len(at)) - starts[run - 1]) % 2 == 0]
            text = text.copy()
            text[at] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
            text = np.delete(text, at + 1)
        return text

    def repairs(self) -> Iterator[tuple[int, str]]:
        """The least cost and the edits of each sequence, in order."""
        end = insertions()
        held: list[Matrix] = []
        for symbol in self.symbols.tolist():
            if symbol >= 0:
                held.append(self.matrices[symbol])
                continue
            while len(held) > 1:  # neighbours first, so that ropes stay shallow
                held = [product(*held[i:i + 2]) if i + 1 < len(held) else held[i]
                        for i in range(0, len(held), 2)]
            whole = product(held[0], end) if held else end
            held, best = [], None
            for state in COMPLETE:
                if whole[START][state] is not None:
                    best = better(best, whole[START][state])
            yield best[0], "".join(letters(best[1]))


def symbols(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """The symbols of a conversation's turns (role, text) and how often each fault comes first."""
    seen: set[tuple[str, str]] = set()
    found, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not _VISIBLE.search(text):
            fault, symbol = "blank", "x"
        elif turn in seen:
            fault, symbol = "duplicate", "x"
        elif text.rstrip(_BLANKS)[-1] not in ".!?":
            fault, symbol = "truncated", symbol.upper()
        else:
            fault = None
        if fault:
            faults[fault] += 1
        seen.add(turn)
        found.append(symbol)
    return "".join(found), faults


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after ``edits``; inserted turns have empty texts."""
    out: list[tuple[str, str]] = []
    state, rest = START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        wanted, after = NEXT[state]
        if edit == KEEP:
            state = SYSTEM if role[:1] == "s" else after
        else:
            role, state = ROLES[wanted], after
        out.append((role, text))
    return out


REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string, repaired array<struct<role:string,text:string>>")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken by ``turn``, nulls first, then role and text. A null role or text
    counts as one space. Blank turns and repeats of an earlier turn are always
    deleted; ``truncated`` texts end without a full stop, question or exclamation mark.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    one another. ``audit`` has a letter for each edit: keep, rerole, delete, insert; of
    equally cheap repairs the alphabetically first is taken. Other columns are left
    out, a null ``conv_id`` is a conversation of its own, and an empty table gives no rows.
    """
    known = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = known.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "turns"):
                yield repaired(part)

    def repaired(part: pa.RecordBatch) -> pa.RecordBatch:
        every = part.column("turns").to_pylist()
        talks = [[(t["role"], t["text"]) for t in turns] for turns in every]
        coded = [symbols(talk) for talk in talks]
        distinct = {sequence: i for i, sequence in enumerate(dict.fromkeys(s for s, _ in coded))}
        repairs = list(Grammar(list(distinct)).repairs())
        rows = []
        for turns, talk, (sequence, faults) in zip(every, talks, coded):
            cost, edits = repairs[distinct[sequence]]
            numbers = {t["turn"] for t in turns} - {None}
            initials = [role[:1] for role, _ in talk]
            rows.append((max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                         *faults.values(),
                         sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                         cost, edits,
                         [{"role": r, "text": t} for r, t in apply_edits(talk, edits)]))
        kinds = [pa.int64()] * 6 + [pa.string(), _TURNS]
        return pa.RecordBatch.from_arrays(
            [part.column("conv_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
            names=[c.split()[0] for c in REPAIRED.split(", ")])

    pickle_by_value(__name__, "ctsentry.llm.batches")
    return whole.mapInArrow(run, REPAIRED)
