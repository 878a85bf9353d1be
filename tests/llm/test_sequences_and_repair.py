"""Best-fit packing and conversation repair against brute-force versions."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ctsentry.llm import best_fit, repair
from ctsentry.llm.bpe import read_tokenizer

DOCUMENTS = "doc_id long, text string, source string"


def fewest(items, capacity):
    """The least number of bins, by trying every order in which items fill them."""
    best = [(99, 0)] * (1 << len(items))
    best[0] = (0, capacity)
    for chosen in range(1, 1 << len(items)):
        for i, size in enumerate(items):
            if chosen >> i & 1:
                bins, used = best[chosen ^ 1 << i]
                best[chosen] = min(best[chosen], (bins, used + size) if used + size <= capacity
                                   else (bins + 1, size))
    return best[-1][0]


def filled(plan, items):
    """The documents of every sequence as (offset, length)."""
    sequences = defaultdict(list)
    for size, n in Counter(items).items():
        slots = sorted(s for s in plan.slots if s[0] == size)
        for number in range(n):
            _, first, together, sequence, offset = [s for s in slots if s[1] <= number][-1]
            more, nth = divmod(number - first, together)
            sequences[sequence + more].append((offset + nth * size, size))
    return sequences


def test_a_plan_is_gapless_and_close_to_the_fewest_sequences():
    made = random.Random(1)
    extra = 0
    for _ in range(300):
        capacity = made.choice([7, 10, 20, 50])
        items = [made.randint(1, capacity) for _ in range(made.randint(1, 10))]
        plan = best_fit.Plan(Counter(items), capacity)
        sequences = filled(plan, items)
        assert len(sequences) == plan.sequences
        for rows in sequences.values():
            at = 0
            for offset, size in sorted(rows):
                assert offset == at
                at += size
            assert at <= capacity
        extra += plan.sequences - fewest(items, capacity)
    assert extra <= 1


def test_fixed_sets_leave_the_rest_as_good_as_before(monkeypatch):
    made = random.Random(2)
    monkeypatch.setattr(best_fit.Plan, "best_fit", lambda self: None)
    for _ in range(300):
        capacity = made.choice([9, 15, 30])
        items = [made.randint(1, capacity) for _ in range(made.randint(1, 10))]
        plan = best_fit.Plan(Counter(items), capacity)
        rest = [size for size, n in plan.left.items() for _ in range(n)]
        assert plan.fixed + (fewest(rest, capacity) if rest else 0) == fewest(items, capacity)


# Made-up texts: odd characters, special tokens, newer letters, white space of all kinds.
TEXTS = [None, "", "one two", "one two", "A<|endoftext|>b ᲉꟋ x́  \x1c 12's",
         "word " * 500, "x" * 3000, "\t\n 　"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer(spark)


def test_every_token_lies_in_one_piece(spark, tokenizer):
    rows = [(i, text, "a") for i, text in enumerate(TEXTS)] + [(None, "one", "b"), (3, "one", "b")]
    packed = best_fit.pack_best_fit(spark.createDataFrame(rows, DOCUMENTS).repartition(3),
                                    tokenizer, 64).collect()
    library = Tokenizer.from_str(tokenizer)
    wanted = Counter()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            wanted[doc_id, piece, start, tuple(ids[start:start + 64])] += 1
    assert wanted == Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.tokens, "<u4")))
                             for r in packed)
    places = defaultdict(list)
    for r in packed:
        assert r.length == len(r.tokens) // 4
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [0, *itertools.accumulate(n for _, n in found)][:-1]
        assert sum(n for _, n in found) <= 64


def test_packing_nothing(spark, tokenizer):
    assert best_fit.pack_best_fit(spark.createDataFrame([], DOCUMENTS), tokenizer).count() == 0


def cheapest(turns):
    """All edits of a conversation tried out: the least cost and the first edits with it."""
    def put(found, roles, cost, edits):
        if re.fullmatch("s?(ua)*u?", roles):
            found[roles] = min(found.get(roles, (99, "")), (cost, edits))

    ways = {"": (0, "")}  # roles so far -> (cost, edits)
    for kind in [*repair.symbols(turns)[0], None]:
        for _ in range(3):  # up to three inserted turns before each one and at the end
            for roles, (cost, edits) in list(ways.items()):
                for role in "ua":
                    put(ways, roles + role, cost + 3, edits + "I")
        if kind is None:
            break
        before, ways = ways, {}
        for roles, (cost, edits) in before.items():
            put(ways, roles, cost + 4, edits + "D")
            if kind != "x":
                extra = 3 if kind.isupper() else 0
                put(ways, roles + kind.lower(), cost + extra, edits + "K")
                for role in "ua":
                    put(ways, roles + role, cost + 3 + extra, edits + "R")
    return min(way for roles, way in ways.items() if roles == "" or roles[-1] == "a")


def made_up_turns(made):
    # Made-up turns with every fault.
    return [(made.choice(["system", "user", "assistant", "tool", "user", "assistant"]),
             made.choice(["Yes.", "No!", "Well", " \n", f"{made.random()}?", f"{made.random()}."]))
            for _ in range(made.randint(0, 5))]


def test_repairs_are_the_cheapest_and_first(spark):
    made = random.Random(3)
    talks = [made_up_turns(made) for _ in range(150)]
    coded = [repair.symbols(t)[0] for t in talks]
    for least_uses in (2, 8):
        found = list(repair.Grammar(coded, least_uses).repairs())
        assert found == [cheapest(t) for t in talks]


def test_long_conversations_share_rules():
    long = repair.Grammar(["ua" * 50_000 + "u", "ua" * 50_000, "aaaa" * 9, ""], 2)
    assert len(long.symbols) < 60
    results = list(long.repairs())
    assert [cost for cost, _ in results] == [3, 0, 54, 0]
    assert results[1][1] == "K" * 100_000


def test_conversations_as_rows(spark):
    # Made-up conversations with nulls, repeated rows, ties and other columns.
    rows = [(1, 0, "system", "Be kind.", 1), (1, 2, "user", "Hi.", 1), (1, 2, "user", "Hi.", 1),
            (1, 3, "assistant", "Hello", 1), (2, None, None, None, 1), (None, 5, "user", "So?", 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in repair.repair_conversations(frame).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (7, "KKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."),
                                                ("assistant", "Hello")]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 4, "D")
    assert (found[None].cost, found[None].audit) == (3, "KI")
    assert [tuple(t) for t in found[None].repaired] == [("user", "So?"), ("assistant", "")]
    assert repair.repair_conversations(frame.limit(0)).count() == 0
