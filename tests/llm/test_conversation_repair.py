import hashlib
import itertools
import random
import re

import pytest

from estatelake.llm.conversation_repair import cheapest_edits, repair, repair_report
from estatelake.llm.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, audit string, pos int"
NAMES = {"u": "user", "a": "assistant"}


def by_hand(turns, most_inserts=3):
    """All edits of turns (role initial, must go, cut off), the cheapest and alphabetically first of them."""
    options = []
    for role, gone, cut in turns:
        options.append([("D", 3, "")] + ([] if gone else [("K", cut, role)] + [("R", 2 + cut, r) for r in "ua"]))
    best = None
    for choice in itertools.product(*options):
        for k in range(most_inserts + 1):
            for at in itertools.combinations_with_replacement(range(len(turns) + 1), k):
                for roles in itertools.product("ua", repeat=k):
                    row = []
                    for i in range(len(turns) + 1):
                        row += [("I", 2, r) for r, a in zip(roles, at) if a == i]
                        row += [choice[i]] if i < len(turns) else []
                    if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in row)):
                        found = sum(c for _, c, _ in row), "".join(e for e, _, _ in row)
                        best = min(best or found, found)
    return best


def coded(turns):
    return "".join({"s": "1", "u": "2", "a": "3", "o": "0"}[r] if gone else r.upper() if cut else r for r, gone, cut in turns)


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for _ in range(250):
        turns = [(rng.choice("suao"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(0, 5))]
        expected = by_hand(turns)
        assert cheapest_edits(coded(turns)) == expected, turns
        assert cheapest_edits(coded(turns), stretch=1) == expected, turns
        assert cheapest_edits(coded(turns), stretch=2) == expected, turns


def test_long_conversations_cut_anywhere():
    rng = random.Random(6)
    turns = "".join(rng.choice("ssuuuaaaUA0123+o") for _ in range(400)).lstrip("+")
    whole = cheapest_edits(turns, stretch=1000)
    assert {cheapest_edits(turns, stretch=k) for k in (1, 7, 100, 399)} == {whole}
    cost, audit = cheapest_edits("ua" * 50_000 + "u")
    assert cost == 2 and audit == "K" * 100_001 + "I"


def test_report_and_turns(spark):
    # Made-up chats with faults put in on purpose.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
        (2, 0, "user", "Cut"), (2, 1, "user", "Go on.\n "), (2, 7, "assistant", " \t"),
        (3, None, None, "x"), (3, None, "user", None), (4, 5, "assistant", ""),
        (5, 1, "user", "Same."), (5, 2, "assistant", "Yes!"), (5, 9, "user", "Same."), (5, 10, "assistant", "No."),
        (None, 1, "user", "Hm."), (None, 2, "assistant", "Hm."),
    ]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (1, 0, 1, 0, 1, 3, "KKKD", sha("system:Be kind.", "user:Hello?", "assistant:Hi.")),
        2: (5, 1, 0, 1, 1, 6, "KRD", sha("user:Cut", "assistant:Go on.\n ")),
        3: (0, 1, 0, 1, 1, 6, "DD", sha()),
        4: (0, 1, 0, 0, 0, 3, "D", sha()),
        5: (6, 0, 1, 0, 0, 5, "KKDIK", sha("user:Same.", "assistant:Yes!", "user:", "assistant:No.")),
        6: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hm.", "assistant:Hm.")),
    }
    scratch = Scratch(spark)
    turns = repair(frame.where("conv_id = 5"), scratch).turns.orderBy("place").collect()
    assert [tuple(r) for r in turns] == [(5, 1, "user", "Same.", "K"), (5, 2, "assistant", "Yes!", "K"),
                                         (5, 3, "user", "", "I"), (5, 4, "assistant", "No.", "K")]
    scratch.clear()


@pytest.mark.parametrize("copies", [1, 3])
def test_one_long_conversation_over_many_files(spark, copies):
    # A made-up chat of which every turn is stored several times.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)] * copies + [(2, 0, "user", "Alone.")]
    frame = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in repair_report(frame).collect()}
    assert (got[1].duplicate, got[1].gaps, got[1].cost) == (3000 * (copies - 1), 0, 9000 * (copies - 1))
    assert got[1].audit == ("K" + "D" * (copies - 1)) * 3000
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:3000])
    assert got[1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[2].audit == "KI"


def test_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
