"""Faults and repairs of conversations against a plain search over all ways to edit them."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

from postsift.llm.conversations import SuffixPath, diagnose, repaired_turns

# What may follow each role, and where a conversation may end.
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """``rows`` holds each row's initial and fault."""

    @cache
    def best(i: int, last: str, added: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        steps = [(5, "I", i, x, added + 1) for x in AFTER[last] if x != "s" and added < 3]
        if i < len(rows):
            role, fault = rows[i]
            steps.append((2, "D", i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                steps += [(more, "K", i + 1, role, 0)] if role and role in AFTER[last] else []
                steps += [(1 + more, "R", i + 1, x, 0) for x in AFTER[last] if x != "s"]
        for cost, edit, *then in steps:
            rest = best(*then)
            if rest[1] is not None:
                ways.append((cost + rest[0], edit + rest[1]))
        return min(ways, default=(10**9, None))

    return best(0, "", 0)


def _plain(rows: list[tuple]) -> tuple:
    """Counts, cost and edits of one conversation's rows ``turn, role, text`` in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        role, text = role if role is not None else " ", text if text is not None else " "
        core = text.strip(" \t\n\r\v\f")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "sound" if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [sum(f == kind for _, f in faults) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
    return (gaps, *counts, illegal, *_plain_repair(faults))


def _conversations() -> dict:
    """Conversations made up for the test, with faults of every kind."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "ééé?", "Yes. \t", "10 % of", "Fine...\n"]
    made = defaultdict(list)
    for conv in [None, *range(300)]:
        for turn in range(draw.choice([1, 2, 3, 5, 8])):
            role = draw.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
            if draw.random() < 0.6:
                role = ("user", "assistant")[turn % 2]
            made[conv].append((None if draw.random() < 0.03 and not turn else turn * draw.choice([1, 1, 1, 2]) + 9 * turn, role, draw.choice(texts)))
    made[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}." + " x" * (i == 7) * 200_000) for i in range(3001)]
    return made


def test_repairs_equal_a_search_over_all_edits(spark):
    made = _conversations()
    rows = [(c, *r, "own") for c, x in made.items() for r in x]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edits string").repartition(5)
    repairs = diagnose(turns)
    got = {r[0]: tuple(r[1:]) for r in repairs.collect()}
    long = got.pop(1000)
    assert long == (0, 0, 0, 1, 0, 6, "K" * 6 + "DD" + "K" * 2992 + "D")
    assert got == {c: _plain(x) for c, x in made.items() if c != 1000}
    repaired = defaultdict(list)
    for r in repaired_turns(turns, repairs).collect():
        repaired[r["conv_id"]].append((r["place"], r["role"], r["text"], r["edit"]))
    assert len(repaired[1000]) == 2998
    for conv, (*_, edits) in got.items():
        after = repaired[conv]
        assert [x[0] for x in after] == list(range(len(after)))
        initials = "".join(x[1][0] for x in after).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
        assert "".join(x[3] for x in after) == edits.replace("D", "")
        kept = [x[2] for x in after if x[3] != "I"]
        assert kept == [t for (_, _, t), e in zip(made[conv], edits.replace("I", ""), strict=True) if e != "D"]


def test_a_common_ending_is_worked_out_once():
    path = SuffixPath()
    for signature in ("ua" * 50, "o" + "ua" * 50, "sS" + "ua" * 50):
        path.move(signature)
    assert path.made == 1 + 100 + 1 + 2


def test_an_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert diagnose(empty).collect() == []
    assert repaired_turns(empty, diagnose(empty)).collect() == []
