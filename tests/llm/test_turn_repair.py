"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

from wagelake.llm import turn_repair as tr

SOUND = re.compile(r"(s?(ua)+)?")
FAULTS = (None, None, None, tr.BLANK, tr.DUPLICATE, tr.TRUNCATED)


def every_repair(turns, most_inserted=3):
    """All repairs with at most so many inserted turns: (cost, letters)."""
    choices = []
    for initial, fault in turns:
        late = fault == tr.TRUNCATED
        stay = [("K", initial, late), ("R", "u", 2 + late), ("R", "a", 2 + late)]
        choices.append([("D", "", 3)] + (stay if fault not in (tr.BLANK, tr.DUPLICATE) else []))
    for picked in itertools.product(*choices):
        for n in range(most_inserted + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    edits = []
                    for k in range(len(turns) + 1):
                        edits += [("I", r, 2) for p, r in zip(places, roles) if p == k]
                        edits += [picked[k]] if k < len(turns) else []
                    if SOUND.fullmatch("".join(e[1] for e in edits)):
                        yield sum(e[2] for e in edits), "".join(e[0] for e in edits)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    chosen = random.Random(4)
    assert tr.cheapest_edits([]) == (0, "")
    for _ in range(150):
        turns = [(chosen.choice("suax"), chosen.choice(FAULTS)) for _ in range(chosen.randint(1, 4))]
        assert tr.cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_conversations_follow_from_their_parts():
    # Sound pairs cost nothing, wherever they stand.
    turns = [("u", None), ("a", None)] * 800
    assert tr.cheapest_edits(turns) == (0, "K" * 1600)
    assert tr.cheapest_edits(turns[:800] + [("u", None)] + turns[800:])[0] == 2


def _plain_faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        found.append(tr.BLANK if not bare else tr.DUPLICATE if (role, text) in seen
                     else None if bare[-1] in ".!?" else tr.TRUNCATED)
        seen.add((role, text))
    return found


def test_repaired_turns_and_digests(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 4, "user", None),
            (1, None, "system", "Be kind.\n"), (1, 4, "user", "Hi."),
            (2, 3, None, "x."), (2, 3, None, "x."), (3, 0, "user", " "),
            (None, 7, "assistant", "a. \x0c"), (4, 0, "assistant", " "), (5, 1, "user", "long " * 50_000)]
    found = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr(
        "*", "'x' as place", "'y' as audit")
    examined = tr.examined(found).cache()
    plans = {r.conv_id: r for r in tr.repair_plans(examined).collect()}
    assert set(plans) == {1, 2, 3, 4, 5, None}
    for conv, plan in plans.items():
        own = sorted((r for r in rows if r[0] == conv),
                     key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        faults = _plain_faults([(r[2] or "", r[3] or "") for r in own])
        initials = [(r[2] or "?")[:1] for r in own]
        assert (plan.cost, plan.audit) == min(every_repair(list(zip(initials, faults))))
        assert [plan.blank, plan.duplicate, plan.truncated] == [
            faults.count(f) for f in (tr.BLANK, tr.DUPLICATE, tr.TRUNCATED)]
    assert plans[1].gaps == 2 and plans[None].gaps == 0 and plans[1].illegal == 1
    repaired = tr.repaired_turns(examined, tr.repair_plans(examined))
    texts = {}
    for r in repaired.orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be kind.\n", "user:Hi.", "assistant:Yes"]
    assert {r.conv_id: r.sha256 for r in tr.conversation_digests(repaired).collect()} == {
        conv: sha256("\n".join(lines).encode()).hexdigest() for conv, lines in texts.items()}


def test_no_conversations(spark):
    rows = tr.examined(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    plans = tr.repair_plans(rows)
    assert plans.count() == 0 and tr.conversation_digests(tr.repaired_turns(rows, plans)).count() == 0
