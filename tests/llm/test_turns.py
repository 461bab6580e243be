"""Repairs against all possible edits of short conversations. The turns are made up for the test."""

import itertools
import random
import re
from hashlib import sha256

import pytest

from shoplake.llm import turns

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and repaired text, from all edits with up to two inserted turns in any place."""
    seen, options = set(), []
    for role, text in rows:
        body = text.rstrip(turns.SPACE)
        extra = 0 if body[-1:] in (".", "!", "?") else 3
        ways = [(4, "D", None)]
        if body and (role, text) not in seen:
            ways += [(extra, "K", role), (3 + extra, "R", "user"), (3 + extra, "R", "assistant")]
        seen.add((role, text))
        options.append([(w, text) for w in ways])
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    best = None
    for choice in itertools.product(*options):
        for added in itertools.product(gaps, repeat=len(rows) + 1):
            out, letters, cost = [(r, "") for r in added[0]], "I" * len(added[0]), 3 * sum(map(len, added))
            for ((price, letter, role), text), more in zip(choice, added[1:], strict=True):
                cost, letters = cost + price, letters + letter + "I" * len(more)
                out += [(role, text)] * (role is not None) + [(r, "") for r in more]
            if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (99, "", ""), (cost, letters, "\n".join(f"{r}:{t}" for r, t in out)))
    return best


def made_up_chats(n: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    texts = ["Hi.", "Yes?", "No", " ", "", "So. \n", "é", "Go!", "Well.", "a.b"]
    return {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, longest))] for k in range(n)}


@pytest.mark.parametrize("segment", [1 << 14, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(turns, "SEGMENT_TURNS", segment)
    chats = made_up_chats(60, 3)
    rows = [(k, t, role or None, text or None) for k, chat in chats.items() for t, (role, text) in enumerate(chat)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(k,) for k in [*chats, 999]], "conv_id long")
    got = {r["conv_id"]: r for r in turns.repair_report(df, ids).collect()}
    assert (got[999]["cost"], got[999]["audit"], got[999]["repaired_sha256"]) == (0, "", sha256().hexdigest())
    for k, chat in chats.items():
        cost, letters, text = cheapest(chat)
        assert (got[k]["cost"], got[k]["audit"], got[k]["repaired_sha256"]) == (cost, letters, sha256(text.encode()).hexdigest()), chat
        initials = [role[:1] for role, _ in chat]
        assert got[k]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_halves_agree_with_a_full_table():
    rng = random.Random(5)
    for _ in range(300):
        kinds = "".join(rng.choices("abcdefghijkl", k=rng.randint(1, 40))) + "."
        best = {turns.START: (0, "")}
        for kind in kinds:
            step = turns.turn_step(kind)
            best = {s: min((c + step[p][s][0], e + step[p][s][1]) for p, (c, e) in best.items()) for s in range(4)}
        assert "".join(e for _, e, _ in turns.edits(kinds, 0, 0)) == best[turns.START][1]


def test_odd_turn_numbers(spark):
    rows = [(1, None, "user", "a."), (1, 2, "assistant", "b."), (1, 5, "user", "c."), (1, 5, "user", "c."), (None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in turns.repair_report(df, df).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[None]["gaps"], got[None]["blank"]) == (2, 1, 0, 1)
    assert [r["edit"] for r in turns.repair_turns(df).where("conv_id = 1").orderBy("place", "nth").collect()] == list(got[1]["audit"])
    assert turns.repair_report(df.limit(0), df.limit(0)).collect() == []
