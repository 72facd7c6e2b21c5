import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from galecast.llm import conversations
from galecast.llm.conversations import Turn, faults, repair, repair_report, repaired_turns


def plain(turns: list) -> tuple:
    """Least (cost, audit) over all ways to edit the turns, with up to three inserts between any two."""
    best = None
    choices = [[("D", "", 3)] if t.fault in ("blank", "duplicate") else
               [("D", "", 3), ("K", t.role[:1] or "?", t.fault == "truncated"), ("R", "u", 2 + (t.fault == "truncated")), ("R", "a", 2 + (t.fault == "truncated"))] for t in turns]
    inserts = [("I" * n, "".join(roles), 2 * n) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            steps = [added[0], *itertools.chain.from_iterable(zip(edits, added[1:]))]
            cost, audit = sum(s[2] for s in steps), "".join(s[0] for s in steps)
            if (best is None or (cost, audit) < best) and re.fullmatch("(s?(ua)+)?", "".join(s[1] for s in steps)):
                best = cost, audit
    return best


def total(edits: list) -> tuple:
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] + (e != "D" and t is not None and t.fault == "truncated") for e, t, _, _ in edits)
    return cost, "".join(e for e, *_ in edits)


def test_repair_is_the_cheapest_of_all():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 3, 3] * 6:
        # Made up for the test: turns with roles and faults at random.
        turns = [Turn(k, rng.choice(["system", "user", "assistant", "tool", ""]), "x", rng.choice([None, None, "truncated", "blank"])) for k in range(size)]
        assert total(list(repair(turns))) == plain(turns), turns


def test_a_long_conversation_is_settled_on_the_way(monkeypatch):
    rng = random.Random(4)
    turns = [Turn(k, rng.choice(["user", "assistant", "system"]), str(k), rng.choice([None, None, "truncated", "duplicate"])) for k in range(3000)]
    settled = list(repair(turns))
    monkeypatch.setattr(conversations, "SETTLE", 10**9)
    assert settled == list(repair(turns))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for edit, _, role, _ in settled if edit != "D"))
    assert [turn for edit, turn, *_ in settled if edit != "I"] == turns


def test_first_faults():
    said = [(0, "user", "Hi."), (1, "user", "Hi."), (2, "user", " \t"), (3, "user", " \t"), (4, "user", "Hi"), (5, "assistant", "Hi.\n"), (6, None, None)]
    assert [t.fault for t in faults(said)] == [None, "duplicate", "blank", "blank", "truncated", None, "blank"]


def test_report_and_repaired_turns(spark):
    # Made-up conversations: a sound one, one with gaps and faults, one without anything to keep, one without turns' numbers.
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Is it?"), (2, 5, "assistant", "No!"), (2, 2, "user", "Is it?"), (2, 2, "user", "Is it?"), (2, 6, "assistant", "cut"),
            (3, 0, "user", ""), (4, None, "user", "One."), (None, 3, "user", "No id.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("a column with a clashing name"))
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Is it?\nassistant:Yes."))
    assert report[2] == (2, 0, 1, 1, 2, 6, "KDKD", digest("user:Is it?\nassistant:No!"))
    assert report[3] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert report[4] == (0, 0, 0, 0, 0, 2, "KI", digest("user:One.\nassistant:"))
    assert set(report) == {1, 2, 3, 4, None}
    repaired = repaired_turns(turns).where("conv_id in (2, 4)").orderBy("conv_id", "place").collect()
    assert [tuple(r)[1:] for r in repaired] == [(0, "user", "Is it?", "K", 2), (1, "assistant", "No!", "K", 5), (0, "user", "One.", "K", None), (1, "assistant", "", "I", None)]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
