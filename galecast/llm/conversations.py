"""Conversations put back in order: a system turn at most, then user and assistant in turn.

A conversation is read by a generalised LR parser of this grammar, where `s`, `u` and `a` begin the names of the roles:

    talk  -> (nothing) | pairs | s pairs
    pairs -> u a | pairs u a

Where the turns don't fit, the parser goes on with all repairs at once: delete a turn, give it another role, or insert
an empty one. Its stacks form a graph that shares their lower parts. Of stacks with equal tops, which take the same
turns from there on, only the one with the least (cost, audit) lives on; so each turn costs the same work however many
repairs are possible. Every edit decided by all living stacks leaves the memory, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.workspace import ship_package

#: What a repair costs; a truncated turn that stays costs TRUNCATED more.
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1

#: The parser's states. Shifts: {state: {role: next state}}.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
#: States in which a rule is complete: how many symbols `pairs` replaces.
REDUCE = {3: 2, 6: 3}
#: The state that follows when `pairs` stands on a state.
GOTO = {0: 4, 1: 4}
#: States in which a conversation may end.
ACCEPT = {0, 4}

SPACE = " \t\n\r\x0b\x0c"
ROLES = {"u": "user", "a": "assistant"}
#: Turns after which decided edits are looked for.
SETTLE = 256


class Turn(NamedTuple):
    """A turn as it was found; fault is blank, duplicate, truncated or None."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Parse(NamedTuple):
    """One living stack: cost and audit of its edits, and the stack as a linked list (state, rest)."""

    cost: int
    audit: str
    stack: tuple


def faults(turns: Iterable[tuple]) -> Iterator[Turn]:
    """Mark each (turn, role, text) with its first fault; remembers a short digest of each distinct turn."""
    seen = set()
    for turn, role, text in turns:
        role, text = role or "", text or ""
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        said = text.strip(SPACE)
        fault = "blank" if not said else "duplicate" if digest in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(digest)
        yield Turn(turn, role, text, fault)


def _shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of this role, with complete rules replaced; None where the grammar has no such turn."""
    state = SHIFT.get(stack[0], {}).get(role)
    if state is None:
        return None
    stack = state, stack
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = GOTO[stack[0]], stack
    return stack


def _keep_best(parses: dict, new: Parse) -> bool:
    old = parses.get(new.stack[0])
    if old is None or new[:2] < old[:2]:
        parses[new.stack[0]] = new
        return True
    return False


def _with_inserts(parses: dict) -> dict:
    """Add the stacks that inserted turns lead to, cheapest first, until none gets better."""
    waiting = list(parses.values())
    while waiting:
        waiting.sort(key=lambda parse: parse[:2], reverse=True)
        cost, audit, stack = waiting.pop()
        for role in SHIFT.get(stack[0], {}):
            if role in ROLES:
                new = Parse(cost + COST["I"], audit + "I", _shifted(stack, role))
                if _keep_best(parses, new):
                    waiting.append(new)
    return parses


def repair(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str, str]]:
    """The cheapest edits that make a conversation fit: (edit, its turn, new role, new text), in order.

    Edits are Keep, Rerole, Delete and Insert, by their first letters. Blank and duplicate turns are always deleted.
    Among equally cheap repairs the one whose letters come first in the alphabet is taken.
    """
    parses = _with_inserts({0: Parse(0, "", (0, None))})
    waiting: list[Turn] = []
    place = "start"

    def replay(audit: str) -> Iterator[tuple]:
        """Turn letters back into edits; the place in the grammar tells the role."""
        nonlocal place
        used = 0
        for edit in audit:
            turn = None if edit == "I" else waiting[used]
            used += edit != "I"
            if edit == "D":
                yield edit, turn, turn.role, turn.text
            elif edit == "K" and place == "start" and turn.role[:1] == "s":
                place = "s"
                yield edit, turn, turn.role, turn.text
            else:
                place = "a" if place == "u" else "u"
                yield edit, turn, turn.role if edit == "K" else ROLES[place], turn.text if turn else ""
        del waiting[:used]

    for count, turn in enumerate(turns, 1):
        waiting.append(turn)
        stays = TRUNCATED if turn.fault == "truncated" else 0
        after: dict = {}
        for cost, audit, stack in parses.values():
            _keep_best(after, Parse(cost + COST["D"], audit + "D", stack))
            if turn.fault in ("blank", "duplicate"):
                continue
            for role in SHIFT.get(stack[0], {}):
                if role == turn.role[:1]:
                    _keep_best(after, Parse(cost + COST["K"] + stays, audit + "K", _shifted(stack, role)))
                if role in ROLES:
                    _keep_best(after, Parse(cost + COST["R"] + stays, audit + "R", _shifted(stack, role)))
        parses = _with_inserts(after)
        if count % SETTLE == 0:
            decided = commonprefix([parse.audit for parse in parses.values()])
            yield from replay(decided)
            parses = {state: parse._replace(audit=parse.audit[len(decided):]) for state, parse in parses.items()}
    yield from replay(min((parse[:2] for state, parse in parses.items() if state in ACCEPT))[1])


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Whole conversations in each partition, turn by turn; rows of one turn by role and text."""
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for at in range(0, len(batch), 500) for row in zip(*(c.to_pylist() for c in batch[at:at + 500].columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 100 + sum(len(cell) for cell in row if isinstance(cell, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after repair: conv_id, place (from 0), role, text, edit (K, R or I), source_turn.

    Reads conv_id (integer), turn, role and text; a null role or text counts as empty, a null turn comes first, and
    rows without a conv_id form one conversation. A conversation of which nothing is left has no rows.
    """
    def work(batches):
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()), ("source_turn", pa.int64())])

        def rows():
            for conv_id, group in _conversations(batches):
                stays = (edit for edit in repair(faults(group)) if edit[0] != "D")
                for place, (edit, turn, role, text) in enumerate(stays):
                    yield conv_id, place, role, text, edit, turn.turn if turn else None

        return _batches(rows(), schema)

    return _sorted_turns(turns).mapInArrow(work, "conv_id long, place long, role string, text string, edit string, source_turn long")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, what the repair costs, and a digest of the result.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated
    turns, each counted once by its first fault; illegal (neighbouring turns whose roles don't follow each other);
    cost; audit (the letters of all edits); repaired_sha256 (of the repaired `role:text` lines). Rows are read as in
    `repaired_turns`. The digest needs every text in order, so one task streams through each conversation.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(conv_id, group) -> tuple:
        n = dict.fromkeys(["blank", "duplicate", "truncated", None], 0)
        numbers, illegal, before = [], 0, None  # numbers: first, last and how many there are

        def watched():
            nonlocal illegal, before
            for turn in faults(group):
                n[turn.fault] += 1
                if turn.turn is not None and (not numbers or turn.turn != numbers[1]):
                    numbers[:] = [numbers[0], turn.turn, numbers[2] + 1] if numbers else [turn.turn, turn.turn, 1]
                illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
                yield turn

        digest, audit, cost, first = hashlib.sha256(), [], 0, True
        for edit, turn, role, text in repair(watched()):
            audit.append(edit)
            cost += COST[edit] + (TRUNCATED if edit != "D" and turn and turn.fault == "truncated" else 0)
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return conv_id, gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, "".join(audit), digest.hexdigest()

    def work(batches):
        schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
        return _batches((report(*conversation) for conversation in _conversations(batches)), schema)

    return _sorted_turns(turns).mapInArrow(work, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
