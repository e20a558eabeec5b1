"""Mending the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user
and assistant turns. Turns may be kept, given another role or deleted, and empty
turns inserted. The cheapest edits are found as Hirschberg finds alignments: costs
run forwards from the start and backwards from the end for each of four states (no
turn yet, or the last one from system, user or assistant) and meet in the middle; the
best state there splits the conversation into two halves that are solved likewise. Only
the two cost vectors and a byte a turn are held, however long a conversation is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.conversations import in_order

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: A truncated turn that stays costs this much more.
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted turn, or one with a new role, leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}

#: (cost, edits) from one state to another, by start and end.
Steps = dict[int, dict[int, tuple[int, str]]]


def _steps(role: int | None, fault: str | None) -> Steps:
    """The cheapest edits that lead past one turn: insertions, then what happens to the turn itself."""
    steps: Steps = {}
    for start in range(4):
        found: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            ends = {DELETE: state}
            if fault not in (BLANK, DUPLICATE):
                ends[REROLE] = NEXT[state]
                if role == NEXT[state] or role == SYSTEM and state == START:
                    ends[KEEP] = role
            for edit, end in ends.items():
                cost = inserted * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                option = cost, INSERT * inserted + edit
                found[end] = min(found.get(end, option), option)
            state = NEXT[state]
        steps[start] = found
    return steps


#: By a turn's code: its role's state (START for any other role), and its fault.
CODES = [(role, fault) for role in range(4) for fault in (None, BLANK, DUPLICATE, TRUNCATED)]
STEPS = [_steps(role or None, fault) for role, fault in CODES]
CODE = {key: code for code, key in enumerate(CODES)}
#: The end of a conversation, after which only START is left.
END = len(STEPS)
STEPS.append({START: {START: (0, "")}, SYSTEM: {START: (10, "II")}, USER: {START: (5, "I")}, ASSISTANT: {START: (0, "")}})


def _forwards(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """For each state after ``codes``, the least cost and the place of its edits among those of all states, in ASCII order.

    No edits are the beginning of others here, as all end with those of the last turn.
    So the order of two never changes, whatever follows.
    """
    reached = {start: (0, 0)}
    for code in codes:
        options: dict[int, tuple[int, int, str]] = {}
        for state, (cost, place) in reached.items():
            for end, (more, edits) in STEPS[code][state].items():
                option = cost + more, place, edits
                if end not in options or option < options[end]:
                    options[end] = option
        order = sorted(options, key=lambda end: options[end][1:])
        reached = {end: (options[end][0], place) for place, end in enumerate(order)}
    return reached


def _backwards(codes: bytes, end: int) -> dict[int, int]:
    """For each state before ``codes``, the least cost to ``end``."""
    left = {end: 0}
    for code in reversed(codes):
        costs = {state: [more + left[to] for to, (more, _) in ends.items() if to in left] for state, ends in STEPS[code].items()}
        left = {state: min(options) for state, options in costs.items() if options}
    return left


def _edits(codes: bytes, start: int, end: int) -> Iterator[str]:
    if len(codes) == 1:
        yield STEPS[codes[0]][start][end][1]
        return
    half = len(codes) // 2
    reached, left = _forwards(codes[:half], start), _backwards(codes[half:], end)
    meeting = min((cost + left[state], place, state) for state, (cost, place) in reached.items() if state in left)[2]
    yield from _edits(codes[:half], start, meeting)
    yield from _edits(codes[half:], meeting, end)


def cheapest_edits(codes: bytes) -> str:
    """The edits of least cost for turns with these codes, the first in ASCII order among equals."""
    return _cached_edits(codes) if len(codes) <= 64 else "".join(_edits(codes + bytes([END]), START, START))


@functools.lru_cache(maxsize=50_000)
def _cached_edits(codes: bytes) -> str:
    return "".join(_edits(codes + bytes([END]), START, START))


REPAIRED = "conv_id {}, at bigint, edit string, turn bigint, fault string, illegal boolean, role string, text string"


def _mended(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns from rows (conv_id, text_pass, turn, role, key, fault, text), where each conversation comes twice.

    The first pass, without texts, tells the edits; the second applies them.
    """
    for conv_id, passes in groupby(rows, key=lambda row: row[0]):
        codes, seen, duplicates = bytearray(), set(), bytearray()
        edits, at, state, before = iter(()), 0, START, None
        for number, (_, text_pass, turn, role, key, fault, text) in enumerate(passes):
            if not text_pass:
                again = key in seen and fault != BLANK
                seen.add(key)
                codes.append(CODE[INITIALS.get(role[:1], START), DUPLICATE if again else fault])
                duplicates.append(again)
                continue
            if before is None:
                edits, first = iter(cheapest_edits(bytes(codes))), number
                seen.clear()
            while (edit := next(edits)) == INSERT:
                state = NEXT[state]
                yield conv_id, at, edit, None, None, False, NAMES[state], ""
                at += 1
            illegal = before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            if edit == REROLE:
                state = NEXT[state]
                role = NAMES[state]
            elif edit == KEEP:
                state = INITIALS[role[:1]]
            yield conv_id, at, edit, turn, DUPLICATE if duplicates[number - first] else fault, illegal, role, text
            at += 1
        for edit in edits:
            state = NEXT[state]
            yield conv_id, at, edit, None, None, False, NAMES[state], ""
            at += 1


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of each conversation with the edit that each needs: (conv_id, at, edit, turn, fault, illegal, role, text).

    ``edit`` is K (keep), R (another role), D (delete) or I (insert), ``at`` the order.
    The rows that aren't deleted are the mended conversation. ``fault`` is a turn's first of
    blank, duplicate (role and text came before) and truncated (no end mark); the first two are
    always deleted. ``illegal`` marks a role that can't follow the one before it.
    Turns are taken by number, NULL first, and equal numbers by role and text. A NULL role or
    text counts as one space, and a NULL id is a conversation of its own. Other columns are
    left out. Memory holds a short key for each turn of one conversation, never its texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)
    key = F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))
    passes = F.explode(F.array(F.lit(False), F.lit(True))).alias("text_pass")
    rows = rows.withColumns({"key": key, "fault": fault}).select("*", passes)
    rows = rows.select("conv_id", "text_pass", "turn", "role", "key", "fault", F.when(F.col("text_pass"), F.col("text")).alias("text"))
    schema = REPAIRED.format(turns.schema[id_col].dataType.simpleString())
    return in_order(rows, ["text_pass", "turn", "role", "key"], _mended, schema)


REPORT = "conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edited in groupby(rows, key=lambda row: row[0]):
        faults, audit, digest = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256()
        illegal = cost = distinct = 0
        first = last = None
        joint = b""
        for _, _, edit, turn, fault, wrong, role, text in edited:
            audit.append(edit)
            illegal += wrong
            cost += COSTS[edit]
            if fault:
                faults[fault] += 1
                cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != DELETE:
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair took, from the rows of :func:`repair_conversations`.

    ``gaps`` counts the numbers missing between the first and last turn, ``cost`` adds up the
    edits listed in ``audit``, and ``repaired_sha256`` is the digest of the mended
    conversation, one ``role:text`` after another with line feeds between.
    """
    return in_order(repaired, ["at"], _reports, REPORT.format(repaired.schema["conv_id"].dataType.simpleString()))
