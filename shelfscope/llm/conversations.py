"""Repairing the structure of conversations with as few edits as possible.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last. A row of a conversation can be kept, given the other role
(rerole) or deleted, and empty turns can be inserted. Each edit has a cost, and the
cheapest list of edits wins; of several, the one whose letters come first in ASCII.

The list is found by iterative deepening A*: a depth-first search that tries edits in
ASCII order and never spends more than a bound, which grows until a search gets
through. So the first way through is the answer. A table remembers for every state
where a search failed what the rest costs at least, and later visits with less to
spend turn round at once.

Rows stream through the search in order, ``SEGMENT`` at a time. A longer conversation
is searched segment by segment, from every state that the grammar can be in to every
other, so no conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.text import output_schema

WHITE = " \t\n\v\f\r"
#: Rows of a conversation that are searched together.
SEGMENT = 512
CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5
SOUND, MUST_GO, TRUNCATED = range(3)
#: States of the grammar: nothing yet, after the system turn, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
TURN_AFTER = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 60


class Row(NamedTuple):
    role: str
    text: str
    state: int | None  # that the role's initial leads to, if any
    fault: int


class EditSearch:
    """Searches the cheapest edits of ``rows`` that lead from state ``entry`` to one of ``exits``."""

    def __init__(self, rows: list[Row], entry: int, exits: tuple[int, ...]):
        self.rows, self.entry, self.exits = rows, entry, exits
        hopeless = [state for state in range(4) if state > max(exits) and max(exits) < USER]
        #: What is left to pay at least, by row and state.
        self.rest = [[NEVER if state in hopeless else cost for state in range(4)] for cost in self._least()]

    def _least(self) -> list[int]:
        """A lower bound of what the rows from each one on cost.

        Every faulty row costs a deletion at least. Of two sound neighbours whose
        roles can't follow one another, one must change, or a turn comes between.
        """
        costs, pairs, pairs_after, follower = [0], 0, 0, None
        faulty = 0
        for row in reversed(self.rows):
            if row.fault == SOUND:
                clash = follower is not None and not _follows(row.state, follower)
                pairs, pairs_after = max(pairs, pairs_after + clash), pairs
                follower = row.state or NOTHING
            else:
                faulty += DELETE
                if row.fault == TRUNCATED:
                    follower, pairs_after = None, pairs
            costs.append(faulty + pairs)
        return costs[::-1]

    def moves(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next row, next state) of each edit, in ASCII order of the letters."""
        there = at < len(self.rows)
        if there:
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, TURN_AFTER[state]
        if there and self.rows[at].fault != MUST_GO:
            row = self.rows[at]
            extra = LEAVE_TRUNCATED if row.fault == TRUNCATED else 0
            if row.state == TURN_AFTER[state] or (row.state == SYSTEM and state == NOTHING):
                yield "K", extra, at + 1, row.state
            yield "R", CHANGE_ROLE + extra, at + 1, TURN_AFTER[state]

    def run(self) -> tuple[int, str] | None:
        """(cost, letters), or None if no edits lead there."""
        while (bound := self.rest[0][self.entry]) < NEVER:
            if (letters := self._dive(bound)) is not None:
                return bound, letters
        return None

    def _dive(self, bound: int) -> str | None:
        """The first way through in ASCII order that costs ``bound`` at most."""
        rest, letters = self.rest, []
        # [row, state, left to spend, moves not tried, least cost of the moves tried, cost of the last move]
        path = [[0, self.entry, bound, self.moves(0, self.entry), NEVER, 0]]
        while path:
            at, state, left, moves, least, _ = frame = path[-1]
            if at == len(self.rows) and state in self.exits:
                return "".join(letters)
            for letter, cost, next_at, next_state in moves:
                if cost + rest[next_at][next_state] <= left:
                    letters.append(letter)
                    path.append([next_at, next_state, left - cost, self.moves(next_at, next_state), NEVER, cost])
                    break
                least = frame[4] = min(least, cost + rest[next_at][next_state])
            else:
                rest[at][state] = max(rest[at][state], min(least, NEVER))
                path.pop()
                if path:
                    letters.pop()
                    path[-1][4] = min(path[-1][4], frame[5] + rest[at][state])
        return None


def _follows(state: int | None, follower: int) -> bool:
    return state is not None and follower in (USER, ASSISTANT) and TURN_AFTER[state] == follower


class Repair:
    """The cheapest edits of a conversation so far, with the repaired turns they give."""

    def __init__(self, cost: int = 0, audit: tuple[str, ...] = (), digest=None, messages: tuple = ()):
        self.cost, self.audit, self.digest, self.messages = cost, audit, digest or hashlib.sha256(), messages

    def then(self, state: int, rows: list[Row], cost: int, letters: str, keep: bool) -> Repair:
        """This one, followed by the edits ``letters`` of ``rows`` from ``state`` on."""
        turns, at = [], 0
        for letter in letters:
            if letter in "KR":
                row = rows[at]
                state = row.state if letter == "K" else TURN_AFTER[state]
                turns.append((row.role if letter == "K" else ROLES[state], row.text))
            elif letter == "I":
                state = TURN_AFTER[state]
                turns.append((ROLES[state], ""))
            at += letter != "I"
        digest = self.digest.copy()
        if turns:
            started = any(set(part) - {"D"} for part in self.audit)
            digest.update(("\n" * started + "\n".join(f"{role}:{text}" for role, text in turns)).encode())
        return Repair(self.cost + cost, (*self.audit, letters), digest, (*self.messages, *turns) if keep else ())


class Conversation:
    """Takes the rows of one conversation in order and sums it up."""

    def __init__(self, keep: bool):
        self.keep, self.rows, self.repairs = keep, [], {NOTHING: Repair()}
        self.turns = [None, None, 0]  # first, last, different ones
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        if len(self.rows) == SEGMENT:
            self._settle([(state,) for state in range(4)])
        self.rows.append(Row(role, text, INITIALS.get(self.initial), SOUND if not fault else TRUNCATED if fault == "truncated" else MUST_GO))

    def _settle(self, exits: list[tuple[int, ...]]) -> None:
        """Extends the repairs by the rows at hand, with one repair for each way out."""
        after = {}
        for ways_out in exits:
            found = []
            for state, repair in self.repairs.items():
                if edits := EditSearch(self.rows, state, ways_out).run():
                    found.append((repair.cost + edits[0], "".join((*repair.audit, edits[1])), state, edits))
            if found:
                _, _, state, edits = min(found)
                after[ways_out[0]] = self.repairs[state].then(state, self.rows, *edits, self.keep)
        self.repairs, self.rows = after, []

    def summary(self) -> dict:
        self._settle([(NOTHING, ASSISTANT)])
        repair = self.repairs[NOTHING]
        first, last, different = self.turns
        return {
            "gaps": last - first + 1 - different if different else 0, **self.counts, "cost": repair.cost, "audit": "".join(repair.audit),
            "repaired_sha256": repair.digest.hexdigest(), "messages": [{"role": role, "text": text} for role, text in repair.messages]}


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): the first fault of each row, or null.

    ``blank``: nothing but white space. ``duplicate``: an earlier row of the conversation
    has the same role and text. ``truncated``: the text doesn't end with ``.``, ``!`` or ``?``.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    end = F.rtrim(text, F.lit(WHITE))
    content = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    return rows.withColumn("content", content).withColumn("fault", fault).drop("content")


def repair_conversations(turns: DataFrame, messages: bool = False) -> DataFrame:
    """One row per ``conv_id`` with its faults, the cheapest edits and a digest of what they give.

    ``turns`` has the columns conv_id, turn, role and text; others are not read. Rows
    go by turn, null turns first, and rows of one turn by role and text. A null role or
    text counts as one space; rows without a conv_id form one conversation.

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate``, ``truncated``: rows by their first fault;
    - ``illegal``: neighbours whose roles can't follow one another;
    - ``cost`` and ``audit``: the edits, as the letters D(elete), I(nsert), K(eep), R(erole);
    - ``repaired_sha256``: digest of the repaired ``role:text`` lines;
    - ``messages``, if asked for: the repaired turns. They hold a whole conversation in memory.

    A digest can only be taken in order, so the rows of one conversation stream through
    one task. Beyond the letters of the audit, the task keeps one segment of them.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = [("conv_id", kind), *((name, "long") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", "string"), ("repaired_sha256", "string")]
    if messages:
        schema.append(("messages", "array<struct<role:string,text:string>>"))
    ordered = turns_with_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "text")
    names = [name for name, _ in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done = None, None, []
        types = {"messages": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}

        def finished() -> pa.RecordBatch:
            rows = [{"conv_id": id_, **summary} for id_, summary in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], types.get(name)) for name in names], names=names)

        for batch in batches:
            types["conv_id"] = batch.schema.field("conv_id").type
            for at in range(0, batch.num_rows, SEGMENT):
                for id_, *row in zip(*(column.to_pylist() for column in batch.slice(at, SEGMENT).columns)):
                    if conversation is None or id_ != current:
                        if conversation is not None:
                            done.append((current, conversation.summary()))
                        current, conversation = id_, Conversation(messages)
                    conversation.add(*row)
                if len(done) >= (1 if messages else SEGMENT):
                    yield finished()
        if conversation is not None:
            done.append((current, conversation.summary()))
            yield finished()

    return ordered.mapInArrow(run, output_schema(schema))
