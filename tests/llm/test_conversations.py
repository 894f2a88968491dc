"""Conversation repair against a plain search over all edits, on made-up chat turns."""

import hashlib
import random

from shelfscope.llm import conversations
from shelfscope.llm.conversations import repair_conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """(counts, cost, audit, digest) of (turn, role, text) rows, by keeping the best edits for each last role."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    counts = dict(blank=0, duplicate=0, truncated=0, illegal=0)
    seen, faults = set(), []
    for at, (_, role, text) in enumerate(rows):
        end = text.strip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
        if at and rows[at - 1][1][:1] + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1

    def inserted(best):
        for _ in range(3):
            for last, (cost, audit, turns) in list(best.items()):
                new = AFTER[last]
                entry = (cost + 5, audit + "I", (*turns, (NAMES[new], "")))
                best[new] = min(best.get(new, entry), entry)
        return best

    best = inserted({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, turns) in best.items():
            ways = [(last, (cost + 2, audit + "D", turns))]
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                new = AFTER[last]
                ways.append((new, (cost + 1 + extra, audit + "R", (*turns, (NAMES[new], text)))))
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    ways.append((role[:1], (cost + extra, audit + "K", (*turns, (role, text)))))
            for new, entry in ways:
                after[new] = min(after.get(new, entry), entry)
        best = inserted(after)
    cost, audit, turns = min(best[last] for last in ("", "a") if last in best)
    turn_numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers) if turn_numbers else 0
    return {"gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()}


def made_up(random_, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut", " \t", "", None, "Long one. ", "über?\n"]
    return [(random_.choice([None, *range(n)]) if random_.random() < .2 else k, random_.choice(roles[:random_.choice((2, 8))]),
             random_.choice([f"Turn {k}.", *texts])) for k in range(n)]


def test_equals_a_plain_search(spark):
    random_ = random.Random(5)
    chats = {k: made_up(random_, random_.choice((1, 2, 3, 5, 8, 60))) for k in range(150)}
    chats[None] = [(0, "assistant", "Hello."), (0, "assistant", "Hello."), (3, "user", "Bye")]
    chats[-1] = [(k, "user", f"Line {k}.") for k in range(700)]
    rows = [(id_, *row, "x", 1) for id_, chat in chats.items() for row in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string, cost int")
    found = repair_conversations(turns, messages=True).collect()
    assert len(found) == len(chats)
    for row in found:
        row = row.asDict(recursive=True)
        text = "\n".join(f"{m['role']}:{m['text']}" for m in row.pop("messages"))
        assert hashlib.sha256(text.encode()).hexdigest() == row["repaired_sha256"]
        id_ = row.pop("conv_id")
        assert row == plain_repair(chats[id_]), chats[id_]
    assert repair_conversations(turns.limit(0)).collect() == []


def test_segments_join_without_a_trace(monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT", 3)
    random_ = random.Random(8)
    for _ in range(300):
        rows = [(k, random_.choice(("user", "assistant", "system")), f"{k}{random_.choice('..!-')}") for k in range(random_.randrange(1, 14))]
        chat = conversations.Conversation(keep=False)
        for turn, role, text in rows:
            chat.add(turn, role, text, "truncated" if text[-1] == "-" else None)
        found = chat.summary()
        assert found.pop("messages") == []
        assert found == plain_repair(rows), rows
