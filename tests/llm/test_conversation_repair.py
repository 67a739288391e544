"""Conversation repair against a shortest-path search over whole edit strings.
All messages are made up, and their faults are deliberate."""

from __future__ import annotations

import heapq
import random

from mdsync.llm import conversation_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    open_ = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, edits, at, last, said = heapq.heappop(open_)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(said)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in set(NEXT[last]) & set("ua"):
            heapq.heappush(open_, (cost + 2, edits + "I", at, role, (*said, (ROLES[role], ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(open_, (cost + 3, edits + "D", at + 1, last, said))
            if faults[at] in ("", "truncated"):
                late = faults[at] == "truncated"
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(open_, (cost + late, edits + "K", at + 1, role[0], (*said, (role, text))))
                for other in set(NEXT[last]) & set("ua"):
                    heapq.heappush(open_, (cost + late + 2, edits + "R", at + 1, other, (*said, (ROLES[other], text))))


def plain_repair(rows: list[tuple]) -> tuple:
    rows = sorted(((turn is not None, turn or 0), role if role is not None else " ", text if text is not None else " ")
                  for turn, role, text in rows)
    faults = []
    for at, (_, role, text) in enumerate(rows):
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in [row[1:] for row in rows[:at]]
                      else "" if said[-1] in ".!?" else "truncated")
    turns = [turn for (known, turn), _, _ in rows if known]
    cost, edits, said = cheapest([row[1:] for row in rows], faults)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)), cost, edits, said)


def test_repair_whole_and_in_parts(spark):
    random.seed(6)
    conversations = {}
    for conv in range(250):
        rows = []
        for turn in range(random.randint(1, 14)):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = random.choice(["Yes.", "No!", "Why?", "and then", "", " \n", None, f"Turn {turn}.", f"turn {turn}"])
            rows += [(random.choice([turn, turn, turn, turn, None]), role, text)] * random.choice([1, 1, 1, 2])
        conversations[conv] = rows
    table = spark.createDataFrame([(conv, *row, 1) for conv, rows in conversations.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, part int")
    wanted = {conv: plain_repair(rows) for conv, rows in conversations.items()}
    for part_turns in (10_000, 3):
        found = conversation_repair.repair(table, part_turns=part_turns).collect()
        assert {row.conv_id: (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit,
                              [tuple(m) for m in row.messages]) for row in found} == wanted
        assert len(found) == len(wanted)
    assert conversation_repair.repair(table.limit(0)).collect() == []


def test_equal_hashes_are_verified():
    records = conversation_repair.Records()
    one = records.add(records.add(records.add(0, "K"), "D"), "K")
    other = records.add(records.add(records.add(0, "K"), "I"), "K")
    assert records.order(one, other) < 0 < records.order(other, one)
    records.mark = [0] * len(records.mark)
    assert records.order(one, other) < 0 < records.order(other, one)
    assert records.order(one, one) == 0
