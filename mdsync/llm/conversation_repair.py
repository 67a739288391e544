"""Repair of conversations with the fewest edits, and a record of the edits.

A repaired conversation is an optional system message and then pairs of a user and
an assistant message. Rows are kept (K), given another role (R) or deleted (D), and
empty messages are inserted (I). For each row and each role that the messages so
far can end with, the cheapest edits are held; of equally cheap ones those that
come first in ASCII order.

Records of edits share their beginnings as linked nodes. A node knows its
ancestors 1, 2, 4, ... steps back and a hash of all edits up to it, so where two
records part is found in a logarithmic number of steps.

A conversation of many turns is cut into parts. Each part first tells what it
costs from any role to any other. Choosing among these sums needs a few numbers
for each part, and then every part is edited on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cmp_to_key

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdsync.llm.columns import SPACES
from mdsync.llm.store import written

PART_TURNS = 10_000
RELABEL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
NAMES = {"u": "user", "a": "assistant"}

# What the messages so far end with: nothing, a system, a user or an assistant
# message; and which of them may follow.
NOTHING, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (NOTHING, ASSISTANT)

Costs = dict[int, tuple[int, int]]


class Records:
    """Strings of edits that share their beginnings. Node 0 is the empty one."""

    def __init__(self) -> None:
        self.edit, self.depth, self.mark = [""], [0], [0]
        self.back: list[list[int]] = [[]]

    def add(self, node: int, edit: str) -> int:
        back = [node]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.depth.append(self.depth[node] + 1)
        self.mark.append((self.mark[node] * 1_000_003 + ord(edit)) % (2 ** 61 - 1))
        self.back.append(back)
        return len(self.edit) - 1

    def cut(self, node: int, depth: int) -> int:
        """The node's first `depth` edits."""
        while self.depth[node] > depth:
            node = self.back[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def order(self, one: int, other: int) -> int:
        """Below 0 if the first record sorts before the second, 0 if they are equal."""
        depth = min(self.depth[one], self.depth[other])
        a, b = self.cut(one, depth), self.cut(other, depth)
        if self.mark[a] != self.mark[b]:
            for k in reversed(range(len(self.back[a]))):
                if k < len(self.back[a]) and self.mark[self.back[a][k]] != self.mark[self.back[b][k]]:
                    a, b = self.back[a][k], self.back[b][k]
        # Equal hashes are no proof: look for an earlier difference up to the node that both share.
        x, y = a, b
        while x != y:
            if self.edit[x] != self.edit[y]:
                a, b = x, y
            x, y = self.back[x][0], self.back[y][0]
        if self.edit[a] != self.edit[b]:
            return -1 if self.edit[a] < self.edit[b] else 1
        return self.depth[one] - self.depth[other]

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.back[node][0]
        return "".join(reversed(edits))


def offer(found: Costs, records: Records, end: int, cost: int, node: int, edit: str) -> None:
    """Hold a way to `end` if it is the best so far."""
    held = found.get(end)
    if held and held[0] < cost:
        return
    node = records.add(node, edit)
    if not held or cost < held[0] or records.order(node, held[1]) < 0:
        found[end] = cost, node


def with_inserts(found: Costs, records: Records) -> Costs:
    """Also what inserted messages lead to; more than two in a row never pay."""
    found = dict(found)
    for _ in range(2):
        for end, (cost, node) in list(found.items()):
            for role in NAMES:
                if (end, role) in AFTER:
                    offer(found, records, AFTER[end, role], cost + INSERT, node, "I")
    return found


def best_edits(rows: Iterable[tuple[str, str]], begin: int, records: Records) -> Costs:
    """The cost and record of the best edits of rows, given as role initial and
    fault, to each end: after the last row, or CLOSED where the conversation is
    complete after inserts."""
    found: Costs = {begin: (0, 0)}
    for initial, fault in rows:
        before, found = with_inserts(found, records), {}
        for end, (cost, node) in before.items():
            if fault not in (BLANK, DUPLICATE):
                late = UNFINISHED * (fault == TRUNCATED)
                if (end, initial) in AFTER:
                    offer(found, records, AFTER[end, initial], cost + late, node, "K")
                for role in NAMES:
                    if (end, role) in AFTER:
                        offer(found, records, AFTER[end, role], cost + late + RELABEL, node, "R")
            offer(found, records, end, cost + DELETE, node, "D")
    ends = [way for end, way in with_inserts(found, records).items() if end in COMPLETE]
    closed = min(ends, key=cmp_to_key(lambda x, y: x[0] - y[0] or records.order(x[1], y[1])))
    return found | {CLOSED: closed}


def faults(rows: list[dict]) -> list[str]:
    """The first fault of each row, or ''."""
    seen, out = set(), []
    for row in rows:
        said = row["text"].rstrip(SPACES)
        key = row["role"], row["text"]
        out.append(BLANK if not said else DUPLICATE if row["seen"] or key in seen else "" if said[-1] in ".!?" else TRUNCATED)
        seen.add(key)
    return out


def applied(rows: list[dict], edits: str, end: int) -> list[dict]:
    """The messages that edits make of rows, from what precedes them on."""
    messages, rest = [], iter(rows)
    for edit in edits:
        row = next(rest) if edit != "I" else None
        if edit == "D":
            continue
        initial = row["role"][:1] if edit == "K" else next(role for role in NAMES if (end, role) in AFTER)
        messages.append({"role": row["role"] if edit == "K" else NAMES[initial], "text": row["text"] if row else ""})
        end = AFTER[end, initial]
    return messages


def odd_neighbours(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


MESSAGES = "array<struct<role:string,text:string>>"
EDITED = (f"conv long, part long, least long, most long, turns long, first string, last string, blank long, duplicate long, "
          f"truncated long, illegal long, cost long, audit string, messages {MESSAGES}")
WAYS = "array<struct<begin:int,end:int,cost:long,place:int>>"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit each part from its begin to its end."""
    schema = pa.schema([
        *((name, pa.int64()) for name in ("conv", "part", "least", "most", "turns")), ("first", pa.string()), ("last", pa.string()),
        *((name, pa.int64()) for name in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), ("audit", pa.string()),
        ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            rows = part["rows"]
            fault = faults(rows)
            initials = [row["role"][:1] for row in rows]
            turns = {row["turn"] for row in rows} - {None}
            records = Records()
            cost, node = best_edits(zip(initials, fault, strict=True), part["begin"], records)[part["end"]]
            audit = records.text(node)
            out.append({
                "conv": part["conv"], "part": part["part"], "least": min(turns, default=None), "most": max(turns, default=None),
                "turns": len(turns), "first": initials[0], "last": initials[-1],
                **{kind: fault.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
                "illegal": odd_neighbours(initials), "cost": cost, "audit": audit,
                "messages": applied(rows, audit, part["begin"])})
        yield pa.RecordBatch.from_pylist(out, schema)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part costs from every begin to every end. `place` orders the
    records from one begin, which always part before their last row's edit."""
    for batch in batches:
        ways = []
        for rows in batch.column(2).to_pylist():
            pairs = [(row["role"][:1], fault) for row, fault in zip(rows, faults(rows), strict=True)]
            found = []
            for begin in range(CLOSED):
                records = Records()
                ends = best_edits(pairs, begin, records)
                order = sorted(ends, key=cmp_to_key(lambda a, b: records.order(ends[a][1], ends[b][1])))
                found += [{"begin": begin, "end": end, "cost": ends[end][0], "place": place} for place, end in enumerate(order)]
            ways.append(found)
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("place", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ways, kind)], names=["conv", "part", "ways"])


def chosen(parts: list[list[dict]]) -> list[tuple[int, int]]:
    """The begin and end of each part on the best way through all of them."""
    reached = {NOTHING: (0, 0)}
    steps = []
    for at, ways in enumerate(parts):
        found = {}
        for way in ways:
            if way["begin"] in reached and (way["end"] == CLOSED) == (at == len(parts) - 1):
                cost, order = reached[way["begin"]]
                found.setdefault(way["end"], []).append((cost + way["cost"], order, way["place"], way["begin"]))
        best = {end: min(options) for end, options in found.items()}
        steps.append({end: way[3] for end, way in best.items()})
        by_record = sorted(best, key=lambda end: best[end][1:3])
        reached = {end: (best[end][0], place) for place, end in enumerate(by_record)}
    end, out = CLOSED, []
    for step in reversed(steps):
        out.append((step[end], end))
        end = step[end]
    return out[::-1]


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [{"conv": row["conv"], "part": part["part"], "begin": begin, "end": end}
               for row in batch.to_pylist()
               for part, (begin, end) in zip(row["parts"], chosen([part["ways"] for part in row["parts"]]), strict=True)]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("conv", pa.int64()), ("part", pa.int64()),
                                                         ("begin", pa.int32()), ("end", pa.int32())]))


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen"))).alias("rows"))


def edited_in_parts(rows: DataFrame) -> DataFrame:
    """One row for each conversation, edited part by part and put together."""
    said = ["conv", "role", "text"]
    firsts = rows.groupBy(said).agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last")
    marked = rows.drop("seen").join(firsts.drop("_last"), said, "left").withColumn(
        "seen", F.coalesce(F.col("part") > F.col("_first"), F.lit(False)))
    parts = written(gathered(marked, "conv", "part"), "conversation-parts")
    ways = parts.mapInArrow(_ways, f"conv long, part long, ways {WAYS}")
    choices = (ways.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts"))
               .mapInArrow(_choices, "conv long, part long, begin int, end int"))
    edited = parts.join(choices, ["conv", "part"]).mapInArrow(_edited, EDITED)
    sums = [F.sum(name).alias(name) for name in ("turns", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    whole = edited.groupBy("conv").agg(F.min("least").alias("least"), F.max("most").alias("most"), *sums, F.sort_array(
        F.collect_list(F.struct("part", "first", "last", "audit", "messages"))).alias("parts"))
    between = F.expr("size(filter(sequence(1, size(parts) - 1), i -> "
                     "concat(parts[i - 1].last, parts[i].first) not in ('su', 'ua', 'au')))")
    return (whole.withColumn("illegal", F.col("illegal") + between).withColumn("audit", F.array_join("parts.audit", ""))
            .withColumn("messages", F.flatten("parts.messages")))


def repair(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation: its id, `gaps` in its turn numbers, rows that
    are `blank`, `duplicate` or `truncated`, `illegal` pairs of neighbouring roles,
    the `cost` and `audit` of its edits, and the repaired `messages`.

    Rows go by turn, null turns first; rows of one turn go by role and text. Null
    roles and texts count as a space. Ids and turns must be integers, ids not null.
    A task holds the rows of `part_turns` turn numbers of one conversation.
    """
    rows = rows.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
        F.lit(False).alias("seen"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-2 ** 62)).cast("long")
    spans = rows.groupBy("conv").agg(F.min("turn").alias("a"), F.max("turn").alias("b"))
    long = written(spans.where(F.floor(F.col("a") / part_turns) < F.floor(F.col("b") / part_turns)).select("conv"),
                   "long-conversations")
    some_long = not long.isEmpty()
    short = rows.join(long, "conv", "left_anti") if some_long else rows
    edited = (gathered(short, "conv").withColumn("part", F.lit(0).cast("long")).withColumn("begin", F.lit(NOTHING))
              .withColumn("end", F.lit(CLOSED)).mapInArrow(_edited, EDITED))
    columns = ["conv", "least", "most", "turns", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "messages"]
    edited = edited.select(columns)
    if some_long:
        edited = edited.union(edited_in_parts(rows.join(long, "conv", "left_semi").withColumn("part", part)).select(columns))
    return edited.select(
        F.col("conv").alias(conv_col), F.coalesce(F.expr("most - least + 1 - turns"), F.lit(0)).alias("gaps"),
        BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "messages")
