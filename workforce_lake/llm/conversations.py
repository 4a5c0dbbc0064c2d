"""Repair of conversations whose turns are missing, blank, repeated or out of role.

A chat template wants an optional system turn and then user and assistant turns in alternation.
The cheapest edits that bring a conversation there are found in one pass over its turns. For each
role that the repaired text can have reached, the best list of edits so far is a node that points
to the list it extends, so lists share their beginnings and a step costs the same however long
the conversation is. Of equally cheap lists the least in ASCII order wins; where two lists first
differ is found by jumps of powers of two over their nodes and rolling hashes of the lists.

As soon as all lists that can still win have the same beginning, that part is settled: its turns
are handed on and forgotten.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What the repaired text can end with, and the role initials that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The role of an inserted or re-roled turn after each end.
NEXT_ROLE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# From any end, what follows another end can be had for less than this.
LARGEST_LEAD = 7
SETTLE_AFTER = 64

MODULUS = (1 << 61) - 1
BASE = 1_000_003

WHITE_SPACE = r"[\x20\x09-\x0D]"
REPAIRED = "conv_id {id}, step long, edit string, turn long, fault string, old_role string, role string, text string"


@dataclass
class EditLists:
    """Lists of edits that share their beginnings. List 0 is empty; every other one is the list
    ``up[0]`` and one more edit, and ``up[k]`` is what it was ``2 ** k`` edits ago."""

    edit: list[str] = field(default_factory=lambda: [""])
    length: list[int] = field(default_factory=lambda: [0])
    hash: list[int] = field(default_factory=lambda: [0])
    up: list[list[int]] = field(default_factory=lambda: [[]])

    def extended(self, node: int, edit: str) -> int:
        up, k = [node], 0
        while k < len(self.up[up[k]]):
            up.append(self.up[up[k]][k])
            k += 1
        self.edit.append(edit)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(edit)) % MODULUS)
        self.up.append(up)
        return len(self.edit) - 1

    def beginning(self, node: int, length: int) -> int:
        """What the list was when it had ``length`` edits."""
        while (extra := self.length[node] - length) > 0:
            node = self.up[node][extra.bit_length() - 1]
        return node

    def text(self, node: int, after: int = 0) -> str:
        """The edits of the list beyond those of its beginning ``after``."""
        found = []
        while node != after:
            found.append(self.edit[node])
            node = self.up[node][0]
        return "".join(reversed(found))

    def same(self, a: int, b: int) -> bool:
        """Whether two lists of one length are equal, edit by edit."""
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether list ``a`` comes before list ``b`` in ASCII order."""
        shorter = min(self.length[a], self.length[b])
        x, y = self.beginning(a, shorter), self.beginning(b, shorter)
        if self.hash[x] == self.hash[y] and self.same(x, y):
            return self.length[a] < self.length[b]
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.edit[x] != self.edit[y] and self.same(self.up[x][0], self.up[y][0]):
            return self.edit[x] < self.edit[y]
        return self.text(a) < self.text(b)  # two different lists had one hash

    def shared(self, nodes: list[int]) -> int:
        """The longest list that all of ``nodes`` extend."""
        length = min(self.length[n] for n in nodes)
        nodes = [self.beginning(n, length) for n in nodes]
        while len(set(nodes)) > 1:
            nodes = [self.up[n][0] for n in nodes]
        return nodes[0]


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """Edits for ``(role initial, fault)`` turns, in pieces as they are settled.

    Joined, the pieces are the cheapest edits whose result has the role initials
    ``(s?(ua)+)?``, the least in ASCII order of equally cheap ones.
    """
    lists = EditLists()
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(found: dict[int, tuple[int, int]], end: int, cost: int, node: int, edit: str) -> bool:
        old = found.get(end)
        if old and old[0] < cost:
            return False
        new = lists.extended(node, edit)
        if old and old[0] == cost and not lists.less(new, old[1]):
            return False
        found[end] = cost, new
        return True

    def with_inserts(found: dict[int, tuple[int, int]]) -> None:
        waiting = list(found)
        while waiting:
            end = waiting.pop(0)
            cost, node = found[end]
            if offer(found, NEXT_ROLE[end][1], cost + COSTS[INSERT], node, INSERT):
                waiting.append(NEXT_ROLE[end][1])

    with_inserts(best)
    for done, (initial, fault) in enumerate(turns, 1):
        found: dict[int, tuple[int, int]] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for end, (cost, node) in best.items():
            offer(found, end, cost + COSTS[DELETE], node, DELETE)
            if fault not in (BLANK, DUPLICATE):
                if initial in FOLLOWS[end]:
                    offer(found, FOLLOWS[end][initial], cost + COSTS[KEEP] + extra, node, KEEP)
                offer(found, NEXT_ROLE[end][1], cost + COSTS[REROLE] + extra, node, REROLE)
        with_inserts(found)
        least = min(cost for cost, _ in found.values())
        best = {end: (cost - least, node) for end, (cost, node) in found.items() if cost <= least + LARGEST_LEAD}
        if done % SETTLE_AFTER == 0:
            settled = lists.shared([node for _, node in best.values()])
            if settled:
                yield lists.text(settled)
            rest, lists = {end: lists.text(node, settled) for end, (_, node) in best.items()}, EditLists()
            known = {"": 0}
            for text in rest.values():
                for k in range(1, len(text) + 1):
                    if text[:k] not in known:
                        known[text[:k]] = lists.extended(known[text[:k - 1]], text[k - 1])
            best = {end: (cost, known[rest[end]]) for end, (cost, _) in best.items()}
    cost, node = best[ASSISTANT]
    nothing_kept = best.get(START)
    if nothing_kept and (nothing_kept[0] < cost or nothing_kept[0] == cost and lists.less(nothing_kept[1], node)):
        node = nothing_kept[1]
    yield lists.text(node)


def repaired_turns(turns: Iterable[dict]) -> Iterator[dict]:
    """The turns of one conversation, in order, with the edit that each needs and with inserted
    turns. Deleted turns have no new role and text."""
    waiting: deque[dict] = deque()

    def read() -> Iterator[tuple[str, str | None]]:
        for turn in turns:
            waiting.append(turn)
            yield turn["role"][:1], turn["fault"]

    end, step = START, 0
    for edits in cheapest_edits(read()):
        for edit in edits:
            old = {"turn": None, "fault": None, "role": None, "text": ""} if edit == INSERT else waiting.popleft()
            role, text = old["role"], old["text"]
            if edit == DELETE:
                role = text = None
            elif edit == KEEP:
                end = FOLLOWS[end][role[:1]]
            else:
                role, end = NEXT_ROLE[end]
            yield {"step": step, "edit": edit, "turn": old["turn"], "fault": old["fault"], "old_role": old["role"], "role": role, "text": text}
            step += 1


def conversation_report(edited: Iterable[dict]) -> dict:
    """Faults, cost, edits and digest of one conversation from its ``repaired_turns``."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    numbers, illegal, cost, before, digest, started, edits = [], 0, 0, None, hashlib.sha256(), False, []
    for row in edited:
        edits.append(row["edit"])
        cost += COSTS[row["edit"]]
        if row["edit"] != INSERT:
            if row["fault"]:
                faults[row["fault"]] += 1
            cost += TRUNCATED_COST if row["fault"] == TRUNCATED and row["edit"] != DELETE else 0
            illegal += before is not None and before + row["old_role"][:1] not in ("su", "ua", "au")
            before = row["old_role"][:1]
            if row["turn"] is not None:
                numbers = [numbers[0], row["turn"], numbers[2] + (numbers[1] != row["turn"])] if numbers else [row["turn"], row["turn"], 1]
        if row["edit"] != DELETE:
            digest.update(f"{chr(10) if started else ''}{row['role']}:{row['text']}".encode("utf-8", "surrogatepass"))
            started = True
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return {"gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation side by side in one partition, in order, with their fault."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){WHITE_SPACE}*\z", 1)
    fault = (F.when(last == "", BLANK).when(F.row_number().over(alike) > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED))
    return (filled.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1_000) for row in batch.slice(part, 1_000).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + len(row.get("audit") or "")
        if len(held) >= 5_000 or size >= 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_id(turns: DataFrame) -> tuple[str, pa.DataType]:
    kind = turns.schema["conv_id"].dataType.simpleString()
    return kind, {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and the inserted turns.

    ``edit`` is K (kept), R (new role), D (deleted) or I (inserted, empty text); ``step`` numbers
    the rows of a conversation. Turns are in order of ``turn`` (nulls first), then role and text.
    A turn's ``fault`` is ``blank``, ``duplicate`` (role and text were there before) or ``truncated``
    (no closing mark at the end). A null role or text counts as one space. Columns other than the
    four are ignored. A conversation is repaired by one task, which holds only the turns whose edits
    aren't settled.
    """
    kind, id_type = _arrow_id(turns)
    schema = pa.schema([("conv_id", id_type), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
                        ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(({"conv_id": c, **row} for c, rows in _conversations(batches) for row in repaired_turns(rows)), schema)

    return _in_order(turns).mapInArrow(repair, REPAIRED.format(id=kind))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` successions of roles, and ``cost``, edits (``audit``) and SHA-256 of
    the repair that ``repair_conversations`` makes of the same turns."""
    kind, id_type = _arrow_id(turns)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([("conv_id", id_type), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(({"conv_id": c, **conversation_report(repaired_turns(rows))} for c, rows in _conversations(batches)), schema)

    return _in_order(turns).mapInArrow(report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
