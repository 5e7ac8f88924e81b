"""Repairing the turn structure of conversations with the fewest changes.

A well-formed conversation is an optional system message, then user and
assistant in turn, the assistant last.  Messages can be kept, given another
role, deleted, or inserted empty; a depth-first branch-and-bound search finds
the cheapest edits and proves that nothing is cheaper.

Messages stream through a task in order.  The search takes ``BLOCK`` of them at
a time and starts from the best way to each end of the block before, so a
conversation of any length needs memory for one block and for its own audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, text_slices

#: Costs of the edits, and of a truncated message that isn't deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Initials that may follow each other; "^" stands for the start.
FOLLOWS = {"^": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Messages searched at once.
BLOCK = 32
#: Two inserted messages lead from any end of a block to what any other end allows.
SLACK = 2 * INSERT
SPACE = " \t\n\v\f\r"

#: What was emitted last, the cost so far, and the audit since the start of the search.
Way = tuple[str, int, str]


def other_role(last: str) -> str:
    """The user or assistant initial that may follow."""
    return FOLLOWS[last][-1]


@lru_cache(maxsize=100_000)
def cheapest_ways(codes: str, starts: tuple[Way, ...], final: bool) -> tuple[Way, ...]:
    """The least (cost, audit) to each end of a run of messages, or to a well-formed end if it is the ``final`` one.

    A code is a message's role initial (``?`` if it is neither s, u nor a), in
    upper case (``!``) if it is truncated, or ``x`` if it must go.  Edits that
    cost the same are told apart by their audits, the ASCII-least first.  Of
    two audits that reach one node at one cost neither is the start of the
    other, so a worse prefix stays worse whatever follows.
    """
    least = [0] * (len(codes) + 1)  # what the messages from here on cost at least, whatever stands before them
    for i in range(len(codes) - 1, -1, -1):
        code = codes[i]
        least[i] = least[i + 1] + (DELETE if code == "x" or code == "!" or code.isupper() else REROLE if code == "?" else 0)
    best: dict[tuple[int, str], tuple[int, str]] = {}  # dominance: the best known prefix of each node
    ends: dict[str, tuple[int, str]] = {}
    incumbent: tuple[int, str] | None = None
    stack = [(0, last, cost, audit) for last, cost, audit in sorted(starts, key=lambda s: -s[1])]
    while stack:
        i, last, cost, audit = stack.pop()
        known = best.get((i, last))
        if known and known <= (cost, audit):
            continue
        if incumbent and cost + least[i] > incumbent[0] + (0 if final else SLACK):
            continue
        best[i, last] = cost, audit
        if i == len(codes):
            if not final or last in "^a":
                ends[last] = cost, audit
                incumbent = min(incumbent or (cost, audit), (cost, audit))
            if not final:
                continue
        following = other_role(last)
        stack.append((i, following, cost + INSERT, audit + "I"))
        if i == len(codes):
            continue
        code = codes[i]
        stack.append((i + 1, last, cost + DELETE, audit + "D"))
        if code == "x":
            continue
        extra = TRUNCATED if code == "!" or code.isupper() else 0
        if code.lower() != following:
            stack.append((i + 1, following, cost + REROLE + extra, audit + "R"))
        if code.lower() in FOLLOWS[last]:
            stack.append((i + 1, code.lower(), cost + extra, audit + "K"))
    if final:
        return tuple((last, *way) for last, way in ends.items() if way == incumbent)
    return tuple((last, *way) for last, way in ends.items() if way[0] <= incumbent[0] + SLACK)


def edited(edits: str, messages: Iterable[tuple[str, str]], last: str = "^") -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of the messages that stand after ``edits``, where ``last`` was emitted before them."""
    messages = iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(messages)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else other_role(last)
        yield edit, role if edit == "K" else ROLES[last], text


@dataclass
class Survivor:
    """The best way so far to one end: its audit as linked pieces, and the hash of what it emits."""

    last: str = "^"
    cost: int = 0
    audit: tuple | None = None
    text: object = field(default_factory=hashlib.sha256)

    def after(self, last: str, cost: int, edits: str, messages: list[tuple[str, str]]) -> "Survivor":
        text, first = self.text.copy(), self.last == "^"
        for _, role, words in edited(edits, messages, self.last):
            text.update(f"{'' if first else chr(10)}{role}:{words}".encode())
            first = False
        return Survivor(last, cost, (self.audit, edits), text)

    def edits(self) -> str:
        pieces, link = [], self.audit
        while link:
            link, own = link
            pieces.append(own)
        return "".join(reversed(pieces))


class Repair:
    """One conversation, taken message by message."""

    def __init__(self):
        self.ways = [Survivor()]  # by ascending audit
        self.codes, self.messages = [], []
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        code = initial if initial and initial in "sua" else "?"
        words = text.rstrip(SPACE)
        if not words:
            self.blank += 1
            code = "x"
        elif repeated:
            self.duplicate += 1
            code = "x"
        elif words[-1] not in ".!?":
            self.truncated += 1
            code = "!" if code == "?" else code.upper()
        if len(self.codes) == BLOCK:
            self.search(final=False)
        self.codes.append(code)
        self.messages.append((role, text))

    def search(self, final: bool) -> None:
        base = min(way.cost for way in self.ways)
        starts = tuple((way.last, way.cost - base, str(rank)) for rank, way in enumerate(self.ways))
        found = sorted(cheapest_ways("".join(self.codes), starts, final), key=lambda way: way[2])
        self.ways = [self.ways[int(audit[0])].after(last, base + cost, audit[1:], self.messages)
                     for last, cost, audit in found]
        self.codes, self.messages = [], []

    def report(self) -> tuple:
        self.search(final=True)
        way = self.ways[0]
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, way.cost, way.edits(),
                way.text.hexdigest())


def numbered(messages: DataFrame) -> DataFrame:
    """The columns a repair needs, with a number ``at`` that keeps the order of messages of one turn."""
    return messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                           F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
                           F.monotonically_increasing_id().alias("at"))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``messages (conv_id, turn, role, text)``, and its cheapest repair.

    Messages count by turn, those without one first, and within a turn as they
    were read.  A missing role or text counts as one space; messages without a
    ``conv_id`` form one conversation.  Other columns are left out.

    Returns per conversation ``gaps`` (turn numbers left out between the first
    and the last), the number of messages that are ``blank``, else
    ``duplicate`` (role and text seen earlier), else ``truncated`` (no closing
    ``.``, ``!`` or ``?``), the ``illegal`` neighbours by role, the repair's
    ``cost`` and ``audit`` (K keep, R other role, D delete, I insert), and
    ``repaired_sha256`` of its ``role:text`` lines.  Conversations listed in
    ``conversations (conv_id)`` that have no messages get zeros, an empty audit
    and the hash of nothing.

    Texts are shuffled once: what says that a message is repeated is found
    within the partitions that the search uses.
    """
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    rows = numbered(messages).withColumn("real", F.lit(True))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                                .withColumn("real", F.lit(False)), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn", "at")
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    rows = rows.sortWithinPartitions("conv_id", "turn", "at")

    def run(batches):
        target, current, state = arrow_schema(schema), None, None

        for part in text_slices(batches, "text"):
            done = []
            columns = (part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated", "real"))
            for conv, turn, role, text, repeated, real in zip(*columns):
                if state is None or conv != current:
                    if state:
                        done.append((current, *state.report()))
                    current, state = conv, Repair()
                if real:
                    state.add(turn, role, text, repeated)
            if done:
                yield record_batch(done, target)
        if state:
            yield record_batch([(current, *state.report())], target)

    return rows.select("conv_id", "turn", "role", "text", "repeated", "real").mapInArrow(run, schema)


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages ``(conv_id, position, edit, role, text)`` that stand after the ``audit`` of ``repairs``.

    ``messages`` must be the rows that :func:`repair` judged.  Each audit
    travels as the first row of its conversation, so messages stream past it.
    """
    schema = "conv_id long, position long, edit string, role string, text string"
    audits = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("kind"))
    rows = numbered(messages).withColumn("kind", F.lit(1)).unionByName(audits, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "at")

    def run(batches):
        target = arrow_schema(schema)
        conv, audit, at, last, position = None, "", 0, "^", 0

        def upto_next(message):
            """Edits up to and including that of ``message``; without one, what is left."""
            nonlocal at, last, position
            end = at
            while end < len(audit) and audit[end] == "I":
                end += 1
            end += message is not None
            for edit, role, text in edited(audit[at:end], [message], last):
                out.append((conv, position, edit, role, text))
                last, position = role[0], position + 1
            at = end

        for part in text_slices(batches, "text"):
            out = []
            for own, role, text, kind in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text", "kind"))):
                if kind:
                    upto_next((role, text))
                else:
                    upto_next(None)
                    conv, audit, at, last, position = own, text, 0, "^", 0
            if out:
                yield record_batch(out, target)
        out = []
        upto_next(None)
        if out:
            yield record_batch(out, target)

    return rows.select("conv_id", "role", "text", "kind").mapInArrow(run, schema)
