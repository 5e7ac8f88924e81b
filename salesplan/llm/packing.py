"""Packing documents into training sequences, in order, by dynamic programming.

Documents follow each other as one stream of tokens.  Sequences are windows of
that stream; a window may end after a document, after a sentence or, where
neither is near, inside one.  The cuts minimise the padding of all windows plus
a penalty for each document that a cut truncates.
"""

from __future__ import annotations

import json
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, text_slices
from salesplan.llm.tokens import encoder

#: Tokens cut at once; the last window of a stretch is cut anew with the tokens that follow.
STRETCH = 1 << 20
#: Cost of a cut, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, INNER_CUT = 4, 12
#: Cost of a sequence, so that short unpadded ones are made only where they save more padding than this.
SEQUENCE = 32
#: Distance of the places inside a long sentence where it may be cut.
INNER_STEP = 64


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes of ``places`` at which to cut, the first and last included.

    ``places`` ascend by ``length`` at most.  A window of n tokens costs
    ``length - n``, or nothing if n is a power of two (such sequences aren't
    padded), and each cut its penalty.  The least cost up to place j is
    ``length - place j + penalty j`` plus the least ``cost i + place i`` of the
    places one window back; those minima leave a monotone queue, so each place
    enters and leaves it once.  Of equal costs, the longest window counts.
    """
    at, price = places.tolist(), penalties.tolist()
    index = np.full(at[-1] - at[0] + 1, -1)
    index[places - at[0]] = np.arange(len(at))
    ends, begins, size = [], [], 1
    while size < length:
        later = np.arange(np.searchsorted(places, at[0] + size), len(at))
        before = index[places[later] - at[0] - size]
        ends.append(later[before >= 0])
        begins.append(before[before >= 0])
        size *= 2
    ends = np.concatenate([*ends, [len(at)]])
    order = np.argsort(ends, kind="stable")
    exact = iter(zip(ends[order].tolist(), np.concatenate([*begins, [0]])[order].tolist()))
    end, begin = next(exact)
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(at[0], at[0], 0)])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, i = queue[0]
        least += length - here
        while end == j:
            if cost[begin] < least:
                least, i = cost[begin], begin
            end, begin = next(exact)
        least += price[j]
        cost[j], back[j] = least, i
        least += here
        while queue and queue[-1][0] > least:
            queue.pop()
        queue.append((least, here, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end in a stretch of tokens, and what each cut costs.

    Every window costs ``SEQUENCE``; ends of documents add nothing.  Sentences end after the ids marked in
    ``sentence_end``; stretches without an end can be cut every ``INNER_STEP``
    tokens.
    """
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][sentence_end[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[0] = cost[-1] = 0
    ends = np.flatnonzero(cost >= 0)
    gaps = np.diff(ends)
    for i in np.flatnonzero(gaps > INNER_STEP).tolist():
        cost[ends[i] + INNER_STEP:ends[i + 1]:INNER_STEP] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places] + SEQUENCE


def sentence_ends(tokenizer: str) -> np.ndarray:
    """For each id of a byte-level vocabulary, whether its piece closes a sentence or a line."""
    vocabulary = encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True)
    marks = np.zeros(max(vocabulary.values()) + 1, bool)
    for piece, number in vocabulary.items():
        marks[number] = piece.rstrip("\"')").endswith((".", "!", "?", json.loads('"\\u010a"')))
    return marks


class Packer:
    """Cuts a stream of documents into windows, holding one stretch of tokens at a time."""

    def __init__(self, length: int, marks: np.ndarray, first_sequence: int):
        self.length, self.marks, self.sequence = length, marks, first_sequence
        self.held: list[tuple[int | None, int, int, np.ndarray]] = []  # document, ids before, its size, ids
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        rows = []
        for at in range(0, len(ids), STRETCH):
            part = ids[at:at + STRETCH]
            self.held.append((doc_id, at, len(ids), part))
            self.tokens += len(part)
            if self.tokens >= STRETCH:
                rows += self.cut(last=False)
        return rows

    def cut(self, last: bool) -> list[tuple]:
        """Pieces of the finished windows; unless it is the end, the last windows stay for the next stretch."""
        if not self.held:
            return []
        ids = np.concatenate([h[3] for h in self.held])
        starts = np.concatenate([[0], np.cumsum([len(h[3]) for h in self.held])])
        finished = [starts[i + 1] for i, h in enumerate(self.held) if h[1] + len(h[3]) == h[2]]
        places, penalties = cut_places(ids, np.array(finished, np.int64), self.marks)
        windows = places[best_cuts(places, penalties, self.length)]
        if not last:  # these windows end where the stretch does, not where it is best
            windows = windows[windows <= len(ids) - 4 * self.length]
        rows, doc = [], 0
        for a, b in zip(windows[:-1].tolist(), windows[1:].tolist()):
            at = a
            while at < b:
                while starts[doc + 1] <= at:
                    doc += 1
                doc_id, before, size, own = self.held[doc]
                stop = min(b, int(starts[doc + 1]))
                rows.append((doc_id, before + at - int(starts[doc]), stop - at,
                             zlib.crc32(ids[at:stop].astype("<u4").tobytes()), size, self.sequence, at - a))
                at = stop
            self.sequence += 1
        end = int(windows[-1])
        rest = []
        for i, (doc_id, before, size, own) in enumerate(self.held):
            skip = max(0, end - int(starts[i]))
            if skip < len(own):
                rest.append((doc_id, before + skip, size, own[skip:]))
        self.held, self.tokens = rest, len(ids) - end
        return rows


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    A row is a piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Each document is its ids and ``end_id``; missing and empty texts are that
    id alone, and rows that repeat an id are separate documents.  Every token
    lies in exactly one piece.  Documents keep the order in which they are
    read; each partition of ``docs`` is a stream of its own, so nothing is
    shuffled and at most ``STRETCH`` tokens and one text are held in memory.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

    def run(batches):
        packer, target = None, arrow_schema(schema)

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), target.types)], schema=target)

        for part in text_slices(batches, "text"):
            packer = packer or Packer(length, sentence_ends(tokenizer), TaskContext.get().partitionId() << 40)
            texts = encoder(tokenizer).encode(part.column("text").to_pylist())
            rows = [row for doc, ids in zip(part.column("doc_id").to_pylist(), texts)
                    for row in packer.add(doc, np.append(ids, np.uint32(end_id)))]
            if rows:
                yield table(rows)
        if packer and (rows := packer.cut(last=True)):
            yield table(rows)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
