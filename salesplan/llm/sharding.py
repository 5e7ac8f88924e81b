"""Shards of near equal size, by key ranges between sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together.  A
sample in which a record's chance grows with its size gives quantile boundaries
of that order; the ranges between them are measured, and those that hold too
much are subdivided, in the end between copies of one text.  Each range then
goes whole to the emptiest shard.  Everything but the choice of boundaries is
Spark's own joins, windows and aggregates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesplan.llm.common import staged

#: Ranges a shard is made of; the more, the closer the shards' sizes.
RANGES_PER_SHARD = 64
#: Records sampled for each range.
SAMPLED_PER_RANGE = 8
#: A range of more than this many times its fair size is subdivided.
OVERFULL = 2
#: Copies of one text share a shard up to this part of it.
WHOLE_TEXT = 0.25
#: Boundaries are looked up by the top bits of the key.
CELL_BITS = 12
#: The lowest id, at which the range of a text begins.
LOWEST = -(1 << 63)

Key = tuple[int, int]  # hash of the text, id


@dataclass(frozen=True)
class Range:
    """A measured range of keys, from ``low`` to ``high``."""

    number: int
    rows: int
    size: int
    low: Key
    high: Key


def boundaries(sample: list[tuple[int, int, float]], fair: float) -> list[Key]:
    """Keys that cut a sample of ``(hash, id, weight)`` into stretches of about ``fair``.

    A boundary stands before a whole text, unless its copies alone weigh more.
    """
    copies: dict[int, list[tuple[int, float]]] = {}
    for text_hash, doc_id, weight in sorted(sample):
        copies.setdefault(text_hash, []).append((doc_id, weight))
    found, held = [], 0.0
    for text_hash, own in copies.items():
        if held >= fair or sum(w for _, w in own) >= fair:
            found.append((text_hash, LOWEST))
            held = 0.0
        for doc_id, weight in own:
            if held >= fair and len(own) > 1:
                found.append((text_hash, doc_id))
                held = 0.0
            held += weight
    return found


def range_number(cuts: list[Key], text_hash: Column, doc_id: Column) -> Column:
    """How many of the ascending ``cuts`` stand at or before a key."""
    cells = [{"before": 0, "cuts": []} for _ in range(1 << CELL_BITS)]
    half = 1 << CELL_BITS - 1
    for h, d in cuts:
        cells[(h >> 64 - CELL_BITS) + half]["cuts"].append({"h": h, "d": d})
    for a, b in zip(cells, cells[1:]):
        b["before"] = a["before"] + len(a["cuts"])
    table = F.from_json(F.lit(json.dumps(cells)), "array<struct<before: int, cuts: array<struct<h: long, d: long>>>>")
    cell = F.element_at(table, (F.shiftright(text_hash, 64 - CELL_BITS) + half + 1).cast("int"))
    key = F.struct(text_hash.alias("h"), doc_id.alias("d"))
    return cell["before"] + F.size(F.filter(cell["cuts"], lambda cut: cut <= key))


def looked_up(values: list[int], number: Column) -> Column:
    """``values[number]``."""
    return F.element_at(F.from_json(F.lit(json.dumps(values)), "array<int>"), number + 1)


def measured(keys: DataFrame, cuts: list[Key]) -> list[Range]:
    """Size and outermost keys of each range that isn't empty."""
    rows = (keys.groupBy(range_number(cuts, F.col("h"), F.col("d")).alias("number"))
            .agg(F.count("*").alias("rows"), F.sum("size").alias("size"), F.min(F.struct("h", "d")).alias("low"),
                 F.max(F.struct("h", "d")).alias("high")))
    return [Range(r.number, r.rows, r.size, tuple(r.low), tuple(r.high)) for r in rows.collect()]


def balanced_cuts(keys: DataFrame, parts: int) -> tuple[list[Key], list[Range], float]:
    """Boundaries of about ``parts`` ranges over ``keys (h, d, size)``, the measured ranges, and their fair size.

    Only the sample, the boundaries and one row per range reach the driver;
    all are as many as the ranges.  Every pass subdivides each overfull range,
    until what it holds has one key.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    fair, step = max(1, total / parts), max(1, total / (parts * SAMPLED_PER_RANGE))

    def sample(rows: DataFrame) -> list[tuple[int, int, float]]:
        drawn = rows.where(F.rand(17) * step < F.col("size"))
        return [(r.h, r.d, max(r.size, step)) for r in drawn.select("h", "d", "size").collect()]

    cuts = sorted(set(boundaries(sample(keys), fair)))
    while True:
        ranges = measured(keys, cuts)
        overfull = [r for r in ranges if r.size > OVERFULL * fair and r.low != r.high]
        if not overfull:
            return cuts, ranges, fair
        inside = range_number(cuts, F.col("h"), F.col("d")).isin([r.number for r in overfull])
        cuts = sorted({*cuts, *boundaries(sample(keys.where(inside)), fair / 2), *(r.high for r in overfull)})


def dealt(ranges: list[Range], shards: int, fair: float) -> dict[int, list[int]]:
    """The shard of each range, or the shards of its pieces.

    Lots go, largest first, to the shard that holds least.  A lot is a range,
    or all ranges that share the copies of one text, unless these are more than
    ``WHOLE_TEXT`` of a shard.  A range that is overfull with rows of a single
    key is dealt in several pieces.
    """
    lots: list[list[tuple[float, int]]] = []
    before = None
    for r in sorted(ranges, key=lambda r: r.number):
        count = min(r.rows, round(r.size / fair)) if r.low == r.high and r.size > OVERFULL * fair else 1
        if before is None or before.high[0] != r.low[0]:
            lots.append([])
        lots[-1] += [(r.size / count, r.number)] * count
        before = r
    most = WHOLE_TEXT * sum(r.size for r in ranges) / shards
    lots = [part for lot in lots for part in ([lot] if sum(s for s, _ in lot) <= most else [[piece] for piece in lot])]
    load = [(0.0, shard) for shard in range(shards)]
    placed: dict[int, list[int]] = {}
    for lot in sorted(lots, key=lambda lot: (-sum(s for s, _ in lot), lot)):
        held, shard = load[0]
        heapreplace(load, (held + sum(s for s, _ in lot), shard))
        for _, number in lot:
            placed.setdefault(number, []).append(shard)
    return placed


def write_shards(docs: DataFrame, folder: str, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` to ``folder`` as shards of near equal size, and return the stored records.

    A record's size is that of its text in UTF-8 plus 1, so missing and empty
    texts count too.  The result has the columns of ``docs``, ``shard`` (from 0)
    and ``slot``, the record's place in its shard, without gaps; columns of
    ``docs`` with these names are replaced.  Equal texts share a shard, unless
    they make up more than ``WHOLE_TEXT`` of one.  Records without an id stand
    before others of their text; rows that repeat id and text are kept, in any
    order.  An empty table gives no records, and a single huge record fills a
    range of its own.

    Texts are read twice and shuffled once; sampling and measuring work on a
    table of hashes, ids and sizes.
    """
    spark = docs.sparkSession
    h, d = F.xxhash64(F.col(text).cast("string")), F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST))
    size = F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + 1
    keys = staged(docs.select(h.alias("h"), d.alias("d"), size.alias("size")), "shard-keys")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a range is sorted in one task
    cuts, ranges, fair = balanced_cuts(keys, max(shards * RANGES_PER_SHARD, tasks))

    placed = dealt(ranges, shards, fair)
    count = len(cuts) + 1
    pieces = [len(placed.get(n, [0])) for n in range(count)]
    first = [0, *accumulate(pieces)][:-1]
    number = range_number(cuts, h, d)
    part = looked_up(first, number) + F.floor(F.rand(3) * looked_up(pieces, number)).cast("int")
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*own).alias("record"), part.alias("part"), h.alias("h"), d.alias("d"))
    rows = rows.withColumn("shard", looked_up([s for n in range(count) for s in placed.get(n, [0])], F.col("part")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("h", "d")).cast("long") - 1
    rows = rows.withColumn("place", place).drop("h", "d")
    rows.write.partitionBy("shard").parquet(f"{folder}/records")

    stored = spark.read.schema(rows.schema).parquet(f"{folder}/records")
    held = stored.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    bases = held.select("shard", "part", before.alias("before"))  # one row per range
    return (stored.join(F.broadcast(bases), ["shard", "part"])
            .select("record.*", "shard", (F.col("place") + F.col("before")).alias("slot")))
