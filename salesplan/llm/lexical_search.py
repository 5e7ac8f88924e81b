"""The best documents for each of a set of queries, by weighted term frequencies.

Only the queries' own terms count for a score, so each document is reduced to
its bag: how often it holds each of them, and a factor for its length.  Many
documents share a bag, copies above all.  They form a class that is scored
once; the members of the best classes are then listed by ascending id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, map_rows, staged

#: Bytes of terms: ASCII letters, lower-cased, digits and all of other characters; the rest become spaces.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Text split into terms at once.
PART = 4 << 20
#: Query text handled in one pass over the documents; larger sets of queries take several passes.
PASS_BYTES = 1 << 20
#: Scores computed at once: classes times queries.
CELLS = 1 << 21
#: Stands for a missing document id, which comes first.
NO_ID = -(1 << 63)
#: Share of the length in a document's factor, in percent.
LENGTH_SHARE = 50


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    data = (text or "").encode().translate(TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PART) if at + PART < len(data) else -1
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass(frozen=True)
class Queries:
    """Numbered queries and the documents' terms they ask for, as lists of query numbers per term."""

    ids: list[int | None]
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    asking: np.ndarray

    @staticmethod
    def of(items: list[tuple[int | None, str]]) -> "Queries":
        vocabulary: dict[bytes, int] = {}
        asking: list[list[int]] = []
        for number, (_, text) in enumerate(items):
            for term in {t for part in terms(text) for t in part}:
                at = vocabulary.setdefault(term, len(vocabulary))
                if at == len(asking):
                    asking.append([])
                asking[at].append(number)
        starts = np.cumsum([0, *map(len, asking)])
        return Queries([i for i, _ in items], vocabulary, starts, np.array([q for own in asking for q in own], np.int64))


def bag(text: str | None, vocabulary: dict[bytes, int]) -> tuple[int, bytes]:
    """The number of all terms of a text, and of each in ``vocabulary``: term numbers, ascending, then counts."""
    total, counts = 0, Counter()
    for part in terms(text):
        total += len(part)
        counts.update(part)
    own = sorted((vocabulary[t], counts[t]) for t in vocabulary.keys() & counts.keys())
    return total, np.array(own, "<i8").reshape(-1, 2).T.tobytes()


def unpacked(bags: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of all entries of ``bags``."""
    sizes = np.array([len(b) // 16 for b in bags], np.int64)
    both = [np.frombuffer(b, "<i8").reshape(2, -1) for b in bags]
    return np.repeat(np.arange(len(bags)), sizes), *np.concatenate([np.empty((2, 0), np.int64), *both], axis=1)


def scores(queries: Queries, weights: np.ndarray, bags: list[bytes], factors: np.ndarray) -> np.ndarray:
    """The score of each bag for each query.

    A term of weight w that occurs tf times adds ``w * (1000000000 tf div
    (1000 tf + 20 m))``, where m is the document's factor.  Sums stay far below
    2^53, so that adding them as doubles is exact.
    """
    row, term, tf = unpacked(bags)
    value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * factors[row]))
    count = queries.starts[term + 1] - queries.starts[term]
    ends = np.cumsum(count)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count - queries.starts[term], count)
    cell = np.repeat(row * len(queries.ids), count) + queries.asking[place]
    total = np.bincount(cell, np.repeat(value, count).astype(np.float64), len(bags) * len(queries.ids))
    return total.reshape(len(bags), -1)


def search(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term's weight falls with the number of documents that hold it, and its
    count matters less the longer the document.  Only scores above 0 count;
    equal scores rank by ascending ``doc_id``, a missing one first.  Missing and
    empty documents match nothing, and items without terms have no rows.  Items
    that repeat both id and text count once; rows that repeat a document's id
    are ranked one by one.  Other columns are left out.

    Texts are read once for every ``PASS_BYTES`` of item texts, which also
    bounds what is broadcast: the terms, who asks for them, their weights, and
    the hashes of ``top`` classes for each item.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col(text).cast("string").alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("item"))
    asked = asked.where("item is not null").distinct()
    passes = (asked.agg(F.sum(F.octet_length("item"))).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for number in range(passes):
        chosen = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).orderBy("item_id", "item").collect()
        best = _ranked(rows, spark.sparkContext.broadcast(Queries.of([tuple(r) for r in chosen])), top)
        found = best if found is None else found.union(best)
    return found


def _ranked(rows: DataFrame, queries: Broadcast, top: int) -> DataFrame:
    """The result of one pass.  Only counts, weights and sizes reach the driver."""
    def reduced(part):
        own = queries.value.vocabulary
        return [(doc, *bag(t, own)) for doc, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())]

    bags = staged(map_rows(rows, "doc_id long, n long, bag binary", reduced).where("n > 0"), "bags")
    holding, length = bags.agg(F.count("*"), F.sum("n")).first()
    factor = F.expr(f"{100 - LENGTH_SHARE} + (({LENGTH_SHARE} * n * {holding}) div {length or 1})")
    bags = bags.where(F.length("bag") > 0).select("doc_id", "bag", factor.alias("m"), F.xxhash64("bag", factor).alias("class"))

    key = ["class", "bag", "m"]  # the hash finds equal classes, bag and factor verify them
    classes = staged(bags.groupBy(key).agg(F.min("doc_id").alias("first"), F.count("*").alias("members")), "bag-classes")
    weights = _weights(classes, len(queries.value.vocabulary), holding)
    best = classes.mapInArrow(_best_classes(queries, weights, top), BEST_SCHEMA)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    best = staged(best.withColumn("place", place).where(F.col("place") <= top).drop("place", "first"), "best-classes")

    own = F.row_number().over(Window.partitionBy(key).orderBy("doc_id"))
    chosen = F.broadcast(best.select("class").distinct())  # at most ``top`` hashes for each query
    members = (bags.join(chosen, "class", "left_semi")
               .withColumn("place", own).where(F.col("place") <= top).drop("place"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (members.join(best, key).withColumn("rank", rank).where(F.col("rank") <= top)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def _weights(classes: DataFrame, terms_asked: int, holding: int) -> np.ndarray:
    """``floor(1000 ln((2 N + 2) / (2 df + 1)))`` of each term that is asked for."""
    schema = "term long, docs long"

    def run(batches):
        held = np.zeros(terms_asked, np.int64)
        for batch in batches:
            row, term, _ = unpacked(batch.column("bag").to_pylist())
            np.add.at(held, term, batch.column("members").to_numpy()[row])
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], schema=arrow_schema(schema))

    weights = np.zeros(terms_asked, np.int64)
    counts = classes.select("bag", "members").mapInArrow(run, schema).groupBy("term").agg(F.sum("docs").alias("docs"))
    for term, docs in counts.collect():
        weights[term] = math.floor(1000 * math.log((2 * holding + 2) / (2 * docs + 1)))
    return weights


BEST_SCHEMA = "item_id long, query long, class long, bag binary, m long, score long, first long"


def _best_classes(queries: Broadcast, weights: np.ndarray, top: int):
    """Each task's ``top`` classes per query; of equal scores those whose first member has the smallest id.

    Every class has a member, so ``top`` better classes leave no place for the members of another.
    """
    kind = [("query", "i8"), ("score", "i8"), ("first", "i8"), ("class", "i8"), ("m", "i8"), ("bag", "O")]

    def run(batches):
        asked = queries.value
        size = max(1, CELLS // max(1, len(asked.ids)))
        kept, least = np.empty(0, kind), np.zeros(len(asked.ids))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                bags = part.column("bag").to_pylist()
                score = scores(asked, weights, bags, part.column("m").to_numpy())
                row, query = np.nonzero((score > 0) & (score >= least))
                new = np.empty(len(row), kind)
                new["query"], new["score"], new["bag"] = query, score[row, query], np.array([*bags, None], object)[row]
                for name in ("first", "class", "m"):
                    new[name] = part.column(name).to_numpy()[row]
                kept = np.concatenate([kept, new])
                kept = kept[np.lexsort((kept["first"], -kept["score"], kept["query"]))]
                starts = np.searchsorted(kept["query"], kept["query"])
                place = np.arange(len(kept)) - starts
                last = kept[place == top - 1]
                least[last["query"]] = last["score"]
                kept = kept[place < top]
        for at in range(0, len(kept), 10_000):
            part = kept[at:at + 10_000]
            columns = [[asked.ids[q] for q in part["query"]],
                       *(part[name].tolist() for name in ("query", "class", "bag", "m", "score", "first"))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_schema(BEST_SCHEMA).types)],
                                             schema=arrow_schema(BEST_SCHEMA))

    return run
