"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints are compared only where they agree on enough whole blocks of bits
(the pigeonhole principle makes that exact), and there 64 at a time: bit plane
p of a block of fingerprints is a row of words, so one XOR gives the difference
at bit p for 64 fingerprints, and carry-save counters add up the distances.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import identified, map_rows, matching_rows, staged
from salesplan.llm.components import connected_components

BITS = 64
#: Fingerprints compared with one another at once; larger buckets are compared as pairs of such blocks.
BLOCK = 4096
#: Bit planes added between two looks at which comparisons can still succeed.
PLANES_PER_LOOK = 8


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text: bit b is set if over half of its shingles' hashes have it set.

    A shingle is ``shingle`` successive words (ASCII white space apart, A-Z
    lower-cased) joined by spaces, hashed with XXH64, seed 42.  A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[len(words) - n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def within_radius(queries: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints of ``block`` differ from each query in at most ``radius`` bits.

    Returns a word array with a row per query; bit t of a row (little-endian)
    is fingerprint t.  Counters of ``radius.bit_length()`` bits start so that
    they overflow at ``radius + 1`` differences; a lane that has overflowed
    stays out, and queries whose lanes have all overflowed are abandoned.
    """
    lanes = np.zeros((-(-len(block) // 64) * 64, BITS), np.uint8)
    lanes[:len(block)] = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(lanes.T, axis=1, bitorder="little")).view("<u8")
    mine = np.unpackbits(queries.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    mine = np.where(mine == 1, ~np.uint64(0), np.uint64(0))

    words = planes.shape[1]
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    alive = np.arange(len(queries))
    over = np.zeros((len(queries), words), np.uint64)
    spare = len(block) % 64
    if spare:
        over[:, -1] = ~np.uint64((1 << spare) - 1)
    counters = [np.full_like(over, ~np.uint64(0) if start >> b & 1 else np.uint64(0)) for b in range(width)]
    for first in range(0, BITS, PLANES_PER_LOOK):
        for plane in range(first, first + PLANES_PER_LOOK):
            carry = planes[plane][None, :] ^ mine[alive, plane][:, None]
            for b in range(width):
                counters[b], carry = counters[b] ^ carry, counters[b] & carry
            over |= carry
        keep = (over != ~np.uint64(0)).any(1)
        if not keep.all():
            alive, over, counters = alive[keep], over[keep], [c[keep] for c in counters]
        if not len(alive):
            break
    found = np.zeros((len(queries), words), np.uint64)
    found[alive] = ~over
    return found


def block_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect every two fingerprints within ``radius``, one of each block, and nothing else.

    A dense group of n near copies has about n * n such pairs; of these only
    the edges that join two parts not yet connected are returned, fewer than n.
    """
    rows = within_radius(left, right, radius)
    hit = np.flatnonzero(rows.any(1))
    parent = np.full(len(left), -1)
    edges: list[tuple[int, int]] = []
    claimed = np.zeros(rows.shape[1], np.uint64)
    owner = np.full(rows.shape[1] * 64, -1)

    def root(i: int) -> int:
        while parent[i] >= 0:
            if parent[parent[i]] >= 0:
                parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in hit.tolist():
        new = rows[i] & ~claimed
        old = rows[i] & claimed
        for t in _positions(new):
            owner[t] = i
            edges.append((i, t))
        claimed |= new
        for j in set(owner[_positions(old)].tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                edges.append((i, next(t for t in _positions(old) if owner[t] == j)))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return left[a], right[b]


def _positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def bucket_masks(radius: int, free: int = 2) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree on all bits of at least one.

    The 64 bits are cut into ``radius + free`` blocks; at most ``radius`` of
    them can hold a difference, so ``free`` blocks agree.
    """
    n = radius + free
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, free)]


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Buckets are sized first.  One with more than ``BLOCK`` members is dealt
    into parts by hash, and each pair of parts is compared in a place of its
    own, so no bucket has to fit in a task.
    """
    masks = bucket_masks(radius)
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m - (1 << BITS) if m >> 63 else m)) for m in masks))).alias("mask", "bits"))
    sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    members = (keyed.join(sizes, ["mask", "bits"])
               .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
               .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                       "part", "fingerprint"))
    keys = ["mask", "bits", "low", "high"]
    dealt = members.repartition(*keys).sortWithinPartitions(*keys, "part", "fingerprint")

    def compare(batches):
        for block, second in _groups(batches, keys):
            a, b = (block_links(block, block, radius) if second is None else block_links(block, second, radius))
            apart = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[apart].view(np.int64)), pa.array(b[apart].view(np.int64))],
                                             names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def _groups(batches, keys):
    """Blocks to compare: small buckets gathered up to ``BLOCK`` members, or the two parts of a large one.

    Gathered buckets are compared as one block: a link found between two
    buckets is as true as one within a bucket.
    """
    gathered: list[np.ndarray] = []
    for key, part, values in _runs(batches, keys):
        if key[-2] != key[-1]:
            cut = np.searchsorted(part, key[-1])
            if 0 < cut < len(values):
                yield values[:cut], values[cut:]
            continue
        if gathered and sum(map(len, gathered)) + len(values) > BLOCK:
            yield np.concatenate(gathered), None
            gathered = []
        gathered.append(values)
    if gathered:
        yield np.concatenate(gathered), None


def _runs(batches, keys):
    """The rows of each key of sorted batches: the key, and the columns ``part`` and ``fingerprint``."""
    key, held = None, []
    for batch in batches:
        cols = [batch.column(k).to_numpy() for k in keys]
        part, values = batch.column("part").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        change = np.zeros(len(values), bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            now = tuple(int(c[a]) for c in cols)
            if held and now != key:
                yield key, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
                held = []
            key = now
            held.append((part[a:b], values[a:b]))
    if held:
        yield key, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``radius`` bits or fewer.

    Returns, for every row of ``docs``, ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id of its group), ``group`` (a
    number of the group) and ``text_hash``.
    Missing and empty texts have fingerprint 0 and are linked like others.  A
    row without an id joins its group but never names it; a group without any
    id has a null ``component_id``.  Equal fingerprints are merged before any
    comparison, so a group of exact copies costs what one document costs.
    """
    def prints(part):
        values = np.array([simhash(t, shingle) for t in part.column("text").to_pylist()], np.uint64).view(np.int64)
        return list(zip(part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist(), values.tolist()))

    schema = "doc_id long, text_hash long, fingerprint long"
    marked = staged(map_rows(identified(docs, doc_id, text), schema, prints), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(staged(links(distinct, radius), "fingerprint-links"))
    named = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "group", "text_hash")


def first_of_each_group(docs: DataFrame, grouped: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of :func:`near_duplicates`: the one with the smallest id.

    Of rows that repeat that id, the one with the smallest text hash stays, and
    of equal rows one.  In a group without any id the text hash decides alone.
    """
    rows = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = staged(rows.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n"))
                    .groupBy("group", "doc_id").agg(F.min("text_hash").alias("text_hash"),
                                                    F.min_by("n", "text_hash").alias("n")), "group-heads")
    single = matching_rows(docs, chosen.where("n = 1"), "left_semi", doc_id, text)
    repeated = matching_rows(docs, chosen.where("n > 1"), "left_semi", doc_id, text)
    return single.union(repeated.dropDuplicates([doc_id, text]))
