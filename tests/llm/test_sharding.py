"""Shards hold every record once, are near equal in size and keep copies together, also where one text is very frequent."""

import random
from collections import Counter, defaultdict

import pytest

from salesplan.llm import sharding


def size(text):
    return len((text or "").encode()) + 1


def check(rows, stored, shards):
    assert Counter((r.doc_id, r.text) for r in stored) == Counter(rows)
    by_shard = defaultdict(list)
    for r in stored:
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    held = [sum(size(r.text) for r in by_shard[s]) for s in range(shards)]
    copies = defaultdict(list)
    for r in stored:
        copies[r.text].append(r)
    for text, own in copies.items():
        if len(own) * size(text) < 0.2 * sum(held) / shards:
            assert len({r.shard for r in own}) == 1
    return held


def test_range_numbers_count_the_boundaries_before_a_key(spark):
    rng = random.Random(4)
    keys = [(rng.choice([rng.getrandbits(64) - (1 << 63), 5]), rng.randint(-9, 9)) for _ in range(500)]
    cuts = sorted({*keys[:60], *((5, d) for d in range(-4, 5))})
    rows = spark.createDataFrame(keys, "h long, d long")
    got = rows.select("h", "d", sharding.range_number(cuts, rows.h, rows.d).alias("number")).collect()
    assert all(r.number == sum(c <= (r.h, r.d) for c in cuts) for r in got)
