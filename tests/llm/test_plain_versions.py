"""The classifier against a plain convolution, repeated passages against all pairs of documents, and empty tables."""

import math
import random

import numpy as np

from salesplan.llm import html_text, passages, quality_model, warc


def plain_score(net, text):
    """One byte, filter and place at a time."""
    data = (text or "").encode()
    blocks = max(1, -(-len(data) // quality_model.CHUNK))
    known = net.bytes[np.frombuffer(data.ljust(blocks * quality_model.CHUNK + quality_model.WIDTH - 1, b"\0"), np.uint8)]
    best = [[max(0.0, max(float(known[i:i + quality_model.WIDTH].ravel() @ net.filters[:, f])
                          for i in range(b * quality_model.CHUNK, (b + 1) * quality_model.CHUNK)) + float(net.shifts[f]))
             for b in range(blocks)] for f in range(quality_model.FILTERS)]
    pooled = [max(b) for b in best] + [sum(b) / blocks for b in best]
    return 1 / (1 + math.exp(-(sum(p * w for p, w in zip(pooled, net.weights.tolist())) + float(net.bias[0]))))


def test_scores_equal_a_plain_convolution():
    rng = np.random.default_rng(3)
    net = quality_model.Network.fresh(rng)
    net.shifts[:] = rng.normal(0, 0.5, quality_model.FILTERS)
    texts = [None, "", "x", "é" * 300, "some words " * 140, "b" * quality_model.CHUNK, "c" * (quality_model.CHUNK + 1)]
    assert np.allclose(net.score(texts), [plain_score(net, t) for t in texts], atol=1e-4)


def common_runs(a, b, least):
    """Places in ``a`` of the longest runs of words that ``b`` has, too."""
    found, row = [], [0] * (len(b) + 1)
    for i, w in enumerate(a):
        row = [0, *(row[j] + 1 if w == b[j] else 0 for j in range(len(b)))]
        found += [(i + 1 - row[j + 1], i + 1) for j in range(len(b))
                  if row[j + 1] >= least and (i + 1 == len(a) or j + 1 == len(b) or a[i + 1] != b[j + 1])]
    return found


def test_passages_equal_a_comparison_of_all_pairs(spark):
    """Made-up texts built from passages of 20 to 90 words; no words beside them are equal by chance."""
    rng = random.Random(21)
    fresh = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    shared = [fresh(n) for n in (20, 35, 55, 70, 90)]
    texts = [sum((part for _ in range(3) for part in (fresh(rng.randint(5, 60)), rng.choice(shared))), fresh(5)) for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = passages.repeated_passages(docs).collect()
    covered = {i: set() for i in range(len(texts))}
    for r in got:
        text, first = " ".join(texts[r.doc_id]), " ".join(texts[r.first_doc_id])
        at = text[:r.start].count(" ")
        covered[r.doc_id] |= set(range(at, at + len(text[r.start:r.stop].split())))
        own, other = text[r.start:r.stop].split(), first[r.first_start:r.first_stop].split()
        assert r.first_doc_id < r.doc_id and r.n_words == min(len(own), len(other)) >= 50
        assert len(passages.common_words(own, other)) / max(len(own), len(other)) >= r.alike - 1e-9 >= 0.8 - 1e-9
    for i, text in enumerate(texts):
        want = {k for j in range(i) for a, b in common_runs(text, texts[j], 50) for k in range(a, b)}
        assert want <= covered[i]
        assert want or not covered[i] or any(r.alike < 1 for r in got if r.doc_id == i)


def test_empty_tables(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.visible_text(pages).count() == 0
    assert warc.read_archives(spark, scratch, warc.write_archives(pages, scratch)).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.classify(docs, labels).count() == 0 and passages.repeated_passages(docs).count() == 0
