"""A text quality classifier: a byte-level convolutional network, trained and run in numpy.

A document's bytes are cut into chunks that overlap by a filter's width and
cover all of it.  Each filter keeps its strongest response in each chunk; the
maximum and the mean of those over the chunks, weighted, give one probability.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import identified, map_rows

#: Numbers per byte, bytes a filter sees, filters, and places a filter takes in a chunk.
DEPTH, WIDTH, FILTERS, CHUNK = 6, 8, 32, 512
#: Chunks convolved at a time, so that the patches stay in the processor's cache.
AT_ONCE = 16


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts in a row, and where each text's begin; an empty text is one chunk of zeros."""
    data = [(t or "").encode() for t in texts]
    counts = np.array([max(1, -(-len(d) // CHUNK)) for d in data])
    starts = np.concatenate([[0], np.cumsum(counts)])
    size = CHUNK + WIDTH - 1
    out = np.zeros((starts[-1], size), np.uint8)
    for d, a, b in zip(data, starts, starts[1:]):
        line = np.zeros((b - a) * CHUNK + WIDTH - 1, np.uint8)
        line[:len(d)] = np.frombuffer(d, np.uint8)
        out[a:b] = np.lib.stride_tricks.as_strided(line, (b - a, size), (CHUNK, 1))
    return out, starts[:-1]


@dataclass
class Network:
    bytes: np.ndarray       # 256 x DEPTH
    filters: np.ndarray     # WIDTH * DEPTH x FILTERS
    shifts: np.ndarray      # FILTERS
    weights: np.ndarray     # 2 * FILTERS: of the maxima and of the means
    bias: np.ndarray        # 1

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> "Network":
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(256, DEPTH, scale=0.5), draw(WIDTH * DEPTH, FILTERS, scale=(WIDTH * DEPTH) ** -0.5),
                   np.zeros(FILTERS, np.float32), draw(2 * FILTERS, scale=0.1), np.zeros(1, np.float32))

    def responses(self, data: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each chunk, at least 0, and where it is."""
        best = np.empty((len(data), FILTERS), np.float32)
        where = np.empty((len(data), FILTERS), np.int64) if places else None
        for a in range(0, len(data), AT_ONCE):
            known = self.bytes.take(data[a:a + AT_ONCE], axis=0)
            step = known.strides
            patches = np.lib.stride_tricks.as_strided(
                known, (len(known), CHUNK, WIDTH * DEPTH), (step[0], step[1], step[2]))
            out = (np.ascontiguousarray(patches).reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(-1, CHUNK, FILTERS)
            # over long rows first, which numpy reduces several times faster than one place at a time
            best[a:a + AT_ONCE] = out.reshape(len(out), 8, -1).max(1).reshape(len(out), -1, FILTERS).max(1)
            if places:
                where[a:a + AT_ONCE] = out.argmax(1)
        return np.maximum(best + self.shifts, 0), where

    def pooled(self, best: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(best)))[:, None]
        return np.hstack([np.maximum.reduceat(best, starts), np.add.reduceat(best, starts) / counts]).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each whole text."""
        data, starts = chunks(texts)
        sums = self.pooled(self.responses(data)[0], starts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(sums.astype(np.float64), -30, 30)))

    def gradients(self, texts: list[str | None], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, for each part of the network; maxima pass it to the place they came from."""
        data, starts = chunks(texts)
        best, where = self.responses(data, places=True)
        pool = self.pooled(best, starts)
        error = (1 / (1 + np.exp(-np.clip(pool @ self.weights + self.bias, -30, 30))) - labels) / len(labels)
        counts = np.diff(np.append(starts, len(best)))
        text = np.repeat(np.arange(len(starts)), counts)
        to_best = np.outer(error / counts, self.weights[FILTERS:])[text]
        top = best == pool[:, :FILTERS][text]
        to_best += np.outer(error, self.weights[:FILTERS])[text] * top / np.add.reduceat(top, starts, dtype=np.int64)[text]
        to_best = (to_best * (best > 0)).astype(np.float32)
        seen = data[np.arange(len(data))[:, None, None], where[:, :, None] + np.arange(WIDTH)]
        patches = self.bytes[seen].reshape(len(data), FILTERS, WIDTH * DEPTH)
        to_filters = np.einsum("cf,cfp->pf", to_best, patches)
        to_patches = (to_best[:, :, None] * self.filters.T[None]).reshape(-1, DEPTH)
        to_bytes = np.stack([np.bincount(seen.ravel(), to_patches[:, k], 256) for k in range(DEPTH)], 1)
        return [to_bytes, to_filters, to_best.sum(0), pool.T @ error, error.sum(keepdims=True)]


def train(texts: list[str], labels: list[int], rounds: int = 8, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> Network:
    """Fit a network by Adam.  Without examples of both labels it answers 0.5 or the one label's side for all."""
    rng, net = np.random.default_rng(seed), None
    net = Network.fresh(rng)
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        net.bias[:] = 0 if not len(labels) else 4 * labels[0] - 2
        return net
    parts = [getattr(net, f.name) for f in fields(net)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    total = rounds * -(-len(texts) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for a in range(0, len(order), batch):
            own, step = order[a:a + batch], step + 1
            pace = rate * (1 - step / (total + 1))
            for p, m, v, g in zip(parts, first, second, net.gradients([texts[i] for i in own], labels[own])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def held_out(doc_id: str = "doc_id"):
    """One document in five, by the checksum of its id, never teaches the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int) -> tuple[list[str], list[int]]:
    """At most ``per_label`` labelled texts of each label, none held out, each up to ``max_chars`` long.

    Of rows that repeat an id one text counts; an id with both labels teaches both.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    found = []
    for value in (0, 1):
        chosen = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        single = texts.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        found += [(r.doc_id, r.text, value) for r in single.collect()]
    found.sort()
    return [f[1] for f in found], [f[2] for f in found]


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3,
             per_label: int = 1500, max_chars: int = 20_000) -> DataFrame:
    """Score every whole text of ``docs`` after learning from a bounded sample of ``labels``.

    Returns ``doc_id``, ``held_out``, ``score`` (the probability of label 1)
    and ``predicted`` (1 from ``threshold`` on).  The sample takes at most
    ``per_label`` texts of each label and leaves out those over ``max_chars``,
    so it fits the driver whatever the corpus holds; only bytes of text are
    input.  A missing text is scored like an empty one.  Without labels every
    score is 0.5.
    """
    texts, known = examples(docs, labels, label, per_label, max_chars)
    net = docs.sparkSession.sparkContext.broadcast(train(texts, known))

    def rows(part):
        return list(zip(part.column("doc_id").to_pylist(), net.value.score(part.column("text").to_pylist()).tolist()))

    scored = map_rows(identified(docs), "doc_id long, score double", rows)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
