"""Passages that repeat across documents, exactly or with small changes.

Short runs of words (seeds), picked so that equal text has equal seeds, lead to
the documents that share them.  Where very many do, pairs of seeds that stand
apart tell them apart.  Seeds that two documents share near each other and in
the same order are chained, and each chain is aligned word by word to find
where its common passages start and end and how alike the two copies are.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate, compress, count, groupby
from itertools import chain as chain_of
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, identified, staged, text_slices

#: Words of a seed, and how many successive seeds yield at least one.  Of 60 words with 12 changed, 99% keep two seeds.
SEED_WORDS, SEED_WINDOW = 4, 6
#: A seed at up to this many places links all of its documents with each other.
HOLDERS = 8
#: How many such frequent seeds further on the second seed of a pair stands: half a passage, and nearly a whole one, so that
#: the first document with both nearly always has a passage of its own to report, not just a part too short for that.
PAIR_SPANS = (5, 11)
#: Two seeds of a passage stand at most this many words apart in both texts, and these distances differ by at most so many.
NEAR_WORDS, DRIFT_WORDS = 60, 15
#: What a word between two chained seeds costs, in matched words.
GAP_COST = 0.05
#: Words without a seed that end a chain, and characters beside it in which its passage may go on.
BREAK, MARGIN = 160, 600
#: Characters by which equal text goes on beside the outer seeds of a chain, about: fewer words than always yield a seed.
EDGE_CHARS = 60
#: Equal words in a row at both ends of a passage whose words differ in clusters.
END_WORDS = 3
#: Words between two seeds that hold an alignment in place.
ANCHOR_STEP = 50
#: Words whose compared forms are kept at once, and the longest word (in bytes) and excerpt (in characters) kept.
KEPT_WORDS, KEPT_BYTES, KEPT_CHARS = 1 << 18, 60, 2500
#: Text whose seeds are found at once.
SLICE_BYTES = 2 << 20
NONE = ~np.uint64(0)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` successive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def _count_on(begins: np.ndarray) -> np.ndarray:
    """Numbers from 0 that start again at each of ``begins``."""
    at = np.arange(len(begins))
    return (at - np.maximum.accumulate(np.where(begins, at, 0))).astype(np.uint64)


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_bounds(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text that ends in white space start and end."""
    space = np.ones(len(chars) + 1, bool)
    space[1:] = (chars == 32) | (chars - np.uint32(9) <= 4)
    turn = np.flatnonzero(space[1:] != space[:-1])
    return turn[::2], turn[1::2]


def text_seeds(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of several texts: text number, hash, and place (``places``).

    A seed is ``SEED_WORDS`` words compared by their letters and digits, A-Z
    in lower case.  Of every ``SEED_WINDOW`` successive ones the one with the
    least hash is taken, so texts that share a run of that length share a seed.
    Further places of a seed in a text also count as seeds of their own, so
    that repeated words and lines match in order.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    chars = characters("".join(t + "\n" for t in texts))
    upper = (chars >= 65) & (chars <= 90)
    kept = (chars >= 97) & (chars <= 122) | upper | (chars >= 48) & (chars <= 57) | (chars >= 128)
    first, end = word_bounds(chars)
    none = (np.zeros(0, np.int64),) * 3
    if len(first) < SEED_WORDS:
        return none

    # the hash of a stretch of kept characters is a difference of prefix sums, moved back to power 0
    letters = (chars + 32 * upper.astype(np.uint32))[kept].astype(np.uint64)
    powers = np.full(len(letters) + 1, BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(letters + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    back = np.full(len(letters) + 1, BASE_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    rank = np.concatenate([[0], np.cumsum(kept)])

    word_text = np.searchsorted(begins, first, "right") - 1
    n = len(first) - SEED_WORDS + 1
    start, stop, text = first[:n], end[SEED_WORDS - 1:], word_text[:n]
    word = np.arange(n) - np.searchsorted(word_text, text)
    hashes = _mixed((sums[rank[stop]] - sums[rank[start]]) * back[rank[start]])
    whole = text == word_text[SEED_WORDS - 1:]
    start, word, text, hashes = start[whole], word[whole], text[whole], hashes[whole]
    if not len(text):
        return none

    # a gap as long as a window keeps the windows of neighbouring texts apart
    place = np.arange(len(text)) + (text + 1) * SEED_WINDOW
    row = np.full(place[-1] + SEED_WINDOW + 1, NONE)
    row[place] = np.minimum(hashes, NONE - np.uint64(1))
    least = _extreme(row, SEED_WINDOW, np.minimum)
    inner = np.where(least == NONE, np.uint64(0), least)
    chosen = _extreme(inner, SEED_WINDOW, np.maximum)[place - SEED_WINDOW + 1] == row[place]
    text, hashes = text[chosen], hashes[chosen]
    place = word[chosen] << 32 | start[chosen] - begins[text]

    # a seed right after itself is told apart by its number in that run, any other repeated one also by its number in the text
    own = hashes ^ _mixed(text.astype(np.uint64) + np.uint64(1))
    begins_run = np.concatenate([[True], own[1:] != own[:-1]])
    in_run = _count_on(begins_run)
    hashes = np.where(begins_run, hashes, _mixed(hashes + in_run * BASE))
    alone = np.flatnonzero(begins_run)
    order = alone[np.argsort(own[alone], kind="stable")]
    number = _count_on(np.concatenate([[True], own[order][1:] != own[order][:-1]]))
    more, number = order[number > 0], number[number > 0]
    return (np.concatenate([text, text[more]]), np.concatenate([hashes, _mixed(hashes[more] + number * BASE_INVERSE)]).view(np.int64),
            np.concatenate([place, place[more]]))


def places(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word and the character at which a seed starts, kept in one number."""
    return place >> 32, place & 0xFFFFFFFF


def seeds(docs: DataFrame) -> DataFrame:
    """``(key, doc_id, place)`` of the seeds of all texts of documents that have an id."""
    schema = "key long, doc_id long, place long"

    def run(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            text, found, place = text_seeds(part.column("text").to_pylist())
            ids = part.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids), pa.array(place)], schema=arrow_schema(schema))

    return docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(run, schema)


def chains(x: list[int], y: list[int], size: list[int]) -> list[list[int]]:
    """Disjoint best chains of seeds at ``x`` (ascending) of one text and ``y`` of the other, ``size`` long.

    A chain's score is its matched characters less ``GAP_COST`` for every
    character it moves on in either text.  That cost splits into a term of
    each end, so the best predecessor is a maximum over smaller ``y``, which a
    Fenwick tree keeps.
    """
    rank = {v: r for r, v in enumerate(sorted(set(y)), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i in range(len(x)):
        here = GAP_COST * (x[i] + y[i])
        best, r = (0.0, -1), rank[y[i]] - 1
        while r:
            if tree[r][1] >= 0 and (best[1] < 0 or tree[r][0] > best[0]):
                best = tree[r]
            r &= r - 1
        gain = best[0] - here if best[1] >= 0 else 0
        score[i], before[i] = size[i] + max(gain, 0.0), best[1] if gain > 0 else -1
        entry, r = (score[i] + here, i), rank[y[i]]
        while r < len(tree):
            if tree[r][1] < 0 or entry[0] > tree[r][0]:
                tree[r] = entry
            r += r & -r
    used, found = [False] * len(x), []
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def near_points(pair: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points, in order of ``pair`` and ``x``, have another of their pair near enough to lie in one passage with it."""
    near = np.zeros(len(x), bool)
    for way in (1, -1):
        # only points that aren't known to be near look further, and only while others of their pair may still be
        step, left = way, np.flatnonzero(~near)
        while len(left):
            left = left[(left + step >= 0) & (left + step < len(x))]
            left = left[pair[left + step] == pair[left]]
            across, down = way * (x[left + step] - x[left]), way * (y[left + step] - y[left])
            within = (across > 0) & (across <= NEAR_WORDS) & (down > 0) & (down <= NEAR_WORDS) & (abs(across - down) <= DRIFT_WORDS)
            near[left[within]] = True
            step, left = step + way, left[~within & (across <= NEAR_WORDS)]
    return near


def candidates(shared: DataFrame) -> DataFrame:
    """Chains of at least two seeds for each pair of documents, as stretches of characters of both.

    ``anchors`` and ``first_anchors`` are the places of some of a chain's seeds.
    """
    schema = ("doc_id long, start long, stop long, anchors array<long>, first_doc_id long, first_start long, first_stop long, "
              "first_anchors array<long>")
    columns = ["doc_id", "first_doc_id", "place", "first_place"]
    dealt = shared.select(columns).repartition(*columns[:2]).sortWithinPartitions(*columns)

    def chained(a: int, b: int, place: np.ndarray, first_place: np.ndarray) -> list[tuple]:
        order = np.lexsort((-first_place, place))  # so that places of one word can't follow each other in a chain
        (x, x_at), (y, y_at) = ([v.tolist() for v in places(p[order])] for p in (place, first_place))
        straight = all(i < j for i, j in zip(x, x[1:])) and all(i < j for i, j in zip(y, y[1:]))
        found = []
        for chain in [list(range(len(x)))] if straight else chains(x, y, [SEED_WORDS] * len(x)):
            cuts = [0, *(k for k in range(1, len(chain)) if x[chain[k]] - x[chain[k - 1]] > BREAK
                         or y[chain[k]] - y[chain[k - 1]] > BREAK), len(chain)]
            for c in (chain[i:j] for i, j in zip(cuts, cuts[1:]) if j - i > 1):
                anchors = c[:1]
                for i in c:
                    if min(x[i] - x[anchors[-1]], y[i] - y[anchors[-1]]) >= ANCHOR_STEP:
                        anchors.append(i)
                found.append((a, x_at[c[0]], x_at[c[-1]], [x_at[i] for i in anchors],
                              b, y_at[c[0]], y_at[c[-1]], [y_at[i] for i in anchors]))
        return found

    def run(batches):
        target, held = arrow_schema(schema), np.zeros((4, 0), np.int64)
        for batch in chain_of(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            fresh = np.concatenate([[True], (held[:2, 1:] != held[:2, :-1]).any(axis=0)])[:held.shape[1]]
            end = held.shape[1] if batch is None else max(np.flatnonzero(fresh), default=0)
            if not end:
                continue
            points, pair, held = held[:, :end], np.cumsum(fresh[:end]), held[:, end:]
            near = near_points(pair, *(places(p)[0] for p in points[2:]))
            points, pair = points[:, near], pair[near]
            other = np.concatenate([[True], (points[:, 1:] != points[:, :-1]).any(axis=0)])[:len(pair)]
            points, pair = points[:, other], pair[other]
            cuts = [0, *(np.flatnonzero(np.diff(pair)) + 1).tolist(), len(pair)]
            rows = [r for i, j in zip(cuts, cuts[1:]) if i < j
                    for r in chained(int(points[0, i]), int(points[1, i]), points[2, i:j], points[3, i:j])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), target.types)], schema=target)

    return dealt.mapInArrow(run, schema)


#: Columns of the result.
PASSAGES = ("doc_id long, start long, stop long, first_doc_id long, first_start long, first_stop long, n_words long, "
            "alike double")
EDGE = re.compile(r"^[^\w]+|[^\w]+$")


class Compared(dict):
    """Words in the form in which they are compared: lower case, without punctuation around them."""

    def __missing__(self, word: bytes) -> str:
        text = word.decode()  # bytes are split at ASCII white space only, as the words of seeds are
        form = (text if text.isalnum() else EDGE.sub("", text)).lower()
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= KEPT_BYTES:
            self[word] = form
        return form


compared = Compared().__getitem__


@lru_cache(1 << 12)
def word_counts(text: str) -> Counter:
    """How often each word occurs in a short excerpt; the first documents with a common phrase come up again and again."""
    return Counter(map(compared, text.encode().split()))


def common_words(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both lists, found with a bit per word of ``a`` (Hyyrö, 2004)."""
    head, i, j = 0, len(a), len(b)
    while head < min(i, j) and a[head] == b[head]:
        head += 1
    found = []
    while min(i, j) > head and a[i - 1] == b[j - 1]:
        i, j = i - 1, j - 1
        found.append((i, j))
    at: dict[str, int] = {}
    for k, w in enumerate(a[head:i]):
        at[w] = at.get(w, 0) | 1 << k
    ones = (1 << i - head) - 1
    rows = [ones]
    for w in b[head:j]:
        row = rows[-1]
        hit = row & at.get(w, 0)
        rows.append((row + hit | row - hit) & ones)
    while i > head and j > head:
        if rows[j - head] >> i - head - 1 & 1:
            i -= 1
        else:
            j -= 1
            if rows[j - head] >> i - head - 1 & 1:
                i -= 1
                found.append((i, j))
    return [(k, k) for k in range(head)] + found[::-1]


def best_stretch(runs: list[tuple[int, int, int]], low: int, high: int, price: float) -> tuple[int, int]:
    """The successive ``runs[low:high]`` whose equal words most outweigh the different ones between, ``price`` to one."""
    best, found, score, begin = 0.0, (low, low), 0.0, low
    for k in range(low, high):
        i, j, n = runs[k]
        if k > begin:
            before = runs[k - 1]
            score -= price * max(i - before[0] - before[2], j - before[1] - before[2])
        if score <= 0:
            score, begin = 0.0, k
        score += n
        if score > best:
            best, found = score, (begin, k + 1)
    return found


def longest_stretch(runs: list[tuple[int, int, int]], low: int, high: int, min_alike: float) -> tuple[int, int]:
    """The longest of the successive ``runs[low:high]`` alike enough as a whole, from and to a run of ``END_WORDS`` words."""
    balance, at, begins, ends = 0.0, 0, [], []
    for k in range(low, high):
        i, j, n = runs[k]
        if k > low:
            before = runs[k - 1]
            gap = max(i - before[0] - before[2], j - before[1] - before[2])
            balance, at = balance - min_alike * gap, at + gap
        if n >= END_WORDS and (not begins or balance < begins[-1][0]):
            begins.append((balance, at, k))
        balance, at = balance + (1 - min_alike) * n, at + n
        if n >= END_WORDS:
            ends.append((balance, at, k + 1))
    best, found = 0, (low, low)
    for balance, at, end in reversed(ends):  # a begin that a later end has used up can't be longer with an earlier one
        while begins and balance >= begins[-1][0] - 1e-9:
            _, begin_at, begin = begins.pop()
            if at - begin_at > best:
                best, found = at - begin_at, (begin, end)
    return found


def alike_stretches(runs: list[tuple[int, int, int]], min_words: int, min_alike: float):
    """Stretches of two texts with enough words and enough of them equal: first and last place in both, share of equal words.

    ``runs`` are the places and lengths of equal words in a row.  A stretch that
    isn't alike enough is cut where its words differ most, and its parts are
    tried by themselves.  What these cuts leave too short is tried once more as
    a whole.
    """
    equal = list(accumulate((n for _, _, n in runs), initial=0))
    prices = (1.0, 2.0, max(2.0, min_alike / max(1 - min_alike, 1e-9)))
    chosen, open_parts = [], [(0, len(runs), 0)]

    def measured(a: int, b: int) -> tuple[int, int, float]:
        (i, j, _), (i_last, j_last, n) = runs[a], runs[b - 1]
        sizes = i_last + n - i, j_last + n - j
        return *sizes, (equal[b] - equal[a]) / max(sizes)

    while open_parts:
        low, high, level = open_parts.pop()
        if equal[high] - equal[low] < min_words * min_alike:
            continue
        a, b = best_stretch(runs, low, high, prices[level])
        open_parts += [(low, a, level), (b, high, level)]
        *sizes, alike = measured(a, b)
        if alike < min_alike and level + 1 < len(prices):
            open_parts.append((a, b, level + 1))
        elif alike >= min_alike and min(sizes) >= min_words:
            chosen.append((a, b))
    edges = [0, *(k for stretch in sorted(chosen) for k in stretch), len(runs)]
    rests = list(zip(edges[::2], edges[1::2]))
    while rests:
        low, high = rests.pop()
        if equal[high] - equal[low] < min_words * min_alike:
            continue
        a, b = longest_stretch(runs, low, high, min_alike)
        if a < b:
            *sizes, alike = measured(a, b)
            if alike >= min_alike and min(sizes) >= min_words:
                chosen.append((a, b))
                rests += [(low, a), (b, high)]
    found = []
    for a, b in sorted(chosen):
        *sizes, alike = measured(a, b)
        found.append((runs[a][0], runs[a][0] + sizes[0], runs[a][1], runs[a][1] + sizes[1], alike))
    return found


def aligned(a: str, a_anchors: list[int], b: str, b_anchors: list[int], min_words: int, min_alike: float):
    """Common passages of two excerpts that share seeds at the anchors: place in both, words, and share of equal words.

    Anchors are places where words start.  Where the other words stand is only
    looked up for passages.
    """
    if len(a_anchors) == 1:
        a_counts, b_counts = (word_counts(t) if len(t) <= KEPT_CHARS else word_counts.__wrapped__(t) for t in (a, b))
        if sum(min(a_counts[w], b_counts[w]) for w in a_counts.keys() & b_counts.keys()) < min_words * min_alike:
            return []  # most short chains are phrases, and too few words are the same in any order
    a_parts, b_parts = ([text[i:j].encode().split() for i, j in zip([0, *anchors], [*anchors, len(text)])]
                        for text, anchors in ((a, a_anchors), (b, b_anchors)))
    runs, a0, b0 = [], 0, 0
    for a_words, b_words in zip(a_parts, b_parts):
        head = next(compress(count(), map(ne, a_words, b_words)), min(len(a_words), len(b_words)))
        rest = common_words(list(map(compared, a_words[head:])), list(map(compared, b_words[head:])))
        for i, j, n in chain_of([(0, 0, head)] if head else [], ((i + head, j + head, 1) for i, j in rest)):
            if runs and (i + a0, j + b0) == (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]):
                runs[-1] = (*runs[-1][:2], runs[-1][2] + n)
            else:
                runs.append((i + a0, j + b0, n))
        a0, b0 = a0 + len(a_words), b0 + len(b_words)
    stretches = alike_stretches(runs, min_words, min_alike)
    if not stretches:
        return []
    (a_starts, a_ends), (b_starts, b_ends) = (word_bounds(characters(text + "\n")) for text in (a, b))
    return [(int(a_starts[i]), int(a_ends[i_end - 1]), int(b_starts[j]), int(b_ends[j_end - 1]), min(i_end - i, j_end - j), alike)
            for i, i_end, j, j_end, alike in stretches]


def met(keyed: DataFrame) -> DataFrame:
    """Places of documents with the same key: ``(doc_id, first_doc_id, place, first_place, key)``.

    Up to ``HOLDERS`` places are all linked with each other.  More are linked
    with the first of them only; these rows keep their ``key``, and the first
    document's own rows are among them.  Of several columns of places, each
    gives rows.
    """
    schema = "doc_id long, first_doc_id long, place long, first_place long, key long"
    dealt = keyed.repartition("key").sortWithinPartitions(*keyed.columns)

    def run(batches):
        held, lead, target = None, None, arrow_schema(schema)  # lead: first row of a frequent key that may go on
        for batch in chain_of(batches, [None]):
            if batch is not None:
                rows = np.stack([c.to_numpy() for c in batch.columns])
                held = rows if held is None else np.concatenate([held, rows], axis=1)
            if held is None or not held.shape[1]:
                continue
            begins = np.concatenate([[0], np.flatnonzero(np.diff(held[0])) + 1])
            sizes = np.diff(np.append(begins, held.shape[1]))
            frequent, leaders = sizes > HOLDERS, held[:, begins]
            if lead is not None and lead[0] == held[0, 0]:
                frequent[0], leaders[:, 0] = True, lead
            end = held.shape[1]
            if batch is not None and not frequent[-1]:
                end, begins, sizes, frequent, leaders = begins[-1], begins[:-1], sizes[:-1], frequent[:-1], leaders[:, :-1]
            lead = leaders[:, -1] if len(begins) and frequent[-1] else None
            rows, held = held[:, :end], held[:, end:]
            group = np.repeat(np.arange(len(begins)), sizes)
            many = frequent[group]
            own, other = [rows[:, many]], [leaders[:, group[many]]]
            few, group = rows[:, ~many], group[~many]
            for k in range(1, HOLDERS):
                same = np.flatnonzero((group[k:] == group[:-k]) & (few[1, k:] != few[1, :-k]))
                own.append(few[:, same + k])
                other.append(few[:, same])
            kept = np.arange(sum(o.shape[1] for o in own)) >= own[0].shape[1]
            own, other = np.concatenate(own, axis=1), np.concatenate(other, axis=1)
            for a, b in zip(own[2:], other[2:]):
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (own[1], other[1], a, b)), pa.array(own[0], mask=kept)],
                                                 schema=target)

    return dealt.mapInArrow(run, schema)


def linked(found: DataFrame) -> DataFrame:
    """Places that a document has in common with earlier ones: ``(doc_id, first_doc_id, place, first_place)``.

    A seed links all documents that have it.  The first document with a
    frequent seed may have only a phrase of a passage, so pairs of frequent
    seeds as many words apart, which fewer documents have, link documents in
    the same way.  So do runs of them nearly as long as a passage: if even
    those are frequent, the first document has the passage, too.
    """
    single = stored(met(found), "shared-seeds")
    order = Window.partitionBy("doc_id").orderBy("place", "key")
    word = F.shiftright("place", 32)
    after = {span: F.lead("place", span).over(order) for span in PAIR_SPANS}
    ends = [F.struct(F.xxhash64("key", F.lead("key", span).over(order), F.shiftright(to, 32) - word).alias("key"), to.alias("to"))
            for span, to in after.items()]
    run = [F.lead("key", k).over(order) for k in range(1, max(PAIR_SPANS) + 1)]
    ends.append(F.struct(F.xxhash64("key", *run).alias("key"), after[max(PAIR_SPANS)].alias("to")))
    pairs = (single.where("key is not null").select("doc_id", "place", F.array(*ends).alias("ends"))
             .select("doc_id", "place", F.explode("ends").alias("end")).where("end.to is not null")
             .select("end.key", "doc_id", "place", "end.to"))
    return single.unionByName(met(pairs)).where("doc_id <> first_doc_id").drop("key")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``staged``, after which Spark drops what it shuffled for these rows: they are only read from their files."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark = df.sparkSession
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return staged(df, purpose)
    finally:
        spark.conf.set(setting, before)


def repeated_passages(docs: DataFrame, min_words: int = 50, min_alike: float = 0.8, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    A row holds the passage's place in the document (``start``, ``stop``, in
    characters), its place in the document with the smallest id that has it
    (``first_doc_id``, ``first_start``, ``first_stop``), ``n_words`` and the
    share ``alike`` of equal words, at least ``min_alike``.  A passage in n
    documents gives n - 1 rows, never all pairs.  Documents without an id or
    text take part in nothing; rows that repeat an id count as one document.
    """
    texts = identified(docs, doc_id, text).select("doc_id", "text")
    return align(stored(candidates(linked(seeds(texts))), "chains"), texts, min_words, min_alike)


def align(found: DataFrame, texts: DataFrame, min_words: int, min_alike: float) -> DataFrame:
    """Look up the excerpts of both documents around each chain and align them, those of the first documents first.

    Each passage of a document is kept once.  It goes if one with an earlier
    document, or a longer one with the same, covers four fifths of it and
    leaves less than a passage; chains within such passages aren't aligned.
    """
    def excerpts(rows: DataFrame, key: str, start: str, stop: str, name: str) -> DataFrame:
        own = texts.select(F.col("doc_id").alias(key), "text")
        begin = F.greatest(F.col(start) - MARGIN, F.lit(0)).cast("int")
        return rows.join(own, key).withColumns({
            name: F.substring("text", begin + 1, F.col(stop).cast("int") + MARGIN - begin), f"{name}_at": begin}).drop("text")

    rows = stored(excerpts(found, "first_doc_id", "first_start", "first_stop", "other"), "first-excerpts")
    rows = excerpts(rows, "doc_id", "start", "stop", "own")
    dealt = rows.repartition("doc_id").sortWithinPartitions("doc_id", "first_doc_id", "start", "first_start")

    def covered(start: int, stop: int, n_words: int, kept: list[tuple]) -> bool:
        share = max((min(stop, k[2]) - max(start, k[1]) for k in kept), default=0) / max(stop - start, 1)
        return share >= 0.8 and (1 - share) * n_words < min_words

    def run(batches):
        target = arrow_schema(PASSAGES)
        parts = (r for batch in batches for part in text_slices([batch], "own") for r in part.to_pylist())
        out = []
        for doc, own in groupby(parts, key=lambda r: r["doc_id"]):
            kept: list[tuple] = []
            for first, same in groupby(own, key=lambda r: r["first_doc_id"]):
                hits = []
                for r in same:
                    a, b = r["own_at"], r["other_at"]
                    if kept and covered(max(r["start"] - EDGE_CHARS, a), min(r["stop"] + 2 * EDGE_CHARS, a + len(r["own"])),
                                        len(r["own"].split()), kept):
                        continue
                    hits += [(doc, i + a, j + a, first, k + b, m + b, *more) for i, j, k, m, *more in aligned(
                        r["own"], [x - a for x in r["anchors"]], r["other"], [y - b for y in r["first_anchors"]],
                        min_words, min_alike)]
                for hit in sorted(set(hits), key=lambda h: (-h[6], h[1], h[4])):
                    if not covered(hit[1], hit[2], hit[6], kept):
                        kept.append(hit)
            out += kept
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), target.types)], schema=target)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), target.types)], schema=target)

    return dealt.mapInArrow(run, PASSAGES)
