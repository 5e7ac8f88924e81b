"""Documents that contain benchmark items, up to a few changed characters.

By the pigeonhole principle, an item found with at most k edits contains one of
k + 1 pieces unchanged.  One pass over a text finds all pieces of all items
(Aho-Corasick); around each hit, Myers' bit-parallel algorithm measures the
exact edit distance of the whole item.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import identified, map_rows

#: Left out of comparisons: ASCII controls, white space and punctuation.
IGNORED = bytes(c for c in range(128) if not chr(c).isalnum())
SPACED = bytes(32 if c in IGNORED else c for c in range(256))
#: Likewise the no-break space, general punctuation and the ideographic space and stops, in UTF-8.
IGNORED_WIDE = re.compile(rb"\xc2[\xa0\xab\xbb]|\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\xaf]|\xe3\x80[\x80-\x82]")
#: Letters of scripts that write no spaces between words, and how many of them an item needs to be told from chance.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
UNSPACED_LETTERS = 6
#: Benchmark text handled in one pass over the documents; larger benchmarks take several passes.
PASS_BYTES = 4 << 20


def comparable(text: str | None) -> bytes:
    """Lower-case letters and digits of a text in UTF-8, without spaces and punctuation."""
    data = (text or "").lower().encode().translate(None, IGNORED)
    return IGNORED_WIDE.sub(b"", data) if b"\xe2" in data or b"\xc2" in data or b"\xe3" in data else data


def word_ends(text: str | None) -> set[int]:
    """Where words start and end in the comparable form of a text."""
    spaced = IGNORED_WIDE.sub(b" ", (text or "").lower().encode().translate(SPACED))
    return {0, *accumulate(map(len, spaced.split(b" ")))}


def best_match(item: bytes, text: bytes, budget: int) -> tuple[int, int] | None:
    """The least edit distance of ``item`` to any stretch of ``text``, and where that stretch ends.

    Myers' algorithm: the vertical differences of a column of the edit matrix
    are two bit vectors, so a text byte costs a few operations on integers as
    long as the item.  None if the distance exceeds ``budget``; of equal
    distances the first counts.
    """
    m = len(item)
    ones, top = (1 << m) - 1, 1 << m - 1
    at: dict[int, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, distance, best = ones, 0, m, None
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right, left = (down | ~(diagonal | up)) & ones, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & ones, left << 1 & ones
        up, down = (left | ~(diagonal | right)) & ones, right & diagonal
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


@dataclass(frozen=True)
class Item:
    item_id: int
    text: bytes
    budget: int
    #: Only copies that start and end with a word count.
    whole_words: bool = False

    def pieces(self) -> Iterator[tuple[int, bytes]]:
        """Budget + 1 pieces of near equal length, with their places."""
        n, size = self.budget + 1, len(self.text)
        for i in range(n):
            a, b = size * i // n, size * (i + 1) // n
            yield a, self.text[a:b]


def wanted_item(item_id: int, text: str, piece_bytes: int, min_item_bytes: int) -> Item | None:
    """How to look for a benchmark item; None if it is too short to tell a copy from chance."""
    data = comparable(text)
    if len(data) >= min_item_bytes:
        return Item(item_id, data, max(0, len(data) // piece_bytes - 1))
    if len(UNSPACED.findall(text)) >= UNSPACED_LETTERS:
        return Item(item_id, data, 0)
    return Item(item_id, data, 0, whole_words=True) if len(word_ends(text)) > 2 else None


class Matcher:
    """Finds the items of one pass in texts."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        places: dict[bytes, list[tuple[Item, int]]] = {}
        for item in items:
            for at, piece in item.pieces():
                places.setdefault(piece, []).append((item, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item_id, edits, copies)`` of each item in the text: its closest copy, and how many there are apart."""
        if not len(self.automaton):
            return []
        data = comparable(text)
        starts: dict[Item, list[int]] = {}
        for last, (size, where) in self.automaton.iter(data.decode("latin-1")):
            for item, at in where:
                starts.setdefault(item, []).append(last + 1 - size - at)
        found, ends = [], None
        for item, places in starts.items():
            if item.whole_words:
                ends = word_ends(text) if ends is None else ends
                copies = sum(a in ends and a + len(item.text) in ends for a in places)
                if copies:
                    found.append((item.item_id, 0, copies))
                continue
            best, copies = None, 0
            for a, b in _windows(sorted(places), len(item.text), item.budget):
                hit = best_match(item.text, data[max(0, a):b], item.budget)
                if hit:
                    copies += 1
                    best = hit[0] if best is None else min(best, hit[0])
            if copies:
                found.append((item.item_id, best, copies))
        return sorted(found)


def _windows(starts: list[int], size: int, budget: int) -> Iterator[tuple[int, int]]:
    """Stretches in which an item can lie, given where its pieces say it starts; close starts share one."""
    first = last = starts[0]
    for s in starts[1:]:
        if s - first > 2 * budget:
            yield first - budget, last + size + budget
            first = s
        last = s
    yield first - budget, last + size + budget


_matchers: dict[str, Matcher] = {}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, piece_bytes: int = 16, min_item_bytes: int = 32,
                      doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Rows ``(doc_id, item_id, edits, copies, text_hash)``: each document with each benchmark item it contains.

    Texts are compared by their lower-case letters and digits.  An item of n
    comparable bytes may differ in ``n // piece_bytes - 1`` edits (about 6%),
    so that each piece has at least ``piece_bytes`` bytes.  Items shorter than
    ``min_item_bytes`` match only unchanged and as whole words, or anywhere if
    their script has no spaces.  Single short words, empty and missing items
    can't tell a copy from chance and match nothing.  Missing and empty documents match nothing.  Rows that
    repeat a document or an item are matched one by one.

    The benchmark is a fixed set of questions, not a table that grows with the
    corpus; still its size is measured first, and every ``PASS_BYTES`` of it
    take one more pass over the documents.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item")).where(
        F.col("item").isNotNull())
    size = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    rows, schema = identified(docs, doc_id, text), "doc_id long, item_id long, edits int, copies int, text_hash long"
    found = []
    for number in range(passes):
        texts = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        wanted = (wanted_item(i, t, piece_bytes, min_item_bytes) for i, t in texts)
        own = docs.sparkSession.sparkContext.broadcast([item for item in wanted if item])
        found.append(map_rows(rows, schema, _finder(own, uuid.uuid4().hex)))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _finder(items, name: str):
    """A function over slices of documents that builds the matcher once per worker."""
    def find(part):
        if name not in _matchers:
            _matchers.clear()
            _matchers[name] = Matcher(items.value)
        matcher = _matchers[name]
        columns = (part.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))
        return [(doc, *hit, text_hash) for doc, text_hash, text in zip(*columns) for hit in matcher.find(text)]

    return find
