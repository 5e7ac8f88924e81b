"""Rule-based text quality, with tokenizer fertility measured against each language's own band.

A public vocabulary splits ordinary prose of a language at a steady rate.  Text
it splits far more finely or coarsely than the rest of that language, or only
into raw bytes, or into very few different tokens, is seldom prose: encoded
data, shouting, tables, broken encodings.
"""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import arrow_schema, identified, map_rows, staged, text_slices

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Words of a window whose repetition counts, and tokens of a block whose entropy is taken.
WINDOW, ENTROPY_BLOCK = 5, 64
#: Distinct words a Python worker remembers before it starts afresh.
MEMO_PIECES = 400_000
#: Bands that are sent to every task; beyond that the documents are joined to them by a shuffle.
BROADCAST_BANDS = 10_000
#: Measures with a band, and the least spread each is given, as documents of one language may all be alike.
MEASURES = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.02}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs at least twice, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for j in range(WINDOW):
        windows = (windows ^ windows >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + own[j:j + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    found[starts] += 1
    found[starts + WINDOW] -= 1
    return int((np.cumsum(found) > 0).sum())


def block_entropy(ids: np.ndarray) -> float | None:
    """Mean entropy of the tokens in successive blocks, as a share of the most a block can have.

    Blocks of one size make short and long texts comparable; the last block
    reaches back to be full.
    """
    size = min(len(ids), ENTROPY_BLOCK)
    if size < 2:
        return None
    full = len(ids) // size
    blocks = ids[:full * size].reshape(full, size)
    if len(ids) % size:
        blocks = np.vstack([blocks, ids[-size:]])
    blocks = np.sort(blocks, axis=1)
    first = np.ones(blocks.shape, bool)
    first[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(first), first.size))
    return float(1 - (runs * np.log2(runs)).sum() / (first.size * np.log2(size)))


_fertility: dict[str, "Fertility"] = {}


class Fertility:
    """Tokens of a text's words in a SentencePiece vocabulary with byte fallback; repeated words are encoded once."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.memo: dict[bytes, bytes] = {}

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        new = list({w for words in texts for w in words}.difference(self.memo))
        if len(self.memo) + len(new) > MEMO_PIECES:
            self.memo.clear()
            new = list({w for words in texts for w in words})
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            found = self.model.encode([w.decode() for w in part], num_threads=1)
            self.memo.update(zip(part, (array("i", ids).tobytes() for ids in found)))
        get = self.memo.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), np.int32) for words in texts]


def script(text: str) -> str:
    """The script of a text's first letter, the group of documents without a language."""
    letter = next((c for c in text if c.isalpha()), None)
    return unicodedata.name(letter, "unknown").split()[0].lower() if letter else "none"


#: What is measured of a text, by :func:`measures`.
MEASURED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, byte_share double, token_entropy double, band string")


def measures(texts: list[str | None], langs: list[str | None], vocabulary: str) -> list[tuple]:
    """Counts and tokenizer measures of whole texts, in the order of ``MEASURED``."""
    if vocabulary not in _fertility:
        _fertility[vocabulary] = Fertility(vocabulary)
    fertility = _fertility[vocabulary]
    texts = [t or "" for t in texts]
    data = [t.encode() for t in texts]
    words = [d.split() for d in data]
    out = []
    for t, d, own, tokens, language in zip(texts, data, words, fertility.encode(words), langs):
        lines = [line for line in d.split(b"\n") if line.strip()]
        chars = len(t) - (len(d) - len(d.translate(None, SPACES)))
        n = len(tokens)
        out.append((len(own), chars, len(d) - len(d.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                    repeated_words(own), n, chars / n if n else None,
                    float(fertility.bytes[tokens].mean()) if n else None, block_entropy(tokens), language or script(t)))
    return out


def measured(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """Counts and tokenizer measures of every whole text; see :func:`quality_rules`."""
    def rows(part):
        ids, hashes, texts, langs = (part.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "lang"))
        return [(doc, text_hash, *own) for doc, text_hash, own in zip(ids, hashes, measures(texts, langs, vocabulary))]

    return map_rows(identified(docs, doc_id, text, lang=lang), f"doc_id long, text_hash long, {MEASURED}", rows)


def quality_rules(docs: DataFrame, vocabulary: str, min_words: int = 10, max_repeat_percent: int = 20,
                  spreads: float = 4.0, min_band_tokens: int = 50, **columns: str) -> DataFrame:
    """Counts, tokenizer measures and a verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated five-word windows.  ``kept``:
    not failed, and characters per token, share of byte-fallback tokens and
    token entropy all within the band of the document's language (of its
    script, where the language is missing).

    A band is the median of all different texts of the language that pass the base
    rules and have ``min_band_tokens`` tokens, and ``spreads`` robust standard
    deviations to either side; it is wider for short texts, whose measures vary
    more.  A text counts once, however many copies of it there are.  A language without such texts has no band and rejects nothing.
    A missing or empty text has no words and fails.  Rows that repeat an id are
    judged one by one.
    """
    rows = judged(staged(measured(docs, vocabulary, **columns), "text-measures"), min_words, max_repeat_percent, spreads,
                  min_band_tokens)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_tokens",
        *MEASURES, "band", "text_hash")


def good_documents(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, with their own columns.

    Documents are written once beside their measures, so none is shuffled or
    looked up again, however many are rejected.
    """
    schema = arrow_schema(MEASURED)

    def rated(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(schema))]
        for part in text_slices([pa.record_batch([texts, langs], ["text", "lang"])], "text"):
            rows = measures(part.column("text").to_pylist(), part.column("lang").to_pylist(), vocabulary)
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], fields=list(schema)))
        return pa.concat_arrays(parts)

    whole = F.col(text).cast("string")
    rows = staged(docs.select(F.struct("*").alias("document"), F.xxhash64(whole).alias("text_hash"),
                              F.arrow_udf(rated, MEASURED)(whole, F.col(lang).cast("string")).alias("measures")),
                  "measured-documents")
    return judged(rows.select("document", "text_hash", "measures.*")).where("kept").select("document.*")


def judged(rows: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, spreads: float = 4.0,
           min_band_tokens: int = 50) -> DataFrame:
    """``rows`` of measures, already written, with ``base_failed`` and ``kept`` by the rules of :func:`quality_rules`."""
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", base_failed)
    texts = rows.where(~F.col("base_failed") & (F.col("n_tokens") >= min_band_tokens)).select(
        "band", "text_hash", *MEASURES).dropDuplicates(["band", "text_hash"])
    bands = staged(texts.groupBy("band").agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(f"{m}_band") for m in MEASURES)), "language-bands")
    if bands.count() <= BROADCAST_BANDS:
        bands = F.broadcast(bands)
    slack = spreads * (1 + 10 / F.sqrt(F.greatest("n_tokens", F.lit(1))))
    within = F.lit(True)
    for m, least in MEASURES.items():
        low, middle, high = (F.col(f"{m}_band")[i] for i in range(3))
        spread = F.greatest((high - low) / 1.349, F.lit(least))
        within &= F.coalesce(F.abs(F.col(m) - middle) <= slack * spread, F.lit(True))
    return rows.join(bands, "band", "left").withColumn("kept", ~F.col("base_failed") & within)
