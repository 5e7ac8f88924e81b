"""Credentials in text, including multipart ones whose parts are only telling together.

Some secrets are plain on their own: an assignment to ``password``, an access
key id, a long hex string.  Others look like any random word: a secret key
without a label, an account name, the address of a service.  Such weak
candidates are reported only where complementary parts stand in one scope.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesplan.llm.common import identified, map_rows

#: Secrets that are plain on their own, in the order in which spans of one start are listed: kind,
#: pattern, the group whose length counts, and its least length.
PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Parts that need company: names of an account, unlabelled secrets, and addresses of services.
PARTS = {
    "identifier": re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                             re.ASCII | re.IGNORECASE),
    "key": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"),
    "endpoint": re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]{4,}(?::\d+)?""",
                           re.ASCII | re.IGNORECASE),
}
KINDS = [*PLAIN, *PARTS]
DIGIT_BESIDE_LETTER = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
LONE_CAPITAL = re.compile(r"[A-Z](?![a-z])")
#: Characters between two parts of one credential at most; a blank line also ends a scope.
REACH = 400
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def plain_spans(text: str) -> list[Span]:
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in PLAIN.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def random_looking(word: str) -> bool:
    """Lower and upper case and digits in turn, or two of these kinds, as in a generated key and unlike a word or a name."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "" for c in word]
    kinds = [k for k in kinds if k]
    turns = sum(a != b for a, b in zip(kinds, kinds[1:]))
    if len(set(kinds)) == 3:
        return 3 * turns >= len(kinds)
    if "0" in kinds:  # numbers between whole words, as in a dated file name, stand apart from them
        return len(set(kinds)) == 2 and len(DIGIT_BESIDE_LETTER.findall(word)) >= 2
    return 4 * turns >= len(kinds) and bool(LONE_CAPITAL.search(word))  # names in camel case have none


def linked_spans(text: str, plain: list[Span]) -> list[Span]:
    """Weak candidates whose complementary part lies in the same scope.

    An interval join on sorted starts: an unlabelled key counts with an
    identifier or an access key id near it; an identifier or endpoint counts
    with a secret near it, be it such a key or a plain one.
    """
    keys = [(m.start(), m.end(), "key") for m in PARTS["key"].finditer(text) if random_looking(m[0])]
    secrets = [s for s in plain if s[2] != "access"]
    if not keys and not secrets:
        return []
    names = [(m.start(), m.end(), "identifier") for m in PARTS["identifier"].finditer(text)]
    places = [(m.start(), m.end(), "endpoint") for m in PARTS["endpoint"].finditer(text)]
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]

    def near(spans: list[Span], others: list[Span]) -> list[Span]:
        others = sorted(others)
        starts = [o[0] for o in others]
        found = []
        for start, end, kind in spans:
            scope = bisect_left(breaks, start)
            close = range(bisect_left(starts, start - REACH), bisect_right(starts, end + REACH))
            if any((others[i][1] <= start or others[i][0] >= end) and bisect_left(breaks, others[i][0]) == scope
                   for i in close):
                found.append((start, end, kind))
        return found

    by_start = sorted(plain)
    reach = list(accumulate((b for _, b, _ in by_start), max))  # how far the plain secrets up to each one go
    before = [bisect_left(by_start, (k[1],)) for k in keys]
    keys = [k for k, n in zip(keys, before) if not n or reach[n - 1] <= k[0]]
    keys = near(keys, names + [s for s in plain if s[2] == "access"])
    return keys + near(names + places, keys + secrets)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of the spans by start, then kind; code points, the end exclusive."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def secrets(docs: DataFrame, **columns: str) -> DataFrame:
    """The secrets of every document, found in its whole text.

    Returns ``doc_id``, the number of each plain kind, ``base_sha256`` (of the
    list of plain spans), ``spans`` (the list of all spans) and ``text_hash``.
    A text without secrets, an empty or a missing one has an empty list; rows
    that repeat an id are scanned one by one.
    """
    schema = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, text_hash long")

    def rows(part):
        out = []
        for doc, text_hash, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
            plain = plain_spans(text or "")
            counts = (sum(s[2] == kind for s in plain) for kind in PLAIN)
            out.append((doc, *counts, hashlib.sha256(listed(plain).encode()).hexdigest(),
                        listed(plain + linked_spans(text or "", plain)), text_hash))
        return out

    return map_rows(identified(docs, **columns), schema, rows)


def redacted(text: str | None, spans: str, mark: str = "[secret]") -> str | None:
    """``text`` with every listed span, or run of overlapping ones, replaced by ``mark``."""
    if not text or not spans:
        return text
    out, at = [], 0
    for a, b in sorted(tuple(map(int, s.split(":")[1:])) for s in spans.split(",")):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join(out) + text[at:]


def mask(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there is such a column, counted anew.

    Texts without secrets, empty and missing ones stay as they are.
    """
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            plain = plain_spans(t or "")
            out.append(redacted(t, listed(plain + linked_spans(t or "", plain))))
        return pd.Series(out, dtype=object)

    out = docs.withColumn(text, F.pandas_udf(masked, "string")(F.col(text)))
    if n_chars in docs.columns:
        out = out.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return out
