"""Spans against a comparison of all pairs, and texts that a careless search would never finish.

All credentials are made up for the test.
"""

import random
import re
import string
import time

import pytest

from salesplan.llm import secret_scan
from salesplan.llm.secret_scan import PARTS, REACH, linked_spans, plain_spans, random_looking


def brute_linked(text):
    """Every part with every other one: apart, near, and without a blank line between."""
    plain = plain_spans(text)
    spans = {kind: [(m.start(), m.end(), kind) for m in pattern.finditer(text)] for kind, pattern in PARTS.items()}

    def joined(a, b):
        apart = b[1] <= a[0] or b[0] >= a[1]
        close = a[0] - REACH <= b[0] <= a[1] + REACH
        return apart and close and not re.search(r"\n[ \t\r]*\n", text[min(a[0], b[0]):max(a[0], b[0]) + 1])

    keys = [k for k in spans["key"] if random_looking(text[k[0]:k[1]]) and not any(p[0] < k[1] and k[0] < p[1] for p in plain)]
    keys = [k for k in keys if any(joined(k, o) for o in spans["identifier"] + [p for p in plain if p[2] == "access"])]
    secrets = keys + [p for p in plain if p[2] != "access"]
    return sorted(keys + [s for s in spans["identifier"] + spans["endpoint"] if any(joined(s, o) for o in secrets)])


@pytest.mark.parametrize("seed", range(40))
def test_linked_parts_equal_all_pairs(seed):
    rng = random.Random(seed)

    def mixed(n):
        return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))

    parts = [lambda: "user = anna", lambda: "login: bob@x", lambda: mixed(40), lambda: "password=" + mixed(9),
             lambda: "AKIA" + mixed(20).upper(), lambda: "https://api.example/" + mixed(5), lambda: "host: db.example:5432",
             lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32)), lambda: "plain words. " * rng.randint(1, 30),
             lambda: "\n\n", lambda: "\n \t\n", lambda: "someLongNameInCamelCase", lambda: "\n"]
    text = " ".join(rng.choice(parts)() for _ in range(60))
    assert sorted(linked_spans(text, plain_spans(text))) == brute_linked(text)


def test_long_names_and_lists_of_hashes_take_little_time():
    rng = random.Random(1)
    hashes = "\n".join("".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(100_000))
    names = " ".join("abstractSingletonProxyFactoryBeanForUserID" * n for n in (1, 5, 50))
    began = time.monotonic()
    assert secret_scan.listed(plain_spans(hashes)).count("hex") == 100_000
    linked_spans(hashes, plain_spans(hashes))
    assert not linked_spans(names, plain_spans(names))
    assert time.monotonic() - began < 20


def test_camel_case_is_no_key():
    assert not random_looking("abstractSingletonProxyFactoryBean") and not random_looking("-" * 30)
    assert random_looking("aBcDeFGhIjKLmnOPqRsTUvWxYz")


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.secrets(empty).count() == 0 and secret_scan.mask(empty).count() == 0
