"""Encoding word by word gives the ids of whole texts, whatever stands beside the words."""

import random

import pytest
from tokenizers import Tokenizer

from salesplan.llm import tokens

PARTS = ["Word", "plural", "IT", "it's", "don't", "é", "naïve", "ß", "x1", "42", "...", "?!", ",", "end.", "a,b", "(c)", "Ab;", "-", "_x_",
         "<|endoftext|>", "日本語。", " ", "  ", "   ", "\n", "\t", "\n ", " \n ", "\xa0", "\0", "I'M", "été.\nLe", "a\nb\n\nc", "ŉ", "ªº", "µ", "łódź***", "x&&&", "ĳ", "q:", ":q", "é", "İ"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    rng = random.Random(name)
    path = tokens.tokenizer_file(None, name)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = tokens.TokenEncoder(path)
    assert encoder.spelling is not None
    for text, want, got in zip(texts, whole, encoder.encode(texts)):
        assert got.tolist() == want.ids, text


def test_memory_is_bounded_within_a_batch(monkeypatch):
    """Remembered words are dropped between two texts, not only between batches, and the ids stay right."""
    monkeypatch.setattr(tokens, "MEMO_PIECES", 100)
    path = tokens.tokenizer_file(None, "byte_bpe_50k.json")
    texts = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}, the" for k in range(20)) for i in range(60)]
    encoder = tokens.TokenEncoder(path)
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [w.ids for w in whole]
    assert len(encoder.spaced) + len(encoder.bare) <= 100 + 3 * 20
