"""Token ids of whole texts from a public tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np

#: A place where every supported pre-tokenizer starts a new piece: one space between two visible characters.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: White space on both sides of a space, where that is not so.
SPACED_OUT = re.compile(r"\s \s|\0")
#: Latin letters, a word of them, and punctuation that every supported pre-tokenizer cuts off it.
LETTERS = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba\u0130\u0149")
WORD = re.compile(f"( ?[{LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")
#: White space other than spaces and line ends, and the zero character.
RARE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["\0"]
#: Distinct pieces a Python worker remembers before it starts afresh (about 300 MB).
MEMO_PIECES = 1_200_000

_encoders: dict[str, "TokenEncoder"] = {}


def words(text: str) -> list[str]:
    """A text cut at the spaces before its words; the plain way is several times faster and right for single spaces."""
    odd = "  " in text or "\n " in text or any(map(text.__contains__, RARE_SPACE))  # much faster than the pattern
    return WORD_START.split(text) if odd and SPACED_OUT.search(text) else text.split(" ")


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TokenEncoder":
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


class KnownPieces(dict):
    """Ids of pieces that follow ``before``, each encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes], before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = self.encode(self.before + piece)
        return found


class TokenEncoder:
    """Encodes texts without special tokens, word by word.

    Byte-pair merges never cross the pieces a pre-tokenizer cuts, so the ids of
    a text are those of its pieces in a row.  Most words of a corpus recur;
    each is encoded once and remembered.  Plain words go straight to the merges,
    which spares them the work on normal forms, offsets and cuts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merged = self.tokenizer.model.tokenize
        self.spaced, self.bare = KnownPieces(self._ids, " "), KnownPieces(self._ids, "")
        self.spelling = self._spelling()

    def _spelling(self) -> Callable[[str], str] | None:
        """How this tokenizer hands plain words to its merges, judged by each letter; None if in a way unknown here."""
        def handed(text: str) -> list[str]:
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        alone = {c: handed(c) for c in LETTERS}
        word = "".join(part for c in LETTERS for part in alone[c])
        if any(len(parts) != 1 for parts in alone.values()) or handed(LETTERS) != [word]:
            return None
        before = handed(" " + LETTERS)
        if len(before) != 1 or not before[0].endswith(word):
            return None
        table, space = str.maketrans({c: parts[0] for c, parts in alone.items()}), before[0].removesuffix(word)
        return lambda plain: space + plain[1:].translate(table) if plain[0] == " " else plain.translate(table)

    def _known(self, piece: str) -> bytes:
        return self.spaced[piece[1:]] if piece[0] == " " else self.bare[piece]

    def _ids(self, piece: str) -> bytes:
        plain = WORD.fullmatch(piece) if self.spelling else None
        if plain and plain[2]:
            return self._known(plain[1]) + self.bare[plain[2]]
        if plain:
            return array("I", [token.id for token in self.merged(self.spelling(piece))]).tobytes()
        if "\n" in piece and all(parts := piece.split("\n")) and not any(
                part[-1].isspace() or part[0].isspace() for part in parts[1:] + [parts[0][-1]]):
            return self.bare["\n"].join(map(self._known, parts))
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a missing text has none."""
        found = []
        for text in texts:
            if len(self.spaced) + len(self.bare) > MEMO_PIECES:
                self.spaced.clear()
                self.bare.clear()
            first, *others = words(text or "")
            found.append(np.frombuffer(self.bare[first] + b"".join(map(self.spaced.__getitem__, others)), dtype="<u4"))
        return found
