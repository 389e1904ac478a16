"""Token ids of whole texts, each distinct word encoded once.

Byte-pair encoding works inside the pieces into which a tokenizer's pattern cuts
a text, so a worker can keep the ids of pieces it has met and give only new ones
to the tokenizer's model.  Texts in Latin script are cut by the same pattern here;
any other text goes to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_PIECES = 600_000
LONGEST_CACHED = 40

_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f"
# Every character whose class the patterns below settle as the tokenizers do; no numerals beyond 0-9, no marks.
_LATIN = re.compile(f"[\t\n\r -~\u00a1-\u00a7\u00ab\u00b0\u00b6\u00b7\u00bb\u00bf{_LETTERS}\u2010-\u2027\u20ac]*")
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
# A piece may begin with one space; white space before another piece stands alone.
_SPACED = re.compile(rf"{_CONTRACTIONS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
# Pieces in lower case, one digit each, white space dropped.
_UNSPACED = re.compile(rf"{_CONTRACTIONS}|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, to be sent to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))
        settings = json.loads(definition)
        kind = settings["pre_tokenizer"]["type"], settings["normalizer"] is None
        self.lower = kind == ("Sequence", False)
        self.pattern = {("ByteLevel", True): _SPACED, ("Sequence", False): _UNSPACED}.get(kind)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.ids: dict[str, bytes] = {}

    def _new(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self.ids) >= CACHED_PIECES:
                self.ids.clear()
            self.ids[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.pattern is None or not _LATIN.fullmatch(text) or any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, new = self.ids.get, self._new
        return b"".join([known(p) or new(p) for p in self.pattern.findall(text.lower() if self.lower else text)])


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition)
