"""Token ids of whole texts, with a cache of words around the ``tokenizers`` library.

Byte-pair tokenizers never join characters across the start of a run of white space, so a text
may be cut there and each distinct piece encoded once. Frequent words then cost a dictionary
lookup instead of a run through the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

CACHE_WORDS = 400_000
CACHED_LETTERS = 64
_WHITE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WORDS = re.compile(f"[^{_WHITE}]+")
# A word of Latin letters with its blank before and signs after it, without apostrophes.
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
# Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from 256 on.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE = {byte: 256 + k for k, byte in enumerate(_INVISIBLE)}


class PieceEncoder(dict):
    """Maps a piece of text to its ids as little-endian unsigned 16-bit integers.

    Pieces of more than ``CACHED_LETTERS`` characters are not kept. When the cache holds ``CACHE_WORDS`` pieces it becomes the older half, from which pieces that
    are met again are taken over, and the half before it is dropped; this bounds its memory. Plain
    words go straight to the tokenizer's byte-pair model, since it is known how they are split.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)
        # Strings of special tokens are ordinary text, so that no document can forge an end mark.
        self._tokenizer.encode_special_tokens = True
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more than 65,536 ids")
        self._keeps_blank = self._full(" a") != self._full("a")
        self._pieces = _PIECES if self._keeps_blank else _WORDS
        self._keeps_case = self._full("A") != self._full("a")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self._older = dict(self)
            self.clear()
        if piece in self._older:
            ids = self[piece] = self._older[piece]
            return ids
        plain = _PLAIN.fullmatch(piece)
        ids = np.array(self._split(*plain.groups()) if plain else self._full(piece), dtype="<u2").tobytes()
        if len(piece) <= CACHED_LETTERS:
            self[piece] = ids
        return ids

    def _full(self, piece: str) -> list[int]:
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _split(self, blank: str, letters: str, signs: str) -> list[int]:
        word = (blank if self._keeps_blank else "") + (letters if self._keeps_case else letters.lower())
        tokens = self._tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_VISIBLE))
        return [t.id for t in (tokens + self._tokenizer.model.tokenize(signs) if signs else tokens)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, equal to encoding it in one go."""
        return b"".join(map(self.__getitem__, self._pieces.findall(text)))


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
