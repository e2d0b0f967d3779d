"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

The tokenizers meant here drop white space, so a text's ids are those of its words one after the
other. A word's ids are looked up once in each worker process and kept while there is room.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Words, and words without the marks after them, that a worker process keeps. The latter take long
# to encode and are kept longer.
KEPT_WORDS = 600_000
KEPT_PARTS = 1_000_000
# Lower-case letters with composed accents, and marks after them. Splitting such a word before the
# marks is all that a tokenizer does to it before it looks for tokens.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write a byte as the character of its number, or as one from 256 on if
# that character isn't visible.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNSEEN = [b for b in range(256) if b not in _VISIBLE]
_LETTERS = {b: chr(256 + _UNSEEN.index(b) if b in _UNSEEN else b) for b in range(256)}


class WordIds(dict):
    """Ids of words (UTF-8) as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            letters = text.encode().decode("latin-1").translate(_LETTERS)
            ids = self.parts[text] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(self.parts) >= KEPT_PARTS:
            self.parts.clear()
        text = word.decode()
        plain = _PLAIN.fullmatch(text.lower())
        if plain is None or len(plain[0]) != len(text):
            ids = self._encode(text)
        elif plain[2]:
            ids = self._part(plain[1]) + self._part(plain[2])
        else:
            ids = self._part(plain[1])
        self[word] = ids
        return ids


_open: dict[str, WordIds] = {}


def _ids(path: str) -> WordIds:
    return _open.get(path) or _open.setdefault(path, WordIds(path))


def id_type(path: str, end_id: int) -> str:
    """The smallest numpy type, of 2 or 4 bytes, that has room for every id."""
    return "<u2" if max(Tokenizer.from_file(path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def encoded(texts: pa.Array, path: str, end_id: int) -> Iterable[np.ndarray]:
    """Each text's ids followed by ``end_id``; a null text is empty."""
    ids = _ids(path)
    end = np.array([end_id], dtype="<u4").tobytes()
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()
        yield np.frombuffer(b"".join([*map(ids.__getitem__, words), end]), dtype="<u4")
