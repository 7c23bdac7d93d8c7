"""Exact token ids from a tokenizer file, remembering the words seen so far.

Both supported vocabularies split a text into words before they merge bytes,
and no word reaches across a single space.  The ids
of a text are therefore the ids of its pieces in order, and each distinct
piece needs encoding once per worker.  Texts that hold the string of an added
token, such as an end mark, go through the tokenizer as a whole.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import cache

from tokenizers import Tokenizer

MAX_REMEMBERED = 900_000  # pieces per worker, about 180 MB
SENTENCE_MARKS = ".,!?;:"  # never merged with the letters before them

_BEFORE_SPACES = re.compile(r"(?= \S)")


class _Spelling(dict):
    """Maps a character to the characters that stand for its bytes in the vocabulary."""

    def __init__(self, words: Callable):
        super().__init__()
        self._words = words

    def __missing__(self, character: str) -> str:
        self[character] = "".join(w for w, _ in self._words(character))
        return self[character]


class PieceIds(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit bytes.

    `lead` is what precedes every piece in the text.  A piece after a space
    that is empty or begins with more white space maps to None, as the space
    then belongs to it.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str = ""):
        super().__init__()
        self._lead = lead
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelled = _Spelling(self._words)
        self._merge = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes | None:
        if self._lead and (not piece or piece[0].isspace()):
            return None
        if piece[-1:] in SENTENCE_MARKS and piece[-2:-1].isalpha():
            found = self[piece[:-1]] + self._ids(piece[-1])
        else:
            found = self._ids(self._lead + piece)
        if len(self) < MAX_REMEMBERED:
            self[piece] = found
        return found

    def _ids(self, text: str) -> bytes:
        text = self._normalize(text)
        if text.removeprefix(" ").isalpha():  # letters stay together, so only their bytes need spelling
            words = ["".join(map(self._spelled.__getitem__, text))]
        else:
            words = [w for w, _ in self._words(text)]
        ids = [t.id for word in words for t in self._merge(word)]
        return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes whole texts.

    `spaces` says whether the vocabulary's words carry the space before them;
    otherwise white space has no ids at all.
    """

    def __init__(self, path: str, spaces: bool):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._pieces = PieceIds(tokenizer)
        self._after_space = PieceIds(tokenizer, " ") if spaces else self._pieces
        self._spaces = spaces

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return b""
        if any(token in text for token in self._added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if not self._spaces:
            return b"".join(map(self._pieces.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.split(" ")
        try:
            return self._pieces[first] + b"".join(map(self._after_space.__getitem__, rest))
        except TypeError:  # several white-space characters in a row: cut only before the last of them
            return b"".join(map(self._pieces.__getitem__, _BEFORE_SPACES.split(text)))


@cache
def encoder(path: str, spaces: bool) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path, spaces)
