"""Byte-pair encoding by merge ranks, and decoding by the vocabulary's strings.

A word starts as a doubly linked list of its symbols.  A priority queue holds
the possible merges, lowest rank first and leftmost among equals.  A merge
changes the pairs beside it; their old queue entries stay and are skipped when
they come up, as the pair they were made for is gone.  So a word of n bytes
takes n log n steps, however long it is.

The tokenizer file gives the vocabulary, the merges, the clean-up of the text and
the cut into words.  No word reaches across white space, so a text is encoded
piece by piece, and each worker remembers the pieces it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_REMEMBERED = 600_000  # pieces per worker
ROWS_AT_ONCE = 1000  # rows passed on at once
MARKS = ".,!?;:"  # words of their own after a letter


class Vocabulary(dict):
    """Maps a piece of text without spaces to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        import json
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters: dict[str, str] = {}  # how the vocabulary spells a letter's bytes
        self._ids: dict[str, int] = model["vocab"]
        self._end = model.get("end_of_word_suffix") or ""
        #: (left id, right id) -> (rank, id of both together)
        self._merges = {(self._ids[a], self._ids[b]): (rank, self._ids[a + b]) for rank, (a, b) in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self._split = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.strings = {i: s for s, i in (self._ids | added).items()}

    def merge(self, word: str) -> list[int]:
        """The ids of one word, given in the vocabulary's characters for bytes."""
        symbols = [self._ids[c] for c in word[:-1]] + [self._ids[word[-1] + self._end]]
        merges, end = self._merges, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(merges[pair][0], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = after[left]
            if symbols[left] < 0 or right == end:
                continue
            found = merges.get((symbols[left], symbols[right]))
            if found is None or found[0] != rank:
                continue
            symbols[left], symbols[right] = found[1], -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (pair := merges.get((found[1], symbols[following]))) is not None:
                    heappush(queue, (pair[0], left))
            if (previous := before[left]) >= 0 and (
                    pair := merges.get((symbols[previous], found[1]))) is not None:
                heappush(queue, (pair[0], previous))
        return [s for s in symbols if s >= 0]

    def _spell(self, letter: str) -> str:
        if letter not in self._letters:
            self._letters[letter] = "".join(w for w, _ in self._words(letter))
        return self._letters[letter]

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in MARKS and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        text = self._normalize(piece) if piece else ""
        words = ["".join(map(self._spell, text))] if text.isalpha() else [w for w, _ in self._words(text)] if text else []
        ids = np.array([i for word in words for i in self.merge(word)], "<u4").tobytes()
        if len(self) < MAX_REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        parts, at = [], 0
        for mark in self._split.finditer(text or ""):  # added tokens stand for themselves
            parts += [*map(self.__getitem__, text[at:mark.start()].replace("\n", " ").split(" ")), self._added[mark[0]]]
            at = mark.end()
        return b"".join([*parts, *map(self.__getitem__, (text or "")[at:].replace("\n", " ").split(" "))])

    def decode(self, ids: bytes | None) -> str:
        """The text that ids stand for: their strings, joined as the tokenizer file says."""
        strings = [self.strings[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]
        decoder = self.tokenizer.decoder
        return " ".join(strings) if decoder is None else decoder.decode(strings)


@cache
def vocabulary(path: str) -> Vocabulary:
    """One per worker process and file."""
    return Vocabulary(path)


def _encode(frames: Iterator[pd.DataFrame], path: str, decoded: bool) -> Iterator[pd.DataFrame]:
    words = vocabulary(path)
    for f in frames:
        for low in range(0, len(f), ROWS_AT_ONCE):
            part = f.iloc[low:low + ROWS_AT_ONCE]
            out = pd.DataFrame({"doc_id": part.doc_id.astype("Int64"), "ids": part.text.map(words.encode)})
            yield out.assign(decoded=out.ids.map(words.decode)) if decoded else out


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text).

    `ids` holds little-endian unsigned 32-bit token ids.  A null or empty text
    has none.  Repeated rows stay as they come; other columns are ignored.
    With `decoded`, the ids are decoded in the same pass into a column of that name.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        partial(_encode, path=tokenizer_file, decoded=decoded),
        "doc_id long, ids binary" + ", decoded string" * decoded)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """`tokens` with a column `decoded`, the text that `ids` stand for (null ids: an empty one)."""
    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(tokenizer_file).decode)

    return tokens.withColumn("decoded", text_of("ids"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the `documents` table and decode it again: number of tokens and digests of ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, decoded=True)
    return tokens.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
