"""Encoding and decoding equal the tokenizers library on odd and random texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotwright.llm import bpe

R = random.Random(11)
TEXTS = ["", " ", "\n\t", "one", "It's 42, isn't it?  YES!", "é é ΑΣ Σ 漢字かな 🙂👍🏽", "a b c\x85d\x0be", "\x00\x7f",
         "<|endoftext|>", "before<|startoftext|> after <|endoftext|><|endoftext|>x", "<|endoftext", "'s't''ll", "x" * 5000,
         "antidisestablishmentarianism" * 40, " ".join("".join(R.choices("aeiostrn", k=R.randint(1, 12))) for _ in range(3000)),
         *["".join(R.choices("abcde eé'.\n\t<|>12漢́", k=60)) for _ in range(200)]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_merges_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), bpe.Vocabulary(path)
    for text in TEXTS:
        # the byte-level file keeps spaces in its words, so only texts without white space are cut the same way
        if name.startswith("word") or not any(map(str.isspace, text)):
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text[:80]
            assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_odd_rows_are_encoded_and_decoded(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice."), (3, "twice."), (4, TEXTS[-1])]
    got = bpe.decode(bpe.encode(texts(rows), path), path).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == sorted(
        (i or 0, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want)
    assert sorted(map(str, bpe.encode(texts(rows), path, decoded=True).collect())) == sorted(map(str, got))
    assert bpe.encode(texts(rows).limit(0), path).count() == 0
