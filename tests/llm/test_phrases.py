"""Phrase counts and scores equal a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from slotwright.llm import phrases


def plain(rows, at_least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            counts[lang].update(" ".join(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if n >= at_least and " " in p}
        scored = []
        for p, a in found.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in found.items()):
                continue
            w = p.split(" ")
            score, _, l, r = min((2_000_000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k,
                                  f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w)))
            scored.append((-score, -a, p.encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, words[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaves", [1_000_000, 40])
def test_collocations_equal_a_plain_count(spark, monkeypatch, leaves):
    # Small groups split the prefixes of common pairs, small batches cut long texts.
    monkeypatch.setattr(phrases, "LEAVES_PER_GROUP", leaves)
    monkeypatch.setattr(phrases, "LEAVES_HELD", leaves)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 500 * leaves)
    r = random.Random(7)
    words = ["Of", "the", "THE", "é", "ça", "new", "york", "a", "b", "\x1cx", "漢字"]
    rows = [(r.choice(["en", "fr", None]), "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?!"])
                                                   for _ in range(r.randint(0, 90)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("de", "once only"), *[("en", "new york city hall. ")] * 9, ("fr", "the new york, " * 3000)]
    table = spark.createDataFrame([(i, lang, text, 1, "x") for i, (lang, text) in enumerate(rows)],
                                  "doc_id long, lang string, text string, n int, phrase string")
    got = phrases.collocations(table.repartition(3), at_least=5, top=40)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 40)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
