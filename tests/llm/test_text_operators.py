"""Every operator against a plain version of itself, on small made-up tables with odd rows."""

import hashlib
import io
import os
import random
import struct
import tempfile
import textwrap
import zlib
from math import exp, lgamma, log, pi

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotwright.llm import byte_model, decontamination, fingerprints, jaccard_join, languages, licenses, packing
from slotwright.llm import secrets, token_files, warc
from slotwright.llm.shingles import shingle_hashes

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghilmnoprstu", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choices(VOCABULARY, k=n)) + "."


ODD = [(90, None), (91, ""), (92, "  \n\t "), (93, "one"), (94, "é ΑΣ 漢字  x\0y \n z"), (95, prose(30_000, 9)),
       (96, prose(40, 1)), (96, prose(40, 1)), (None, prose(50, 2))]


def test_similar_texts_equals_brute_force(texts):
    base = [prose(120, k) for k in range(6)]
    rows = [(k, t) for k, t in enumerate(base)] + [(10 + k, base[0].replace(VOCABULARY[k], "changed")) for k in range(8)]
    rows += [(20, base[1].upper()), (21, base[1])] + ODD
    got = jaccard_join.similar_texts(texts(rows)).collect()
    assert len(got) == len(rows)
    sets = [(i, set(shingle_hashes(t).tolist())) for i, t in rows]
    want = sorted((i or -1, sum(bool(s) and len(s & o) >= 0.8 * len(s | o) for k, (_, o) in enumerate(sets) if k != n))
                  for n, (i, s) in enumerate(sets))
    assert sorted((r.doc_id or -1, r.n_links) for r in got) == want
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[20] == classes[21] == classes[1] == 1 and classes[90] == 90 and classes[2] == 2


def test_similarity_is_verified_between_blocks(texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    text = prose(200, 3)
    rows = [(k, f"{text} {VOCABULARY[k]}") for k in range(10)]
    assert {(r.class_id, r.n_links) for r in jaccard_join.similar_texts(texts(rows)).collect()} == {(0, 9)}


def test_texts_without_or_with_shared_ids_are_joined(spark, texts):
    base = prose(200, 3)
    near = [f"{base} {w}" for w in VOCABULARY[:3]]
    rows = [(None, near[0]), (None, near[0]), (None, near[1]), (5, near[2]), (7, prose(90, 7)), (7, prose(90, 8)), (None, prose(90, 9)),
            (None, prose(90, 9)), (8, None), (8, "")]
    got = jaccard_join.similar_texts(texts(rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in got) == sorted(
        [(0, 5, 3)] * 3 + [(5, 5, 3)] + [(7, 7, 0)] * 2 + [(0, 0, 1)] * 2 + [(8, 8, 0)] * 2)
    kept = corpus_pipeline.drop_near_duplicates(spark, texts(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(5, near[2]), (7, rows[4][1]), (7, rows[5][1]), (0, rows[6][1]), (8, ""), (8, "")])


def test_fingerprints_add_up():
    a, b = "first\nsecond paragraph", "third one\nfourth"
    f = fingerprints.fingerprint
    for x, y in [(fingerprints.plus(f(a), f(b)), f(f"{b}\n{a}")), (fingerprints.minus(f(f"{a}\n{b}"), f(b)), f(a))]:
        assert fingerprints.as_string(x) == fingerprints.as_string(y)
    assert fingerprints.as_string(f(a)) != fingerprints.as_string(f(b))
    long = prose(400, 4)
    assert fingerprints.likeness(f(long), f(long[:-300])) > 0.7 > 0.4 > fingerprints.likeness(f(long), f(prose(400, 5)))



def test_prefixes_shorten_until_measured_links_are_found():
    assert jaccard_join.prefix_length(0.8) == 6
    assert jaccard_join.prefix_length(0.8, 1000, [1000] * 8) == 8
    assert jaccard_join.prefix_length(0.8, 1000, [1000, 1000, 1000, 995, 980, 900, 800, 700]) == 4


def test_similarity_join_finds_nine_of_ten_barely_similar_pairs(texts):
    rng = random.Random(5)
    rows = []
    for pair in range(400):
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(104)]  # 100 shingles
        # new words at the end leave 89 of 111 shingles in common: 0.802
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:93] + [f"v{rng.randrange(10 ** 9)}" for _ in range(11)]))]
    got = jaccard_join.similar_texts(texts(rows)).collect()
    assert sum(r.n_links for r in got) / len(rows) >= 0.9


def test_fingerprints_of_edited_texts(texts):
    rows = [(7, prose(30, 1)), (3, "abcdefgh"), (5, None), (1, "xy")]
    got = {r.doc_id: r for r in fingerprints.compare_with_next(texts(rows)).collect()}
    order = sorted((i, t or "") for i, t in rows)
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(t) // 4
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - cut] + after[:cut]).encode()).hexdigest()
    assert fingerprints.compare_with_next(texts(ODD)).count() == len(ODD)


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    t = Tokenizer.from_file(path)
    return path, lambda text, end: np.array(t.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_token_files_round_trip(spark, texts):
    path, ids = _tokenizer("byte_bpe_50k.json")
    rows = ODD[:-2] + [(1, "two  spaces and\ttabs \n\n end "), (2, "<|endoftext|> it's 12,5")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(texts(rows), folder, path)
    start = 0
    for r, (i, t) in zip(token_files.read_token_index(spark, folder).orderBy("doc_id").collect(), sorted(rows, key=lambda x: x[0])):
        want = ids(t, token_files.END_ID)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(want) // 4, zlib.crc32(want))
        start += r.n_tokens


def test_packing_places_every_piece_once(texts):
    path, ids = _tokenizer("word_bpe_49k.json")
    rows = [*ODD, (97, "<|startoftext|>One  two<|endoftext|> three <|endoftext|>")]
    got = packing.pack(texts(rows), path, capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 100
    whole = {i: ids(t, packing.END_ID) for i, t in rows if i is not None}
    for r in got[got.doc_id.notna()].itertuples():
        part = whole[r.doc_id][4 * r.start:4 * (r.start + r.length)]
        assert zlib.crc32(part) == r.ids_crc32 and r.start == 100 * r.piece
    assert got.length.sum() == sum(len(ids(t, 0)) // 4 for _, t in rows)


def test_packing_plan_is_tight():
    r = random.Random(1)
    counts = {n: r.randint(1, 50) for n in r.sample(range(1, 1000), 300)}
    plan = packing.plan_sequences(counts, 1000)
    total = sum(n * c for n, c in counts.items())
    assert total / 1000 <= plan.sequence.max() + 1 <= 1.1 * total / 1000


def test_archives_round_trip(spark):
    big = "<p>" + "ä" * 700
    rows = [(1, "http://x.example/a b", big), (5, None, big), (-3, "http://y.example/", big), (2, "u", "small"), (3, "u", "small"),
            (4, "u", None), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == (5 if html == big and i != 5 else None)
        assert (got[i].record_type == "revisit") == (html == big and i != 5)


def test_broken_archives_are_refused():
    record = warc.make_record(1, "http://x.example/", b"payload", None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[:2] == (1, 7)
    for broken in (record[:-1], record.replace(b"payload", b"poyload"), record.replace(b"WARC-Date", b"WARC-Dote")):
        with pytest.raises(warc.BrokenArchive):
            warc.parse_record(broken)
    with pytest.raises(warc.BrokenArchive):
        list(warc.read_records(io.BytesIO(struct.pack("<II", 1, 0))))


def test_secrets_are_found_where_they_stand(texts):
    # made-up credentials for the test
    value = "Zx9" * 10
    text = f'İé API_KEY = "abcdefghijkl-1" AKIA{"Q7" * 8} {"0af" * 6} password:short ghp_{value}{secrets.checksum(value)} npm_{value}000000'
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "checked"]
    assert text[found[0][1]:found[0][2]] == 'API_KEY = "abcdefghijkl-1'
    assert not secrets.find_secrets(secrets.redact(text)) and secrets.redact("plain") == "plain"
    got = secrets.scan_secrets(texts([(1, text), *ODD])).orderBy("n_assign").collect()
    assert len(got) == len(ODD) + 1 and got[-1].doc_id == 1 and {r.spans for r in got[:-1]} == {""}
    kept = secrets.redact_secrets(texts([(1, None), (2, text)]).withColumnRenamed("n", "n_chars"))
    assert kept.columns == ["doc_id", "text", "part", "n_chars"] and kept.count() == 2


def test_languages_of_held_out_and_mixed_texts(spark):
    words = {"aa": ["lorin", "tesk", "omba", "relut"], "bb": ["schiv", "zhukt", "wyrd", "kraxo"]}

    def text(lang, seed):
        return " ".join(random.Random(seed).choices(words[lang], k=60))

    rows = [(k, text(lang, k), lang) for k, lang in enumerate(["aa", "bb"] * 30)] + [(100, None, "aa"), (101, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:-2]) and got[100].lang_pred == got[101].lang_pred == "und"
    names, table = languages.learn_languages(docs)
    shares = languages.language_shares(text("aa", 1) + " " + text("bb", 2), table)
    assert names == ["aa", "bb"] and len(shares) == 2 and abs(shares[0] - 0.5) < 0.15
    assert languages.identify_languages(docs.limit(0)).count() == 0


def test_texts_in_no_language_go_with_and_without_labels(spark):
    rows = [(k, "lorin tesk omba relut " * 9, "aa") for k in range(12)] + [
        (20, "tesk omba lorin", None), (21, "12 !", "aa"), (22, None, None), (23, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in languages.with_known_language(docs).collect()} == {(k, "aa") for k in [*range(12), 20]}
    assert languages.with_known_language(docs, ["bb"]).count() == 0
    unlabelled = docs.where("lang is null")
    assert [tuple(r) for r in languages.with_known_language(unlabelled).collect()] == [(20, "tesk omba lorin", None)]


def test_the_pipeline_packs_what_its_stages_keep(spark):
    item = prose(40, 77)
    texts = {1: prose(120, 1), 2: prose(120, 2), 3: prose(120, 1), 4: f"{prose(60, 4)} {item} {prose(60, 5)}", 5: "12 34", 6: None,
             7: prose(120, 1) + " more"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "aa", -1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _row long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    _, ids = _tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r.length for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == {i: len(ids(texts[i], packing.END_ID)) // 4 for i in (1, 2)}
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r._row for r in kept.collect()} == {-1}


def test_benchmark_search_equals_scoring_every_section(monkeypatch):
    monkeypatch.setattr(decontamination, "BOUNDS_AT_ONCE", 1)  # one passage at a time
    items = [(k, prose(20 + 3 * k, 200 + k)) for k in range(30)]
    split = [decontamination.words(t) for _, t in items]
    df = {w: sum(w in ws for ws in split) for ws in split for w in ws}
    mean = sum(map(len, split)) / len(split)
    index = decontamination.build_index(items, df, len(items), mean)

    def weight(w, ws):
        n, idf = ws.count(w), log(1 + (len(items) - df[w] + 0.5) / (df[w] + 0.5))
        return idf * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ws) / mean))

    for seed in range(6):
        ws = decontamination.words(f"{prose(100, seed)} {items[5 * seed][1]} {prose(150, seed + 50)}")
        want = {}
        for low in range(0, len(ws), 64):
            passage = set(ws[low:low + 128])
            for k, item in enumerate(split):
                for section in decontamination.sections(item):
                    score = sum(weight(w, section) for w in passage & set(section)) / sum(weight(w, section) for w in set(section))
                    if score >= 0.6:
                        want[k] = max(score, want.get(k, 0))
        got = decontamination.search(ws, index)
        assert 5 * seed in got and got == pytest.approx(want, abs=1e-4)


def _tree_probability(text, training):
    """log10 probability of a text by context-tree weighting, written as the recursion that defines it."""
    def coded(t):
        full = bytes(9) + b" " + b"".join(w + b" " for w in byte_model.words(t)) + b"\n"
        return [(full[:k], full[k]) for k in range(10, len(full))]

    def estimate(context, depth, prefix, bits, seen):
        """(log probability of the counts, chance of a 1) below the last `depth` bytes of a context."""
        here = [(c, b >> 7 - bits & 1, n) for c, b, n in seen if b >> 8 - bits == prefix and c.endswith(context[len(context) - depth:])]
        zeros, ones = (sum(n for _, bit, n in here if bit == x) for x in (0, 1))
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - log(pi) - lgamma(zeros + ones + 1)
        chance = (ones + 0.5) / (zeros + ones + 1)
        if depth == byte_model.DEPTH or not here:
            return own, chance, bool(here)
        children = {c[len(c) - depth - 1:] for c, _, _ in here}
        below = sum(estimate(c, depth + 1, prefix, bits, seen)[0] for c in children)
        mixed = np.logaddexp(own, below) - log(2)
        stop = exp(own - log(2) - mixed)
        _, deeper, known = estimate(context, depth + 1, prefix, bits, seen)
        return mixed, stop * chance + (1 - stop) * (deeper if known else chance), True

    seen = [(c, b, 1) for t in training for c, b in coded(t)]
    total = 0.0
    for context, byte in coded(text):
        for bits in range(8):
            one = estimate(context, 0, byte >> 8 - bits, bits, seen)[1]
            total += np.log10(one if byte >> 7 - bits & 1 else 1 - one)
    return total


def test_byte_model_equals_its_recursion(texts):
    rows = list(enumerate(["abra cab abrupt", "Cab  abra cab", "é a cab", "", "a b a b a b", "b a cab abra", "cab zzz abrade", None, "abrupt cab"]))
    held_out = {k for k, _ in rows if zlib.crc32(str(k).encode()) % 7 == 2}
    assert 0 < len(held_out) < len(rows)
    training = [t for k, t in rows if k not in held_out]
    for r in byte_model.score_texts(texts(rows)).collect():
        assert abs(r.score - _tree_probability(rows[r.doc_id][1], training)) < 1e-6


def test_byte_model_knows_the_order_of_words(texts):
    rows = [(k, "on an ox up " * 20) for k in range(30)] + [(100, "up ox an on " * 20)]
    score = {r.doc_id: r.score for r in byte_model.score_texts(texts(rows)).collect()}
    assert score[0] > score[100] + 5


def test_words_are_counted_and_texts_scored(texts):
    rows = [(k, prose(50, k)) for k in range(40)] + ODD
    got = byte_model.score_texts(texts(rows)).collect()
    assert len(got) == len(rows)
    train = [byte_model.words(t) + [None] for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    flat = [w for ws in train for w in ws]
    count = {w: flat.count(w) for w in set(flat)}
    by_id = dict(rows)
    for r in got:
        ws = byte_model.words(by_id[r.doc_id]) + [None]
        want = sum(np.log10((count.get(w, 0) + 1) / (len(flat) + len(count) + 1)) for w in ws)
        assert abs(r.base_score - want) < 1e-6 * abs(want) and r.train_tokens == len(flat)
        assert (r.n_tokens, r.n_known) == (len(ws), sum(w in count for w in ws)) and r.score < 0
    learned = [r for r in got if r.doc_id is not None and r.doc_id < 40 and r.held_out]
    assert learned and all(r.bits_per_byte < 3 for r in learned)


def test_licences_follow_ordered_rules(texts):
    mit = " ".join(licenses.SENTENCES["mit-grant"] + licenses.SENTENCES["mit-condition"]) + "."
    bsd = ".\n".join(licenses.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    assert licenses.find_licenses(f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{mit}") == ["MIT"]
    assert licenses.find_licenses(bsd) == ["BSD-2-Clause"]
    assert licenses.find_licenses(bsd + ".\n" + licenses.SENTENCES["bsd-names"][0] + ".") == ["BSD-3-Clause"]
    assert licenses.find_licenses("text\nLicensed under the Apache License, Version 2.0.\nmore text") == ["Apache-2.0"]
    assert licenses.find_licenses("We asked for permission. The license was refused.") == []
    assert licenses.scan_licenses(texts(ODD)).where("n_statements > 0").count() == 0


def test_every_listed_licence_sentence_is_found():
    for name, forms in licenses.SENTENCES.items():
        for form in forms:
            for text in (form, f"Some text.\n{form}.\nMore text.", f"# {form}\nimport x", form.replace(" ", "\n * ", 1)):
                assert name in licenses.sentence_ids(text), text
    assert licenses.find_licenses("// SPDX-License-Identifier: GPL-2.0-only\n") == ["GPL-2.0-only"]
    assert licenses.find_licenses("SPDX-License-Identifier:MIT") == ["MIT"]
    assert licenses.find_licenses(licenses.SENTENCES["gpl3-notice"][0] + ".") == ["GPL-3.0-or-later"]
    assert licenses.find_licenses("He went to MIT. License fees rose.\nMIT.\nLicense") == []


@pytest.mark.parametrize("holder", ["Google Inc.", "the University of California, Berkeley", "Made-Up & Sons;\n   Ltd.", "A"])
def test_a_licence_is_named_whoever_holds_the_copyright(holder):
    conditions = [licenses.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    text = ".\n  * ".join(conditions).replace("the copyright holder", holder) + "."
    assert licenses.find_licenses(text) == ["BSD-3-Clause"]


@pytest.mark.parametrize("expression,names", [
    ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("(MIT AND BSD-3-Clause) OR GPL-2.0-or-later", ["MIT", "BSD-3-Clause", "GPL-2.0-or-later"]),
    ("GPL-2.0+ WITH Classpath-exception-2.0", ["GPL-2.0-or-later"]), ("LGPL-2.1", ["LGPL-2.1-only"]), ("Unheard-Of-9", [])])
def test_spdx_expressions(expression, names):
    assert licenses.find_licenses(f"/* SPDX-License-Identifier: {expression} */\nint x;") == names


def test_gnu_notices_and_full_texts():
    def notice(what, name, version, mark):
        return (f"This {what} is free software{':' if mark == ',' else ';'} you can redistribute it and/or\nmodify it under the terms "
                f"of the GNU {name}\nas published by the Free Software Foundation{mark} either\nversion {version} of the License, "
                "or (at your option) any later version.\n\nIt comes without any warranty.")

    lesser, affero = "Lesser General Public License", "Affero General Public License"
    assert licenses.find_licenses(notice("library", lesser, "2.1", ";")) == ["LGPL-2.1-or-later"]
    assert licenses.find_licenses(notice("file of a tool", lesser, "3", ",")) == ["LGPL-3.0-or-later"]
    assert licenses.find_licenses(notice("program", affero, "3", ",")) == ["AGPL-3.0-or-later"]
    # The full text ends with a notice to copy, which is no statement of its own.
    sample = ("    <one line to give the program's name and a brief idea of what it does.>\n    Copyright (C) <year>  <name of author>\n\n"
              + notice("program", "General Public License", "3", ","))
    opening = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy it.\n\n"
    assert licenses.find_licenses(opening + sample) == ["GPL-3.0-only"]
    assert licenses.find_licenses("                                 Apache License\n                           Version 2.0, January 2004\n"
                                  "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS\n") == ["Apache-2.0"]
    assert licenses.find_licenses("This project is licensed under the MIT License - see the file LICENSE.") == ["MIT"]
    assert licenses.find_licenses("This project is licensed under the MIT License.") == ["MIT"]


def test_standard_licence_texts():
    conditions = [licenses.SENTENCES[k][0] + "." for k in ("bsd-source", "bsd-binary", "bsd-names")]
    grant = licenses.SENTENCES["bsd-grant"][0]
    for marker in ("1. ", "{}. ", "{}) ", "({}) ", "* ", "  - "):
        for width in (30, 60, 79, 1000):
            for n, name in ((2, "BSD-2-Clause"), (3, "BSD-3-Clause")):
                items = [textwrap.fill(marker.format(k + 1) + c, width) for k, c in enumerate(conditions[:n])]
                for gap in ("\n", "\n\n"):
                    text = gap.join(["Copyright (c) 2020, A. Person", textwrap.fill(grant, width), *items, "THIS SOFTWARE IS PROVIDED AS IS"])
                    assert licenses.find_licenses(text) == [name], text
    wrapped = licenses.SENTENCES["bsd-source"][0].replace("notice, ", "notice,\n   ")
    assert licenses.sentence_ids(f"1. {wrapped}.") == ["bsd-source"]
    mit = licenses.SENTENCES["mit-grant"][0].replace(", ", ",\n") + "\n\n" + licenses.SENTENCES["mit-condition"][0] + "."
    assert licenses.find_licenses(mit) == ["MIT"]
    assert licenses.find_licenses("Licensed under the GNU General Public License, version\n2. See the file.") == ["GPL-2.0-only"]


def test_benchmark_items_are_found_and_clean_texts_left(spark, texts):
    items = [(k, prose(30, 500 + k) + " " + prose(8, 900 + k)) for k in range(20)] + [(50, None), (51, "?"), (3, prose(30, 503))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, prose(300, 1) + " " + items[4][1].upper() + " " + prose(300, 2)), (2, prose(600, 3)),
            (3, " ".join(items[5][1].split()[:10]))] + ODD
    found = decontamination.contaminated(texts(rows), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 4)]
    assert decontamination.without_benchmark(texts(rows), benchmark).count() == len(rows) - 1
    assert decontamination.contaminated(texts(rows), benchmark.limit(0)).count() == 0


def test_benchmark_items_in_any_script_are_found(spark, texts):
    items = [(1, "Какая река протекает через старый город? Ответ: широкая северная река."), (2, "ποιο βουνό είναι το πιο ψηλό στη χώρα")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{prose(70, k)} {t} {prose(90, k)}") for k, t in items] + [(3, prose(90, 3))]
    found = decontamination.contaminated(texts(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2)]


def test_long_benchmark_items_are_found(spark, texts):
    items = [(k, prose(n, 700 + k) + " " + prose(8, 800 + k)) for k, n in enumerate((30, 60, 100, 250, 600))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{prose(75 + k, k)} {t} {prose(90, 50 + k)}") for k, t in items] + [(9, prose(900, 9))]
    found = decontamination.contaminated(texts(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k, _ in items]


def test_empty_tables(spark, texts):
    none = texts([])
    for operator in (jaccard_join.similar_texts, fingerprints.compare_with_next, secrets.scan_secrets,
                     licenses.scan_licenses, byte_model.score_texts):
        assert operator(none).count() == 0
    assert packing.pack(none, _tokenizer("word_bpe_49k.json")[0]).count() == 0
