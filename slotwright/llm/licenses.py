"""Recognise licences in texts from their sentences.

A text is cut into sentences, and each normalised sentence is looked up among
those of known licences.  The identifiers found, in order, are then matched
against rules: a licence is named where its sequence of sentences occurs
without an unknown sentence between, longest rule first.

Where a known sentence leaves room for words of the author's own, such as the
name of who holds the copyright, those words are replaced by the usual ones first.
An SPDX expression is read as one sentence for each licence in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of public licences and licence notices, each under its identifier.
SENTENCES = {
    "apache-short": ["Licensed under the Apache License, Version 2.0", "Licensed under Apache 2.0",
                     "Released under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "apache-notice": ['Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache-compliance": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit-short": ["Released under the MIT License", "Licensed under the MIT License", "MIT License",
                  "The MIT License (MIT)", "SPDX-License-Identifier: MIT"],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                  'associated documentation files (the "Software"), to deal in the Software without restriction, '
                  'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                  'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                  'furnished to do so, subject to the following conditions:'],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    "isc-short": ["ISC License", "SPDX-License-Identifier: ISC"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission"],
    "bsd3-short": ["SPDX-License-Identifier: BSD-3-Clause", "Released under the BSD 3-Clause License"],
    "bsd2-short": ["SPDX-License-Identifier: BSD-2-Clause", "Released under the BSD 2-Clause License"],
    "gpl3-short": ["This work is licensed under the GNU General Public License, version 3",
                   "Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl2-short": ["This work is licensed under the GNU General Public License, version 2",
                   "Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    # The notices of the GNU licences differ in name, version and marks only.
    **{key: [f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
             f"{name} as published by the Free Software Foundation{mark} either version {version} of the License, or "
             f"(at your option) any later version" for mark in ",;"]
       for key, name, version in [("gpl3-notice", "General Public License", "3"),
                                  ("gpl2-notice", "General Public License", "2"),
                                  ("lgpl3-notice", "Lesser General Public License", "3"),
                                  ("lgpl21-notice", "Lesser General Public License", "2.1"),
                                  ("lgpl2-notice", "Library General Public License", "2"),
                                  ("agpl3-notice", "Affero General Public License", "3")]},
    "gnu-sample": ["one line to give the program's name and a brief idea of what it does",
                   "one line to give the library's name and a brief idea of what it does"],
    # How the full texts begin.
    "apache-text": ["Apache License Version 2.0, January 2004"],
    "gpl3-text": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl2-text": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "lgpl3-text": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl21-text": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl2-text": ["GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "agpl3-text": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "mpl2-text": ["Mozilla Public License Version 2.0"],
    "boost-text": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                    "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

# Licences that a text may state by name ("licensed under the ...") or by an SPDX tag, with names in use.
NAMES = {
    "0BSD": [], "AFL-3.0": [], "AGPL-3.0-only": ["GNU Affero General Public License v3.0", "AGPLv3"],
    "AGPL-3.0-or-later": [], "Apache-1.1": [], "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"], "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"], "BSL-1.0": ["Boost Software License 1.0"],
    "CC-BY-4.0": [], "CC-BY-NC-4.0": [], "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"], "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"], "CC-BY-SA-3.0": ["CC BY-SA 3.0"], "CC-BY-SA-4.0": [], "CC0-1.0": ["CC0 1.0", "CC0"],
    "CDDL-1.0": [], "EPL-1.0": ["Eclipse Public License 1.0"], "EPL-2.0": ["Eclipse Public License 2.0"], "EUPL-1.2": [],
    "GPL-2.0-only": ["GNU General Public License v2.0", "GPLv2"], "GPL-2.0-or-later": ["GPLv2+"],
    "GPL-3.0-only": ["GNU General Public License v3.0", "GPLv3"], "GPL-3.0-or-later": ["GPLv3+"], "ISC": ["ISC License"],
    "LGPL-2.0-only": [], "LGPL-2.0-or-later": [], "LGPL-2.1-only": ["GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-2.1-or-later": [], "LGPL-3.0-only": ["GNU Lesser General Public License v3.0", "LGPLv3"], "LGPL-3.0-or-later": [],
    "MIT": ["MIT License"], "MIT-0": [], "MPL-1.1": [], "MPL-2.0": ["Mozilla Public License 2.0"], "MS-PL": [],
    "OFL-1.1": ["SIL Open Font License 1.1"], "PostgreSQL": [], "Python-2.0": [], "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"], "Zlib": ["zlib License"],
}
STATEMENTS = ["Licensed under", "Released under", "Distributed under", "Available under",
              *[f"This {what} is licensed under" for what in ("work", "project", "software", "file", "repository")]]

# Ordered sentence identifiers that state a licence, or None where they only show how to state one.
RULES = [
    *[(None, ("gnu-sample", f"{key}-notice")) for key in ("gpl3", "gpl2", "lgpl3", "lgpl21", "lgpl2", "agpl3")],
    ("LGPL-3.0-or-later", ("lgpl3-notice",)),
    ("LGPL-2.1-or-later", ("lgpl21-notice",)),
    ("LGPL-2.0-or-later", ("lgpl2-notice",)),
    ("AGPL-3.0-or-later", ("agpl3-notice",)),
    ("Apache-2.0", ("apache-text",)),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("LGPL-2.1-only", ("lgpl21-text",)),
    ("LGPL-2.0-only", ("lgpl2-text",)),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("MPL-2.0", ("mpl2-text",)),
    ("BSL-1.0", ("boost-text",)),
    *[(name, (f"named {name}",)) for name in NAMES],
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-short",)),
    ("MIT", ("mit-short", "mit-grant", "mit-condition")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-short",)),
    ("ISC", ("isc-short", "isc-grant")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-short",)),
    ("BSD-3-Clause", ("bsd3-short",)),
    ("BSD-2-Clause", ("bsd2-short",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-2.0-only", ("gpl2-short",)),
    ("GPL-3.0-or-later", ("gpl3-notice",)),
    ("GPL-2.0-or-later", ("gpl2-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("Unlicense", ("unlicense",)),
]

# Places where a known sentence leaves room for free words, and the words it is listed with.
_FREE = [(re.compile(before + r"(?:(?!\n\s*\n).){1,300}?" + after, re.IGNORECASE | re.DOTALL), usual) for before, after, usual in [
    (r"\bneither\s+the\s+names?\s+of\s", r"\snor\s+the\s+names\s+of\s+(?:its|their|any|the|other)\s+contributors\b",
     "Neither the name of the copyright holder nor the names of its contributors"),
    (r"\bthis\s", r"\sis\s+free\s+software\s*[:;]", "This program is free software;")]]
# "... License - see the file LICENSE" and the like: the statement ends before it.
_SEE = re.compile(r"\s*[-–—,(]\s*(?=see\s)", re.IGNORECASE)
# An SPDX tag with its expression, and the licences in one; `+` and a bare GNU version are older ways to write them.
_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[\w+])?\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.IGNORECASE)
_OPERAND = re.compile(r"(?:^|(?:AND|OR)\s+)\(*([\w.+-]+)", re.IGNORECASE)
# Known sentences may run on past a line break, but not past these.
_PARAGRAPH = re.compile(r"\n\s*\n")
# A sentence can begin or end at a mark before white space, and at any line break.
_BREAK = re.compile(r"(?<=[.!?:;])(\s+)|\n")
_LIST_MARKER = re.compile(r"^([^\w\n]*(?:\d{1,2}|[a-z]|[ivx]{2,4}))[.)][ \t]+", re.IGNORECASE | re.MULTILINE)
_LONE_MARKER = re.compile(r"\d{1,2}|[a-z]|[ivx]{2,4}")
_MARKS = re.compile(r"[^\w.]+|\.(?!\w)")
_COPYRIGHT = re.compile(r"^\W*(?:copyright\s+(?:\(c\)|©|\d{4})|\(c\)\s|©).*$", re.IGNORECASE | re.MULTILINE)


def normalize(sentence: str) -> str:
    """Lower case, one space between words, no marks but dots inside numbers and names."""
    return _MARKS.sub(" ", sentence.lower()).strip()


def pieces(text: str) -> list[tuple[str, str]]:
    """The normalised parts of a text between its breaks, each with what joins it to the part before.

    That is " | " after a sentence mark and a space after a mere line break.
    """
    out, joint = [], " "
    for part, space in zip_longest(*[iter(_BREAK.split(text))] * 2):
        if words := normalize(part):
            out.append((joint, words))
            joint = " "
        if space:
            joint = " | "
    return out


def _spellings(sentence: str) -> set[str]:
    """A known sentence as its pieces join up, and as one piece, for texts without space after its marks."""
    return {"".join(joint + words for joint, words in pieces(sentence)).strip(), normalize(sentence)}


def _one_tag_each(tag: re.Match) -> str:
    """An SPDX tag for each licence of an expression, on lines of their own."""
    lines = []
    for name in _OPERAND.findall(tag[1]):
        if "GPL-" in name.upper() and name[-1:].isdigit():
            name += "-only"
        elif name.endswith("+"):
            name = name[:-1] + "-or-later"
        lines.append(f"\n\nSPDX-License-Identifier: {name}\n\n")
    return "".join(lines)


_NAMED = {f"named {name}": [f"SPDX-License-Identifier: {name}",
                            *[f"{lead} {the}{n}" for lead in STATEMENTS for the in ("", "the ") for n in (name, *names)]]
          for name, names in NAMES.items()}
_KNOWN = {spelling: name for name, forms in _NAMED.items() for s in forms for spelling in _spellings(s)}
_KNOWN |= {spelling: name for name, forms in SENTENCES.items() for s in forms for spelling in _spellings(s)}
_STARTS = {" ".join(ws[:k]) for ws in map(str.split, _KNOWN) for k in range(1, len(ws))}
_RULES: dict[str, list] = {}  # by their first sentence, longest rule first
for _rule in sorted(RULES, key=lambda r: -len(r[1])):
    _RULES.setdefault(_rule[1][0], []).append(_rule)
# Every known sentence has one of these words, so texts without them hold no licence.
_HINT = re.compile(r"licen[sc]e|permission|redistribut|copyright|neither the name|free software|public domain"
                   r"|obtain a copy|(?:licensed|released|distributed|available) under",
                   re.IGNORECASE)


def sentence_ids(text: str) -> list[str | None]:
    """The identifiers of the known sentences of a text, None for what stands between.

    Copyright lines and list markers are left out.
    A known sentence may hold marks and line breaks itself, so the longest run of pieces that is one counts.
    """
    text = _SEE.sub(". ", _TAG.sub(_one_tag_each, text))
    for words, usual in _FREE:
        text = words.sub(usual, text)
    out: list[str | None] = []
    for paragraph in _PARAGRAPH.split(_LIST_MARKER.sub(r"\1. ", _COPYRIGHT.sub("", text))):
        parts, at = pieces(paragraph), 0
        while at < len(parts):
            name, end, joined = None, at + 1, parts[at][1]
            for k in range(at + 1, len(parts) + 1):
                if joined in _KNOWN:
                    name, end = _KNOWN[joined], k
                if joined not in _STARTS or k == len(parts):
                    break
                joined += "".join(parts[k])
            if name or not _LONE_MARKER.fullmatch(parts[at][1]):
                out.append(name)
            at = end
    return out


def find_licenses(text: str | None) -> list[str]:
    """Licences stated in a text, in order of appearance and with repeats; none in a null text."""
    if not text or not _HINT.search(text):
        return []
    ids, at, found = sentence_ids(text), 0, []
    while at < len(ids):
        name, rule = next((r for r in _RULES.get(ids[at], ()) if tuple(ids[at:at + len(r[1])]) == r[1]), (None, (None,)))
        if name:
            found.append(name)
        at += len(rule)
    return found


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        found = [find_licenses(t) for t in f.text]
        yield pd.DataFrame({"doc_id": f.doc_id, "licenses": [list(dict.fromkeys(x)) for x in found],
                            "n_statements": [len(x) for x in found]})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every text of `docs` (doc_id, text), one row per input row.

    Returns doc_id, licenses (SPDX identifiers, each once, in order) and
    n_statements.  Null and empty texts have none; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _scan, "doc_id long, licenses array<string>, n_statements long")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in the `documents` table."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
