"""Find credentials in texts.

One pass of an Aho-Corasick automaton finds the keywords that credentials
begin with, in any case.  Regular expressions are then tried only where a
keyword starts, and tokens that carry a checksum count only if it is right.
Long hexadecimal runs have no keyword, so one expression scans for them.

Kinds: `assign`, a value assigned to a name such as password or api_key;
`access`, an access key id; `hex`, a run of hexadecimal digits; `checked`, a
token whose last six characters are the checksum of those before.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "checked"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
LEAST_VALUE, LEAST_ACCESS = 12, 18
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "password": ASSIGN, "passwd": ASSIGN, "secret": ASSIGN, "token": ASSIGN, "apikey": ASSIGN, "api_key": ASSIGN,
    "akia": ACCESS,
    "ghp_": CHECKED, "gho_": CHECKED, "ghu_": CHECKED, "ghs_": CHECKED, "ghr_": CHECKED, "npm_": CHECKED,
}
_automaton = ahocorasick.Automaton()
for _word, _pattern in KEYWORDS.items():
    _automaton.add_word(_word, (len(_word), _pattern))
_automaton.make_automaton()

Span = tuple[str, int, int]


def checksum(value: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits."""
    n, out = zlib.crc32(value.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def _lower(text: str) -> str:
    low = text.lower()
    # a few letters become two in lower case, which would shift what follows
    return low if len(low) == len(text) else "".join(c if len(d := c.lower()) > 1 else d for c in text)


def find_secrets(text: str | None) -> list[Span]:
    """(kind, start, end) of every secret in code points, by start and then kind; none in a null text."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    ends = {ASSIGN: 0, ACCESS: 0, CHECKED: 0}  # matches of a kind do not overlap
    for start, pattern in sorted(((end - size + 1, p) for end, (size, p) in _automaton.iter(_lower(text))),
                                 key=lambda hit: hit[0]):
        if start < ends[pattern] or not (m := pattern.match(text, start)):
            continue
        ends[pattern] = m.end()
        if pattern is ASSIGN and len(m[1]) >= LEAST_VALUE:
            found.append(("assign", *m.span()))
        elif pattern is ACCESS and len(m[0]) >= LEAST_ACCESS:
            found.append(("access", *m.span()))
        elif pattern is CHECKED and checksum(m[1]) == m[2]:
            found.append(("checked", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, overlapping ones together, replaced by a mark."""
    out, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        rows = []
        for spans in map(find_secrets, f.text):
            kinds = [k for k, _, _ in spans]
            base = _joined([s for s in spans if s[0] != "checked"])
            rows.append((*map(kinds.count, KINDS), sha256(base.encode()).hexdigest(), _joined(spans)))
        out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
        out.insert(0, "doc_id", f.doc_id)
        yield out


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text of `docs` (doc_id, text), one row per input row.

    Returns doc_id, n_assign, n_access, n_hex, n_checked, base_sha256 (digest
    of the spans found without a checksum) and spans, `kind:start:end` joined
    with commas.  A null or empty text has none; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with secrets in `text` replaced by a mark and `n_chars` set to the new length; no row is dropped."""
    replaced = F.pandas_udf(lambda text: text.map(redact, na_action="ignore"), "string")
    out = docs.withColumn("text", replaced(F.col("text").cast("string")))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the `documents` table."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
