"""Phrases whose words come together more often than the words alone suggest.

The counts come from a suffix tree over words that is never held whole.  It is
cut into groups of word prefixes that each fit in a task's memory:

1. Count the pairs of neighbouring words, in a table of fixed size that two pairs
   may share.  A pair counted too rarely is in no phrase, and one that outgrows a
   group needs a longer prefix.
2. Follow every word by up to three more, as long as no pair on the way is rare.
   These are the leaves of the tree; equal ones are added up and shipped in bundles.
   A group gets all leaves that begin with its prefixes.
3. Each group builds its subtrees alone.  A phrase's count is the total of the leaves
   below it; what groups have in common (single words, split prefixes) is added up last.

The table of pairs only spares work: a shared place can let a rare pair through,
never hold a frequent one back, and the counts of phrases are exact.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.llm.shingles import mix
from slotwright.runtime import materialize

MAX_WORDS = 4
PLACE_BITS = 23  # the table of pairs has so many bits of places, eight million
LEAVES_PER_GROUP = 1_000_000
LEAVES_HELD = 300_000  # distinct leaves a task adds up before it ships them
BYTES_AT_ONCE = 1 << 20

RARE, FREQUENT, SPLIT = range(3)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_SPACES = re.compile(b"  +")


def _parts(texts: pd.Series) -> Iterator[bytes]:
    """The texts in lower case, pieces on lines of their own and single spaces between words, some lines at a time."""
    held, size = [], 0
    for text in texts:
        data = _SPACES.sub(b" ", (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN))
        at = 0
        while size + len(data) - at >= BYTES_AT_ONCE:  # a long text is cut where a line ends
            cut = data.find(b"\n", at + BYTES_AT_ONCE - size)
            cut = len(data) if cut < 0 else cut
            yield b"\n".join([*held, data[at:cut]])
            held, size, at = [], 0, cut
        held.append(data[at:])
        size += len(data) - at
    yield b"\n".join(held)


class _Words:
    """Where the words of some lines are, and hashes of the spans they begin."""

    def __init__(self, data: bytes, lang: str):
        letters = np.frombuffer(data, np.uint8)
        gap = np.concatenate([[True], (letters == 32) | (letters == 10), [True]])
        self.starts = np.flatnonzero(~gap[1:-1] & gap[:-2])
        self.ends = np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
        line = np.cumsum(letters == 10)[self.starts]
        #: whether another word follows on the same line
        self.followed = np.append(line[1:] == line[:-1], False)[:len(line)]
        # A span's hash is that of its letters and its length: prefix sums of letter * base**position, moved to position 0.
        power = np.cumprod(np.full(len(letters) + 1, _BASE, np.uint64))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum((letters + np.uint64(1)) * power[:-1])])
        self._back = np.cumprod(np.full(len(letters) + 1, pow(int(_BASE), -1, 1 << 64), np.uint64))
        self._seed = np.uint64(zlib.crc32(lang.encode()) << 20)

    def hashes(self, words: np.ndarray | int) -> np.ndarray:
        """A hash of the first `words` words from each word on."""
        last = self.ends[np.minimum(np.arange(len(self.starts)) + words, len(self.starts)) - 1]
        return mix((self._sums[last] - self._sums[self.starts]) * self._back[self.starts] + self._seed)

    def places(self) -> np.ndarray:
        """Where each word and the next are counted."""
        return (self.hashes(2) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, words = np.zeros(1 << PLACE_BITS, np.uint32), Counter()
    for f in frames:
        for lang, texts in f.groupby("lang").text:
            for data in _parts(texts):
                w = _Words(data, lang)
                words[lang] += len(w.starts)
                places, n = np.unique(w.places()[w.followed], return_counts=True)
                counts[places] += n.astype(np.uint32)
    if words:
        yield pd.DataFrame({"lang": list(words), "place": -1, "n": list(words.values())})
    used = np.flatnonzero(counts)
    for low in range(0, len(used), LEAVES_HELD):
        part = used[low:low + LEAVES_HELD]
        yield pd.DataFrame({"lang": None, "place": part, "n": counts[part].astype(np.int64)})


def _leaves(frames: Iterator[pd.DataFrame], levels: Broadcast, groups: int) -> Iterator[pd.DataFrame]:
    found: dict[str, Counter] = defaultdict(Counter)
    group: dict[str, dict] = defaultdict(dict)

    def ship() -> Iterator[pd.DataFrame]:
        rows = []
        for lang, counts in found.items():
            where = np.fromiter(map(group[lang].__getitem__, counts), np.int64, len(counts))
            order = np.argsort(where, kind="stable")
            where, n = where[order], np.fromiter(counts.values(), np.int64, len(counts))[order]
            leaves = np.array([*counts, None], object)[order]
            cuts = np.flatnonzero(np.diff(where, prepend=-1, append=-1)).tolist()
            rows += [(lang, int(where[a]) >> 1, bool(where[a] & 1), b"\n".join(leaves[a:b]), n[a:b].tobytes())
                     for a, b in zip(cuts, cuts[1:])]
        if rows:
            yield pd.DataFrame(rows, columns=["lang", "part", "split", "leaves", "n"])
        found.clear()
        group.clear()

    for f in frames:
        for lang, texts in f.groupby("lang").text:
            for data in _parts(texts):
                w = _Words(data, lang)
                if not len(w.starts):
                    continue
                level = np.where(w.followed, levels.value[w.places()], RARE)
                on = np.append(level > RARE, np.zeros(MAX_WORDS, bool))
                length = np.ones(len(level), np.int64)
                for more in range(MAX_WORDS - 1, 0, -1):  # the words after a word count only if all before them do
                    length = np.where(on[more - 1:len(level) + more - 1], length + 1, 1)
                split = level == SPLIT
                prefix = np.where(split, length, np.minimum(length, 2))
                where = (w.hashes(prefix) % np.uint64(groups)).astype(np.int64) << 1 | split
                ends = w.ends[np.arange(len(level)) + length - 1]
                phrases = [data[a:b] for a, b in zip(w.starts.tolist(), ends.tolist())]
                found[lang].update(phrases)
                group[lang].update(zip(phrases, where.tolist()))
                if sum(map(len, found.values())) > LEAVES_HELD:
                    yield from ship()
    yield from ship()


def _subtrees(leaves: pd.DataFrame, at_least: int) -> pd.DataFrame:
    """Counts of the phrases that begin with a group's prefixes; those that no other group adds to only if frequent."""
    out = []
    for (lang, split), f in leaves.groupby(["lang", "split"]):
        depths: list[Counter] = [Counter() for _ in range(MAX_WORDS + 1)]
        for found, counts in zip(f.leaves, f.n):
            for phrase, n in zip(found.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
                depths[phrase.count(b" ") + 1][phrase] += n
        for depth in range(MAX_WORDS, 0, -1):
            for phrase, n in depths[depth].items():
                if depth > 1:
                    depths[depth - 1][phrase[:phrase.rindex(b" ")]] += n
                if split or depth == 1 or n >= at_least:
                    out.append((lang, phrase, n))
    return pd.DataFrame(out, columns=["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, at_least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that come at least so often in their language, and the words per language.

    Returns (lang, phrase, n) and (lang, n).  `docs` has text and lang; a null text is
    empty, a null lang is `und`, and other columns are ignored.  Letters A to Z are lower-cased; a phrase
    does not reach across `.,;:!?` or a line's end.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counts = materialize(docs.mapInPandas(_count_pairs, "lang string, place int, n long").groupBy("lang", "place").agg(
        F.sum("n").alias("n")).where((F.col("place") < 0) | (F.col("n") >= at_least)))
    words = counts.where("place < 0").select("lang", "n")
    groups = (words.agg(F.sum("n")).first()[0] or 0) // LEAVES_PER_GROUP + 1
    # One small number per place, whatever the size of the corpus.
    pairs = counts.where("place >= 0").select("place", (F.col("n") > LEAVES_PER_GROUP // 4).alias("split")).toArrow()
    levels = np.zeros(1 << PLACE_BITS, np.uint8)
    levels[pairs["place"].to_numpy()] = np.where(pairs["split"].to_numpy(), SPLIT, FREQUENT)
    leaves = docs.mapInPandas(partial(_leaves, levels=spark.sparkContext.broadcast(levels), groups=groups),
                              "lang string, part long, split boolean, leaves binary, n binary")
    nodes = leaves.groupBy("part").applyInPandas(lambda f: _subtrees(f, at_least), "lang string, phrase binary, n long")
    phrases = nodes.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return materialize(phrases.where(F.col("n") >= at_least)), words


def collocations(docs: DataFrame, at_least: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to four words in each language, by how well their words hold together.

    A phrase that comes a times is cut in two parts that come l and r times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest (then the
    earliest).  A phrase is left out if a longer one holds it and comes at least 80 % as often.
    Returns lang, rank, phrase, a, l, r, n (words in the language) and score.  See `frequent_phrases` for nulls.
    """
    phrases, words = frequent_phrases(docs, at_least)
    found = phrases.withColumn("w", F.split("phrase", " ")).withColumn("words", F.size("w")).where("words > 1")
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "w", "words",
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = found.where("words > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1),"
        " i -> array_join(slice(w, i, s), ' '))))")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task sorts a whole one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top).drop("rank")
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that hold together best in each language of the `documents` table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
