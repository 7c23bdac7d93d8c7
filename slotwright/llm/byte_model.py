"""Score texts with a byte model by context-tree weighting, beside a word count model.

Both models see a text as its words in lower case, each ended by a space, and
then an end mark.  The byte model codes every byte as eight binary decisions.  A
decision has a Krichevsky-Trofimov estimate after each context of 0 to 5 bytes
that precede it in the running text, across words, and context-tree weighting
mixes the estimates of all depths by how well each has coded the training texts.

Words and contexts both grow with the training texts.  Texts are dealt into
blocks by size.  A block counts its distinct words and coded bytes and sends
them, as sorted arrays, to the parts of the model that hold them; each part adds
up what it gets, and answers the same blocks with probabilities.  Only the
estimates after at most one byte (65,536 decisions) pass through the Spark driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm.shingles import mix
from slotwright.runtime import materialize

DEPTH = 5  # bytes of the longest context
BEFORE_TEXT = bytes(DEPTH - 1) + b" "
TEXT_PER_BLOCK = 1 << 24  # characters, about
MOST_PARTS = 4096  # of the model; no more than there are frequent pairs of bytes
DOCS_AT_ONCE = 1024  # whose bytes are laid out together
BYTES_AT_ONCE = 1 << 22  # of them that are sorted together
KEYS_AT_ONCE = 200_000  # distinct coded bytes, about, that are weighed together
END_OF_TEXT = b"\n"  # no word contains it

# Per row: probability settled by the depths so far, weight left for deeper ones, and the deepest estimate so far.
Mixture = tuple[np.ndarray, np.ndarray, np.ndarray]


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_keys(distinct: list[bytes]) -> np.ndarray:
    """A 63-bit hash of each word, below zero to tell it from coded bytes."""
    if not distinct:
        return np.empty(0, np.int64)
    spellings = np.empty(len(distinct), object)
    spellings[:] = distinct
    return pd.util.hash_array(spellings, categorize=False).view(np.int64) | np.iinfo(np.int64).min


def coded_bytes(split: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of up to 1,024 texts (lists of words) after its context, as one number each, some at a time.

    The byte is the lowest of six; above it are the five before it, the latest
    lowest.  Yields the distinct numbers in order, where the run of each starts,
    and the place of the text of every byte in these runs.
    """
    texts = [b" ".join([BEFORE_TEXT[:-1], *ws, END_OF_TEXT]) for ws in split]
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    text = np.repeat(np.arange(len(texts), dtype=np.int16), sizes)
    coded = np.ones(len(data), bool)  # all but what stands before each text
    coded[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    for low in range(DEPTH, len(data), BYTES_AT_ONCE):
        size = min(BYTES_AT_ONCE, len(data) - low)
        six = np.zeros(size, np.int64)
        for k in range(low - DEPTH, low + 1):
            six <<= 8
            six |= data[k:k + size]
        six <<= 10
        six |= text[low:low + size]
        six = np.sort(six[coded[low:low + size]])
        key = six >> 10
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
        yield key[first], first, six & 1023


def decisions(coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of every coded byte (rows): context and bits before, as one number, and the bit itself.

    The lowest byte of the number is a one followed by the bits before.
    """
    byte, context = coded[:, None] & 255, coded[:, None] >> 8
    k = np.arange(8)
    return context << 8 | 1 << k | byte >> 8 - k, byte >> 7 - k & 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series, shifted by six)."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def weigh(nodes: pd.DataFrame, depths: range) -> tuple[pd.DataFrame, list[tuple]]:
    """Climb from the deepest contexts to shorter ones.

    `nodes` has key (as of `decisions`), zeros, ones and log_below, the summed
    log-probability of what lies below it (missing at the leaves).  Returns the
    same for the last depth, and per depth the place of the rows below, the
    weight of stopping there, the estimated probability of a 1 and whether
    training has reached it.
    """
    key, zeros, ones = (nodes[c].to_numpy() for c in ("key", "zeros", "ones"))
    log_below = nodes.log_below.to_numpy() if "log_below" in nodes else None
    levels = []
    for depth in depths:
        key, at = np.unique(key & (256 << 8 * depth) - 1, return_inverse=True)
        zeros, ones = np.bincount(at, zeros, len(key)), np.bincount(at, ones, len(key))
        own = _log_kt(zeros, ones)
        if log_below is None:
            log_below, stop = own, np.ones(len(key))
        else:
            mixed = np.logaddexp(own, np.bincount(at, log_below, len(key))) - np.log(2)
            log_below, stop = mixed, np.exp(own - np.log(2) - mixed)
        levels.append((at, stop, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0))
    return pd.DataFrame({"key": key, "zeros": zeros, "ones": ones, "log_below": log_below}), levels


def descend(levels: list[tuple], above: Mixture) -> Mixture:
    """Mix the estimates on the way down again; contexts that training has not reached add nothing."""
    settled, left, latest = above
    for at, stop, estimate, seen in reversed(levels):
        settled = np.where(seen, settled + left * stop * estimate, settled)
        left = np.where(seen, left * (1 - stop), left)
        latest = np.where(seen, estimate, latest)
        settled, left, latest = settled[at], left[at], latest[at]
    return settled, left, latest


def _counted(coded: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    key, bit = decisions(coded)
    n = np.repeat(n, 8)
    return pd.DataFrame({"key": key.ravel(), "zeros": np.where(bit.ravel(), 0, n), "ones": np.where(bit.ravel(), n, 0)})


def _by_context(coded: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of coded bytes that never part what follows the same two bytes."""
    order = np.argsort(coded >> 8 & 0xFFFF, kind="stable")
    coded, n = coded[order], n[order]
    two = coded >> 8 & 0xFFFF
    low = 0
    for high in [*(np.flatnonzero(two[1:] != two[:-1]) + 1), len(two)]:
        if high - low >= KEYS_AT_ONCE or high == len(two):
            yield coded[low:high], n[low:high]
            low = high


def _short_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the bytes below contexts of two bytes add to the contexts of one byte above them."""
    for f in frames:
        for key, n in zip(f.key, f.n):
            for some in _by_context(np.frombuffer(key, np.int64), np.frombuffer(n, np.int64)):
                top, _ = weigh(_counted(*some), range(DEPTH, 1, -1))
                yield top.assign(key=top.key & 0xFFFF).groupby("key", as_index=False).sum()


def root_mixture(top: pd.DataFrame) -> np.ndarray:
    """The mixture over the contexts of no and of one byte: three rows, a column for each of 65,536 decisions."""
    out = np.zeros((3, 1 << 16))
    if len(top):
        _, levels = weigh(top, range(1, -1, -1))
        nowhere = np.zeros(len(levels[-1][1]))
        out[:, top.key] = descend(levels, (nowhere, nowhere + 1, nowhere + 0.5))
    return out


def _log_probabilities(coded: np.ndarray, n: np.ndarray, root: np.ndarray) -> np.ndarray:
    """log10 probability of every coded byte, of all those in use below the contexts of two bytes it holds."""
    out = []
    for key, times in _by_context(coded, n):
        top, levels = weigh(_counted(key, times), range(DEPTH, 1, -1))
        settled, left, latest = descend(levels, tuple(root[:, top.key & 0xFFFF]))
        one = np.clip(settled + left * latest, 1e-12, 1 - 1e-12).reshape(-1, 8)
        out.append(np.log10(np.where(decisions(key)[1], one, 1 - one)).sum(axis=1))
    back = np.argsort(np.argsort(coded >> 8 & 0xFFFF, kind="stable"))
    return np.concatenate(out)[back]


def _add_up(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of n of each."""
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(n), len(key)).astype(np.int64)


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds each key, below zero for words.

    All that follows the same two bytes is in one part.
    """
    part = (mix(np.where(key < 0, key, key & 0xFFFF00).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return np.where(key < 0, ~part, part)


def _ask(f: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The distinct words and coded bytes of a block, by part, with their count in its training texts."""
    counts, others = Counter({END_OF_TEXT: int((~f.held_out).sum())}), set()
    keys, n = [], []
    for low in range(0, len(f), DOCS_AT_ONCE):
        split = [words(t) for t in f.text.iloc[low:low + DOCS_AT_ONCE]]
        trains = (~f.held_out.iloc[low:low + DOCS_AT_ONCE]).to_numpy(np.int64)
        for ws, train in zip(split, trains):
            (counts if train else others).update(ws)
        for key, first, text in coded_bytes(split):
            keys.append(key)
            n.append(np.add.reduceat(trains[text], first) if len(first) else first)
    others -= counts.keys()
    keys.append(word_keys([*counts, *others]))
    n.append(np.array([*counts.values(), *[0] * len(others)], np.int64))
    key, n = _add_up(keys, n)
    part = part_of(key, parts)
    order = np.argsort(part, kind="stable")
    key, n, part = key[order], n[order], part[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    return pd.DataFrame({"part": part[np.append(0, cuts)], "block": f.block.iloc[0],
                         "key": [k.tobytes() for k in np.split(key, cuts)], "n": [k.tobytes() for k in np.split(n, cuts)]})


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the counts of every part; the rows of a part follow each other."""
    rows = chain.from_iterable(zip(f.part, f.key, f.n) for f in frames)
    for part, same in groupby(rows, itemgetter(0)):
        keys, counts, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for _, key, n in same:
            keys.append(np.frombuffer(key, np.int64))
            counts.append(np.frombuffer(n, np.int64))
            waiting += len(keys[-1])
            if waiting > max(1 << 20, len(keys[0])):
                merged = _add_up(keys, counts)
                keys, counts, waiting = [merged[0]], [merged[1]], 0
        key, n = _add_up(keys, counts)
        yield pd.DataFrame({"part": [part], "key": [key.tobytes()], "n": [n.tobytes()], "total": [n.sum()], "seen": [(n > 0).sum()]})


def _answer(frames: Iterator[pd.DataFrame], root: np.ndarray) -> Iterator[pd.DataFrame]:
    """Give each block what its keys are worth: the count of words, the log10 probability of coded bytes.

    The row of a part of the model comes first, then those of the blocks that ask it.
    """
    for f in frames:
        answers = []
        for part, block, key, n in zip(f.part, f.block, f.key, f.n):
            keys = np.frombuffer(key, np.int64)
            if block < 0:
                n = np.frombuffer(n, np.int64)
                known, value = keys, n.astype(float) if part < 0 else _log_probabilities(keys, n, root)
            else:
                answers.append((block, key, value[np.searchsorted(known, keys)].tobytes()))
        yield pd.DataFrame(answers, columns=["block", "key", "value"])


def _score(f: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Sums over the words and bytes of each text of a block, from what is known of the block's distinct ones."""
    keys, value = np.frombuffer(b"".join(known.key), np.int64), np.frombuffer(b"".join(known.value), float)
    order = np.argsort(keys)
    keys, value = keys[order], value[order]
    out = []
    for low in range(0, len(f), DOCS_AT_ONCE):
        part = f.iloc[low:low + DOCS_AT_ONCE]
        split = [words(t) for t in part.text]
        score = np.zeros(len(part))
        n_bytes = np.zeros(len(part), np.int64)
        for key, first, text in coded_bytes(split):
            each = np.repeat(value[np.searchsorted(keys, key)], np.diff(first, append=len(text)))
            score += np.bincount(text, each, len(part))
            n_bytes += np.bincount(text, minlength=len(part))
        index: dict[bytes, int] = {END_OF_TEXT: 0}
        codes = np.fromiter((index.setdefault(w, len(index)) for ws in split for w in (*ws, END_OF_TEXT)), np.int64)
        n = value[np.searchsorted(keys, word_keys(list(index)))]
        sizes = np.array([len(ws) + 1 for ws in split], np.int64)
        doc = np.repeat(np.arange(len(part)), sizes)
        logs, seen = (np.bincount(doc, x[codes], len(part)) for x in (np.log10(n + 1), n > 0))
        out.append(pd.DataFrame({
            "doc_id": part.doc_id, "held_out": part.held_out, "n_tokens": sizes, "n_known": seen.astype(np.int64),
            "logs": logs, "score": score, "bits_per_byte": -score / np.log10(2) / n_bytes}).astype({"doc_id": "Int64"}))
    return pd.concat(out)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a seventh of them by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn both models from six sevenths of `docs` (doc_id, text) and score every text.

    Returns one row per input row: doc_id, held_out, n_tokens (words and the
    end), n_known (those seen in training), train_tokens, base_score (log10
    probability under add-one smoothed word counts), score (log10 probability
    under the byte model) and bits_per_byte, its code length.  A null text is
    empty; repeated rows count as often as they come; other columns are ignored.

    A block holds about 16 million characters and asks for its own distinct
    words and contexts only, so no task or broadcast holds them all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       is_held_out(F.col("doc_id")).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // TEXT_PER_BLOCK
    parts = min(4 * blocks, MOST_PARTS)
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).groupBy("block")
    asked = materialize(blocked.applyInPandas(partial(_ask, parts=parts), "part int, block int, key binary, n binary"))
    model = materialize(asked.select("part", "key", "n").repartition(parts, "part").sortWithinPartitions("part").mapInPandas(
        _merge, "part int, key binary, n binary, total long, seen long"))
    total = model.where("part < 0").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("seen"), F.lit(0)).alias("v")).first()
    top = (model.where("part >= 0").select("key", "n")
           .mapInPandas(_short_contexts, "key long, zeros double, ones double, log_below double")
           .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log_below"))).toPandas())
    rows = model.select("part", F.lit(-1).alias("block"), "key", "n").union(asked.withColumn("n", F.lit(None).cast("binary")))
    known = rows.repartition(parts, "part").sortWithinPartitions("part", "block").mapInPandas(
        partial(_answer, root=root_mixture(top)), "block int, key binary, value binary")
    scored = blocked.cogroup(known.groupBy("block")).applyInPandas(
        _score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, bits_per_byte double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total.n + total.v + 1)))).alias("base_score"),
        "score", "bits_per_byte")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of the `documents` table."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
