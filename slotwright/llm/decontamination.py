"""Find training texts that contain benchmark items.

The items are the indexed side: an inverted index with BM25 weights, cut into
blocks of items, with the highest weight of every word in every block.  Each
training text is a series of overlapping passages, and every passage is a
query.  A block is opened only if the sum of those highest weights reaches the
threshold (block-max WAND), so hardly any postings are read for clean text.

An item longer than a step between passages is indexed as overlapping sections
of that length, so that some passage holds each of them whole.  A section's
weights are divided by its own score as a query, so one threshold serves short
and long items.  What reaches it is then verified: enough of the
item's question and of its answer must stand in the text word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm.shingles import distinct

K1, B = 1.2, 0.75
PASSAGE_WORDS = 128
STEP_WORDS = 64
SECTION_STEP = 32  # words from one section of a long item to the next
LEAST_SCORE = 0.6  # of the section's own score
LEAST_OVERLAP = 0.5  # of the word runs of the question, and of the answer
RUN_WORDS = 5
BLOCK_SECTIONS = 4
BOUNDS_AT_ONCE = 1 << 22  # weights looked up together for the passages of a text
INDEX_SECTIONS = 4096  # sections of items in one index; a larger benchmark is searched in several rounds

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before and after an item's last sentence break (or line break); a single sentence has no answer."""
    parts = re.split(r"(?<=[.?!:])\s+|\n", text.strip())
    while len(parts) > 1 and not words(parts[-1]):
        parts.pop()
    return words(" ".join(parts[:-1])) if len(parts) > 1 else words(text), words(parts[-1]) if len(parts) > 1 else []


def sections(ws: list[str]) -> list[list[str]]:
    """An item's words in overlapping runs of at most a step between passages; the last ends with the item."""
    last = max(len(ws) - STEP_WORDS, 0)
    return [ws[k:k + STEP_WORDS] for k in [*range(0, last, SECTION_STEP), last]]


@dataclass
class Index:
    """Postings by word and block, with the highest weight per word and block."""

    items: list[int]
    parts: list[tuple[list[str], list[str]]]
    vocabulary: dict[str, int]
    highest: np.ndarray  # words x blocks
    starts: np.ndarray  # words x (blocks + 1), into the postings
    posted: np.ndarray  # section of each posting
    owners: list[int]  # item of each section, by its place
    weights: np.ndarray


def build_index(items: list[tuple[int, str]], document_counts: dict[str, int], n_items: int, mean_words: float) -> Index:
    """Index some items of a benchmark whose statistics are over all `n_items`."""
    # sections of like length share a block, which keeps its highest weights tight
    indexed = sorted(((place, ws) for place, (_, t) in enumerate(items) for ws in sections(words(t))), key=lambda x: len(x[1]))
    vocabulary: dict[str, int] = {}
    postings = []
    for k, (_, ws) in enumerate(indexed):
        weight = {}
        for w in set(ws):
            n, df = ws.count(w), document_counts[w]
            idf = np.log(1 + (n_items - df + 0.5) / (df + 0.5))
            weight[w] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ws) / mean_words))
        own = sum(weight.values())
        postings += [(vocabulary.setdefault(w, len(vocabulary)), k // BLOCK_SECTIONS, k, v / own) for w, v in weight.items()]
    postings.sort()
    word, block, section, weight = (np.array(x) for x in zip(*postings))
    blocks = int(block.max()) + 1
    highest = np.zeros((len(vocabulary), blocks), np.float32)
    np.maximum.at(highest, (word, block), weight)
    starts = np.searchsorted(word * blocks + block, np.arange(len(vocabulary))[:, None] * blocks + np.arange(blocks + 1))
    return Index([i for i, _ in items], [question_and_answer(t) for _, t in items], vocabulary, highest, starts,
                 section, [place for place, _ in indexed], weight.astype(np.float32))


def _scores(of_passage: np.ndarray, block: int, index: Index) -> dict[int, float]:
    """BM25 scores of the sections of a block for the distinct words of a passage."""
    score: dict[int, float] = {}
    for low, high in zip(index.starts[of_passage, block], index.starts[of_passage, block + 1]):
        for k in range(low, high):
            section = int(index.posted[k])
            score[section] = score.get(section, 0.0) + float(index.weights[k])
    return score


def search(ws: list[str], index: Index) -> dict[int, float]:
    """Items (by place in the index) with a section that some passage of a text reaches, and its best score."""
    get = index.vocabulary.get
    ids = np.fromiter((get(w, -1) for w in ws), np.int64, len(ws))
    at = np.flatnonzero(ids >= 0)
    if not len(at):
        return {}
    # a word lies in the passage that starts in its step and in the one before
    step = at // STEP_WORDS
    size = len(index.vocabulary)
    pairs = distinct(np.concatenate([step * size + ids[at], np.maximum(step - 1, 0) * size + ids[at]]))
    passage, word = pairs // size, pairs % size
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    last = np.append(first[1:], len(pairs))
    best: dict[int, float] = {}
    at_once = max(1, BOUNDS_AT_ONCE // (index.highest.shape[1] * 2 * STEP_WORDS))
    for low in range(0, len(first), at_once):
        start, end = first[low:low + at_once], last[low:low + at_once]
        bound = np.add.reduceat(index.highest[word[start[0]:end[-1]]], start - start[0], axis=0)
        for p, b in zip(*np.nonzero(bound >= LEAST_SCORE)):
            for section, s in _scores(word[start[p]:end[p]], b, index).items():
                if s >= LEAST_SCORE:
                    item = index.owners[section]
                    best[item] = max(s, best.get(item, 0.0))
    return best


def _runs(ws: list[str]) -> set[str]:
    n = min(RUN_WORDS, len(ws))
    return {" ".join(ws[k:k + n]) for k in range(len(ws) - n + 1)} if n else set()


def contained_items(text: str | None, index: Index) -> list[tuple[int, float, float, float]]:
    """(item_id, score, question_overlap, answer_overlap) of the benchmark items in a text."""
    ws = words(text)
    found = []
    for k, score in search(ws, index).items():
        flat = f" {' '.join(ws)} "
        overlap = [sum(f" {r} " in flat for r in runs) / len(runs) if (runs := _runs(part)) else 1.0
                   for part in index.parts[k]]
        if min(overlap) >= LEAST_OVERLAP:
            found.append((index.items[k], min(1.0, score), *overlap))
    return sorted(found)


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of `benchmark` (item_id, text) with about 4096 sections each, built one at a time.

    Word statistics cover all items.  Items without a word are left out; equal
    rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    terms = F.udf(lambda t: words(t), "array<string>")("text")
    split = items.select("*", terms.alias("terms")).where(F.size("terms") > 0)
    further = F.ceil(F.greatest(F.size("terms") - STEP_WORDS, F.lit(0)) / SECTION_STEP)
    n_items, n_sections = split.agg(F.count(F.lit(1)), F.coalesce(F.sum(further + 1), F.lit(0))).first()
    rounds = -(-n_sections // INDEX_SECTIONS)
    mean = split.agg(F.avg(F.size("terms"))).first()[0]
    counts = split.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    for k in range(rounds):
        some = split.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k)
        known = some.select(F.explode("terms").alias("term")).distinct().join(counts, "term").collect()
        if known:
            yield build_index([(r.item_id, r.text) for r in some.select("item_id", "text").collect()],
                              {r.term: r["count"] for r in known}, n_items, mean)


def items_in(text: Column, index: Index) -> Column:
    """Array of the items of an index that a text contains."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ["item_id", "score", "question_overlap", "answer_overlap"]
        return pd.Series([[dict(zip(names, x)) for x in contained_items(t, shared.value)] for t in texts], dtype=object)

    return found(text.cast("string"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in `docs` (doc_id, text): one row per document row and item.

    Returns doc_id, item_id, score (BM25, as a share of the own score of the
    item or, if it is long, of its best section), question_overlap and answer_overlap.  Null and empty texts contain none.
    """
    out = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for index in indexes(benchmark):
        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), F.explode(items_in(F.col("text"), index)).alias("hit"))
                              .select("doc_id", "hit.*"))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the rows whose text contains a benchmark item."""
    for index in indexes(benchmark):
        docs = docs.where(F.size(items_in(F.col("text"), index)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the `benchmark` table found in the `documents` table."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
