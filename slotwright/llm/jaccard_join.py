"""Similarity join of texts on the Jaccard index of their word shingles.

Candidates come from a MinHash LSH forest.  Each of its trees orders the texts
by a signature of its own, so the texts below a node of a tree are those that
share a prefix of it.  Matching starts at full signatures and shortens the
prefix until enough of the links are found.  How many are is measured on the
texts themselves: neighbours in the sorted first tree that look barely similar
enough are links that the other trees must find too (`neighbour_matches`).
Every pair below a node is then verified on its exact shingle sets.

Texts with equal shingle sets are one class from the start, so thousands of
copies cost one representative.  Large nodes are cut into blocks and verified
block against block, and a task returns one row per text, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm.components import connected_components
from slotwright.llm.shingles import mix, shingle_hashes
from slotwright.runtime import materialize

THRESHOLD = 0.8
TREES = 16
FULL_LENGTH = 8
TARGET_RECALL = 0.99
BLOCK = 512  # texts of one side of a verification task
ROW = "_row"  # column that tells rows apart, as ids can be missing or shared


def prefix_length(threshold: float, links: int = 0, found: Sequence[int] = (0,) * FULL_LENGTH) -> int:
    """The longest signature prefix that finds links with the target recall.

    `found[k]` of `links` measured links share k + 1 minima in some tree.  One more link,
    exactly at the threshold, counts with its expected share, so a corpus with few
    links gets the length that theory gives.
    """
    for length in range(FULL_LENGTH, 1, -1):
        expected = 1 - (1 - threshold ** length) ** TREES
        if (found[length - 1] + expected) / (links + 1) >= TARGET_RECALL:
            return length
    return 1


def tree_minima(shingles: np.ndarray, length: int = FULL_LENGTH) -> np.ndarray:
    """The first `length` minima of a text's signature in each tree, by their low 16 bits.

    Different minima agree there once in 65,536 times, which only adds a candidate to verify.
    """
    # each odd factor orders the 32-bit values anew
    factors = mix(np.arange(1, TREES * FULL_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    factors = factors.reshape(TREES, FULL_LENGTH)[:, :length].reshape(-1, 1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for part in range(0, len(values), 2048):
        np.minimum(low, (values[part:part + 2048] * factors).min(axis=1), out=low)
    return low.astype(np.uint16).reshape(TREES, length)


def neighbour_matches(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links between neighbours of a partition sorted by signature, and how many share each length in another tree.

    Only links within a tenth above the threshold count: closer ones are easier to find.
    """
    last = np.empty((0, TREES, FULL_LENGTH), "<u2")
    for f in frames:
        signatures = np.frombuffer(b"".join(f.signature), "<u2").reshape(-1, TREES, FULL_LENGTH)
        signatures = np.concatenate([last, signatures])
        same = (signatures[1:] == signatures[:-1])[:, 1:]
        likeness = same.mean(axis=(1, 2))
        same = same[(likeness >= threshold) & (likeness < threshold + 0.1)]
        shared = np.logical_and.accumulate(same, axis=2).any(axis=1)
        yield pd.DataFrame({"links": [len(same)], "found": [shared.sum(axis=0).astype(np.int64)]})
        last = signatures[-1:]


def set_key(shingles: np.ndarray) -> bytes:
    """Equal for equal shingle sets only."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        sets = [shingle_hashes(t) for t in f.text]
        yield pd.DataFrame({ROW: f[ROW], "doc_id": f.doc_id,
                            "set_key": [set_key(s) if len(s) else None for s in sets],
                            "signature": [tree_minima(s).astype("<u2").tobytes() if len(s) else None for s in sets]})


def _overlaps(sets: list[np.ndarray], end: int, start: int) -> np.ndarray:
    """Sizes of the intersections of sets[:end] with sets[start:], by products of incidence slices."""
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((end, len(sets) - start), np.float32)
    width = max(64, min(4096, (1 << 22) // len(sets)))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        m = np.zeros((len(sets), width), np.float32)
        m[row[a:b], column[a:b] - low] = 1
        out += m[:end] @ m[start:].T
    return out


def _links(left: list[tuple], right: list[tuple] | None, tree: int, threshold: float, length: int) -> pd.DataFrame:
    """Exact links within one block of a node, or between two: per text, linked documents and a linked neighbour.

    Texts are (set_key, copies, shingles).
    """
    both = left if right is None else left + right
    keys, copies, sets = zip(*both)
    sizes, n = np.array([len(s) for s in sets]), len(left)
    split = 0 if right is None else n
    common = _overlaps(list(sets), n, split)
    linked = common >= threshold * (sizes[:n, None] + sizes[None, split:] - common) - 1e-6
    if right is None:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    b = b + split
    # a pair can meet below one node in several trees: only the first of those counts it
    if tree and len(a):
        minima = np.array([tree_minima(s, length)[:tree] for s in sets])
        first = np.ones(len(a), bool)
        for k in range(tree):
            first &= (minima[a, k] != minima[b, k]).any(axis=1)
        a, b = a[first], b[first]
    copies = np.array(copies)
    links = np.bincount(a, copies[b], len(both))
    if right is not None:
        links += np.bincount(b, copies[a], len(both))
    label = np.arange(len(both))
    while len(a):
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    found = np.flatnonzero(links)
    return pd.DataFrame({"set_key": [keys[k] for k in found], "links": links[found].astype(np.int64),
                         "neighbour": [keys[k] for k in label[found]]})


def _verify(frames: Iterator[pd.DataFrame], threshold: float, length: int) -> Iterator[pd.DataFrame]:
    """Verify the nodes of a partition sorted by node and block pair, one after the other."""
    node, sides = None, ({}, {})

    def close() -> Iterator[pd.DataFrame]:
        left, right = (sorted((k, *v) for k, v in side.items()) for side in sides)
        one_block = node and node[2] == node[3]
        if len(left) > 1 and one_block or left and right:
            yield _links(left, None if one_block else right, node[0], threshold, length)

    for f in frames:
        for *key, set_id, copies, side, text in zip(f.tree, f.prefix, f.i, f.j, f.set_key, f.copies, f.side, f.text):
            if key != node:
                yield from close()
                node, sides = key, ({}, {})
            sides[side][set_id] = (copies, shingle_hashes(text))
    yield from close()


def with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with a key of its own for each row, checkpointed so that every read sees the same keys."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _measured_length(classes: DataFrame, threshold: float) -> int:
    """The prefix length that the links between neighbours in the sorted first tree ask for."""
    matches = classes.select("signature").repartitionByRange("signature").sortWithinPartitions("signature").mapInPandas(
        partial(neighbour_matches, threshold=threshold), "links long, found array<long>")
    total = matches.agg(F.sum("links"), *[F.sum(F.col("found")[k]) for k in range(FULL_LENGTH)]).first()
    return prefix_length(threshold, total[0] or 0, [n or 0 for n in total[1:]])


def similar_rows(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """As `similar_texts`, for `docs` from `with_row_keys`.

    Also returns each row's key and first_row, the key of the row that comes
    first in its class: one with the lowest doc_id, or any if none has an id.
    """
    sketches = materialize(docs.select(ROW, F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _sketch, f"{ROW} long, doc_id long, set_key binary, signature binary"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    classes = materialize(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")))
    length = _measured_length(classes, threshold)
    below = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "set_key", F.col(f"first.{ROW}").alias(ROW), "copies", "tree",
        F.substr("signature", F.col("tree") * 2 * FULL_LENGTH + 1, F.lit(2 * length)).alias("prefix"))
    # trees often gather the same texts below a node: one of those nodes is enough, the first
    nodes = (below.groupBy("tree", "prefix")
             .agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("who"))
             .where("size > 1").groupBy("size", "who").agg(F.min(F.struct("tree", "prefix")).alias("node"))
             .select("node.*", "size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (below.join(nodes, ["tree", "prefix"])
               .withColumn("own", F.pmod(F.xxhash64("set_key", F.lit(7)), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("tree", "prefix", "set_key", ROW, "copies", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    texts = docs.select(ROW, F.col("text").cast("string"))
    pair = ["tree", "prefix", "i", "j"]
    found = materialize(members.join(texts, ROW).repartition(*pair).sortWithinPartitions(*pair).mapInPandas(
        partial(_verify, threshold=threshold, length=length), "set_key binary, links long, neighbour binary"))
    groups = connected_components(found.select(F.col("set_key").alias("a"), F.col("neighbour").alias("b")))
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    joined = materialize(classes.select("set_key", "first", "copies").join(links, "set_key", "left")
                         .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                         .withColumn("component", F.coalesce("component", "set_key")))
    lowest = joined.groupBy("component").agg(F.min("first").alias("lowest"))
    per_class = joined.join(lowest, "component").select(
        "set_key", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sketches.select(ROW, "doc_id", "set_key").join(per_class, "set_key", "left").withColumn(
        "lowest", F.coalesce("lowest", order))
    return found.select("doc_id", F.col("lowest.doc_id").alias("class_id"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        ROW, F.col(f"lowest.{ROW}").alias("first_row"))


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Join `docs` (doc_id, text) with itself on shingle sets at least `threshold` similar.

    Returns one row per document: doc_id, class_id (the smallest doc_id that a
    chain of links reaches) and n_links (how many other documents are at least
    that similar, copies included).  A text without a word, null or empty, is
    like nothing: it is its own class with no links.  Repeated rows count as
    copies; class_id is null where no row of the class has an id.
    Other columns are ignored.
    """
    return similar_rows(with_row_keys(docs.select("doc_id", "text")), threshold).drop(ROW, "first_row")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of the `documents` table."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
