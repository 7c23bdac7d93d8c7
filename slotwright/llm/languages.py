"""Name the languages of a text, which may hold several.

Each language is a distribution over three-byte windows.  A text is a mixture
of them: expectation-maximisation estimates the share of each language, and
languages are dropped, rarest first, as long as the penalised likelihood
improves.  The language with the largest share left is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 4000  # labelled documents, about, that a language is learned from
MIXTURE_STEPS = 20  # at most
LEAST_SHARE = 0.05
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """Hashed three-byte windows of the lower-cased text, without those that hold no letter."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    wide = data.astype(np.uint32)
    code = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(17))[letter[:-2] | letter[1:-1] | letter[2:]]


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for f in frames:
        for lang, text in zip(f.lang, f.text):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(windows(text), minlength=BUCKETS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": n[used]})


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Language names and their window probabilities from `labelled` (text, lang).

    About `per_language` documents of each language are read, all where there
    are fewer.  The model has one row of 32,768 numbers per language.
    """
    labelled = labelled.where("text <> '' and lang is not null").select("lang", "text")
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return [], np.empty((0, BUCKETS), np.float32)
    counts = labelled.sampleBy("lang", shares, 1).mapInPandas(_count, "lang string, bucket int, n long").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts.lang.unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[np.searchsorted(names, counts.lang), counts.bucket] += counts.n
    return names, (table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(p: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of `p` that best explain its columns, and their log-likelihood."""
    share = np.full(len(p), 1 / len(p), np.float32)
    if len(p) > 1:
        for _ in range(MIXTURE_STEPS):
            before, share = share, share * (p @ (1 / (share @ p))) / p.shape[1]
            if abs(share - before).max() < 0.002:
                break
    return share, float(np.log(share @ p).sum())


def language_shares(text: str | None, table: np.ndarray) -> dict[int, float]:
    """The share of each language (a row of `table`) found in a text; none without a letter."""
    if not text or not len(table) or not any(c.isalpha() for c in text):
        return {}
    p = np.take(table, windows(text), axis=1)
    rows = np.arange(len(table))
    # neighbouring windows share bytes, so three of them count as one observation
    cost = 0.5 * np.log(max(2, p.shape[1] / 3))
    share, fit = _mixture(p)
    while len(rows) > 1:
        keep = share >= LEAST_SHARE  # the negligible ones go together, then one at a time
        if keep.all():
            keep = share > share.min() if share.min() < share.max() else rows > rows[0]
        fewer, fit_of_fewer = _mixture(p[keep])
        if (fit - fit_of_fewer) / 3 > cost:
            break
        p, rows, share, fit = p[keep], rows[keep], fewer, fit_of_fewer
    return dict(zip(rows.tolist(), share.tolist()))


def predict_language(text: Column, names: list[str], table: np.ndarray) -> Column:
    """Struct of lang_pred, score (its share of the text, 0 to 1) and languages, all those found.

    A null text or one without a letter is `und` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for shares in (language_shares(t, table) for t in texts):
            ranked = sorted(shares, key=shares.get, reverse=True)
            rows.append((names[ranked[0]], min(1.0, shares[ranked[0]]), [names[k] for k in ranked])
                        if ranked else (UNKNOWN, 0.0, []))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    return predict(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled two thirds of `docs` (doc_id, text, lang) and predict every text.

    Returns one row per input row: doc_id, held_out, lang_pred, score and
    languages.  Without any labelled text every prediction is `und`.
    """
    names, table = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       predict_language(F.col("text"), names, table).alias("found")).select("doc_id", "held_out", "found.*")


def with_known_language(docs: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """`docs` without the texts that are in no language: null, empty or without a letter.

    A missing `lang` is filled with the language found; it stays null if no text
    has a label to learn from.  With `wanted`, only texts in one of these languages stay.
    """
    found = predict_language(F.col("text"), *learn_languages(docs.where(~is_held_out(F.col("doc_id")))))["lang_pred"]
    named = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", F.nullif(found, F.lit(UNKNOWN))))
    return named if wanted is None else named.where(F.col("lang").isin(wanted))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted languages of the `documents` table."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
