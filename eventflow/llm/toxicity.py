"""Toxicity scores from a sparse linear model trained by FTRL-proximal steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.hashing import STEP, distinct, mixed, sequence_hashes, word_hashes

BITS = 20  # features are hashed to 2 ** BITS coordinates; the first is the constant
ROWS_PER_SHARD = 20_000
STEM = 4

LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def features(text: str | None) -> np.ndarray:
    """Sorted coordinates of a text's words, word pairs and pairs with one word between; null is empty.

    The first bytes of each word count as a word too, since insults are inflected and compounded.
    """
    words = (text or "").encode().translate(LETTERS).split()
    hashes = word_hashes(words)
    stems = distinct(word_hashes([w[:STEM] for w in words]))
    skipped = mixed(hashes[:-2] * STEP + hashes[2:] + np.uint64(2))
    codes = np.concatenate([mixed(hashes), mixed(stems + STEP), sequence_hashes(hashes, 2), skipped]) >> np.uint64(64 - BITS)
    return distinct(np.append(codes.astype(np.int64), 0))


def train_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, epochs: int = 6, alpha: float = 2.0, beta: float = 1.0,
    l1: float = 5.0, l2: float = 1.0,
) -> np.ndarray:
    """Weights of a logistic model after ``epochs`` passes, with a learning rate for each coordinate."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for x, label in zip(rows, labels):
            zx, nx = z[x], n[x]
            w = weights(zx, nx)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = nx + gradient * gradient
            z[x] = zx + gradient - (np.sqrt(grown) - np.sqrt(nx)) / alpha * w
            n[x] = grown
    return weights(z, n)


def _train_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("place")
    weights = train_ftrl([features(t) for t in shard["text"]], shard["label"].to_numpy())
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"coordinate": kept, "weight": weights[kept]})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", max_rows: int = 200_000,
) -> dict[int, float]:
    """Non-zero weights by coordinate, learned from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_rows`` labelled ids take part, chosen by a hash of the id.  They are dealt into
    shards of about ``ROWS_PER_SHARD`` rows, each trained in its own task, and the weights averaged.
    Null ids and labels are left out; an id that is labelled twice counts as 1 if any label is 1.
    Without labelled rows there are no weights.
    """
    known = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("owner")).agg(F.max(label_column).cast("double").alias("label"))
        .withColumn("place", F.xxhash64("owner")).orderBy("place", "owner").limit(max_rows)
    )
    rows = known.count()
    if not rows:
        return {}
    shards = -(-rows // ROWS_PER_SHARD)
    trained = (
        docs.select(F.col(id_column).alias("owner"), F.col(text_column).alias("text"))
        .join(F.broadcast(known), "owner")  # two numbers for each of max_rows ids at most
        .withColumn("shard", F.pmod("place", F.lit(shards)))
        .groupBy("shard").applyInPandas(_train_shard, "coordinate long, weight double")
        .groupBy("coordinate").agg((F.sum("weight") / shards).alias("weight"))
    )
    return {r["coordinate"]: r["weight"] for r in trained.collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float], text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, for every row; null texts score as empty ones.

    An input column named ``toxicity`` is replaced.
    """
    places = np.array(list(weights), dtype=np.int64)
    values = np.array(list(weights.values()), dtype=np.float64)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << BITS)
        table[places] = values
        for texts in batches:
            sums = np.array([table[features(t)].sum() for t in texts], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return docs.withColumn("toxicity", score(F.col(text_column)))
