"""Hard negatives for contrastive training: items of another label that are almost as near as a positive.

Vectors are cut into segments, of which an index keeps the mean and the deviation.  Over one segment the
inner product of two vectors differs from that of the means by at most the product of the deviations, so
few numbers bound a score.  Bounds over ever shorter segments leave few pairs to be scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import materialize, work_dir

SCALE = 256  # steps between whole numbers, to which components are rounded down
LEVELS = (4, 16)  # segments of a vector, coarse ones first
ANCHORS = 10_000  # anchors sent to the tasks at a time, each with its vector and summaries

NOTHING = np.empty(0, dtype=np.int64)


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means and deviations of all segments, each times the root of the segment's length, side by side."""
    parts = []
    for segments in LEVELS:
        cut = vectors.reshape(len(vectors), segments, -1).astype(np.float64)
        parts += [cut.mean(axis=2) * cut.shape[2] ** 0.5, cut.std(axis=2) * cut.shape[2] ** 0.5]
    return np.concatenate(parts, axis=1)


def index_vectors(items: DataFrame, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """``id``, ``label``, whole-number ``vector`` and ``summary`` of the rows that take part, as a written table.

    Rows with a null id, label, vector or component take no part, nor do those with a component that isn't
    finite or with a length of ``2 ** 31 / SCALE`` or more, whose scores could exceed 64 bits.  Short
    vectors are filled up with zeros.
    """
    steps = F.transform(F.col(vector_column), lambda x: x.cast("double") * SCALE)
    rows = items.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), steps.alias("steps"))
    length = F.aggregate("steps", F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1))
    rows = rows.dropna().where(F.forall("steps", lambda x: x.isNotNull() & ~F.isnan(x)) & (length < 2.0 ** 62))
    width = rows.agg(F.max(F.size("steps"))).first()[0] or 1
    width = -(-width // LEVELS[-1]) * LEVELS[-1]
    whole = F.transform("steps", lambda x: F.floor(x).cast("int"))
    rows = rows.select("id", "label", F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size("steps"))).alias("vector"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = summaries(matrix(batch.column("vector")))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield batch.append_column("summary", pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, summary array<double>"
    return materialize(rows.mapInArrow(summarise, schema), "vectors")


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


@dataclass
class Band:
    """The best ``most`` items for one anchor with scores from ``low`` to ``high``; ``None`` sets no limit."""

    positive: object
    positive_score: int | None
    low: int | None
    high: int | None
    most: int

    def __post_init__(self):
        self.scores, self.ids = NOTHING, NOTHING

    @property
    def least(self) -> float:
        """The least score that still matters."""
        full = len(self.scores) == self.most
        return int(self.scores[-1]) if full else -np.inf if self.low is None else self.low

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = scores >= self.least
        if self.high is not None:
            fits &= scores <= self.high
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[best], ids[best]


def possible(rows: np.ndarray, summary: np.ndarray, anchor: np.ndarray, low: float, high: float) -> np.ndarray:
    """Those of ``rows`` whose score with the anchor may lie between ``low`` and ``high``."""
    start = 0
    for segments in LEVELS:
        means, deviations = slice(start, start + segments), slice(start + segments, start + 2 * segments)
        held = summary[rows]
        middle = held[:, means] @ anchor[means]
        spread = held[:, deviations] @ anchor[deviations]
        # rounding errors grow with the lengths of the vectors, which any level's summary gives
        lengths = np.linalg.norm(held[:, start:start + 2 * segments], axis=1) * np.linalg.norm(anchor[start:start + 2 * segments])
        spread += 0.5 + 1e-12 * lengths
        rows = rows[(middle + spread >= low) & (middle - spread <= high)]
        start += 2 * segments
    return rows


def best_in_bands(index: DataFrame, anchors: list, bands: dict[object, list[tuple]], same_label: bool, most: int) -> DataFrame:
    """Best items of the index for each band (positive, its score, low, high) of each anchor, itself left out."""
    vectors = [np.array(a["vector"], dtype=np.int64) for a in anchors]
    sent = index.sparkSession.sparkContext.broadcast(
        [(a["id"], a["label"], v, summaries(v[None])[0], bands[a["id"]]) for a, v in zip(anchors, vectors) if bands.get(a["id"])]
    )
    kind = index.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[Band(*band, most) for band in bands] for *_, bands in sent.value]
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
            vectors, summary = matrix(batch.column("vector")), matrix(batch.column("summary"))
            for (anchor, label, vector, own, _), wanted in zip(sent.value, found):
                rows = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
                highs = [np.inf if band.high is None else band.high for band in wanted]
                rows = possible(rows, summary, own, min(band.least for band in wanted), max(highs))
                scores = vectors[rows].astype(np.int64) @ vector
                for band in wanted:
                    band.take(scores, ids[rows])
        rows = [
            (anchor, band.positive, band.positive_score, int(i), int(score))
            for (anchor, *_), wanted in zip(sent.value, found) for band in wanted for i, score in zip(band.ids, band.scores)
        ]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    rows = index.mapInArrow(search, f"anchor_id {kind}, positive_id {kind}, positive_score long, found_id {kind}, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    items: DataFrame, is_anchor: str, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
    positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are rounded down to whole steps; higher
    ones come first, equal ones by id.  Anchors are the items that the SQL condition ``is_anchor`` names by ``id``.  Each has the
    ``positives`` best other items of its label, and each of those the best ``negatives`` items of other
    labels that score from ``percent[0]`` to ``percent[1]`` % of it; with a negative score none can.
    An anchor or positive without such items gives no row.

    Ids are whole numbers.  See :func:`index_vectors` for rows that take no part.  A repeated row counts
    each time, but as one anchor; of different anchors with one id, that with the least label and vector counts.  Extra
    columns are ignored.  Anchors are searched for in blocks of about ``ANCHORS``, each against all rows.
    """
    index = index_vectors(items, id_column, label_column, vector_column)
    anchors = materialize(
        index.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"), "anchors"
    )
    blocks = max(1, -(-anchors.count() // ANCHORS))
    root = work_dir(items.sparkSession, "hard-negatives")
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        anyone = {a["id"]: [(None, None, None, None)] for a in block}
        nearest: dict[object, list[tuple]] = {}
        for p in best_in_bands(index, block, anyone, True, positives).orderBy("anchor_id", "rank").collect():
            low, high = -(-p["score"] * percent[0] // 100), p["score"] * percent[1] // 100
            if low <= high:
                nearest.setdefault(p["anchor_id"], []).append((p["found_id"], p["score"], low, high))
        best_in_bands(index, block, nearest, False, negatives).write.parquet(f"{root}/block={number}")
    return items.sparkSession.read.parquet(root).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
