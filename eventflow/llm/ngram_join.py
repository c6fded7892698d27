"""Documents linked by the Jaccard similarity of their word shingles.

Candidates come from prefixes.  All sets are sorted in one common order, in which frequent shingles come
last.  If two sets reach the similarity p %, they share at least p % of the larger one, so the first
shingles of both, all but p % and ``SHARED`` more, have ``SHARED`` in common.  Only these are
compared in a join on their hashes, and the texts of likely pairs are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.hashing import STEP, distinct, mixed, sequence_hashes, word_hashes
from eventflow.session import materialize

WIDTH = 5  # words of a shingle
SHARED = 20  # signatures that similar sets have in common, or all they must share if that is less
SAMPLE = 4000  # documents that show which shingles are frequent; any choice gives the same links
FREQUENT = 10  # of these documents, those that hold a frequent shingle, at least
SMALL = 8  # sets of a bucket up to which all its pairs are listed
BLOCK = 8_000_000  # bytes of shingle hashes that are compared with as many others in one task
FETCHED = 1_000_000  # ids that are sent to all tasks to find their texts; more are joined by a shuffle


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``WIDTH`` words; all words as one run if there are fewer; none without words."""
    if len(words) < WIDTH:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(WIDTH))))


def shingle_codes(text: bytes | None) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles."""
    words = words_of(text)
    width = min(WIDTH, len(words))
    if not width:
        return np.zeros(0, dtype=np.uint64)
    return distinct(sequence_hashes(word_hashes(words), width) + np.uint64(width))


def set_code(codes: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set."""
    return int((mixed(codes + STEP).sum(dtype=np.uint64) + np.uint64(len(codes))).astype(np.int64))


def signatures(codes: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The first shingles of a set, the ``frequent`` ones (sorted hashes) last: all that similar sets need to meet."""
    needed = -(-percent * len(codes) // 100)
    length = len(codes) - needed + min(SHARED, needed)
    if len(frequent):
        near = frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)]
        codes = np.concatenate([codes[near != codes], codes[near == codes]])
    return codes[:length].view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the set's size and hash."""
    for batch in batches:
        codes = [shingle_codes(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("owner"), pa.array([len(c) for c in codes], pa.int64()), pa.array([set_code(c) if len(c) else None for c in codes], pa.int64())],
            names=["owner", "n_shingles", "node"],
        )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(shingle_codes(text).view(np.int64))], names=["signature"])


def _frequent(texts: DataFrame, documents: int) -> np.ndarray:
    """Sorted hashes of shingles that many of some ``SAMPLE`` documents hold."""
    some = texts.select("text").sample(min(1.0, SAMPLE / max(documents, 1)), seed=1)
    counts = some.mapInArrow(_shingle_rows, "signature long").groupBy("signature").count()
    found = counts.where(F.col("count") >= FREQUENT).select("signature").toArrow().column("signature")
    return np.sort(found.to_numpy().view(np.uint64))


def _signature_rows(percent: int, frequent: np.ndarray):
    """The signatures of every set, once for each task that meets the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found, nodes, rows = [], [], 0
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                codes = shingle_codes(text)
                if not len(codes) or (node := set_code(codes)) in seen:
                    continue
                seen.add(node)
                found.append(signatures(codes, percent, frequent))
                nodes.append(np.full(len(found[-1]), node, dtype=np.int64))
                rows += len(found[-1])
                if rows > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], names=["signature", "node"])
                    found, nodes, rows = [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], names=["signature", "node"])

    return run


def _similar(percent: int):
    """The pairs whose texts reach the similarity, compared word by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in batches:
            kept = []
            a, texts_a, texts_b = batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")
            for i, node in enumerate(a):
                if node != last:
                    last, left = node, shingles(words_of(texts_a[i].as_py()))
                right = shingles(words_of(texts_b[i].as_py()))
                both = len(left & right)
                kept.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _texts_of(nodes: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """One text for each set hash in ``nodes``."""
    owners = materialize(
        sets.join(nodes, "node").groupBy("node").agg(F.min("owner").alias("wanted")).select("wanted").distinct(), "ngram-owners"
    )
    # ids of a bounded number are sent to all tasks, more are shuffled together with the texts
    wanted = F.broadcast(owners) if owners.count() <= FETCHED else owners
    found = texts.join(wanted, F.col("owner").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    return found.mapInArrow(_with_node, "node long, text binary").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _compare(pairs: DataFrame, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate ``pairs`` of set hashes (a, b), those that are similar."""
    bodies = _texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), texts, sets)
    return (
        pairs.join(bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similar(percent), "a long, b long")
    )


def _with_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        codes = [shingle_codes(t) for t in texts.to_pylist()]
        nodes = [set_code(c) if len(c) else None for c in codes]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), texts], names=["node", "text"])


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct five-word shingles, A-Z in lower case; a text of fewer words is
    one shingle, and a null or blank one has none and is linked with nothing.  Documents whose sets reach
    a Jaccard similarity of ``percent`` % are linked, and ``component_id`` is the smallest id that links
    reach, its own included.  Repeated ids stay repeated rows; a null id is never the smallest where
    there is another.  Other columns are ignored.

    Documents with equal sets count as one from the start, told apart by a 64-bit hash.  Buckets of up to
    ``SMALL`` sets with a common signature list their pairs.  A common passage makes larger buckets, which
    a set can do without as long as it has signatures to spare.  Of the sets that lose too many there, those
    with enough shingles of their own are similar to none; the others, such as many versions of one text, are
    compared with each other in blocks.
    """
    texts = docs.select(F.col(id_column).alias("owner"), F.col(text_column).alias("text"))
    sets = materialize(
        texts.mapInArrow(_sets, f"owner {texts.schema['owner'].dataType.simpleString()}, n_shingles long, node long"),
        "ngram-sets",
    )
    rows = texts.select("text").mapInArrow(_signature_rows(percent, _frequent(texts, sets.count())), "signature long, node long")
    found = materialize(_candidates(rows), "ngram-candidates")
    members = found.where("member").select(F.col("a").alias("signature"), F.col("b").alias("node"))
    margins = _margins(found, members, sets, percent)
    links = materialize(_compare(_likely(found, margins), texts, sets, percent), "ngram-links")
    labels = connected_components(links)
    crowded = _crowded(members, margins, labels, texts, sets, percent)
    if not crowded.isEmpty():
        links = links.union(materialize(_compare_blocks(crowded, percent), "ngram-links"))
        labels = connected_components(links)
    placed = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = placed.where("label is not null").groupBy("label").agg(F.min("owner").alias("smallest"))
    return placed.join(smallest, "label", "left").select(
        F.col("owner").alias(id_column), "n_shingles", F.coalesce("smallest", "owner").alias("component_id")
    )


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of small buckets with the signatures they share, and members (signature, node) of large ones."""
    bucket = Window.partitionBy("signature").orderBy("node")
    shared = (
        rows.select("*", F.lag("node").over(bucket).alias("before"), F.lead("node").over(bucket).alias("after"))
        .where("(before is not null or after is not null) and not node <=> before")
        .select(
            "signature", "node",
            F.collect_list("node").over(bucket.rowsBetween(1, SMALL - 1)).alias("next"),
            (F.count(F.lit(1)).over(Window.partitionBy("signature")) > SMALL).alias("large"),
        )
    )
    pairs = F.transform("next", lambda b: F.struct(F.col("node").alias("a"), b.alias("b")))
    member = F.array(F.struct(F.col("signature").alias("a"), F.col("node").alias("b")))
    return (
        shared.select(
            F.col("large").alias("member"),
            F.explode(F.when(F.col("large"), member).otherwise(pairs)).alias("row"),
        )
        .groupBy("row.a", "row.b", "member").agg(F.count(F.lit(1)).alias("times"))
    )


def _margins(found: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per set: the signatures it shares with any similar one, and what it has to spare after its large buckets.

    A negative ``margin`` means that all signatures shared with a similar set may be in large buckets.
    """
    pairs = found.where("not member")
    nodes = members.select("node").union(pairs.select("a")).union(pairs.select("b"))
    lost = members.groupBy("node").agg(F.count(F.lit(1)).alias("lost"))
    sizes = sets.where("node is not null").groupBy("node").agg(F.min("n_shingles").alias("size"))
    shared = F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100))
    return materialize(
        nodes.distinct().join(sizes, "node").join(lost, "node", "left")
        .select("node", shared.alias("shared"), (shared - 1 - F.coalesce("lost", F.lit(0))).alias("margin")),
        "ngram-margins",
    )


def _likely(found: DataFrame, margins: DataFrame) -> DataFrame:
    """Pairs that share as many signatures in small buckets as two similar sets are bound to."""
    a, b = (margins.select(F.col("node").alias(c), F.col("margin").alias(f"margin_{c}")) for c in "ab")
    return found.where("not member").join(a, "a").join(b, "b").where(F.col("times") > F.greatest("margin_a", "margin_b")).select("a", "b")


def _crowded(members: DataFrame, margins: DataFrame, labels: DataFrame, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets that large buckets leave too little, with their ``codes``, component so far and a block to compare them in.

    Sets that buckets connect form a ``crowd``, which is dealt into blocks of about ``BLOCK`` bytes.
    """
    left = materialize(
        members.join(margins.where("margin < 0"), "node").join(labels, "node", "left")
        .select("signature", "node", "shared", F.coalesce("label", "node").alias("label")), "ngram-crowded",
    )
    codes = materialize(
        _texts_of(_meetings(left).select("node").distinct(), texts, sets).mapInArrow(_with_codes, "node long, codes binary"), "ngram-codes"
    )
    codes = codes.join(materialize(_covered(codes, percent), "ngram-covered"), "node", "left_semi")
    met = materialize(_meetings(left.join(codes, "node", "left_semi")).select("node", "label", "first").distinct(), "ngram-crowds")
    crowds = connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = (
        met.select("node", "label").distinct().join(crowds.withColumnRenamed("label", "crowd"), "node", "left")
        .withColumn("crowd", F.coalesce("crowd", "node")).join(codes, "node")
    )
    blocks = nodes.groupBy("crowd").agg(F.ceil(F.sum(F.length("codes")) / BLOCK).alias("blocks"))
    return materialize(
        nodes.join(blocks, "crowd").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))), "ngram-blocks"
    )


def _meetings(left: DataFrame) -> DataFrame:
    """The buckets of ``left`` in which sets of different components meet, each with its ``first`` set.

    Similar sets that are not linked yet share ``shared`` of them or more, so each set can do without its largest
    ones, all but the last of that number: the smallest bucket that two such sets share always stays.  Common
    passages thus seldom join unrelated groups.
    """
    met = left.groupBy("signature").agg(
        F.min("node").alias("first"), F.count(F.lit(1)).alias("size"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    largest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("size"), "signature"))
    return left.join(met.where("low < high"), "signature").withColumn("place", largest).where("place >= shared")


def _covered(codes: DataFrame, percent: int) -> DataFrame:
    """The sets of which other sets hold ``percent`` % of the shingles; the rest are similar to none."""
    holders = codes.mapInArrow(_code_rows, "code long, node long").groupBy("code").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = holders.where("node = last").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    size = F.length("codes") / 8
    return codes.join(own, "node", "left").where((size - F.coalesce("own", F.lit(0))) * 100 >= size * percent).select("node")


def _compare_blocks(crowded: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each crowd, every block compared with every other and itself."""
    tasks = (
        crowded.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        return block_links(task, percent)

    return tasks.groupBy("crowd", "low", "high").applyInPandas(compare, "a long, b long")


def block_links(task: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of similar sets (``codes``, shingle hashes) that join components (``label``), each join once."""
    codes = [np.frombuffer(c, dtype=np.uint64) for c in task["codes"]]
    nodes, labels = task["node"].to_numpy(), task["label"].to_numpy().copy()
    sizes = np.array([len(c) for c in codes])
    starts = np.cumsum(sizes) - sizes
    known, entry = np.unique(np.concatenate(codes), return_inverse=True)
    held, links = np.zeros(len(known), dtype=np.int32), []
    for i, (start, size) in enumerate(zip(starts, sizes)):
        own = entry[start:start + size]
        held[own] = 1
        both = np.add.reduceat(held[entry], starts)
        held[own] = 0
        for j in np.flatnonzero(100 * both >= percent * (size + sizes - both)):
            if labels[i] != labels[j]:
                links.append((nodes[i], nodes[j]))
                labels[labels == labels[j]] = labels[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [shingle_codes(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(codes, pa.binary())], names=["node", "codes"])


def _code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle hash of each set."""
    for batch in batches:
        for node, codes in zip(batch.column("node").to_pylist(), batch.column("codes")):
            found = np.frombuffer(codes.as_py(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), node, dtype=np.int64))], names=["code", "node"])
