"""Mixing document sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1024  # rows that one call pairs, at every level of the reduction


def share_targets(sizes: Mapping, weights: Mapping, budget: float, most: float) -> dict:
    """Split ``budget`` by weight; no source gets over ``most`` times its size, the others share the rest."""
    targets, open_ = {}, {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        each = max(budget - sum(targets.values()), 0) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * each >= most * sizes[s]}
        targets |= {s: float(most * sizes[s]) for s in full} if full else {s: weights[s] * each for s in open_}
        open_ = open_ - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def luck_of(level: int) -> Column:
    """A number from 0 to 1 for each unit, a new one on every level."""
    return F.xxhash64("unit", F.lit(f"luck {level}")).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)


def round_in_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Move probability between rows until at most one of them is between 0 and 1.

    The largest undecided row is paired with all smaller ones together: either it gains probability and
    they lose some, or the other way round, until one row is decided.  Each move keeps the number
    of words, the sum of ``size * chance``, and each row's own expected value.  As the largest rows are
    decided first, the one that is left over is small.
    """
    rows = rows.sort_values(["size", "unit"], ascending=[False, True]).reset_index(drop=True)
    size, luck, chance = (rows[c].to_numpy(dtype=float, copy=True) for c in ("size", "luck", "chance"))
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    draws = iter(luck.tolist())  # every turn decides a row, so there is a number for each
    while len(open_) > 1:
        one, others = open_[0], open_[1:]
        p, q = chance[others], chance[one]
        way = p * (1 - p)
        words = size[others] @ way
        gain = min((1 - q) * size[one] / words, 1 / (1 - p.min()))
        loss = min(q * size[one] / words, 1 / p.max())
        step = gain if next(draws) * (gain + loss) < loss else -loss
        chance[one] += step * words / size[one]
        chance[others] -= step * way
        near = np.rint(chance[open_])
        decided = np.abs(chance[open_] - near) < 1e-9
        chance[open_[decided]] = near[decided]
        open_ = open_[~decided]
    rows["chance"] = chance
    return rows


def mix_sources(
    docs: DataFrame, weights: Mapping, source_column: str = "source", text_column: str = "text",
    budget: float | None = None, most: float = 3, seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (both its source's) and ``mix_copies``.

    Sources share ``budget`` words, by default all there are, in proportion to ``weights``; sources
    without a weight get none, and none gets over ``most`` times its size.  A null source is a source
    like others.  Every document of a source has the same expected number of copies; rounding moves
    probability between rows so that each source's words stay within one document, mostly a small one, of its target.
    Null and empty texts have no words and keep the whole part of their copy number.  Rows equal in
    every column are taken together.  The same rows, weights and seed give the same copies.

    Blocks of ``BLOCK`` rows are rounded in parallel, and the one undecided row of each goes on to the
    next level, until one row per source is left.  One row per source reaches the driver.
    """
    names = [c for c in docs.columns if c.lower() not in {"mix_size", "mix_source_size", "mix_target", "mix_copies"}]
    sized = docs.select(
        *[F.col(f"`{c}`") for c in names],
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("mix_size"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names]).alias("mix_unit"),
    )
    source = F.col(source_column)
    totals = sized.groupBy(source.alias("source")).agg(F.sum("mix_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = share_targets(sizes, weights, sum(sizes.values()) if budget is None else budget, most)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], targets[r["source"]] / r["size"] if r["size"] else 0.0, -(-r["n"] // BLOCK)) for r in totals],
        f"mix_source {docs.schema[source_column].dataType.simpleString()}, mix_source_size long, mix_target double, mix_rate double, mix_blocks long",
    )
    planned = sized.join(plan, source.eqNullSafe(F.col("mix_source")))
    whole = F.floor("mix_rate")
    rows = (
        planned.groupBy("mix_unit", "mix_source", "mix_rate", "mix_blocks").agg(F.sum("mix_size").alias("size"))
        .select(
            F.col("mix_source").alias("source"), F.col("mix_unit").alias("unit"), "size",
            F.when(F.col("size") > 0, F.col("mix_rate") - whole).otherwise(0.0).alias("chance"),
            F.pmod(F.xxhash64("mix_unit", F.lit("block")), F.col("mix_blocks")).alias("block"),
        )
        .withColumn("luck", luck_of(0))
    )
    decided, blocks, depth = [], max([-(-r["n"] // BLOCK) for r in totals], default=0), 0
    while blocks:
        level = materialize(rows.groupBy("source", "block").applyInPandas(round_in_pairs, rows.schema), "mix-level")
        undecided, depth = (F.col("chance") > 0) & (F.col("chance") < 1), depth + 1
        decided.append(level.where(~undecided).select("unit", "chance"))
        rows = level.where(undecided).withColumn("block", F.expr(f"block div {BLOCK}")).withColumn("luck", luck_of(depth))
        if blocks == 1:
            decided.append(rows.select("unit", (F.col("luck") < F.col("chance")).cast("double").alias("chance")))
        blocks = 0 if blocks == 1 else -(-blocks // BLOCK)
    if not decided:
        return planned.withColumn("mix_copies", F.lit(0)).drop("mix_unit", "mix_source", "mix_rate", "mix_blocks")
    extra = decided[0]
    for part in decided[1:]:
        extra = extra.unionAll(part)
    return (
        planned.join(extra.select(F.col("unit").alias("mix_unit"), F.col("chance").alias("mix_extra")), "mix_unit")
        .withColumn("mix_copies", (whole + F.col("mix_extra")).cast("int"))
        .select(*[F.col(f"`{c}`") for c in names], "mix_size", "mix_source_size", "mix_target", "mix_copies")
    )
