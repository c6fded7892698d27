"""Shards cut from a Hilbert curve through the metadata, so that files can be skipped on any dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

BITS = 4  # each dimension is cut into 2 ** BITS steps
SPLITS = 1024  # parts of one cell of the curve that are ordered on their own


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of integer coordinates from 0 to ``2 ** bits - 1``."""
    n = len(coordinates)
    steps = [(1 << b, i) for b in range(bits - 1, 0, -1) for i in range(n)]

    def turn(x: Column, step: Column) -> Column:
        bit, i = step["bit"], step["i"]
        low, first, own = bit - 1, F.get(x, F.lit(0)), F.get(x, i)
        inside = own.bitwiseAND(bit) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        head = F.when(inside, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        return F.transform(
            x, lambda v, j: F.when(j == 0, head).when((j == i) & ~inside, v.bitwiseXOR(swap)).otherwise(v)
        )

    axes = F.array(*[c.cast("int") for c in coordinates])
    if steps:
        listed = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("i")) for b, i in steps])
        axes = F.aggregate(listed, axes, turn)

    def place(x: Column) -> Column:
        gray = [x[0]]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(x[i]))
        flip = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        place = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for i in range(n):
                digit = F.shiftright(gray[i].bitwiseXOR(flip), b).bitwiseAND(F.lit(1)).cast("long")
                place = F.shiftleft(place, 1).bitwiseOR(digit)
        return place

    # a transform of one element computes the turned axes once for all the places that use them
    return F.transform(F.array(axes), place)[0]


def quantised(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> list[Column]:
    """Each dimension as a step from 0 to ``2 ** bits - 1``; null is step 0.

    Numbers are cut at approximate quantiles of all rows; other values are hashed, which keeps every
    value whole in one step, so that files can be skipped on equality.
    """
    numbers = [c for c in dimensions if isinstance(docs.schema[c].dataType, NumericType)]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = docs.agg(*[F.percentile_approx(c, shares).alias(c) for c in numbers]).first() if numbers else {}
    out = []
    for c in dimensions:
        if c in numbers:
            step = F.lit(0)
            for edge in sorted(set(edges[c] or [])):
                step = step + F.when(F.col(c) > F.lit(edge), 1).otherwise(0)
        else:
            step = F.pmod(F.xxhash64(c), F.lit(1 << bits))
        out.append(F.when(F.col(c).isNull(), 0).otherwise(step).cast("int"))
    return out


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, key: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless place in the shard.

    Rows are ordered by the Hilbert index of the quantised ``dimensions`` and cut into runs whose row
    counts differ by one at most.  Ties on the curve are ordered by a hash of the ``key`` columns and
    then by their values; equal rows take neighbouring places.  Null keys and dimensions are values
    like others, an empty table stays empty, and input columns named ``shard`` or ``slot`` are replaced.

    Places come from counts in three levels: cells of the curve, at most ``2 ** (bits * dimensions)``
    rows; hashed parts of a cell; rows of a part.  A cell that holds most of the table is so split.
    """
    cell = [f"hilbert_axis_{i}" for i in range(len(dimensions))]
    part, start = "hilbert_part", "hilbert_start"
    rows = docs.withColumns(
        dict(zip(cell, quantised(docs, dimensions, bits))) | {part: F.pmod(F.xxhash64(*key), F.lit(SPLITS)).cast("int")}
    )
    parts = (
        rows.groupBy(*cell, part).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("curve", hilbert_index([F.col(c) for c in cell], bits))
    )
    cells = parts.groupBy("curve").agg(F.sum("n").alias("n"))
    cells = cells.select(
        "curve",
        (F.sum("n").over(Window.orderBy("curve")) - F.col("n")).alias("cell_start"),
        F.sum("n").over(Window.partitionBy()).alias("hilbert_total"),
    )
    starts = (
        parts.withColumn("before", F.sum("n").over(Window.partitionBy("curve").orderBy(part)) - F.col("n"))
        .join(cells, "curve")
        .select(*cell, part, (F.col("cell_start") + F.col("before")).alias(start), "hilbert_total")
    )
    inside = Window.partitionBy(*cell, part).orderBy(*key)
    place = F.col(start) + F.row_number().over(inside) - 1
    total = F.col("hilbert_total")
    return (
        rows.drop("shard", "slot").join(starts, [*cell, part])
        .withColumn("hilbert_place", place)
        .withColumn("shard", F.expr(f"int(hilbert_place * {shards} div hilbert_total)"))
        # the first place of a shard is its share of all rows, rounded up
        .withColumn("slot", F.col("hilbert_place") - F.expr(f"(shard * hilbert_total + {shards - 1}) div {shards}"))
        .drop(*cell, part, start, total, "hilbert_total", "hilbert_place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
