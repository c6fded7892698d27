"""One account per vehicle, whatever plates the cameras read for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.components import connected_components


def vehicle_accounts(entries: DataFrame) -> DataFrame:
    """Plates that share electronic tags, directly or in a chain, as one account with its totals.

    Repeated entries count once.  Null and empty tags link nothing.  Plates and tags are nodes of one
    graph; the letter before each keeps them apart and sorts plates first.
    """
    entries = entries.distinct()
    plate = F.concat(F.lit("p"), "license_plate")
    nodes = connected_components(entries.where("tag <> ''").select(plate.alias("a"), F.concat(F.lit("t"), "tag").alias("b")))
    tags = nodes.where("node like 't%'").groupBy("label").agg(F.count(F.lit(1)).alias("tags"))
    money = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("toll"))), F.lit(0)).cast("decimal(38,9)")
    plates = entries.groupBy("license_plate").agg(
        F.count(F.lit(1)).alias("passages"), money(F.col("toll") > 0).alias("charges"), money(F.col("toll") < 0).alias("refunds")
    )
    total = lambda name: F.sum(name).cast("decimal(38,9)").alias(name)
    return (
        plates.withColumn("node", plate).join(nodes, "node", "left").withColumn("label", F.coalesce("label", "node"))
        .groupBy("label").agg(
            F.array_sort(F.collect_list("license_plate")).alias("plates"), F.sum("passages").alias("passages"), total("charges"), total("refunds")
        )
        .join(tags, "label", "left")
        .select(
            F.col("plates")[0].alias("account_plate"), "plates", F.coalesce("tags", F.lit(0).cast("long")).alias("tags"),
            "passages", "charges", "refunds",
        )
    )
