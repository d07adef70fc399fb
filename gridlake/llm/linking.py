"""Connected components of links, and comparisons within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

#: Rows of a group that are compared at once.
BLOCK_ROWS = 2048


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component_id), without ids that reach none smaller.

    ``links`` holds two id columns. Each turn points all larger neighbours of an id to its smallest one, then all
    smaller ones too, which soon leaves a star around every smallest id. Only aggregates and joins on ids are used,
    so a component may hold any share of the rows.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component_id")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component_id").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("component_id").alias("id"), F.col("id").alias("component_id")))
        least = both.groupBy("id").agg(F.least("id", F.min("component_id")).alias("least"))
        large = (
            both.where("component_id > id").join(least, "id").select(F.col("component_id").alias("id"), F.col("least").alias("component_id"))
        )
        least = large.groupBy("id").agg(F.min("component_id").alias("least"))
        small = large.join(least, "id").where("component_id <> least").select(F.col("component_id").alias("id"), F.col("least").alias("component_id"))
        edges = stored(least.withColumnRenamed("least", "component_id").unionByName(small).distinct())


def in_blocks(rows: DataFrame, group: list[str], row_id: str, size: int = BLOCK_ROWS) -> DataFrame:
    """Deal groups into tasks that together compare each pair of a group once.

    Adds ``block``, ``low`` and ``high``. A group of up to ``size`` rows is one task. A larger one is cut into
    blocks, and each pair of blocks is a task: within it, compare rows of block ``low`` with rows of block
    ``high``. Groups of a single row are left out. Hot groups thus become many even tasks, and none is cut short.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / size).alias("blocks"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return (
        rows.join(sizes, group)
        .withColumn("block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
