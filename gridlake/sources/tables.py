"""Parquet table access and shared folders.

Tables are read by name from a folder holding ``{name}.parquet``. Scratch and
landing folders for jobs live under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage; a fresh sub-folder is taken per run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder inside the
    warehouse is used: the warehouse is where tables live, so it is shared
    storage wherever the tables are.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(path, exist_ok=True)
    elif path.startswith("file:"):
        os.makedirs("/" + path.removeprefix("file:").lstrip("/"), exist_ok=True)
    return path


def touched_partitions(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` in the partitions that ``batch`` has rows for.

    ``column`` partitions the table by day or month. Its values in the batch become literals in the filter, so
    Spark skips the other partitions while it plans the scan; a join would read them all.
    """
    values = [row[0] for row in batch.select(column).distinct().collect()]
    inside = F.col(column).isin([v for v in values if v is not None])
    return table.where(inside | F.col(column).isNull() if None in values else inside)


#: Least number of partitions for each core, when rows of a large table are dealt by number.
PARTITIONS_PER_CORE = 16


def shuffle_partitions(rows: DataFrame, per_core: int = PARTITIONS_PER_CORE) -> int:
    """Number of partitions to deal ``rows`` over: the session's shuffle partitions, but at least ``per_core`` for each core.

    Spark merges the partitions of other shuffles up to a compressed size, and well compressed rows can take ten times
    that in memory when a task sorts them. It leaves partitions alone whose number is given. A session that sets few
    partitions, such as one for each core, would again have its tasks sort many millions of rows.

    Too many partitions take memory as well. Up to ``spark.shuffle.sort.bypassMergeThreshold`` of them (200), a task
    writes rows out as it scans them; beyond, it first collects all of its rows. So there are more only where at least as
    many tasks scan, and each has a small share of the rows.
    """
    spark = rows.sparkSession
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), per_core * spark.sparkContext.defaultParallelism)
    uncollected = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return wanted if wanted <= uncollected else min(wanted, max(uncollected, rows.rdd.getNumPartitions()))


def greatest_row(df: DataFrame, keys: Sequence[str], row: Column, per_core: int = 0) -> DataFrame:
    """The greatest ``row`` (a struct) of each key, as ``_row`` beside the keys.

    Rows are dealt evenly before any task sorts them, as a task that scans a well compressed table can get many
    millions. A key's rows are dealt over several tasks, which each keep one, so a key with very many rows loads none.
    ``per_core`` is the least number of partitions for each core.
    """
    n = shuffle_partitions(df, per_core)
    share = F.pmod(F.monotonically_increasing_id(), F.lit(n)).alias("_share")
    dealt = df.select(*keys, row.alias("_row"), share).repartition(n, *keys, "_share")
    reduced = dealt.groupBy(*keys, "_share").agg(F.max("_row").alias("_row")).repartition(n, *keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_row")))
    return reduced.withColumn("_place", place).where(F.col("_place") == 1).select(*keys, "_row")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored rows.

    Later steps read the files, so a lost executor costs a reread and not a recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's checkpoint folder and continue from the stored rows.

    Used where a small derived table (polygons, cells) carries large
    expressions that later stages would otherwise re-plan and re-run.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)
