"""Link near-duplicate vectors: learned binary codes find candidates, and the vectors themselves decide.

Iterative quantisation rotates the vectors so that the signs of their coordinates keep angles well, with each
bit set for half of them. Codes are cut into substrings, each the key of one table. Vectors that share a key in
any table are compared by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.linking import components, in_blocks
from gridlake.llm.storage import stored

#: Vectors that the rotation is learned from, at most; all vectors are coded and compared.
SAMPLE = 20_000
#: Share of the pairs exactly at the threshold that should meet in a table; closer pairs meet more often.
RECALL = 0.97
#: Rows that a key should have on average.
KEY_ROWS = 256


def thinned(sample: np.ndarray, threshold: float, rows: int = 512) -> np.ndarray:
    """One vector of each group of near-duplicates: those less than ``threshold`` from all that were taken before."""
    taken = sample[:0]
    for start in range(0, len(sample), rows):
        part = sample[start : start + rows]
        part = part[~(part @ taken.T >= threshold).any(axis=1)]
        near, free = part @ part.T >= threshold, np.ones(len(part), bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        taken = np.vstack([taken, part[free]])
    return taken


def learn_codes(sample: np.ndarray, width: int, tables: int, turns: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Directions (dimension, tables, bits of a key), and the medians along them that balance the bits.

    Every turn takes the signs as given and finds the rotation that brings the vectors closest to them. Rotations are
    added until all tables have keys. A sample that spans fewer axes than a key has bits gets shorter keys.
    """
    mean = sample.mean(axis=0)
    _, spread, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[spread > 1e-9][:64].T
    width = min(width, axes.shape[1])
    if not width:
        return np.zeros((sample.shape[1], 1, 0)), np.zeros((1, 0))
    low, found = (sample - mean) @ axes, []
    per_rotation = axes.shape[1] // width
    for seed in range(math.ceil(tables / per_rotation)):
        turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
        for _ in range(turns):
            left, _, right = np.linalg.svd(np.where(low @ turn >= 0, 1.0, -1.0).T @ low)
            turn = (left @ right).T
        found.append((axes @ turn)[:, : per_rotation * width])
    directions = np.hstack(found)[:, : tables * width]
    return directions.reshape(-1, tables, width), np.median(sample @ directions, axis=0).reshape(tables, width)


def plan_tables(rows: int, bits: int, threshold: float) -> tuple[int, int]:
    """Bits of a key, and tables.

    Keys grow with the number of rows, so that the rows per key do not, and tables are added to keep the recall. Few
    rows share one key, and all their pairs are compared.
    """
    width = min(bits, max(4, math.ceil(math.log2(rows / KEY_ROWS))), 32) if rows > KEY_ROWS else 0
    agree = (1 - math.acos(threshold) / math.pi) ** width
    return width, math.ceil(math.log(1 - RECALL) / math.log(1 - agree)) if agree < 1 else 1


def _usable(vector: str):
    """Not null or zero, and every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Compare all rows of ``vectors`` (vec_id, embedding) by cosine in double precision.

    Returns a row per vector: vec_id, n_links, how many other vectors were found at ``threshold`` or above;
    component_id, the smallest vec_id reachable by links; kept, whether that is its own. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, and vectors of different lengths
    never link. Equal vectors are compared once and counted each. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    groups = stored(
        rows.where(_usable("embedding")).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    total = groups.count()
    own = rows.where(_usable("embedding")).join(groups, "embedding").select("vec_id", "first_id", "copies")
    everything = rows.select("vec_id")
    if not total:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(_compare(groups, total, threshold))
    counts = links.groupBy("first_id").agg(F.sum("n_links").alias("found"))
    reached = components(links.where("first_id <> local_id").select("first_id", "local_id")).withColumnRenamed("id", "first_id")
    joined = own.join(counts, "first_id", "left").join(reached, "first_id", "left")
    found = joined.select(
        "vec_id",
        (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return (
        everything.join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col("vec_id"))
    )


def _compare(groups: DataFrame, total: int, threshold: float) -> DataFrame:
    """Links of distinct vectors by task: first_id, n_links (counting copies) and the least id it meets there."""
    dimension = groups.agg(F.max(F.size("embedding"))).first()[0]
    padded = lambda values: np.stack([np.pad(np.asarray(v, float), (0, dimension - len(v))) for v in values])
    unit = lambda x: x / np.abs(x).max(axis=1, keepdims=True) / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)
    sample = groups.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    # A large group of near-duplicates would draw the medians into itself, and they would part its members.
    directions, middles = learn_codes(thinned(unit(padded(sample)), threshold), *plan_tables(total, min(dimension, 64), threshold))
    _, tables, width = directions.shape

    def keys(frames):
        """The keys of each vector in all tables; vectors of another length get other keys."""
        for frame in frames:
            if not len(frame):
                continue
            x = unit(padded(frame["embedding"]))
            bits = (x @ directions.reshape(dimension, tables * width)).reshape(len(x), tables, width) >= middles
            values = bits @ (1 << np.arange(width, dtype=np.int64))
            lengths = frame["embedding"].map(len).to_numpy()[:, None]
            yield pd.DataFrame(
                {
                    "first_id": frame["first_id"], "copies": frame["copies"],
                    "vector": [v.tobytes() for v in x], "keys": list(values + (lengths << 32)),
                }
            )

    coded = stored(groups.mapInPandas(keys, "first_id long, copies long, vector binary, keys array<long>"))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        """Compare one task's vectors. A pair that an earlier table also brings together is left to that table."""
        table, low, high = frame[["table", "low", "high"]].iloc[0]
        frame = frame.sort_values("first_id", ignore_index=True)
        left, right = (frame[frame["block"] == side].reset_index(drop=True) for side in (low, high))
        x, y = (np.frombuffer(b"".join(side["vector"]), float).reshape(len(side), dimension) if len(side) else np.zeros((0, dimension)) for side in (left, right))
        near = x @ y.T >= threshold
        if low == high:
            near = np.triu(near, 1)
        i, j = np.nonzero(near)
        if table:
            seen = [np.stack(side["keys"].to_numpy())[:, :table] for side in (left, right) if len(side)]
            fresh = np.ones(len(i), bool)
            for t in range(table if len(i) else 0):
                fresh &= seen[0][i, t] != seen[-1][j, t]
            i, j = i[fresh], j[fresh]
        a, b = left["first_id"].to_numpy()[i], right["first_id"].to_numpy()[j]
        met = pd.DataFrame(
            {
                "first_id": np.concatenate([a, b]), "local_id": np.concatenate([np.minimum(a, b)] * 2),
                "n_links": np.concatenate([right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]]),
            }
        )
        return _spanning(met)

    tabled = coded.select("first_id", "copies", "vector", "keys", F.posexplode("keys").alias("table", "key"))
    tasks = in_blocks(tabled, ["table", "key"], "first_id")
    return tasks.groupBy("table", "key", "low", "high").applyInPandas(link, "first_id long, local_id long, n_links long")


def _spanning(met: pd.DataFrame) -> pd.DataFrame:
    """One row for each vector: its links, and the least id that it is joined to within this task.

    Links of a task thus shrink to a star for each of its components, whatever the number of pairs.
    """
    if met.empty:
        return met
    ids, at = np.unique(np.concatenate([met["first_id"], met["local_id"]]), return_inverse=True)
    a, b = at[: len(met)], at[len(met) :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, root[side], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = np.bincount(a, weights=met["n_links"], minlength=len(ids)).astype("int64")
    return pd.DataFrame({"first_id": ids, "local_id": ids[root], "n_links": links})
