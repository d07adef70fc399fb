"""Least squares with several terms for each group, from sums that merge like any other aggregate.

Spark sums the products of all terms, so the rows of a group may lie anywhere and only a few numbers for each group are
left to solve. Terms are centred on the group's means first, as the products of large raw values would lose the small
differences that matter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms depend on each other if their correlation matrix has an eigenvalue below this.
LEAST_EIGENVALUE = 1e-10


def least_squares(rows: DataFrame, group: str, target: str, terms: Sequence[str]) -> DataFrame:
    """Coefficients of ordinary least squares of ``target`` on ``terms`` and an intercept, for each ``group``.

    Returns (group, term, coefficient, days), where ``days`` counts the rows used. Rows with a null in any column are
    left out. If a group's rows do not determine all coefficients (too few of them, a term that never varies, or
    terms that depend on each other), all its coefficients are null.
    """
    names = [*terms, target]
    rows = rows.select(group, *names).dropna()
    # Aliases are by position, as terms may have any name.
    means = rows.groupBy(F.col(group).alias("_group")).agg(
        F.count("*").alias("_n"), *(F.avg(name).alias(f"_mean{i}") for i, name in enumerate(names)), *((F.max(name) > F.min(name)).alias(f"_varies{i}") for i, name in enumerate(terms))
    )
    centred = rows.join(means, F.col(group) == F.col("_group")).select("_group", *(( F.col(name) - F.col(f"_mean{i}")).alias(f"_{i}") for i, name in enumerate(names)))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = centred.groupBy("_group").agg(F.array(*(F.sum(F.col(f"_{i}") * F.col(f"_{j}")) for i, j in pairs)).alias("_sums"))
    solved = sums.join(means, "_group").select(
        "_group", "_n", "_sums", F.array(*(F.col(f"_mean{i}") for i in range(len(names)))).alias("_means"), F.array(*(F.col(f"_varies{i}") for i in range(len(terms)))).alias("_varies")
    )

    def solve(frames):
        for frame in frames:
            found = []
            for key, n, products, mean, varies in frame.itertuples(index=False):
                matrix = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, products, strict=True):
                    matrix[i, j] = matrix[j, i] = value
                found += [(key, term, value, n) for term, value in zip(["intercept", *terms], _solution(matrix, np.array(mean), n, all(varies)), strict=True)]
            yield pd.DataFrame(found, columns=[group, "term", "coefficient", "days"])

    return solved.mapInPandas(solve, f"`{group}` string, term string, coefficient double, days long")


def _solution(products: np.ndarray, means: np.ndarray, n: int, varies: bool) -> list[float | None]:
    """Intercept and coefficients from the centred products of all terms and, last, the target."""
    none = [None] * len(means)
    if not varies or n < len(means):
        return none
    scale = np.sqrt(np.diag(products)[:-1])
    related = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < LEAST_EIGENVALUE:
        return none
    slopes = np.linalg.solve(related, products[:-1, -1] / scale) / scale
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def minimum_demand_drivers(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """What each region's daily minimum demand follows: the weather of that hour, and the solar capacity of the month.

    ``daily`` holds minima with their weather, and ``monthly`` each region's capacity_kw. Coefficients are in MW per unit.
    """
    capacity = monthly.select("network_region", "month", (F.col("capacity_kw") / 1000).alias("capacity_mw"))
    days = daily.withColumn("month", F.trunc("market_date", "month").cast("date")).join(capacity, ["network_region", "month"])
    return least_squares(days, "network_region", "demand_mw", ["temperature_c", "cloud_cover_pct", "shortwave_wm2", "capacity_mw"])
