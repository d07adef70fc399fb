"""Approximate queries within their stated error bounds, against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridlake.plans import series


def test_percentiles_lie_within_one_percent_of_the_exact_rank(spark, folder):
    got = {r.network_region: r for r in series.approx_demand_percentiles(spark, folder).collect()}
    values = series.latest_demand_rows(spark, folder).where(F.col("demand_mw").isNotNull()).select(
        "network_region", "demand_mw").toPandas()
    for region, g in values.groupby("network_region"):
        v = sorted(g.demand_mw)
        n = len(v)
        r = got[region]
        assert r.n == n
        for p, reported in ((0.05, r.p05_mw), (0.5, r.p50_mw), (0.95, r.p95_mw)):
            exact_rank = math.ceil(p * n)
            # Ranks (1-based) held by the reported value span its whole run of equal values.
            lo = v.index(reported) + 1
            hi = n - v[::-1].index(reported)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_distinct_key_estimate_within_five_percent(spark, folder):
    got = {(r.network_region, r.month): r for r in series.approx_distinct_keys(spark, folder).collect()}
    exact = (series.clean_power_rows(spark, folder).withColumn("month", F.trunc("market_date", "month"))
             .groupBy("network_region", "month")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("interval_start", "fueltech").alias("keys"))).collect()
    assert exact
    for e in exact:
        g = got[(e.network_region, e.month)]
        assert g.rows == e.rows
        assert abs(g.approx_keys - e["keys"]) <= 0.05 * e["keys"]
