"""Station weather: cleaning, regional averages, interpolation and demand relations.

Observations arrive late and archive rows restate realtime ones; cleaning keeps
one reading per station and hour by a grouped ``max`` over
``(is_archive, ingested_at, ...)``, which Spark reduces map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.functions.market_time import market_time
from gridlake.operators import spatial
from gridlake.sources.tables import cut_lineage, greatest_row

#: Cells that one task interpolates, for all days.
BLOCK_CELLS = 128
MISSING_TEMPERATURE = -9999.0
OBS_MEASURES = ["temperature_c", "relative_humidity_pct", "cloud_cover_pct", "shortwave_wm2"]


def station_weather_clean(obs: DataFrame, measures: Sequence[str] = OBS_MEASURES) -> DataFrame:
    """One reading per (station_id, observed_at): archive preferred, then latest ingested.

    Only ``measures`` are read and returned. If rows tie, the one with the greatest measures counts, in their order.
    """
    o = obs.withColumn("temperature_c", F.when(F.col("temperature_c") != MISSING_TEMPERATURE, F.col("temperature_c")))
    packed = F.struct(
        (F.col("record_source") == "archive").alias("_arch"), "ingested_at", "record_source", *measures
    )
    best = greatest_row(o, ["station_id", "observed_at"], packed)
    mt = market_time("observed_at")
    return best.select(
        "station_id", "observed_at", F.to_date(mt).alias("market_date"), F.hour(mt).cast("int").alias("market_hour"),
        *[F.col(f"_row.{c}").alias(c) for c in measures],
        F.col("_row.record_source").alias("record_source"), F.col("_row.ingested_at").alias("ingested_at"),
    )


def station_regions(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations with the region outline holding them (stations outside every outline dropped)."""
    p = G.albers(F.col("lon"), F.col("lat"))
    pts = stations.select("station_id", p["x"].alias("_x"), p["y"].alias("_y"))
    return spatial.assign_regions(pts, ["station_id"], "_x", "_y", regions).where(F.col("network_region").isNotNull()).select(
        "station_id", "network_region"
    )


def region_weather_hourly(clean: DataFrame, st_regions: DataFrame) -> DataFrame:
    """Hourly means across each region's stations."""
    j = clean.join(st_regions, "station_id")
    return j.groupBy("network_region", "observed_at").agg(
        F.avg("temperature_c").alias("temperature_c"),
        F.avg("cloud_cover_pct").alias("cloud_cover_pct"),
        F.avg("shortwave_wm2").alias("shortwave_wm2"),
        F.count(F.lit(1)).alias("stations"),
    )


def minimum_demand_weather(daily_min: DataFrame, regional: DataFrame) -> DataFrame:
    """Weather at the hour of each daily demand minimum, plus the day's maximum temperature."""
    at = regional.select(
        "network_region", F.col("observed_at").alias("interval_start"), "temperature_c", "cloud_cover_pct",
        "shortwave_wm2",
    )
    day_max = regional.withColumn("market_date", F.to_date(market_time("observed_at"))).groupBy(
        "network_region", "market_date"
    ).agg(F.max("temperature_c").alias("day_max_temperature_c"))
    j = daily_min.join(at, ["network_region", "interval_start"], "left").join(
        day_max, ["network_region", "market_date"], "left"
    )
    return j.select(
        "network_region", "market_date", "market_hour", "demand_mw", "suppression_mw", "temperature_c",
        "cloud_cover_pct", "shortwave_wm2", "day_max_temperature_c",
    )


def demand_temperature_bands(min_weather: DataFrame, width: float = 2.0) -> DataFrame:
    """Daytime-minimum demand and suppression averaged by 2-degree band of daily maximum temperature."""
    b = min_weather.where(F.col("day_max_temperature_c").isNotNull()).withColumn(
        "band_c", (F.lit(width) * F.floor(F.col("day_max_temperature_c") / F.lit(width))).cast("double")
    )
    return b.groupBy("network_region", "band_c").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("demand_mw").alias("mean_min_demand_mw"),
        F.min("demand_mw").alias("lowest_demand_mw"),
        F.avg("suppression_mw").alias("mean_suppression_mw"),
    )


def _relation(y: str, x: str, suffix: str):
    ok = F.col(y).isNotNull()
    xs = F.when(ok, F.col(x))
    n = F.count_if(ok)
    cov = F.covar_samp(F.col(y), xs)
    vx = F.var_samp(xs)
    vy = F.var_samp(F.when(ok, F.col(y)))
    good = (n >= 2) & (vx > 0) & (vy > 0)
    return [
        n.alias(f"n_{suffix}"),
        F.when(good, cov / F.sqrt(vx * vy)).alias(f"corr_{suffix}"),
        F.when(good, cov / vx).alias(f"slope_{suffix}"),
    ]


def weather_correlation(suppression_rows: DataFrame, regional: DataFrame) -> DataFrame:
    """Correlation and slope of demand and of suppression on temperature, by region."""
    w = regional.where(F.col("temperature_c").isNotNull()).select(
        "network_region", F.col("observed_at").alias("interval_start"), "temperature_c"
    )
    pairs = suppression_rows.join(w, ["network_region", "interval_start"])
    return pairs.groupBy("network_region").agg(
        *_relation("demand_mw", "temperature_c", "demand"),
        *_relation("suppression_mw", "temperature_c", "suppression"),
    )


def idw_temperature(clean: DataFrame, stations: DataFrame, cells: DataFrame, k: int = 4, power: float = 2.0,
                    resolution: float = G.DEFAULT_CELL_EDGE_M) -> DataFrame:
    """Daily station temperatures interpolated to cells by inverse distance to the k nearest.

    The k nearest stations of a cell depend only on which stations report
    that day, and those sets repeat from day to day. So the choice (and its
    weights) is made once per (cell, set of reporting stations) by ranking
    that set by planar distance, ties by smaller station_id. A day is one row
    with its stations' values in the order of that set. Cells are dealt into
    blocks that each get every day, so a (cell, day) first exists as a row of
    the result: nothing is shuffled or aggregated for it. A station at
    distance 0 gives its own value.
    """
    daily = clean.where(F.col("temperature_c").isNotNull()).groupBy("station_id", "market_date").agg(
        F.avg("temperature_c").alias("v")
    )
    p = G.albers(F.col("lon"), F.col("lat"))
    st = stations.select("station_id", p["x"].alias("sx"), p["y"].alias("sy"))
    reports = daily.join(st, "station_id").groupBy("market_date").agg(
        F.array_sort(F.collect_list(F.struct("station_id", "sx", "sy", "v"))).alias("_s")
    )
    days = cut_lineage(reports.select(
        "market_date", F.transform("_s", lambda s: s["v"]).alias("values"),
        F.transform("_s", lambda s: F.struct(s["station_id"], s["sx"], s["sy"])).alias("avail"),
    ).withColumn("pattern", F.xxhash64("avail")))
    patterns = days.select("pattern", "avail").dropDuplicates(["pattern"])
    c = G.cell_center(F.col("cell_q"), F.col("cell_r"), resolution)
    cell_xy = cells.select("cell_q", "cell_r").distinct().select(
        "cell_q", "cell_r", c["x"].alias("cx"), c["y"].alias("cy")
    )
    blocks = max(1, math.ceil(cell_xy.count() / BLOCK_CELLS))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    cell_patterns = cell_xy.withColumn("block", F.pmod(F.hash("cell_q", "cell_r"), F.lit(blocks))).repartition(
        blocks, "block"
    ).join(patterns.select("*", every_block), "block")
    ranked = F.slice(
        F.array_sort(F.transform(
            F.col("avail"),
            lambda s, at: F.struct(
                ((s["sx"] - F.col("cx")) * (s["sx"] - F.col("cx")) + (s["sy"] - F.col("cy")) * (s["sy"] - F.col("cy"))).alias("d2"),
                s["station_id"].alias("station_id"), at.alias("at"),
            ),
        )),
        1, k,
    )
    nearest = [F.get("ranked", F.lit(i)) for i in range(k)]
    at_station = nearest[0]["d2"] == 0
    weights = [F.when(at_station, F.lit(float(i == 0))).otherwise(F.lit(1.0) / F.pow(s["d2"], F.lit(power / 2.0)))
               for i, s in enumerate(nearest)]
    choice = cell_patterns.select("block", "pattern", "cell_q", "cell_r", ranked.alias("ranked")).select(
        "block", "pattern", "cell_q", "cell_r", F.size("ranked").cast("int").alias("stations"),
        *[s["at"].alias(f"at{i}") for i, s in enumerate(nearest)], *[w.alias(f"w{i}") for i, w in enumerate(weights)],
    )
    j = choice.join(days.select("market_date", "values", "pattern", every_block), ["block", "pattern"])
    # Where fewer than k stations report, the others have neither place nor weight.
    used = [F.col(f"w{i}") > 0 for i in range(k)]
    total = sum(F.when(u, F.col(f"w{i}")).otherwise(0.0) for i, u in enumerate(used))
    weighted = sum(F.when(u, F.col(f"w{i}") * F.get("values", F.col(f"at{i}"))).otherwise(0.0) for i, u in enumerate(used))
    return j.select("cell_q", "cell_r", "market_date", (weighted / total).alias("temperature_c"), "stations")
