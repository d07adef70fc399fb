"""Decoding raw series API responses.

A response nests ``data[metric] -> results[name] -> data[timestamp, value]``.
Series names pack dimensions: ``{metric}_{region}|{fueltech}`` for power and
``{metric}_{region}`` for demand. The prefix is the enclosing element's metric,
so names are never split on ``_``; only the first ``|`` splits power names and
regions are not validated here (an expectation catches odd ones).

Unnesting is three ``posexplode`` generators evaluated inside one stage; the
only shuffle in this module is the per-response pivot of demand metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import market_time, parse_interval
from gridlake.operators.clean import norm_fueltech, norm_region

POSITIONS = ["metric_pos", "result_pos", "point_pos"]


def explode_results(responses: DataFrame) -> DataFrame:
    """One row per result series: response columns, metric, positions and the result struct."""
    metrics = responses.select(
        "response_id", "dataset", "requested_at", "resolution",
        F.posexplode("data").alias("metric_pos", "_m"),
    )
    return metrics.select(
        "response_id", "dataset", "requested_at", "resolution", "metric_pos",
        F.col("_m.metric").alias("metric"),
        F.posexplode("_m.results").alias("result_pos", "_r"),
    ).select(
        "response_id", "dataset", "requested_at", "resolution", "metric", "metric_pos", "result_pos",
        F.col("_r.name").alias("result_name"), F.col("_r.data").alias("_points"),
    )


def name_accepted(result_name: Column, metric: Column, dataset: Column) -> Column:
    """Whether a series name follows the metric-region(-fueltech) pattern (never null)."""
    prefixed = F.startswith(result_name, F.concat(metric, F.lit("_")))
    piped = (dataset != F.lit("power")) | F.contains(result_name, F.lit("|"))
    return F.coalesce(prefixed & piped, F.lit(False))


def flatten_series(responses: DataFrame) -> DataFrame:
    """One row per point with its positions; nulls and repeats kept, names unchecked."""
    return explode_results(responses).select(
        "response_id", "dataset", "metric", "metric_pos", "result_name", "result_pos",
        F.posexplode("_points").alias("point_pos", "_p"),
    ).select(
        "response_id", "dataset", "metric", "metric_pos", "result_name", "result_pos", "point_pos",
        F.col("_p.timestamp").alias("point_time"), F.col("_p.value").alias("value"),
    )


def series_name_rejects(responses: DataFrame) -> DataFrame:
    """Result series that decoding skips, with their point counts."""
    res = explode_results(responses)
    return res.where(~name_accepted(F.col("result_name"), F.col("metric"), F.col("dataset"))).select(
        "response_id", "dataset", "metric", "metric_pos", "result_pos", "result_name",
        F.coalesce(F.size("_points"), F.lit(0)).cast("bigint").alias("points"),
    )


def _accepted_points(responses: DataFrame, dataset: str) -> DataFrame:
    res = explode_results(responses.where(F.col("dataset") == dataset))
    res = res.where(name_accepted(F.col("result_name"), F.col("metric"), F.col("dataset")))
    pts = res.select(
        "response_id", "requested_at", "resolution", "metric", "metric_pos", "result_pos",
        "result_name", F.posexplode("_points").alias("point_pos", "_p"),
    )
    rest = F.expr("substring(result_name, length(metric) + 2)")
    return pts.select(
        "response_id", "requested_at", "resolution", "metric", *POSITIONS,
        F.col("_p.timestamp").alias("interval"), rest.alias("_rest"), F.col("_p.value").alias("value"),
    )


def decode_power_positions(responses: DataFrame) -> DataFrame:
    """Decoded power points with their response positions and request metadata."""
    pts = _accepted_points(responses, "power")
    return pts.select(
        "response_id", "requested_at", "resolution", *POSITIONS, "interval",
        F.substring_index("_rest", "|", 1).alias("network_region"),
        F.expr("substring(_rest, instr(_rest, '|') + 1)").alias("fueltech"),
        F.col("value").alias("power"),
    )


def decode_power(responses: DataFrame) -> DataFrame:
    """Long power rows: response_id, interval text, region, fueltech, power."""
    return decode_power_positions(responses).select(
        "response_id", "interval", "network_region", "fueltech", "power"
    )


def decode_demand(responses: DataFrame) -> DataFrame:
    """Long demand rows, one per point of an accepted result, before pivoting."""
    pts = _accepted_points(responses, "demand")
    return pts.select(
        "response_id", *POSITIONS, "interval",
        F.col("_rest").alias("network_region"), "metric", "value",
    )


def pivot_demand(decoded: DataFrame) -> DataFrame:
    """One wide row per (response_id, interval text, region); the last point of each metric wins."""
    d = decoded.where(F.col("metric").isin("demand", "demand_gross"))

    def last_of(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.struct(*POSITIONS, "value")))

    out = d.groupBy("response_id", "interval", "network_region").agg(
        last_of("demand").alias("_d"), last_of("demand_gross").alias("_g")
    )
    return out.select(
        "response_id", "interval", "network_region",
        F.col("_d.value").alias("demand"), F.col("_g.value").alias("demand_gross"),
    )


def latest_response_power(responses: DataFrame) -> DataFrame:
    """Typed hourly power points deduplicated across overlapping responses.

    The point of the latest request wins (then greater response_id, then the
    last position within the response); its value is kept even when null.
    """
    pts = decode_power_positions(responses.where(F.col("resolution") == "1h"))
    instant = parse_interval("interval")
    region = norm_region("network_region")
    fuel = norm_fueltech("fueltech")
    good = pts.select(
        instant.alias("interval_start"), region.alias("network_region"), fuel.alias("fueltech"),
        "power", "response_id", "requested_at", *POSITIONS,
    ).where(
        F.col("interval_start").isNotNull()
        & F.col("network_region").isNotNull() & (F.col("network_region") != "")
        & F.col("fueltech").isNotNull() & (F.col("fueltech") != "")
    )
    order = ["requested_at", "response_id", *POSITIONS]
    best = good.groupBy("interval_start", "network_region", "fueltech").agg(
        F.max(F.struct(*order, "power")).alias("_b")
    )
    return best.select(
        "interval_start", "network_region", "fueltech",
        market_time("interval_start").alias("market_time"),
        F.col("_b.power").alias("power_mw"), F.col("_b.response_id").alias("response_id"),
        F.col("_b.requested_at").alias("requested_at"),
    )


def resample_hourly(responses: DataFrame) -> DataFrame:
    """Five-minute power points averaged to market hours per region and fueltech (text unchanged)."""
    pts = decode_power_positions(responses.where(F.col("resolution") == "5m"))
    instant = parse_interval("interval")
    micros = F.unix_micros(instant)
    hour_instant = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    typed = pts.select(
        "network_region", "fueltech", "power", market_time(hour_instant).alias("hour_start")
    ).where(F.col("hour_start").isNotNull())
    return typed.groupBy("network_region", "fueltech", "hour_start").agg(
        F.avg("power").alias("power_mw"), F.count(F.lit(1)).alias("readings")
    )
