"""Request windows and backfill chunk plans as DataFrames.

A historical pull is cut into adjoining half-open chunks ``[start, end)`` of at
most ``max_days`` days, because the series API limits one request's span. A
plan is an ordinary DataFrame (one row per chunk), so finished chunks are
removed with an anti join against what has landed, and the pending rows become
the partitions of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import market_time

LANDING_BACKFILL_ROOT = "/data/landing/backfill"


def trailing_window(times: DataFrame, time_col: str = "requested_at", days: int = 7) -> DataFrame:
    """Adds window_start and window_end: the trailing ``days`` of whole market hours before an instant."""
    us = F.unix_micros(time_col)
    floored = F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    end = market_time(floored)
    return times.withColumn("window_end", end).withColumn(
        "window_start", F.col("window_end") - F.make_dt_interval(F.lit(days))
    )


def request_validity(requests: DataFrame) -> Column:
    """Why a backfill request is rejected, or null when it is valid."""
    return (
        F.when(F.col("range_end").isNull(), "null_range_end")
        .when(F.col("max_days").isNull(), "null_max_days")
        .when(F.col("max_days") <= 0, "max_days_not_positive")
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be planned, with the reason."""
    return requests.withColumn("reason", request_validity(requests)).where(F.col("reason").isNotNull())


def landing_file(prefix: str, start: Column, end: Column) -> Column:
    """``{prefix}_{yyyyMMdd of start}_{yyyyMMdd of end}.csv``."""
    return F.concat(
        F.lit(prefix + "_"), F.date_format(start, "yyyyMMdd"), F.lit("_"),
        F.date_format(end, "yyyyMMdd"), F.lit(".csv"),
    )


def chunk_ranges(requests: DataFrame) -> DataFrame:
    """Adjoining chunks of at most max_days tiling each valid request's [range_start, range_end).

    Carries network_code for landing paths. ``range_start >= range_end`` plans nothing.
    """
    valid = requests.where(request_validity(requests).isNull())
    span = F.expr("timestampdiff(MICROSECOND, range_start, range_end)")
    step = F.col("max_days").cast("bigint") * F.lit(86_400_000_000)
    n = F.when(span > 0, F.ceil(span / step)).otherwise(F.lit(0))
    planned = valid.withColumn("_n", n.cast("int")).where(F.col("_n") > 0)
    idx = planned.select(
        "request_id", "network_code", "range_start", "range_end", "max_days",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k"),
    )
    start = F.col("range_start") + F.make_dt_interval(F.col("_k") * F.col("max_days"))
    out = idx.withColumn("chunk_start", start).withColumn(
        "chunk_end", F.least(F.col("chunk_start") + F.make_dt_interval(F.col("max_days")), F.col("range_end"))
    )
    return out.select(
        "request_id", (F.col("_k") + 1).cast("int").alias("chunk_index"), "network_code",
        "chunk_start", "chunk_end",
        landing_file("power", F.col("chunk_start"), F.col("chunk_end")).alias("power_file"),
        landing_file("demand", F.col("chunk_start"), F.col("chunk_end")).alias("demand_file"),
    )


def backfill_path(network_code: Column, file_name: Column, root: str = LANDING_BACKFILL_ROOT) -> Column:
    """Landing path of a backfill file: ``{root}/{lower(network_code)}/{file}``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), F.lower(network_code), F.lit("/"), file_name)


def mark_landed(chunks: DataFrame, listing: DataFrame, root: str = LANDING_BACKFILL_ROOT) -> DataFrame:
    """Adds power_listed and demand_listed: whether each chunk file is in the listing (any size)."""
    paths = listing.select(F.col("path").alias("_path")).distinct()
    c = chunks.withColumn("_pp", backfill_path(F.col("network_code"), F.col("power_file"), root)).withColumn(
        "_dp", backfill_path(F.col("network_code"), F.col("demand_file"), root)
    )
    lp = paths.select(F.col("_path").alias("_pp"), F.lit(True).alias("power_listed"))
    ld = paths.select(F.col("_path").alias("_dp"), F.lit(True).alias("demand_listed"))
    j = c.join(lp, "_pp", "left").join(ld, "_dp", "left")
    return j.withColumn("power_listed", F.coalesce("power_listed", F.lit(False))).withColumn(
        "demand_listed", F.coalesce("demand_listed", F.lit(False))
    ).drop("_pp", "_dp")


def pending_chunks(chunks: DataFrame, listing: DataFrame, root: str = LANDING_BACKFILL_ROOT) -> DataFrame:
    """Planned chunks that still need fetching: not both files are listed."""
    m = mark_landed(chunks, listing, root)
    return m.where(~(F.col("power_listed") & F.col("demand_listed")))
