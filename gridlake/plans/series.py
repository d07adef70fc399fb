"""Series jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``{folder}/{name}.parquet`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import clean, decode, demand, generation, planning, quality
from gridlake.sources.tables import PARTITIONS_PER_CORE, read_table


def _power(spark, folder):
    return read_table(spark, folder, "fueltech_power")


def _demand(spark, folder):
    return read_table(spark, folder, "region_demand")


def _responses(spark, folder):
    return read_table(spark, folder, "api_responses")


def latest_power_rows(spark: SparkSession, folder: str, per_core: int = 0) -> DataFrame:
    """Most recently landed power reading per key, dealt over at least ``per_core`` partitions for each core."""
    return clean.latest_power_from_bronze(_power(spark, folder), per_core)


def latest_demand_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Most recently landed demand reading per key."""
    return clean.latest_demand_from_bronze(_demand(spark, folder))


def demand_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each demand reading, to reproduce reports as of any date."""
    return clean.demand_revisions(clean_demand_rows(spark, folder))


def clean_power_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed power rows with good keys."""
    return clean.clean_power(_power(spark, folder))


def clean_demand_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed demand rows with good keys."""
    return clean.clean_demand(_demand(spark, folder))


def bad_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows both cleanings set aside, with the reason."""
    return clean.bad_key_rows(_power(spark, folder), _demand(spark, folder))


# --- decoding -------------------------------------------------------------------------------

def flatten_series(spark: SparkSession, folder: str) -> DataFrame:
    return decode.flatten_series(_responses(spark, folder))


def series_name_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return decode.series_name_rejects(_responses(spark, folder))


def decode_power(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_power(_responses(spark, folder))


def decode_demand(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_demand(_responses(spark, folder))


def pivot_demand(spark: SparkSession, folder: str) -> DataFrame:
    return decode.pivot_demand(decode.decode_demand(_responses(spark, folder)))


def latest_response_power(spark: SparkSession, folder: str) -> DataFrame:
    return decode.latest_response_power(_responses(spark, folder))


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return decode.resample_hourly(_responses(spark, folder))


# --- planning -------------------------------------------------------------------------------

def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day window of whole market hours for each response's request time."""
    r = _responses(spark, folder).select("response_id", "requested_at")
    return planning.trailing_window(r).select("response_id", "window_start", "window_end")


def chunk_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill chunks with landing file names for every valid request."""
    chunks = planning.chunk_ranges(read_table(spark, folder, "backfill_requests"))
    return chunks.drop("network_code")


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill requests that cannot be planned, with the reason."""
    return planning.rejected_requests(read_table(spark, folder, "backfill_requests"))


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Planned chunks whose two landing files are not both listed."""
    chunks = planning.chunk_ranges(read_table(spark, folder, "backfill_requests"))
    pend = planning.pending_chunks(chunks, read_table(spark, folder, "landing_listing"))
    return pend.select(
        "request_id", "chunk_index", "chunk_start", "chunk_end", "power_listed", "demand_listed"
    )


# --- quality --------------------------------------------------------------------------------

def expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expectation_report(_power(spark, folder), _demand(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(clean_power_rows(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_power(spark, folder))


def region_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_day_completeness(latest_demand_rows(spark, folder), latest_power_rows(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_keys(clean_power_rows(spark, folder))


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_load(
        read_table(spark, folder, "landing_listing"), _power(spark, folder), _demand(spark, folder)
    )


# --- demand analytics -----------------------------------------------------------------------

def daily_minimum_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: lowest daytime demand per region and market day, with its suppression."""
    return demand.daily_minimum_demand(latest_demand_rows(spark, folder)).select(*demand.DAILY_MINIMUM_COLUMNS)


def minimum_demand_top_days(spark: SparkSession, folder: str) -> DataFrame:
    return demand.minimum_demand_top_days(demand.daily_minimum_demand(latest_demand_rows(spark, folder)))


def record_low_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.record_low_demand(demand.daily_minimum_demand(latest_demand_rows(spark, folder)))


def solar_suppression(spark: SparkSession, folder: str) -> DataFrame:
    return demand.solar_suppression(latest_demand_rows(spark, folder))


def gold_region_daily_frame(spark: SparkSession, folder: str) -> DataFrame:
    return demand.gold_region_daily(latest_demand_rows(spark, folder), latest_power_rows(spark, folder))


def low_demand_hours(spark: SparkSession, folder: str) -> DataFrame:
    return demand.low_demand_hours(latest_demand_rows(spark, folder))


def evening_ramp(spark: SparkSession, folder: str) -> DataFrame:
    ld = latest_demand_rows(spark, folder)
    return demand.evening_ramp(ld, demand.daily_minimum_demand(ld))


def approx_demand_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return demand.approx_demand_percentiles(latest_demand_rows(spark, folder))


# --- generation analytics -------------------------------------------------------------------

def power_demand_join(spark: SparkSession, folder: str) -> DataFrame:
    return generation.power_demand_join(latest_demand_rows(spark, folder), latest_power_rows(spark, folder))


def net_import_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return generation.net_import_estimate(latest_demand_rows(spark, folder), latest_power_rows(spark, folder))


def fueltech_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return generation.fueltech_rollup(latest_power_rows(spark, folder))


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    return generation.generation_mix(latest_power_rows(spark, folder))


def rooftop_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return generation.rooftop_share_daily(latest_power_rows(spark, folder))


def monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    return generation.monthly_energy(latest_power_rows(spark, folder, PARTITIONS_PER_CORE))


def rooftop_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return generation.rooftop_peak_hour(latest_power_rows(spark, folder))


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return generation.series_inventory(latest_power_rows(spark, folder, PARTITIONS_PER_CORE))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return generation.series_gaps(latest_power_rows(spark, folder))
