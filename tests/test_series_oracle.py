"""Each series job against its independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from gridlake.plans import series, series_sql
from tests.compare import assert_same

CASES = {
    "clean_power_rows": series_sql.CLEAN_POWER_SQL,
    "clean_demand_rows": series_sql.CLEAN_DEMAND_SQL,
    "latest_power_rows": series_sql.LATEST_POWER_SQL,
    "latest_demand_rows": series_sql.LATEST_DEMAND_SQL,
    "demand_revision_history": series_sql.DEMAND_REVISION_HISTORY_SQL,
    "bad_key_rows": series_sql.BAD_KEY_ROWS_SQL,
    "daily_minimum_demand": series_sql.DAILY_MINIMUM_DEMAND_SQL,
    "minimum_demand_top_days": series_sql.MINIMUM_DEMAND_TOP_DAYS_SQL,
    "record_low_demand": series_sql.RECORD_LOW_DEMAND_SQL,
    "solar_suppression": series_sql.SOLAR_SUPPRESSION_SQL,
    "gold_region_daily_frame": series_sql.GOLD_REGION_DAILY_SQL,
    "low_demand_hours": series_sql.LOW_DEMAND_HOURS_SQL,
    "evening_ramp": series_sql.EVENING_RAMP_SQL,
    "power_demand_join": series_sql.POWER_DEMAND_JOIN_SQL,
    "net_import_estimate": series_sql.NET_IMPORT_ESTIMATE_SQL,
    "fueltech_rollup": series_sql.FUELTECH_ROLLUP_SQL,
    "generation_mix": series_sql.GENERATION_MIX_SQL,
    "rooftop_share_daily": series_sql.ROOFTOP_SHARE_DAILY_SQL,
    "monthly_energy": series_sql.MONTHLY_ENERGY_SQL,
    "rooftop_peak_hour": series_sql.ROOFTOP_PEAK_HOUR_SQL,
    "series_inventory": series_sql.SERIES_INVENTORY_SQL,
    "series_gaps": series_sql.SERIES_GAPS_SQL,
    "duplicate_key_report": series_sql.DUPLICATE_KEY_REPORT_SQL,
    "region_day_completeness": series_sql.REGION_DAY_COMPLETENESS_SQL,
    "late_arrivals": series_sql.LATE_ARRIVALS_SQL,
    "flatten_series": series_sql.FLATTEN_SERIES_SQL,
    "series_name_rejects": series_sql.SERIES_NAME_REJECTS_SQL,
    "decode_power": series_sql.DECODE_POWER_SQL,
    "decode_demand": series_sql.DECODE_DEMAND_SQL,
    "pivot_demand": series_sql.PIVOT_DEMAND_SQL,
    "trailing_window": series_sql.TRAILING_WINDOW_SQL,
    "chunk_ranges": series_sql.CHUNK_RANGES_SQL,
    "pending_chunks": series_sql.PENDING_CHUNKS_SQL,
    "reconcile_load": series_sql.RECONCILE_LOAD_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    df = getattr(series, name)(spark, folder)
    assert_same(df, duck, CASES[name])
