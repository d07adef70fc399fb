"""Place and response jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from gridlake.plans import places, places_sql, series
from tests.compare import assert_same

CASES = {
    (places, "postcode_capacity"): places_sql.POSTCODE_CAPACITY_SQL,
    (places, "capacity_per_dwelling"): places_sql.CAPACITY_PER_DWELLING_SQL,
    (places, "install_revisions"): places_sql.INSTALL_REVISIONS_SQL,
    (places, "boundary_mismatch"): places_sql.BOUNDARY_MISMATCH_SQL,
    (places, "station_weather_clean"): places_sql.STATION_WEATHER_CLEAN_SQL,
    (series, "resample_hourly"): places_sql.RESAMPLE_HOURLY_SQL,
    (series, "latest_response_power"): places_sql.LATEST_RESPONSE_POWER_SQL,
    (series, "expectation_report"): places_sql.EXPECTATION_REPORT_SQL,
}


@pytest.mark.parametrize("key", sorted(CASES, key=lambda k: k[1]), ids=lambda k: k[1])
def test_matches_reference_sql(spark, folder, duck, key):
    module, name = key
    assert_same(getattr(module, name)(spark, folder), duck, CASES[key])
