"""Spatial, capacity and weather jobs over a folder of stored tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame built
from :mod:`gridlake.operators.spatial`, :mod:`~gridlake.operators.capacity`
and :mod:`~gridlake.operators.weather`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import capacity, demand, regression, spatial, weather
from gridlake.plans import series
from gridlake.sources.tables import cut_lineage, read_table, stored


def _t(spark, folder, name):
    return read_table(spark, folder, name)


GEOMETRY_REJECTS = "silver.postcode_geometry_rejects"


def polygon_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every outline; invalid rows are written to the rejected-geometry table."""
    from gridlake.plans import catalog

    areas = _t(spark, folder, "postcode_areas")
    checked = cut_lineage(spatial.polygon_rings(areas).drop("rings"))
    catalog.publish(
        checked.where(F.col("reason").isNotNull()), GEOMETRY_REJECTS,
        {None: "Postal-area outlines that failed validation, unchanged, with the first reason found."},
    )
    return checked.select("postcode", "edition", F.col("reason").isNull().alias("valid"), "reason")


def polygon_area(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.polygon_area(_t(spark, folder, "postcode_areas"))


def boundary_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.boundary_mismatch(_t(spark, folder, "postcode_areas"))


def postcode_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.postcode_cells(_t(spark, folder, "postcode_areas"))


def postcode_cells_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that share area with each postcode (``cover``), and those wholly inside it (``contain``)."""
    return spatial.covering_cells(spatial.current_outlines(_t(spark, folder, "postcode_areas")))


def cell_size_comparison(
    spark: SparkSession, folder: str, sizes: tuple[int, ...] = (10_000, 5_000, 2_500, 1_250)
) -> DataFrame:
    """What each size of grid cell costs in cells, and loses of the postcodes' area."""
    return spatial.compare_cell_sizes(spatial.current_outlines(_t(spark, folder, "postcode_areas")), sizes)


def postcode_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.postcode_capacity(_t(spark, folder, "postcode_installs"))


def install_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How later publications change the installed capacity of a month, to judge how far recent months fall short."""
    return capacity.install_revisions(_t(spark, folder, "postcode_installs"))


def capacity_per_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.capacity_per_dwelling(postcode_capacity(spark, folder), _t(spark, folder, "dwelling_blocks"))


def _cells(spark, folder):
    return spatial.postcode_cells(_t(spark, folder, "postcode_areas"))


def _weights(spark, folder, cells=None):
    cells = cells if cells is not None else _cells(spark, folder)
    return spatial.cell_weights(cells, _t(spark, folder, "dwelling_blocks"))


def _interpolated(spark, folder, cells):
    totals = capacity.solar_totals(postcode_capacity(spark, folder))
    return spatial.areal_interpolate(totals, _weights(spark, folder, cells))


def areal_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    return _interpolated(spark, folder, _cells(spark, folder))


def spatial_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Lost area and conserved totals of each postcode's cells; reading it fails if a cell or a total is wrong."""
    outlines = spatial.current_outlines(_t(spark, folder, "postcode_areas"))
    cells = cut_lineage(spatial.polygons_to_cells(outlines, ["postcode"]))
    totals = capacity.solar_totals(postcode_capacity(spark, folder))
    spread = spatial.areal_interpolate(totals, _weights(spark, folder, cells))
    return spatial.spatial_checks(outlines, cells, totals, spread)


def _cell_regions(spark, folder, cells):
    return spatial.cell_regions(cells, _t(spark, folder, "region_areas"))


def allocate_to_regions(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return spatial.allocate_to_regions(_interpolated(spark, folder, cells), _cell_regions(spark, folder, cells))


def postcode_region_share(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return spatial.postcode_region_share(_interpolated(spark, folder, cells), _cell_regions(spark, folder, cells))


def rollup_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.rollup_cells(areal_interpolate(spark, folder))


def compact_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.compact_cells(postcode_cells(spark, folder))


def cell_compaction_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Cells regained from their compacted form, with the level each came from."""
    compacted = compact_cells(spark, folder).withColumn("from_level", F.col("level"))
    return spatial.expand_to_level0(compacted).select("postcode", "cell_q", "cell_r", "from_level")


def region_capacity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return capacity.region_capacity_monthly(
        postcode_capacity(spark, folder), _weights(spark, folder, cells), _cell_regions(spark, folder, cells)
    )


def rooftop_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.rooftop_capacity_factor(
        series.latest_power_rows(spark, folder), region_capacity_monthly(spark, folder)
    )


def suppression_per_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daytime rooftop suppression per MW of allocated capacity, by region and month."""
    return capacity.suppression_per_capacity(series.solar_suppression(spark, folder), region_capacity_monthly(spark, folder))


def station_weather_clean(spark: SparkSession, folder: str) -> DataFrame:
    return weather.station_weather_clean(_t(spark, folder, "weather_obs"))


def region_weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    st = weather.station_regions(_t(spark, folder, "weather_stations"), _t(spark, folder, "region_areas"))
    return weather.region_weather_hourly(station_weather_clean(spark, folder), st)


def minimum_demand_weather(spark: SparkSession, folder: str) -> DataFrame:
    daily_min = demand.daily_minimum_demand(series.latest_demand_rows(spark, folder))
    return weather.minimum_demand_weather(daily_min, region_weather_hourly(spark, folder))


def demand_temperature_bands(spark: SparkSession, folder: str) -> DataFrame:
    return weather.demand_temperature_bands(minimum_demand_weather(spark, folder))


def weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_correlation(series.solar_suppression(spark, folder), region_weather_hourly(spark, folder))


def idw_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return weather.idw_temperature(
        station_weather_clean(spark, folder), _t(spark, folder, "weather_stations"), postcode_cells(spark, folder)
    )


def edition_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Solar capacity of 2016 postcodes moved to 2021 postcodes by dwellings."""
    totals = capacity.solar_totals(postcode_capacity(spark, folder))
    return spatial.edition_crosswalk(_t(spark, folder, "postcode_areas"), _t(spark, folder, "dwelling_blocks"), totals)


def minimum_demand_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much weather and installed rooftop solar each move a region's daily minimum demand, in MW per unit."""
    monthly = region_capacity_monthly(spark, folder)
    return regression.minimum_demand_drivers(minimum_demand_weather(spark, folder), monthly)


def _forecast_inputs(spark, folder):
    from gridlake.operators import forecast

    # Features join these several times, and the model reads the features in several passes.
    readings = weather.station_weather_clean(_t(spark, folder, "weather_obs"), ["temperature_c"])
    temp = stored(forecast.market_temperature(readings))
    cap = stored(forecast.market_capacity(postcode_capacity(spark, folder)))
    latest_demand = stored(series.latest_demand_rows(spark, folder))
    return latest_demand, temp, cap, stored(forecast.feature_rows(latest_demand, temp, cap))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day hourly demand forecast per region with the forecast daytime minimum."""
    from gridlake.operators import forecast

    ld, temp, cap, features = _forecast_inputs(spark, folder)
    model = forecast.fit(features)
    return forecast.forecast_next_day(model, forecast.next_day_inputs(ld, temp, cap))


def demand_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the forecast model against next-day persistence."""
    from gridlake.operators import forecast

    return forecast.backtest(_forecast_inputs(spark, folder)[-1])
