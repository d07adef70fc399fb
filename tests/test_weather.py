"""Weather cleaning and inverse-distance interpolation against a NumPy brute force."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.operators import spatial, weather
from gridlake.sources.tables import read_table


def test_idw_matches_brute_force(spark, folder):
    clean = weather.station_weather_clean(read_table(spark, folder, "weather_obs"))
    stations = read_table(spark, folder, "weather_stations")
    cells = spatial.postcode_cells(read_table(spark, folder, "postcode_areas"))
    got = weather.idw_temperature(clean, stations, cells).toPandas()

    daily = clean.where(F.col("temperature_c").isNotNull()).groupBy("station_id", "market_date").agg(
        F.avg("temperature_c").alias("v")).toPandas()
    p = G.albers(F.col("lon"), F.col("lat"))
    st = stations.select("station_id", p["x"].alias("sx"), p["y"].alias("sy")).toPandas().set_index("station_id")
    c = G.cell_center(F.col("cell_q"), F.col("cell_r"), G.DEFAULT_CELL_EDGE_M)
    cx = cells.select("cell_q", "cell_r").distinct().select("cell_q", "cell_r", c["x"].alias("cx"), c["y"].alias("cy")).toPandas()
    want = []
    for day, g in daily.groupby("market_date"):
        sx = st.loc[g.station_id, "sx"].to_numpy()
        sy = st.loc[g.station_id, "sy"].to_numpy()
        ids = g.station_id.to_numpy()
        v = g.v.to_numpy()
        for row in cx.itertuples(index=False):
            d2 = (sx - row.cx) ** 2 + (sy - row.cy) ** 2
            order = np.lexsort((ids, d2))[:4]
            if d2[order[0]] == 0:
                t = v[order[0]]
            else:
                w = 1 / d2[order]
                t = float(np.sum(w * v[order]) / np.sum(w))
            want.append((row.cell_q, row.cell_r, day, t, len(order)))
    want = pd.DataFrame(want, columns=["cell_q", "cell_r", "market_date", "t", "n"])
    m = got.merge(want, on=["cell_q", "cell_r", "market_date"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert np.allclose(m.temperature_c, m.t, rtol=1e-9)
    assert (m.stations == m.n).all()


def test_archive_restatement_wins_and_sentinel_is_missing(spark):
    import datetime as dt

    u = dt.timezone.utc
    obs = spark.createDataFrame([
        (1, dt.datetime(2015, 1, 1, 0, tzinfo=u), 20.0, None, None, None, "realtime", dt.datetime(2015, 1, 1, 1, tzinfo=u)),
        (1, dt.datetime(2015, 1, 1, 0, tzinfo=u), -9999.0, None, None, None, "archive", dt.datetime(2015, 1, 5, tzinfo=u)),
        (1, dt.datetime(2015, 1, 1, 0, tzinfo=u), 22.0, None, None, None, "realtime", dt.datetime(2015, 1, 9, tzinfo=u)),
    ], "station_id bigint, observed_at timestamp, temperature_c double, relative_humidity_pct double, "
       "cloud_cover_pct double, shortwave_wm2 double, record_source string, ingested_at timestamp")
    (r,) = weather.station_weather_clean(obs).collect()
    assert (r.record_source, r.temperature_c, r.market_hour) == ("archive", None, 10)


def test_no_row_per_cell_and_day_is_shuffled_or_aggregated(spark, folder):
    clean = weather.station_weather_clean(read_table(spark, folder, "weather_obs"))
    cells = spark.range(300).select((F.col("id") % 20).alias("cell_q"), F.floor(F.col("id") / 20).alias("cell_r"))
    got = weather.idw_temperature(clean, read_table(spark, folder, "weather_stations"), cells)
    above_join = re.split(r"\w*Join", got._jdf.queryExecution().executedPlan().toString())[0]
    assert "Exchange" not in above_join and "Aggregate" not in above_join
    assert got.count() == 300 * clean.where("temperature_c is not null").select("market_date").distinct().count()
