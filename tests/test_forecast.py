"""Held-out accuracy of the next-day demand model."""

from __future__ import annotations

from gridlake.operators import forecast
from gridlake.plans import places


def test_model_beats_persistence_on_held_out_days(spark, folder):
    r = places.demand_forecast_backtest(spark, folder).first()
    assert r.rows > 0
    assert r.model_mae < r.persistence_mae


def test_forecast_covers_next_day_hours_with_one_daytime_minimum(spark, folder):
    rows = places.demand_forecast(spark, folder).collect()
    assert rows
    by_region = {}
    for r in rows:
        by_region.setdefault(r.network_region, []).append(r)
    for rs in by_region.values():
        assert len({r.market_date for r in rs}) == 1
        assert sorted(r.market_hour for r in rs) == list(range(24)) and rs[0].network_region
        day = [r for r in rs if 10 <= r.market_hour <= 15]
        if day:
            low = min(day, key=lambda r: (r.forecast_demand_mw, r.market_hour))
            assert all(r.daytime_min_mw == low.forecast_demand_mw and r.daytime_min_hour == low.market_hour for r in rs)


def test_the_model_reads_stored_features(spark, folder, monkeypatch):
    seen = []
    monkeypatch.setattr(forecast, "fit", lambda features, fit=forecast.fit: seen.append(features) or fit(features))
    places.demand_forecast(spark, folder)
    places.demand_forecast_backtest(spark, folder)
    assert len(seen) == 2
    assert not any("Join" in features._jdf.queryExecution().executedPlan().toString() for features in seen)


def test_only_temperatures_are_read_from_the_weather(spark, folder, monkeypatch):
    seen = []
    monkeypatch.setattr(forecast, "market_temperature", lambda clean, mean=forecast.market_temperature: seen.append(clean) or mean(clean))
    places._forecast_inputs(spark, folder)
    (clean,) = seen
    assert "cloud_cover_pct" not in clean._jdf.queryExecution().executedPlan().toString()
