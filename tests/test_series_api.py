"""The series API data source with a made-up transport standing in for the HTTP client."""

from __future__ import annotations

import datetime as dt
import uuid

from gridlake.operators import decode
from gridlake.plans import landing
from gridlake.sources.series_api import series_source


def fake_transport(request):
    # Made-up responses: one point per chunk start and region.
    t = (request["date_start"]).strftime("%Y-%m-%dT%H:%M:%S") + "+10:00"
    if request["metrics"] == ["power"]:
        return {"data": [{"metric": "power", "results": [
            {"name": "power_NSW1|solar_rooftop", "data": [{"timestamp": t, "value": 311.7}]},
            {"name": "heat_NSW1", "data": [{"timestamp": t, "value": 1.0}]},
        ]}]}
    return {"data": [
        {"metric": "demand", "results": [{"name": "demand_NSW1", "data": [{"timestamp": t, "value": 4210.5}]}]},
        {"metric": "demand_gross", "results": [{"name": "demand_gross_NSW1", "data": [{"timestamp": t, "value": 4655.5}]}]},
    ]}


def test_partitions_tile_the_range():
    def bounds(end):
        options = {"date_start": "2019-04-01T00:00:00", "date_end": end}
        return [(p.start, p.end) for p in series_source(fake_transport)(options).reader(None).partitions()]

    got = bounds("2019-06-20T05:00:00")
    assert len(got) == 3 and got[0][0] == dt.datetime(2019, 4, 1) and got[-1][1] == dt.datetime(2019, 6, 20, 5)
    assert all(a[1] == b[0] for a, b in zip(got, got[1:], strict=False))
    assert bounds("2019-04-01T00:00:00") == [] and bounds("2019-03-01T00:00:00") == []


def test_backfill_asks_once_for_each_unfinished_chunk_and_dataset(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def counted(request):
        (calls / uuid.uuid4().hex).write_text(f"{request['metrics'][0]} {request['date_start']:%Y%m%d}")
        return fake_transport(request)

    asked = lambda: sorted(f.read_text() for f in calls.iterdir())
    request = spark.createDataFrame([(7, "NEM", dt.datetime(2019, 4, 1), dt.datetime(2019, 6, 20), 32)],
                                    "request_id bigint, network_code string, range_start timestamp_ntz, range_end timestamp_ntz, max_days int")
    nothing = spark.createDataFrame([], "path string")

    def run():
        return landing.run_backfill(spark, request, nothing, landing.series_fetch(counted), str(tmp_path / "landed"))[0].first()

    assert (run().fetched, len(asked()), len(set(asked()))) == (3, 6, 6)
    written = sorted((tmp_path / "landed").rglob("power_*.csv"))
    assert written[0].read_text().splitlines() == ["interval,network_region,fueltech,power", "2019-04-01T00:00:00+10:00,NSW1,solar_rooftop,311.7"]
    written[1].unlink()
    again = run()
    assert (again.skipped, again.fetched, again.total_rows, len(asked())) == (2, 1, 2, 8)


def test_source_reads_one_response_per_chunk_and_decodes(spark):
    src = series_source(fake_transport, "gridlake_series_test")
    spark.dataSource.register(src)

    def read(dataset):
        return (spark.read.format("gridlake_series_test").option("dataset", dataset).option("network_code", "NEM")
                .option("date_start", "2015-01-01T00:00:00").option("date_end", "2015-03-15T00:00:00").load())

    power = read("power")
    assert power.count() == 3
    rows = decode.decode_power(power).collect()
    assert sorted((r.network_region, r.fueltech) for r in rows) == [("NSW1", "solar_rooftop")] * 3
    demand = decode.pivot_demand(decode.decode_demand(read("demand"))).collect()
    assert {(r.demand, r.demand_gross) for r in demand} == {(4210.5, 4655.5)} and len(demand) == 3
