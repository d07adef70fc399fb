"""The series API as a Spark data source.

``series_source(transport)`` returns a Python data source whose reader plans
one input partition per request chunk (at most ``max_days`` days, the API's
limit for one request) and calls ``transport(request) -> response`` inside
the task that reads the partition. The transport is injected: a production
HTTP client and a test double are both plain callables, shipped to executors
with the source. Requests carry bounds in naive market time, the metric list
and the grouping, and each returned row is one response, nested as the API
serves it, ready for :mod:`gridlake.operators.decode`.

    src = series_source(my_client)
    spark.dataSource.register(src)
    raw = (spark.read.format(src.name()).option("dataset", "power")
           .option("network_code", "NEM").option("date_start", "2015-01-01T00:00:00")
           .option("date_end", "2015-06-01T00:00:00").load())
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "response_id bigint, dataset string, network_code string, date_start timestamp_ntz, "
    "date_end timestamp_ntz, resolution string, requested_at timestamp, "
    "data array<struct<metric:string, results:array<struct<name:string, "
    "data:array<struct<timestamp:string, value:double>>>>>>"
)
DATASETS = {
    "power": {"metrics": ["power"], "grouping": ["network_region", "fueltech"]},
    "demand": {"metrics": ["demand", "demand_gross"], "grouping": ["network_region"]},
}
MAX_DAYS = 32


#: Type of the ``data`` column of a response.
DATA_TYPE = RESPONSE_SCHEMA.partition(" data ")[2]


def ask(transport: Callable[[dict], dict], dataset: str, network: str, interval: str, start: dt.datetime, end: dt.datetime):
    """Send one request for ``dataset`` in [start, end); returns the response and its ``data`` as rows."""
    spec = DATASETS[dataset]
    response = transport({
        "network_code": network, "metrics": list(spec["metrics"]), "interval": interval,
        "date_start": start, "date_end": end,
        "primary_grouping": spec["grouping"][0],
        "secondary_grouping": spec["grouping"][1] if len(spec["grouping"]) > 1 else None,
    }) or {}
    return response, [
        (s.get("metric"), [(r.get("name"), [(p.get("timestamp"), p.get("value")) for p in r.get("data") or []])
                           for r in s.get("results") or []])
        for s in response.get("data") or []
    ]


class ChunkPartition(InputPartition):
    """One request: a half-open market-time range."""

    def __init__(self, index: int, start: dt.datetime, end: dt.datetime):
        super().__init__(index)
        self.index = index
        self.start = start
        self.end = end


def series_source(transport: Callable[[dict], dict], source_name: str = "gridlake_series") -> type[DataSource]:
    """A data source class reading series responses through ``transport``."""

    class SeriesReader(DataSourceReader):
        def __init__(self, options: dict, schema):
            self.dataset = options.get("dataset", "power")
            if self.dataset not in DATASETS:
                raise ValueError(f"dataset must be one of {sorted(DATASETS)}")
            self.network = options.get("network_code", "NEM")
            self.interval = options.get("interval", "1h")
            self.start = dt.datetime.fromisoformat(options["date_start"])
            self.end = dt.datetime.fromisoformat(options["date_end"])
            self.max_days = int(options.get("max_days", MAX_DAYS))
            if self.max_days <= 0:
                raise ValueError("max_days must be positive")

        def partitions(self):
            longest = dt.timedelta(days=self.max_days)
            bounds = [self.start + k * longest for k in range(math.ceil((self.end - self.start) / longest))] + [self.end]
            return [ChunkPartition(k, *pair) for k, pair in enumerate(itertools.pairwise(bounds))]

        def read(self, partition: ChunkPartition):
            requested_at = dt.datetime.now(dt.timezone.utc)
            response, data = ask(transport, self.dataset, self.network, self.interval, partition.start, partition.end)
            yield (response.get("response_id", partition.index), self.dataset, self.network, partition.start,
                   partition.end, self.interval, requested_at, data)

    class SeriesSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema):
            return SeriesReader(self.options, schema)

    return SeriesSource
