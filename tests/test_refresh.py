"""A refresh in steps gives the same tables as one build over all rows."""

from __future__ import annotations

import pytest

from gridlake.operators import demand
from gridlake.plans import refresh
from gridlake.sources.tables import read_table


def rows_of(df, columns):
    return {(r[0], r[1]): [None if v is None else round(v, 5) for v in r[2:]] for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def bronze(spark, folder):
    """Two regions' rows of two months, which landed over some more months."""
    some = "upper(trim(network_region)) in ('NSW1', 'VIC1') and substr(trim(interval), 1, 7) in ('2015-01', '2015-02') or interval = 'n/a'"
    return [read_table(spark, folder, name).where(some) for name in ("fueltech_power", "region_demand")]


def test_nothing_new_changes_nothing(spark, bronze):
    refresh.build_tables(spark, *bronze)
    assert refresh.refresh(spark, *(t.where("false") for t in bronze)).count() == 0
    assert spark.table("gold.run_log").where("notebook_name = 'daily_refresh' and status = 'success'").count() >= 1
