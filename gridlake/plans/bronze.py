"""The audited bronze load.

Reads every landed power and demand CSV with the declared schemas and file
lineage, replaces both bronze tables and appends one audit row to the run
log whatever happens. Both datasets' headers are checked before either table
is written, so a bad file cannot leave new power beside old demand. Row
counts are observed during the writes (no extra counting scan), and the
tables are verified non-empty before the run is logged as a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake.plans import catalog
from gridlake.sources import csv_files, landed_csv

POWER_TABLE = "bronze.region_power_fueltech_hourly"
DEMAND_TABLE = "bronze.region_demand_hourly"
JOB_NAME = "01_load_power_demand"

POWER_COMMENTS = {
    None: "Raw hourly generation by region and fuel technology, as landed from the series API (one row per CSV line).",
    "interval": "Interval start as landed ISO 8601 text, usually with a +10:00 offset.",
    "network_region": "Market region code as landed (not normalised).",
    "fueltech": "Fuel technology as landed; solar_rooftop, solar_utility and solar_thermal stay distinct.",
    "power": "Average power over the interval in MW; negative for charging and pumping.",
    "_source_file": "Landed file the row was read from.",
}
DEMAND_COMMENTS = {
    None: "Raw hourly demand by region, as landed from the series API (one row per CSV line).",
    "interval": "Interval start as landed ISO 8601 text, usually with a +10:00 offset.",
    "network_region": "Market region code as landed (not normalised).",
    "demand": "Operational demand in MW (net of rooftop solar).",
    "demand_gross": "Demand before rooftop solar in MW.",
    "_source_file": "Landed file the row was read from.",
}


class HeaderMismatch(RuntimeError):
    """A landed file's header does not name the declared columns in order."""


def check_headers(spark: SparkSession, path_glob: str, dataset: str) -> None:
    """Raise unless every non-empty file matching ``path_glob`` has the declared header."""
    files = spark.read.format("binaryFile").load(path_glob).select("path")
    expected = ",".join(landed_csv.SCHEMAS[dataset].fieldNames())
    heads = csv_files.first_lines(files)
    bad = heads.where(F.col("first_line").isNotNull() & (F.col("first_line") != expected)).select("path").limit(5).collect()
    if bad:
        raise HeaderMismatch(f"{dataset} files with unexpected header: {[r['path'] for r in bad]}")


def comment_bronze(spark: SparkSession) -> None:
    catalog.set_comments(spark, POWER_TABLE, POWER_COMMENTS)
    catalog.set_comments(spark, DEMAND_TABLE, DEMAND_COMMENTS)
    catalog.set_comments(spark, catalog.RUN_LOG, catalog.RUN_LOG_COMMENTS)


def verify_tables(spark: SparkSession, tables: tuple[str, ...] = (POWER_TABLE, DEMAND_TABLE)) -> DataFrame:
    """Row count per table; raises when any table is empty."""
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in tables]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("non_empty", F.col("row_count") > 0)
    rows = report.collect()
    empty = [r["table_name"] for r in rows if not r["non_empty"]]
    if empty:
        raise RuntimeError(f"empty tables after load: {empty}")
    return spark.createDataFrame(rows, report.schema)


def bronze_load(spark: SparkSession, power_glob: str, demand_glob: str, fmt: str = "parquet") -> DataFrame:
    """Run the audited load; returns the run-log row it appended (re-raises on failure)."""
    catalog.ensure_tables(spark, fmt)
    start = catalog.utc_now()
    rows_in = rows_out = 0
    try:
        check_headers(spark, power_glob, "power")
        check_headers(spark, demand_glob, "demand")
        for glob, schema, table in (
            (power_glob, landed_csv.POWER_SCHEMA, POWER_TABLE),
            (demand_glob, landed_csv.DEMAND_SCHEMA, DEMAND_TABLE),
        ):
            obs = Observation()
            df = landed_csv.scan_csv(spark, glob, schema).observe(obs, F.count(F.lit(1)).alias("rows"))
            catalog.overwrite_table(df, table, fmt)
            n = int(obs.get["rows"])
            rows_in += n
            rows_out += n
        comment_bronze(spark)
        verify_tables(spark)
    except Exception:
        failed = catalog.run_log_row(spark, JOB_NAME, start, catalog.utc_now(), rows_in, rows_out, "failed")
        catalog.append_run_log(spark, failed, fmt)
        raise
    row = catalog.run_log_row(spark, JOB_NAME, start, catalog.utc_now(), rows_in, rows_out, "success")
    catalog.append_run_log(spark, row, fmt)
    return row


def table_comments(spark: SparkSession) -> DataFrame:
    """Descriptions of the bronze tables, the run log and all their columns."""
    return catalog.comment_listing(spark, [POWER_TABLE, DEMAND_TABLE, catalog.RUN_LOG])
