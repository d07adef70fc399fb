"""Silver and gold builds, and incremental appends.

The silver jobs type the bronze rows, quarantine rows with bad keys, keep the
latest reading per key, record rule counts, and write the result partitioned
by market month (so readers prune by month). Every write replaces what an
earlier run wrote, so rerunning on the same input leaves the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import clean, demand, quality
from gridlake.plans import catalog, series
from gridlake.sources.tables import cut_lineage, new_run_folder, read_table, touched_partitions

EXPECTATION_LOG = "gold.expectation_log"

SILVER_POWER = "silver.region_power_fueltech_hourly"
SILVER_DEMAND = "silver.region_demand_hourly"
POWER_QUARANTINE = "silver.region_power_quarantine"
DEMAND_QUARANTINE = "silver.region_demand_quarantine"

_COMMON = {
    "interval_start": "Interval start instant (UTC-based timestamp).",
    "market_time": "Interval start as market wall-clock time (UTC+10, no daylight saving).",
    "market_date": "Market calendar date of the interval.",
    "market_hour": "Market hour of day, 0-23.",
    "network_region": "Region code, trimmed and upper-cased.",
    "source_file": "Landed file the reading came from.",
    "line_no": "Line of the landed file (header is line 1).",
    "landed_at": "When the file landed.",
}
POWER_COMMENTS = {
    None: "Latest landed power reading per interval, region and fuel technology.",
    **_COMMON,
    "fueltech": "Fuel technology, trimmed and lower-cased.",
    "power_mw": "Average power over the hour in MW (null kept).",
}
DEMAND_COMMENTS = {
    None: "Latest landed demand reading per interval and region.",
    **_COMMON,
    "demand_mw": "Operational demand in MW (null kept).",
    "demand_gross_mw": "Demand before rooftop solar in MW (null kept).",
}
GOLD_DAILY_COMMENTS = {
    None: "Daily serving summary per region: demand range and mean, peak suppression, rooftop energy.",
    "network_region": "Region code.",
    "market_date": "Market calendar date.",
    "demand_hours": "Hours with an operational demand reading.",
    "min_demand_mw": "Lowest operational demand of the day (MW).",
    "max_demand_mw": "Highest operational demand of the day (MW).",
    "mean_demand_mw": "Mean operational demand of the day (MW).",
    "max_suppression_mw": "Largest gross-minus-operational demand gap of the day (MW).",
    "rooftop_mwh": "Rooftop solar energy of the day (MWh).",
}


def _log_expectations(spark: SparkSession, report: DataFrame, run_at: dt.datetime) -> None:
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {EXPECTATION_LOG} (
              run_at TIMESTAMP, table_name STRING, rule STRING, rows BIGINT, violations BIGINT, action STRING)
            USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{catalog.table_location(spark, EXPECTATION_LOG)}'"""
    )
    rows = report.select(F.lit(run_at).cast("timestamp").alias("run_at"), "*")
    logged = spark.table(EXPECTATION_LOG).schema
    catalog.append_log(rows.toDF(*logged.names).select(*[F.col(f.name).cast(f.dataType) for f in logged]), EXPECTATION_LOG)


def _build(spark, bronze, job, classify_rules, table_name, cleaner, latest_fn, target, quarantine_tbl,
           quarantine_fn, comments, columns):
    catalog.ensure_tables(spark)
    start = catalog.utc_now()
    rows_in = rows_out = 0
    try:
        # warn: counts only; drop: remove violating rows; fail: stop before anything is written, so count first.
        # Otherwise the rules are counted while the quarantine is written.
        count_first = any(r.action == "fail" for r in classify_rules)
        if count_first:
            _log_expectations(spark, quality.expectation_counts(bronze, classify_rules, table_name), start)
        allowed = quality.enforce(bronze, classify_rules, spark.table(EXPECTATION_LOG).where(
            (F.col("run_at") == F.lit(start).cast("timestamp")) & (F.col("table_name") == table_name)
        ) if count_first else None)
        seen = Observation()
        catalog.overwrite_table(quarantine_fn(bronze.observe(seen, *quality.rule_metrics(classify_rules))), quarantine_tbl)
        rows_in = seen.get["_rows"]
        if not count_first:
            counts = spark.createDataFrame([tuple(seen.get.values())], ", ".join(f"{name} bigint" for name in seen.get))
            _log_expectations(spark, quality.metrics_by_rule(counts, classify_rules, table_name), start)
        obs = Observation()
        out = latest_fn(cleaner(allowed)).withColumn("market_month", F.trunc("market_date", "month"))
        out = out.observe(obs, F.count(F.lit(1)).alias("n"))
        catalog.overwrite_table(out, target, partition_by=["market_month"])
        rows_out = int(obs.get["n"])
        catalog.set_comments(spark, target, comments)
        catalog.set_comments(spark, quarantine_tbl, {None: f"Rows of {table_name} set aside by cleaning, with the reason."})
    except Exception:
        catalog.append_run_log(spark, catalog.run_log_row(spark, job, start, catalog.utc_now(), rows_in, rows_out, "failed"))
        raise
    catalog.append_run_log(spark, catalog.run_log_row(spark, job, start, catalog.utc_now(), rows_in, rows_out, "success"))
    return spark.table(target).select(*columns)


def build_silver_power(spark: SparkSession, bronze: DataFrame, action: str = "warn") -> DataFrame:
    """Bronze power rows -> silver table (latest reading per key), with quarantine and audit.

    ``action`` applies to every row rule: ``warn`` (default), ``drop`` or ``fail``.
    """
    return _build(
        spark, bronze, "silver_power_build", quality.power_rules(action), "fueltech_power", clean.clean_power,
        clean.latest_power, SILVER_POWER, POWER_QUARANTINE, clean.power_quarantine, POWER_COMMENTS,
        clean.POWER_COLUMNS,
    )


def build_silver_demand(spark: SparkSession, bronze: DataFrame, action: str = "warn") -> DataFrame:
    """Bronze demand rows -> silver table (latest reading per key), with quarantine and audit.

    ``action`` applies to every row rule: ``warn`` (default), ``drop`` or ``fail``.
    """
    return _build(
        spark, bronze, "silver_demand_build", quality.demand_rules(action), "region_demand", clean.clean_demand,
        clean.latest_demand, SILVER_DEMAND, DEMAND_QUARANTINE, clean.demand_quarantine, DEMAND_COMMENTS,
        clean.DEMAND_COLUMNS,
    )


def clean_power(spark: SparkSession, folder: str) -> DataFrame:
    """Typed power rows; rows with bad keys are written, unchanged, to the power quarantine table."""
    bronze = read_table(spark, folder, "fueltech_power")
    catalog.publish(clean.power_quarantine(bronze), POWER_QUARANTINE,
                    {None: "Rows of fueltech_power set aside by cleaning, with the reason."})
    return clean.clean_power(bronze)


def clean_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Typed demand rows; rows with bad keys are written, unchanged, to the demand quarantine table."""
    bronze = read_table(spark, folder, "region_demand")
    catalog.publish(clean.demand_quarantine(bronze), DEMAND_QUARANTINE,
                    {None: "Rows of region_demand set aside by cleaning, with the reason."})
    return clean.clean_demand(bronze)


def silver_power_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_silver_power(spark, read_table(spark, folder, "fueltech_power"))


def silver_demand_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_silver_demand(spark, read_table(spark, folder, "region_demand"))


def gold_region_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold.region_daily with table and column comments; returns it read back."""
    df = demand.gold_region_daily(series.latest_demand_rows(spark, folder), series.latest_power_rows(spark, folder))
    return catalog.publish(df, "gold.region_daily", GOLD_DAILY_COMMENTS)


def append_new_keys(existing: DataFrame, batch_clean: DataFrame, keys=("interval_start", "network_region", "fueltech")) -> DataFrame:
    """Rows to append: for each batch key absent from ``existing``, the batch's latest reading.

    Keys already present keep their rows, even where the batch holds later
    readings, so appending the result never rewrites history and a rerun of
    the same batch appends nothing.
    """
    keys = list(keys)
    candidates = clean.latest(batch_clean, keys)
    return candidates.join(existing.select(*keys), keys, "left_anti")


def append_batch(spark: SparkSession, path: str, batch_clean: DataFrame) -> int:
    """Append the batch's unseen keys to the Parquet table at ``path``; returns rows appended.

    The table is partitioned by market month, and only the batch's months are
    read. The new rows are stored in the checkpoint folder before appending,
    since the anti join reads the very folder being appended to.
    """
    batch = batch_clean.withColumn("market_month", F.trunc("market_date", "month"))
    existing = touched_partitions(spark.read.parquet(path), batch, "market_month")
    staged = cut_lineage(append_new_keys(existing, batch))
    n = staged.count()
    if n:
        staged.write.mode("append").partitionBy("market_month").parquet(path)
    return n


def incremental_append(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None,
                       table_path: str | None = None) -> DataFrame:
    """Seed a table with readings landed before ``cutoff``, then append the later batch's new keys.

    The table is a Parquet folder written append-only; the function returns
    the whole table after the run. ``cutoff`` defaults to the midpoint of the
    landing times.
    """
    bronze = read_table(spark, folder, "fueltech_power")
    if cutoff is None:
        lo, hi = bronze.agg(F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at"))).first()
        mid = (lo + hi) // 2
        cutoff_col = F.timestamp_micros(F.lit(mid))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    path = table_path or f"{new_run_folder(spark, 'incremental')}/power_latest"
    seed = clean.latest_power(clean.clean_power(bronze.where(F.col("landed_at") < cutoff_col)))
    seed.withColumn("market_month", F.trunc("market_date", "month")).write.mode("overwrite").partitionBy("market_month").parquet(path)
    batch = clean.clean_power(bronze.where(F.col("landed_at") >= cutoff_col))
    append_batch(spark, path, batch)
    return spark.read.parquet(path).select(*clean.POWER_COLUMNS)
