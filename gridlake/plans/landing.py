"""Landing jobs: per-response CSV files, resumable backfills and dated snapshots.

Fetching is injected: ``fetch(chunks)`` takes a DataFrame of chunks
(``chunk_id``, ``network_code``, ``chunk_start``, ``chunk_end``, naive market
time) and returns ``(power, demand)`` record DataFrames carrying ``chunk_id``
plus the declared landing columns. ``series_fetch(transport)`` makes one that
asks the series API from the tasks; stored responses can stand in for it.

A backfill is planned as a DataFrame of chunks, pruned by an anti join
against what has landed, fetched and written as one CSV per dataset and chunk.
Files appear under their names only when they are whole, and a chunk is done once
both of its files exist, so a stopped run resumes with the chunks it had not finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import decode, planning
from gridlake.sources import csv_files, series_api
from gridlake.sources.tables import cut_lineage

POWER_COLUMNS = ["interval", "network_region", "fueltech", "power"]
DEMAND_COLUMNS = ["interval", "network_region", "demand", "demand_gross"]
Fetch = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def series_fetch(transport: Callable[[dict], dict], interval: str = "1h", at_once: int = 8) -> Fetch:
    """A ``fetch`` that asks the series API: one request per chunk and dataset, ``at_once`` of them at a time.

    ``transport`` sends one request and returns its response, as for :func:`gridlake.sources.series_api.series_source`.
    """

    def fetch(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
        dealt = chunks.repartition(at_once, "chunk_id")

        def responses(dataset: str) -> DataFrame:
            def data(network, start, end):
                return series_api.ask(transport, dataset, network, interval, start, end)[1]

            # Marked as not deterministic, so that Spark sends no request twice for one row.
            sent = F.udf(data, series_api.DATA_TYPE).asNondeterministic()
            return dealt.select(
                F.col("chunk_id").alias("response_id"), F.lit(dataset).alias("dataset"), F.lit(interval).alias("resolution"),
                F.current_timestamp().alias("requested_at"), sent("network_code", "chunk_start", "chunk_end").alias("data"),
            )

        power = decode.decode_power(responses("power"))
        demand = decode.pivot_demand(decode.decode_demand(responses("demand")))
        return power.withColumnRenamed("response_id", "chunk_id"), demand.withColumnRenamed("response_id", "chunk_id")

    return fetch


def csv_sink(responses: DataFrame, out_folder: str) -> DataFrame:
    """Write each power response's decoded records to ``power_{response_id}.csv`` in response order.

    A response with no records gives an empty file with no header. Returns
    one row per file written: path and rows.
    """
    power = responses.where(F.col("dataset") == "power")
    recs = decode.decode_power_positions(power)
    folder = out_folder.rstrip("/")
    files = power.select(
        "response_id", F.concat(F.lit(folder + "/power_"), F.col("response_id").cast("string"), F.lit(".csv")).alias("_path")
    )
    rows = files.join(recs, "response_id", "left").withColumn("_present", F.col("metric_pos").isNotNull())
    return csv_files.write_named_csv(
        rows, "_path", POWER_COLUMNS, header=True, header_when_empty=False,
        order_by=decode.POSITIONS, present_col="_present",
    )


def read_back(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """file_name, header (first line, null when empty) and data_lines of each CSV under ``folder``."""
    text = spark.read.text(f"{folder.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_seq"), "value",
    )
    counts = text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.min_by("value", F.when(F.col("_b") == 0, F.col("_seq"))).alias("header")
    )
    listing = csv_files.list_files(spark, folder, pattern).select(
        F.substring_index("path", "/", -1).alias("file_name")
    )
    j = listing.join(counts, "file_name", "left")
    return j.select(
        "file_name", "header", F.greatest(F.coalesce(F.col("_lines"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("data_lines")
    )


def _land(records: DataFrame, chunks: DataFrame, path_col: str, columns: list[str]) -> DataFrame:
    """One CSV per chunk (header-only when the chunk has no records)."""
    targets = chunks.select("chunk_id", path_col)
    rows = targets.join(records.withColumn("_present", F.lit(True)), "chunk_id", "left")
    return csv_files.write_named_csv(
        rows, path_col, columns, header=True, header_when_empty=True, present_col="_present"
    )


def _land_both(power: DataFrame, demand: DataFrame, targets: DataFrame) -> DataFrame:
    """Write the power file and the demand file of every target; returns (path, rows) per file."""
    return _land(power.select("chunk_id", *POWER_COLUMNS), targets, "_pp", POWER_COLUMNS).unionByName(
        _land(demand.select("chunk_id", *DEMAND_COLUMNS), targets, "_dp", DEMAND_COLUMNS)
    )


def _unfinished(chunks: DataFrame) -> DataFrame:
    """Chunks that lack one of their files (``_pp``, ``_dp``), looked up by the executors."""
    named = chunks.select("chunk_id", F.explode(F.array("_pp", "_dp")).alias("path"))
    written = csv_files.first_lines(named.select("path").distinct()).where("size_bytes > 0").select("path")
    missing = named.join(written, "path", "left_anti").select("chunk_id").distinct()
    return chunks.join(missing, "chunk_id", "left_semi")


def run_backfill(
    spark: SparkSession,
    request: DataFrame,
    listing: DataFrame,
    fetch: Fetch,
    landing_root: str,
    listing_root: str = planning.LANDING_BACKFILL_ROOT,
) -> tuple[DataFrame, DataFrame]:
    """Plan, prune, fetch and land one backfill request.

    ``listing`` holds the landed paths (``path``) under ``listing_root``; files
    are physically written at ``landing_root`` + that path. A chunk whose two
    files an earlier run wrote there has landed too, so a stopped run goes on
    with the chunks it had not finished. Returns the one-row summary
    (total_chunks, skipped, fetched, total_rows) and the new listing rows
    (``path``) of files landed by this run.
    """
    marked = planning.mark_landed(planning.chunk_ranges(request), listing, listing_root)
    root = F.lit(landing_root.rstrip("/"))
    planned = marked.select(
        F.concat_ws("/", "request_id", "chunk_index").alias("chunk_id"), "network_code", "chunk_start", "chunk_end",
        (F.col("power_listed") & F.col("demand_listed")).alias("_listed"),
        planning.backfill_path(F.col("network_code"), F.col("power_file"), listing_root).alias("_pp_rel"),
        planning.backfill_path(F.col("network_code"), F.col("demand_file"), listing_root).alias("_dp_rel"),
    ).withColumns({"_pp": F.concat(root, "_pp_rel"), "_dp": F.concat(root, "_dp_rel")})
    total = planned.count()
    # Stored before anything lands, so that the pending set cannot shrink while its files appear.
    pending = cut_lineage(_unfinished(planned.where(~F.col("_listed"))))
    n_pending = pending.count()
    rows_landed = 0
    if n_pending:
        power, demand = fetch(pending.select("chunk_id", "network_code", "chunk_start", "chunk_end"))
        rows_landed = _land_both(power, demand, pending).agg(F.sum("rows")).first()[0]
    summary = spark.createDataFrame(
        [(total, total - n_pending, n_pending, rows_landed)],
        "total_chunks bigint, skipped bigint, fetched bigint, total_rows bigint",
    )
    return summary, pending.select(F.explode(F.array("_pp_rel", "_dp_rel")).alias("path"))


def snapshot_window(run_time: dt.datetime, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """Trailing window of whole market hours ending at ``run_time`` (naive market time)."""
    end = run_time.replace(minute=0, second=0, microsecond=0)
    return end - dt.timedelta(days=days), end


def land_snapshot(
    spark: SparkSession, fetch: Fetch, run_time: dt.datetime, folder: str, days: int = 7, network_code: str = "*",
) -> DataFrame:
    """Land the trailing ``days`` of both datasets as ``{dataset}_{yyyyMMdd_HHmmss}.csv``.

    Both names come from the same ``run_time``; an existing snapshot file is
    never overwritten (the run fails instead). Returns one row per dataset.
    """
    start, end = snapshot_window(run_time, days)
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    root = folder.rstrip("/")
    names = {"power": f"power_{stamp}.csv", "demand": f"demand_{stamp}.csv"}
    wanted = spark.createDataFrame([(f"{root}/{name}",) for name in names.values()], "path string")
    clash = [row.path for row in csv_files.first_lines(wanted).where("size_bytes is not null").collect()]
    if clash:
        raise FileExistsError(f"snapshot files already exist: {clash}")
    chunk = spark.createDataFrame(
        [("snapshot", network_code, start, end)],
        "chunk_id string, network_code string, chunk_start timestamp_ntz, chunk_end timestamp_ntz",
    )
    power, demand = fetch(chunk)
    targets = chunk.withColumn("_pp", F.lit(f"{root}/{names['power']}")).withColumn("_dp", F.lit(f"{root}/{names['demand']}"))
    wp = _land(power.select("chunk_id", *POWER_COLUMNS), targets, "_pp", POWER_COLUMNS).collect()
    wd = _land(demand.select("chunk_id", *DEMAND_COLUMNS), targets, "_dp", DEMAND_COLUMNS).collect()
    return spark.createDataFrame(
        [("power", names["power"], start, end, sum(r["rows"] for r in wp)),
         ("demand", names["demand"], start, end, sum(r["rows"] for r in wd))],
        "dataset string, file_name string, window_start timestamp_ntz, window_end timestamp_ntz, rows bigint",
    )
