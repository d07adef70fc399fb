"""Layered tables in the session catalog: schemas, run log, comments, publishing.

Tables live in three schemas, ``bronze`` (raw, as landed), ``silver`` (typed,
deduplicated) and ``gold`` (serving tables and the run log). The storage format
is a parameter; Parquet is the default. Parquet tables have no transactions,
so a replaced table drops its comments: they are set again after every write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LAYERS = ("bronze", "silver", "gold")
RUN_LOG = "gold.run_log"
RUN_LOG_SCHEMA = StructType([
    StructField("notebook_name", StringType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("rows_in", LongType()),
    StructField("rows_out", LongType()),
    StructField("status", StringType()),
])
RUN_STATUSES = ("success", "failed")
RUN_LOG_COMMENTS = {
    None: "Audit log: one row per job run with its timing, row counts and outcome.",
    "notebook_name": "Name of the job that ran.",
    "start_time": "When the run started (UTC).",
    "end_time": "When the run ended (UTC).",
    "rows_in": "Input rows read by the run.",
    "rows_out": "Rows written by the run.",
    "status": "Outcome: success or failed.",
}


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a layered table: ``{warehouse}/{schema}.db/{table}``.

    Tables are created at explicit locations, so a catalog that starts empty
    (a new session) re-registers the stored data instead of refusing it.
    """
    schema, table = name.split(".", 1)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{schema}.db/{table}"


def ensure_tables(spark: SparkSession, fmt: str = "parquet") -> DataFrame:
    """Create the layer schemas and the run log if absent; returns the schema listing."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {RUN_LOG} (
              notebook_name STRING, start_time TIMESTAMP, end_time TIMESTAMP,
              rows_in BIGINT, rows_out BIGINT, status STRING) USING {fmt}
            OPTIONS (recursiveFileLookup 'true') LOCATION '{table_location(spark, RUN_LOG)}'"""
    )
    return spark.sql("SHOW SCHEMAS").where(F.col("namespace").isin(*LAYERS))


def run_log_row(
    spark: SparkSession, notebook_name: str, start_time: dt.datetime, end_time: dt.datetime,
    rows_in: int, rows_out: int, status: str,
) -> DataFrame:
    """One audit row; an unknown status is a ``ValueError``."""
    if status not in RUN_STATUSES:
        raise ValueError(f"status must be one of {RUN_STATUSES}, got {status!r}")
    return spark.createDataFrame(
        [(notebook_name, start_time, end_time, int(rows_in), int(rows_out), status)], RUN_LOG_SCHEMA
    )


def append_log(rows: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append to a log table that several jobs write to at once.

    Each append gets a folder of its own below the table's, as jobs that share a folder can remove each
    other's temporary files. The table must be created with ``recursiveFileLookup``.
    """
    spark = rows.sparkSession
    rows.write.format(fmt).save(f"{table_location(spark, table)}/{uuid.uuid4().hex}")
    spark.catalog.refreshTable(table)


def append_run_log(spark: SparkSession, row: DataFrame, fmt: str = "parquet") -> None:
    append_log(row, RUN_LOG, fmt)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def set_comments(spark: SparkSession, table: str, comments: Mapping[str | None, str]) -> None:
    """Set the table description (key None) and column descriptions."""
    for col, text in comments.items():
        if col is None:
            spark.sql(f"COMMENT ON TABLE {table} IS '{_quote(text)}'")
        else:
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{col}` COMMENT '{_quote(text)}'")


def comment_listing(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per table (column_name null) and per column, with its description."""
    rows = []
    for t in tables:
        rows.append((t, None, spark.catalog.getTable(t).description))
        for c in spark.catalog.listColumns(t):
            rows.append((t, c.name, c.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a whole table (meant for backfills and full rebuilds)."""
    w = df.write.mode("overwrite").format(fmt).option("path", table_location(df.sparkSession, name))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def publish(df: DataFrame, name: str, comments: Mapping[str | None, str], fmt: str = "parquet",
            partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with ``df``, set its comments and return it read back."""
    spark = df.sparkSession
    ensure_tables(spark, fmt)
    overwrite_table(df, name, fmt, partition_by)
    set_comments(spark, name, comments)
    return spark.table(name)


def materialized_view(spark: SparkSession, name: str, comment: str, build, expectations=()) -> DataFrame:
    """Store ``build(spark)`` as a named, commented table after checking its expectations."""
    from gridlake.operators.quality import enforce, expectation_counts

    df = build(spark)
    rules = list(expectations)
    if rules:
        df = enforce(df, rules, expectation_counts(df, rules, name))
    return publish(df, name, {None: comment})


def utc_now() -> dt.datetime:
    """The current instant as an aware UTC datetime (stored as an instant whatever the zones)."""
    return dt.datetime.now(dt.timezone.utc)
