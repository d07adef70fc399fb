"""File sinks over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import landing
from gridlake.sources.tables import new_run_folder, read_table


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every power response's records to its own CSV and report the files read back."""
    out = new_run_folder(spark, "responses")
    landing.csv_sink(read_table(spark, folder, "api_responses"), out).collect()
    return landing.read_back(spark, out)
