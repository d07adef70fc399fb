"""Load the series API's raw answers, one request window at a time as both of its datasets arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import payloads
from gridlake.sources.tables import cut_lineage, new_run_folder, read_table

READINGS = (
    "metric string, interval_start timestamp, network_region string, fueltech string, value double, payload_id long, "
    "received_at timestamp, position struct<metric_pos:int,result_pos:int,point_pos:int>"
)
WINDOWS = "network_code string, window_start timestamp_ntz, window_end timestamp_ntz, power_id long, demand_id long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that runs have stored below ``path``; none if there was no run yet."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def load_answers(spark: SparkSession, answers: DataFrame, target: str) -> int:
    """Load the windows of ``answers`` that are complete and not yet done; returns how many.

    Below ``target``, each run adds a folder to ``readings`` and, when that is whole, one to ``windows``. A run that
    stops in between leaves its windows undone; the next one loads them again, and :func:`loaded_readings` sees each
    reading once. Unusable answers go to ``quarantine`` with their reason.
    """
    run = uuid.uuid4().hex
    answers = payloads.classify_answers(answers)
    answers.where("reason is not null").write.mode("overwrite").parquet(f"{target}/quarantine")
    done = _stored(spark, f"{target}/windows", WINDOWS).select(*payloads.WINDOW)
    windows = cut_lineage(payloads.complete_windows(answers).join(done, payloads.WINDOW, "left_anti"))
    count = windows.count()
    if count:
        wanted = windows.select(F.explode(F.array("power_id", "demand_id")).alias("payload_id"))
        readings = payloads.readings_of(answers.join(wanted, "payload_id", "left_semi"))
        readings.write.parquet(f"{target}/readings/{run}")
        windows.write.parquet(f"{target}/windows/{run}")
    return count


def loaded_readings(spark: SparkSession, target: str) -> DataFrame:
    """The latest reading of each key among all that were loaded into ``target``."""
    return payloads.latest_readings(_stored(spark, f"{target}/readings", READINGS))


def source_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the stored raw answers into ``target`` (a new folder by default), and return its latest readings."""
    target = target or new_run_folder(spark, "source")
    load_answers(spark, read_table(spark, folder, "api_wire_payloads"), target)
    return loaded_readings(spark, target)


def source_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """What the API answered for each requested window, to see what must be asked again."""
    return payloads.fetch_status(read_table(spark, folder, "api_wire_payloads"))
