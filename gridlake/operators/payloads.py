"""Raw answers of the series API: which of them are usable, and the readings they hold.

An answer is usable if it came with status 200 and its body is a complete JSON object that has an array ``data`` and
no error. A request window counts as answered once both of its datasets, power and demand, have a usable answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import parse_interval
from gridlake.operators import decode
from gridlake.operators.clean import norm_fueltech, norm_region

WINDOW = ["network_code", "window_start", "window_end"]
DATASETS = ("power", "demand")
METRICS = ["power", "demand", "demand_gross"]
READING_KEY = ["metric", "interval_start", "network_region", "fueltech"]

_BODY = "data array<struct<metric:string,results:array<struct<name:string,data:array<array<string>>>>>>"


def classify_answers(payloads: DataFrame) -> DataFrame:
    """Add ``message``, the error text of an answer, and ``reason``, why it is unusable (null if it is usable)."""
    # Reading the whole object fails if the body was cut short, wherever that happened.
    whole = F.when(F.ltrim(F.regexp_replace("body", r"^\s+", "")).startswith("{"), F.get_json_object("body", "$"))
    answers = payloads.withColumn("_whole", whole)
    error, detail, data = (F.get_json_object("_whole", f"$.{field}") for field in ("error", "detail", "data"))
    reason = (
        F.when(F.col("body").isNull(), "no_answer")
        .when(F.col("_whole").isNull(), "incomplete_body")
        .when(F.coalesce(F.col("status_code") != 200, F.lit(True)), "bad_status")
        .when(error.isNotNull(), "error_in_body")
        .when(~F.coalesce(data.startswith("["), F.lit(False)), "no_data_array")
    )
    return answers.withColumns({"message": F.coalesce(error, detail), "reason": reason}).drop("_whole")


def fetch_status(payloads: DataFrame) -> DataFrame:
    """One row per requested window: how often it was asked for, which datasets are there, and the latest error.

    An error counts even if a usable answer came before it, and is null if the answer had no readable message.
    """
    answers = classify_answers(payloads)
    usable, failed = F.col("reason").isNull(), F.col("reason").isNotNull()
    latest = F.max(F.when(failed, F.struct("received_at", "payload_id", "message")))
    done = [F.coalesce(F.bool_or(usable & (F.col("dataset") == name)), F.lit(False)).alias(f"{name}_done") for name in DATASETS]
    limited = F.count(F.when(F.col("status_code") == 429, 1)).alias("rate_limited")
    return answers.groupBy(*WINDOW).agg(F.count("*").alias("requests"), *done, limited, latest["message"].alias("last_error"))


def complete_windows(answers: DataFrame) -> DataFrame:
    """Windows with a usable answer for both datasets, and the latest such answer of each: (window, power_id, demand_id)."""
    usable = answers.where("reason is null")
    latest = [F.max(F.when(F.col("dataset") == name, F.struct("received_at", "payload_id")))["payload_id"].alias(f"{name}_id") for name in DATASETS]
    return usable.groupBy(*WINDOW).agg(*latest).where("power_id is not null and demand_id is not null")


def _point(pair: Column) -> Column:
    return F.struct(F.get(pair, F.lit(0)).alias("timestamp"), F.get(pair, F.lit(1)).try_cast("double").alias("value"))


def readings_of(answers: DataFrame) -> DataFrame:
    """Every reading in the bodies of usable ``answers`` with a good name, time and key, repeats included.

    ``position`` orders the readings of one answer.
    """
    known = F.filter(F.from_json("body", _BODY)["data"], lambda m: m["metric"].isin(METRICS))
    series = lambda r: F.struct(r["name"].alias("name"), F.transform(r["data"], _point).alias("data"))
    parsed = answers.select(
        F.col("payload_id").alias("response_id"), "dataset", F.col("received_at").alias("requested_at"), F.lit("1h").alias("resolution"),
        F.transform(known, lambda m: F.struct(m["metric"].alias("metric"), F.transform(m["results"], series).alias("results"))).alias("data"),
    )
    time = answers.select(F.col("payload_id").alias("response_id"), "received_at")
    position = F.struct(*decode.POSITIONS).alias("position")
    power = decode.decode_power_positions(parsed).select(
        "response_id", position, "interval", "network_region", norm_fueltech("fueltech").alias("fueltech"), F.lit("power").alias("metric"), F.col("power").alias("value")
    )
    demand = decode.decode_demand(parsed).select("response_id", position, "interval", "network_region", F.lit(None).cast("string").alias("fueltech"), "metric", "value")
    rows = power.where("fueltech <> ''").unionByName(demand.where("metric <> 'power'")).join(time, "response_id")
    return rows.select(
        "metric", parse_interval("interval").alias("interval_start"), norm_region("network_region").alias("network_region"), "fueltech",
        "value", F.col("response_id").alias("payload_id"), "received_at", "position",
    ).where("interval_start is not null and network_region <> ''")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The reading of each key from the latest answer that has it, and the last one within that; nulls count."""
    best = readings.groupBy(*READING_KEY).agg(F.max(F.struct("received_at", "payload_id", "position", "value")).alias("best"))
    return best.select(*READING_KEY, "best.value", "best.payload_id")
