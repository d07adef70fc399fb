"""Data-quality rules, load reconciliation and landing diagnostics.

Expectations are named SQL predicates. All rules of a table are evaluated in
one aggregate pass (``count_if`` per rule), or attached to a write with
``DataFrame.observe`` so checking costs no extra scan. A null predicate counts
as a violation. Actions: ``warn`` reports, ``drop`` removes violating rows,
``fail`` stops the job when any row violates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import month_start, parse_interval
from gridlake.operators.clean import norm_region

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Expectation:
    """A named row-level rule: ``predicate`` must be true for every row."""

    name: str
    predicate: Column
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown expectation action {self.action!r}; use one of {ACTIONS}")

    def holds(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a rule with action ``fail`` has violations."""


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def power_rules(action: str = "warn") -> list[Expectation]:
    """Row rules for bronze power rows."""
    return [
        Expectation("interval_parses", parse_interval("interval").isNotNull(), action),
        Expectation("keys_present", _present("network_region") & _present("fueltech"), action),
        Expectation("region_known", norm_region("network_region").rlike(r"^[A-Z]+[0-9]+$"), action),
        Expectation("power_not_null", F.col("power").isNotNull(), action),
    ]


def demand_rules(action: str = "warn") -> list[Expectation]:
    """Row rules for bronze demand rows."""
    return [
        Expectation("interval_parses", parse_interval("interval").isNotNull(), action),
        Expectation("keys_present", _present("network_region"), action),
        Expectation("region_known", norm_region("network_region").rlike(r"^[A-Z]+[0-9]+$"), action),
        Expectation("demand_not_null", F.col("demand").isNotNull(), action),
        Expectation("gross_not_below_demand", F.col("demand_gross") >= F.col("demand"), action),
    ]


def rule_metrics(rules: Sequence[Expectation]) -> list[Column]:
    """Aggregates over a table: its rows (``_rows``) and each rule's violations (``_v0``, ``_v1`` and so on)."""
    return [F.count(F.lit(1)).alias("_rows")] + [F.count_if(~r.holds()).alias(f"_v{i}") for i, r in enumerate(rules)]


def expectation_counts(df: DataFrame, rules: Sequence[Expectation], table_name: str) -> DataFrame:
    """One row per rule: table_name, rule, rows, violations, action (one scan for all rules)."""
    return metrics_by_rule(df.agg(*rule_metrics(rules)), rules, table_name)


def metrics_by_rule(wide: DataFrame, rules: Sequence[Expectation], table_name: str) -> DataFrame:
    """The single row of :func:`rule_metrics` as one row per rule."""
    entries = [
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("violations"), F.lit(r.action).alias("action"))
        for i, r in enumerate(rules)
    ]
    long = wide.select("_rows", F.explode(F.array(*entries)).alias("_e"))
    return long.select(
        F.lit(table_name).alias("table_name"), F.col("_e.rule").alias("rule"),
        F.col("_rows").alias("rows"), F.col("_e.violations").alias("violations"),
        F.col("_e.action").alias("action"),
    )


def enforce(df: DataFrame, rules: Sequence[Expectation], report: DataFrame | None = None) -> DataFrame:
    """Apply rule actions: drop violating rows for ``drop`` rules, raise for violated ``fail`` rules.

    ``report`` is the counts of :func:`expectation_counts`; it is computed when
    needed and only ``fail`` rules require it.
    """
    failing = [r for r in rules if r.action == "fail"]
    if failing:
        rep = report if report is not None else expectation_counts(df, failing, "input")
        bad = rep.where((F.col("action") == "fail") & (F.col("violations") > 0)).select("rule", "violations").collect()
        if bad:
            raise ExpectationFailed("; ".join(f"{r['rule']}: {r['violations']} violations" for r in bad))
    out = df
    for r in rules:
        if r.action == "drop":
            out = out.where(r.holds())
    return out


def expectation_report(power_bronze: DataFrame, demand_bronze: DataFrame, action: str = "warn") -> DataFrame:
    """Violations per rule for both bronze tables."""
    return expectation_counts(power_bronze, power_rules(action), "fueltech_power").unionByName(
        expectation_counts(demand_bronze, demand_rules(action), "region_demand")
    )


def duplicate_key_report(clean_p: DataFrame) -> DataFrame:
    """Power keys landed more than once, across how many files, and whether readings conflict.

    Distinct counts copy every row they see, so they see only the rows of repeated keys.
    """
    keys = ["interval_start", "network_region", "fueltech"]
    repeated = clean_p.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(*keys)
    g = clean_p.join(repeated, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("power_mw").alias("distinct_values"),
        F.max(F.col("power_mw").isNull()).alias("has_null"),
    )
    return g.withColumn(
        "conflicting", (F.col("distinct_values") > 1) | (F.col("has_null") & (F.col("distinct_values") == 1))
    )


def late_arrivals(power_bronze: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per landed file: rows, landing time, newest interval, lag in hours, late flag."""
    g = power_bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed_at").alias("landed_at"),
        F.max(parse_interval("interval")).alias("latest_interval"),
    )
    lag = (F.unix_micros("landed_at") - F.unix_micros("latest_interval")) / F.lit(3_600_000_000.0)
    return g.withColumn("lag_hours", lag).withColumn("late", F.col("lag_hours") > late_hours)


def region_day_completeness(latest_d: DataFrame, latest_p: DataFrame) -> DataFrame:
    """Hours of demand and power present per region and market day; complete when both are 24."""
    keys = ["network_region", "market_date"]
    d = latest_d.groupBy(*keys).agg(F.count_distinct("market_hour").alias("demand_hours"))
    p = latest_p.groupBy(*keys).agg(F.count_distinct("market_hour").alias("power_hours"))
    j = d.join(p, keys, "full")
    dh = F.coalesce(F.col("demand_hours"), F.lit(0)).cast("int")
    ph = F.coalesce(F.col("power_hours"), F.lit(0)).cast("int")
    return j.select(*keys, dh.alias("demand_hours"), ph.alias("power_hours")).withColumn(
        "complete", (F.col("demand_hours") == 24) & (F.col("power_hours") == 24)
    )


def approx_distinct_keys(clean_p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and estimated distinct (interval_start, fueltech) keys per region and month."""
    m = clean_p.withColumn("month", month_start("market_date"))
    key = F.concat_ws("|", F.unix_micros("interval_start").cast("string"), F.col("fueltech"))
    return m.groupBy("network_region", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_keys"),
    )


def _file_stats(bronze: DataFrame, dataset: str) -> DataFrame:
    return bronze.select(
        F.regexp_replace("source_file", "^file:", "").alias("path"), "line_no"
    ).groupBy("path").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line"),
    ).withColumn("_dataset", F.lit(dataset))


def reconcile_load(listing: DataFrame, power_bronze: DataFrame, demand_bronze: DataFrame) -> DataFrame:
    """File-by-file reconciliation of the landing listing with both bronze tables."""
    listed = listing.where(F.col("path").endswith(".csv")).select(
        "path", "size_bytes", F.lit(True).alias("listed")
    )
    stats = _file_stats(power_bronze, "power").unionByName(_file_stats(demand_bronze, "demand"))
    paths = listed.select("path").unionByName(stats.select("path")).distinct()
    name = F.substring_index("path", "/", -1)
    paths = paths.withColumn(
        "dataset",
        F.when(name.startswith("power_"), "power").when(name.startswith("demand_"), "demand"),
    )
    stats = stats.withColumnRenamed("_dataset", "dataset")
    j = paths.join(listed, "path", "left").join(stats, ["path", "dataset"], "left").select(
        "path", "dataset", F.coalesce("listed", F.lit(False)).alias("listed"), "size_bytes",
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        F.coalesce("distinct_lines", F.lit(0)).alias("distinct_lines"), "max_line",
    )
    status = (
        F.when(~F.col("listed"), "not_listed")
        .when(F.col("loaded_rows") == 0, "not_loaded")
        .when(F.col("loaded_rows") > F.col("distinct_lines"), "duplicate_rows")
        .when(F.col("distinct_lines") < F.col("max_line") - 1, "missing_rows")
        .otherwise("ok")
    )
    return j.withColumn("status", status)
