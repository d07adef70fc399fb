"""Typing, quarantine and latest-reading selection for the bronze series.

Bronze rows keep the landed text. Cleaning parses the interval to an instant
and market-time parts, normalises keys, and sets aside rows whose keys are
unusable with a reason. ``latest`` keeps one reading per key, the most
recently landed one: a grouped ``max`` over a struct reduces each task's share
of a key before the shuffle by key, so a key landed many times (even a third of
all rows) does not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import parse_interval, with_market_parts
from gridlake.sources.tables import greatest_row

POWER_COLUMNS = [
    "interval_start", "market_time", "market_date", "market_hour", "network_region",
    "fueltech", "power_mw", "source_file", "line_no", "landed_at",
]
DEMAND_COLUMNS = [
    "interval_start", "market_time", "market_date", "market_hour", "network_region",
    "demand_mw", "demand_gross_mw", "source_file", "line_no", "landed_at",
]
LANDING_ORDER = ["landed_at", "source_file", "line_no"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def norm_region(c: Column | str) -> Column:
    """Region code trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_fueltech(c: Column | str) -> Column:
    """Fuel technology trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def classify_power(bronze: DataFrame) -> DataFrame:
    """Bronze power rows with ``reason`` (null for good rows) and typed columns."""
    instant = parse_interval("interval")
    reason = (
        F.when(instant.isNull(), F.lit("bad_interval"))
        .when(_blank(F.col("network_region")) | _blank(F.col("fueltech")), F.lit("bad_key"))
    )
    return bronze.withColumn("interval_start", instant).withColumn("reason", reason)


def classify_demand(bronze: DataFrame) -> DataFrame:
    """Bronze demand rows with ``reason`` (null for good rows) and the parsed instant."""
    instant = parse_interval("interval")
    reason = (
        F.when(instant.isNull(), F.lit("bad_interval"))
        .when(_blank(F.col("network_region")), F.lit("bad_key"))
    )
    return bronze.withColumn("interval_start", instant).withColumn("reason", reason)


def clean_power(bronze: DataFrame) -> DataFrame:
    """Typed power rows with good keys; repeats kept."""
    typed = classify_power(bronze).where(F.col("reason").isNull())
    typed = with_market_parts(typed)
    return typed.select(
        "interval_start", "market_time", "market_date", "market_hour",
        norm_region("network_region").alias("network_region"),
        norm_fueltech("fueltech").alias("fueltech"),
        F.col("power").alias("power_mw"),
        "source_file", "line_no", "landed_at",
    )


def clean_demand(bronze: DataFrame) -> DataFrame:
    """Typed demand rows with good keys; measures renamed with units; repeats kept."""
    typed = classify_demand(bronze).where(F.col("reason").isNull())
    typed = with_market_parts(typed)
    return typed.select(
        "interval_start", "market_time", "market_date", "market_hour",
        norm_region("network_region").alias("network_region"),
        F.col("demand").alias("demand_mw"),
        F.col("demand_gross").alias("demand_gross_mw"),
        "source_file", "line_no", "landed_at",
    )


def power_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze power rows that cleaning sets aside, unchanged, with their reason."""
    return classify_power(bronze).where(F.col("reason").isNotNull()).select(*bronze.columns, "reason")


def demand_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze demand rows that cleaning sets aside, unchanged, with their reason."""
    return classify_demand(bronze).where(F.col("reason").isNotNull()).select(*bronze.columns, "reason")


def bad_key_rows(power_bronze: DataFrame, demand_bronze: DataFrame) -> DataFrame:
    """Both tables' set-aside rows in one review list, one row per input row."""
    p = power_quarantine(power_bronze).select(
        F.lit("fueltech_power").alias("table_name"), "reason", "interval", "network_region",
        "fueltech", "source_file", "line_no",
    )
    d = demand_quarantine(demand_bronze).select(
        F.lit("region_demand").alias("table_name"), "reason", "interval", "network_region",
        F.lit(None).cast("string").alias("fueltech"), "source_file", "line_no",
    )
    return p.unionByName(d)


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LANDING_ORDER, per_core: int = 0) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right).

    Values are never mixed between rows: the whole row travels in one struct.
    Identical repeats collapse to one. Rows are dealt over at least ``per_core`` partitions for each core.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = greatest_row(df, keys, packed, per_core)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def latest_power(clean: DataFrame) -> DataFrame:
    """Most recently landed reading per (interval_start, network_region, fueltech)."""
    return latest(clean, ["interval_start", "network_region", "fueltech"]).select(*POWER_COLUMNS)


def latest_demand(clean: DataFrame) -> DataFrame:
    """Most recently landed reading per (interval_start, network_region)."""
    return latest(clean, ["interval_start", "network_region"]).select(*DEMAND_COLUMNS)


def demand_revisions(clean: DataFrame) -> DataFrame:
    """Every published version of each demand reading, with the period in which it was the latest.

    At any instant, a key shows the latest of its rows landed by then. A version lasts while the shown measures stay
    the same: landing them again starts none, and a value that returns after another starts a new one. ``valid_to``
    is null for the current version. A window holds one key's publications only.
    """
    key = ["interval_start", "network_region"]
    measures = F.struct("demand_mw", "demand_gross_mw")
    shown = latest(clean.select(*key, *LANDING_ORDER, "demand_mw", "demand_gross_mw"), [*key, "landed_at"], ["source_file", "line_no"])
    in_time = Window.partitionBy(*key).orderBy("landed_at")
    changed = shown.withColumn("_last", F.lag(measures).over(in_time)).where(~F.col("_last").eqNullSafe(measures))
    return changed.select(
        *key, F.row_number().over(in_time).alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"), "demand_mw", "demand_gross_mw",
    )


def _latest_from_bronze(bronze: DataFrame, keys: dict, payload: dict, columns: list[str], per_core: int = 0) -> DataFrame:
    """Type, deduplicate and drop bad keys in one pass over bronze rows.

    Rows are grouped by their typed keys straight away and groups whose key is
    null or blank are dropped after the aggregate. That yields the same rows as
    cleaning first, but the interval text is parsed once per input row, not
    once in a filter and again in a projection. Market-time parts are derived
    only for the surviving keys.
    """
    typed = bronze.select(*[c.alias(k) for k, c in keys.items()], *[c.alias(k) for k, c in payload.items()],
                          *LANDING_ORDER)
    best = latest(typed, list(keys), per_core=per_core)
    good = F.col("interval_start").isNotNull()
    for k in keys:
        if k != "interval_start":
            good = good & F.col(k).isNotNull() & (F.col(k) != "")
    out = with_market_parts(best.where(good))
    return out.select(*columns)


def latest_power_from_bronze(bronze: DataFrame, per_core: int = 0) -> DataFrame:
    """Same rows as ``latest_power(clean_power(bronze))``, in one pass."""
    return _latest_from_bronze(
        bronze,
        {"interval_start": parse_interval("interval"), "network_region": norm_region("network_region"),
         "fueltech": norm_fueltech("fueltech")},
        {"power_mw": F.col("power")},
        POWER_COLUMNS,
        per_core,
    )


def latest_demand_from_bronze(bronze: DataFrame) -> DataFrame:
    """Same rows as ``latest_demand(clean_demand(bronze))``, in one pass."""
    return _latest_from_bronze(
        bronze,
        {"interval_start": parse_interval("interval"), "network_region": norm_region("network_region")},
        {"demand_mw": F.col("demand"), "demand_gross_mw": F.col("demand_gross")},
        DEMAND_COLUMNS,
    )
