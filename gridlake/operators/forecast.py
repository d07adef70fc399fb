"""Next-day hourly demand forecast per region, and its daytime minimum.

A linear model (Spark ML, trained on the executors) predicts hourly
operational demand as a difference from an earlier reading, in units of the
region's mean demand, so one model serves regions of any size and demand may
be zero or negative. The earlier reading is the one a day before, else the one
a week before, else the region's mean for that hour. Other inputs are the
week-ago difference, the market-wide temperature at that hour, installed rooftop capacity, and the
hour of day, day of week and region. Lags are equi-joins on the shifted
instant, so no window runs over the hourly fact rows. For the day after the
data ends, the temperature input is the same hour of the last day
(persistence), since no weather forecast is given.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import market_time

HOUR_US = 3_600_000_000
# Inputs that may be missing (gaps, stations not reporting); filled with their training mean.
IMPUTED = ["week_change", "temperature_c", "capacity_mw"]


def market_temperature(clean_weather: DataFrame) -> DataFrame:
    """Mean temperature over all reporting stations per hour."""
    return clean_weather.groupBy("observed_at").agg(F.avg("temperature_c").alias("temperature_c"))


def market_capacity(capacity: DataFrame) -> DataFrame:
    """Installed solar capacity (MW) summed over postcodes, per month, cumulative."""
    monthly = capacity.where(F.col("technology") == "solar").groupBy("install_month").agg(
        F.sum(F.coalesce("capacity_kw", F.lit(0.0))).alias("_kw")
    )
    run = Window.orderBy("install_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per month of the installation record: a small, calendar-bounded table.
    return monthly.select(F.col("install_month").alias("month"), (F.sum("_kw").over(run) / 1000).alias("capacity_mw"))


def _shift(df: DataFrame, hours: int, name: str) -> DataFrame:
    us = F.unix_micros("interval_start") + F.lit(hours * HOUR_US)
    return df.select("network_region", F.timestamp_micros(us).alias("interval_start"), F.col("demand_mw").alias(name))


def feature_rows(latest_d: DataFrame, temperature: DataFrame, capacity_mw: DataFrame) -> DataFrame:
    """Hourly demand rows with their lag, weather, capacity and calendar inputs."""
    d = latest_d.where(F.col("demand_mw").isNotNull()).select(
        "network_region", "interval_start", "market_date", "market_hour", "demand_mw"
    )
    f = d.join(_shift(d, 24, "lag24"), ["network_region", "interval_start"], "left").join(
        _shift(d, 168, "lag168"), ["network_region", "interval_start"], "left"
    ).join(temperature.withColumnRenamed("observed_at", "interval_start"), "interval_start", "left")
    f = f.withColumn("month", F.trunc("market_date", "month")).join(capacity_mw, "month", "left")
    return _with_changes(f.withColumn("dow", F.dayofweek("market_date").cast("double")).withColumn(
        "hour", F.col("market_hour").cast("double")
    ), d)


def _with_changes(df: DataFrame, demand: DataFrame) -> DataFrame:
    """Scale-free inputs and label: changes from an earlier reading, over the region's mean demand."""
    usual = demand.groupBy("network_region", "market_hour").agg(F.avg("demand_mw").alias("_usual"))
    size = demand.groupBy("network_region").agg(F.avg(F.abs("demand_mw")).alias("_size"))
    out = df.join(usual, ["network_region", "market_hour"], "left").join(size, "network_region", "left")
    scale = F.when(F.col("_size") > 0, F.col("_size")).otherwise(1.0)
    base = F.coalesce("lag24", "lag168", "_usual", F.col("_size"))
    out = out.withColumn("scale", scale).withColumn("base", base).withColumn("week_change", (F.col("lag168") - F.col("base")) / scale)
    if "demand_mw" in df.columns:
        out = out.withColumn("change", (F.col("demand_mw") - F.col("base")) / scale)
    return out.drop("_usual", "_size")


def _pipeline() -> Pipeline:
    imp = Imputer(inputCols=IMPUTED, outputCols=[f"{c}_in" for c in IMPUTED], strategy="mean")
    idx = StringIndexer(inputCol="network_region", outputCol="_region_ix", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["_region_ix", "hour", "dow"], outputCols=["_region_v", "_hour_v", "_dow_v"],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[*[f"{c}_in" for c in IMPUTED], "_region_v", "_hour_v", "_dow_v"],
                          outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="change", regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[imp, idx, enc, asm, lr])


def _complete(df: DataFrame) -> DataFrame:
    """Inputs as the model takes them; missing ones are imputed, so every row is scored."""
    return df.withColumns({c: F.col(c).cast("double") for c in IMPUTED})


def fit(features: DataFrame):
    """Fit the model on every row with a reading."""
    return _pipeline().fit(_complete(features).where(F.col("change").isNotNull()))


def _predict(model, rows: DataFrame) -> DataFrame:
    return model.transform(_complete(rows)).withColumn("prediction", F.col("base") + F.col("prediction") * F.col("scale"))


def next_day_inputs(latest_d: DataFrame, temperature: DataFrame, capacity_mw: DataFrame) -> DataFrame:
    """Inputs for all 24 hours of the market day after each region's last reading."""
    d = latest_d.where(F.col("demand_mw").isNotNull()).select(
        "network_region", "interval_start", "market_date", "market_hour", "demand_mw"
    )
    last = d.groupBy("network_region").agg(F.max(F.struct("interval_start", "market_hour")).alias("_last"))
    midnight = F.unix_micros(F.date_trunc("hour", "_last.interval_start")) + (24 - F.col("_last.market_hour")) * F.lit(HOUR_US)
    hours = last.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(23)))).select(
        "network_region", F.timestamp_micros(midnight + F.col("_k") * F.lit(HOUR_US)).alias("interval_start")
    )
    key = ["network_region", "interval_start"]
    yesterday = temperature.select(
        F.timestamp_micros(F.unix_micros("observed_at") + F.lit(24 * HOUR_US)).alias("interval_start"), "temperature_c"
    )
    t = hours.join(_shift(d, 24, "lag24"), key, "left").join(_shift(d, 168, "lag168"), key, "left").join(yesterday, "interval_start", "left")
    mt = market_time("interval_start")
    t = t.withColumn("market_date", F.to_date(mt)).withColumn("market_hour", F.hour(mt).cast("int"))
    # Capacity of the target month, as in training.
    t = t.withColumn("month", F.trunc("market_date", "month")).join(capacity_mw, "month", "left")
    return _with_changes(t.withColumn("dow", F.dayofweek("market_date").cast("double")).withColumn(
        "hour", F.col("market_hour").cast("double")), d)


def forecast_next_day(model, inputs: DataFrame, day_hours: tuple[int, int] = (10, 15)) -> DataFrame:
    """Hourly forecasts with each region's forecast daytime minimum and its hour."""
    lo, hi = day_hours
    pred = _predict(model, inputs).select(
        "network_region", "market_date", "market_hour", "interval_start", F.col("prediction").alias("forecast_demand_mw")
    )
    day = pred.where(F.col("market_hour").between(lo, hi)).groupBy("network_region", "market_date").agg(
        F.min(F.struct("forecast_demand_mw", "market_hour")).alias("_m")
    )
    return pred.join(day, ["network_region", "market_date"], "left").select(
        "network_region", "market_date", "market_hour", "interval_start", "forecast_demand_mw",
        F.col("_m.forecast_demand_mw").alias("daytime_min_mw"), F.col("_m.market_hour").alias("daytime_min_hour"),
    )


def backtest(features: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Held-out accuracy: fit before the last ``holdout_days`` days, score them against persistence."""
    last = features.agg(F.max("market_date")).first()[0]
    cut = F.date_sub(F.lit(last), holdout_days - 1)
    train = features.where(F.col("market_date") < cut)
    test = features.where((F.col("market_date") >= cut) & F.col("demand_mw").isNotNull())
    model = fit(train)
    scored = _predict(model, test)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prediction") - F.col("demand_mw"))).alias("model_mae"),
        F.avg(F.abs(F.col("base") - F.col("demand_mw"))).alias("persistence_mae"),
    )
