"""Small-scale installation capacity by postcode, dwelling and market region.

Installation files are published more than once; a later publication restates
earlier months, and the newest months of any publication undercount. Capacity
is taken from the latest publication per (postcode, technology, month) and the
last twelve months before the newest publication are flagged provisional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators import spatial


def normalise_postcode(c):
    """Trim, drop a trailing ``.0`` and left-pad shorter codes with zeros to four characters."""
    t = F.regexp_replace(F.trim(c), r"\.0$", "")
    return F.when(F.length(t) < 4, F.lpad(t, 4, "0")).otherwise(t)


def postcode_capacity(installs: DataFrame) -> DataFrame:
    """Monthly and cumulative capacity per postcode and technology from the latest publication."""
    raw = installs.distinct()
    p = raw.withColumn("postcode", normalise_postcode(F.col("postcode"))).where(F.col("postcode").isNotNull())
    key = ["postcode", "technology", "install_month"]
    latest_pub = F.max("published_on").over(Window.partitionBy(*key))
    p = p.withColumn("_latest", latest_pub).where(F.col("published_on") == F.col("_latest"))
    g = p.groupBy(*key).agg(
        F.sum("installations").alias("installations"), F.sum("capacity_kw").alias("capacity_kw")
    )
    run = Window.partitionBy("postcode", "technology").orderBy("install_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("cumulative_kw", F.sum(F.coalesce(F.col("capacity_kw"), F.lit(0.0))).over(run))
    # One scalar for the whole input: the month of the newest publication.
    as_of = F.lit(installs.agg(F.trunc(F.max("published_on"), "month")).first()[0])
    prov = (F.col("install_month") > F.add_months(as_of, -12)) & (F.col("install_month") <= as_of)
    return g.select(*key, "installations", "capacity_kw", "cumulative_kw", prov.alias("provisional"))


def solar_totals(capacity: DataFrame) -> DataFrame:
    """Each postcode's solar cumulative_kw at its greatest install_month, as ``total_kw``."""
    s = capacity.where(F.col("technology") == "solar")
    best = s.groupBy("postcode").agg(F.max(F.struct("install_month", "cumulative_kw")).alias("_b"))
    return best.select("postcode", F.col("_b.cumulative_kw").alias("total_kw"))


def install_revisions(installs: DataFrame) -> DataFrame:
    """How much each publication changed the capacity that the one before gave for the same month.

    One row per technology, install month and publication after the month's first. ``growth`` is the new total over
    the old one, and ``lag_months`` how old the month was when the old one came out. Repeated rows count once.
    """
    month = ["technology", "install_month"]
    totals = installs.distinct().groupBy(*month, "published_on").agg(F.sum("capacity_kw").alias("total_kw"))
    in_order = Window.partitionBy(*month).orderBy("published_on")
    before = totals.withColumns({f"previous_{c}": F.lag(c).over(in_order) for c in ("published_on", "total_kw")})
    months = lambda c: F.year(c) * 12 + F.month(c)
    return before.where(F.col("previous_published_on").isNotNull()).select(
        *month, "published_on", "previous_published_on", F.col("previous_total_kw").alias("previous_kw"), "total_kw",
        F.when(F.col("previous_total_kw") != 0, F.col("total_kw") / F.col("previous_total_kw")).alias("growth"),
        (months("previous_published_on") - months("install_month")).alias("lag_months"),
    )


def capacity_per_dwelling(capacity: DataFrame, blocks: DataFrame) -> DataFrame:
    """Installed solar per dwelling for each postcode."""
    totals = solar_totals(capacity).withColumnRenamed("total_kw", "solar_kw")
    dw = blocks.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.sum("dwellings").alias("dwellings")
    )
    j = totals.join(dw, "postcode", "left")
    return j.select(
        "postcode", "solar_kw", "dwellings",
        F.when(F.col("dwellings") != 0, F.col("solar_kw") / F.col("dwellings")).alias("kw_per_dwelling"),
    )


def region_capacity_monthly(capacity: DataFrame, weights: DataFrame, cell_region: DataFrame) -> DataFrame:
    """Cumulative solar capacity allocated to regions for every month of the installation record.

    Allocation is linear in a postcode's total, so each postcode's share of
    weight per region is computed once and monthly capacity *increments* are
    allocated and summed; a running sum over months (a window over one
    region's months only) gives the cumulative capacity.
    """
    sums = weights.groupBy("postcode").agg(F.sum("weight").alias("_ws"))
    shares = (
        weights.join(cell_region, ["cell_q", "cell_r"], "left")
        .groupBy("postcode", "network_region").agg(F.sum("weight").alias("_w"))
        .join(sums, "postcode")
        .select("postcode", "network_region", (F.col("_w") / F.col("_ws")).alias("_share"))
    )
    solar = capacity.where(F.col("technology") == "solar").select(
        "postcode", F.col("install_month").alias("month"), F.coalesce("capacity_kw", F.lit(0.0)).alias("_kw")
    )
    inc = solar.join(shares, "postcode").groupBy("network_region", "month").agg(
        F.sum(F.col("_kw") * F.col("_share")).alias("_inc")
    )
    # The record goes on for as long as anything was installed, batteries included.
    last_month = capacity.agg(F.max("install_month")).first()[0]
    if last_month is None:
        return inc.select("network_region", "month", F.col("_inc").alias("capacity_kw")).limit(0)
    first = inc.groupBy("network_region").agg(F.min("month").alias("_first"))
    grid = first.select(
        "network_region", F.explode(F.sequence("_first", F.lit(last_month), F.expr("interval 1 month"))).alias("month")
    )
    # Months without new capacity come in as zero rows. A join would lose capacity outside every region.
    months = grid.withColumn("_inc", F.lit(0.0))
    filled = inc.unionByName(months).groupBy("network_region", "month").agg(F.sum("_inc").alias("_inc"))
    run = Window.partitionBy("network_region").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "network_region", "month", F.sum(F.coalesce("_inc", F.lit(0.0))).over(run).alias("capacity_kw")
    )


def rooftop_capacity_factor(latest_p: DataFrame, region_monthly: DataFrame) -> DataFrame:
    """Measured rooftop energy over allocated installed capacity, per region and month."""
    r = latest_p.where(F.col("fueltech") == "solar_rooftop").withColumn("month", F.trunc("market_date", "month"))
    e = r.groupBy("network_region", "month").agg(F.sum("power_mw").alias("rooftop_mwh"))
    cap = region_monthly.select("network_region", "month", (F.col("capacity_kw") / 1000).alias("capacity_mw"))
    j = e.join(cap, ["network_region", "month"])
    hours = (F.dayofmonth(F.last_day("month")) * 24).cast("int")
    return j.select(
        "network_region", "month", "rooftop_mwh", "capacity_mw", hours.alias("hours"),
    ).withColumn(
        "capacity_factor",
        F.when(F.col("capacity_mw") != 0, F.col("rooftop_mwh") / (F.col("capacity_mw") * F.col("hours"))),
    )


def interpolated_capacity(capacity: DataFrame, areas: DataFrame, blocks: DataFrame) -> DataFrame:
    """Postcode solar totals spread over dwelling-weighted cells (conserving each total)."""
    cells = spatial.postcode_cells(areas)
    weights = spatial.cell_weights(cells, blocks)
    return spatial.areal_interpolate(solar_totals(capacity), weights)


def suppression_per_capacity(suppression_rows: DataFrame, region_monthly: DataFrame,
                             hours: tuple[int, int] = (10, 15)) -> DataFrame:
    """Mean daytime rooftop suppression per MW of allocated installed capacity, by region and month.

    ``suppression_rows`` are hourly rows with ``suppression_mw``; ``region_monthly``
    is cumulative allocated capacity (kW) by region and month.
    """
    lo, hi = hours
    day = suppression_rows.where(F.col("market_hour").between(lo, hi) & F.col("suppression_mw").isNotNull())
    m = day.groupBy("network_region", F.trunc("market_date", "month").alias("month")).agg(
        F.avg("suppression_mw").alias("mean_daytime_suppression_mw"), F.count(F.lit(1)).alias("hours")
    )
    cap = region_monthly.select("network_region", "month", (F.col("capacity_kw") / 1000).alias("capacity_mw"))
    j = m.join(cap, ["network_region", "month"])
    return j.withColumn(
        "suppression_per_mw",
        F.when(F.col("capacity_mw") != 0, F.col("mean_daytime_suppression_mw") / F.col("capacity_mw")),
    ).select("network_region", "month", "hours", "mean_daytime_suppression_mw", "capacity_mw", "suppression_per_mw")
