"""Reference SQL (DuckDB dialect) for jobs in :mod:`gridlake.plans.places` and response jobs.

Independent restatements over the stored tables, registered as views under
their own names; tests compare them with the Spark jobs. DuckDB must run
with ``TimeZone = 'UTC'``.
"""

from gridlake.plans.series_sql import _ACCEPTED_POINTS, _INSTANT

_CAPACITY = """
WITH raw AS (SELECT DISTINCT * FROM postcode_installs),
norm AS (SELECT * REPLACE (lpad(regexp_replace(trim(postcode), '\\.0$', ''), 4, '0') AS postcode)
         FROM raw WHERE postcode IS NOT NULL),
latest AS (SELECT * FROM norm
           QUALIFY published_on = max(published_on) OVER (PARTITION BY postcode, technology, install_month)),
g AS (SELECT postcode, technology, install_month, sum(installations) AS installations, sum(capacity_kw) AS capacity_kw
      FROM latest GROUP BY 1, 2, 3),
as_of_month AS (SELECT date_trunc('month', max(published_on))::DATE AS as_of FROM postcode_installs),
cap AS (SELECT g.*, sum(coalesce(capacity_kw, 0)) OVER (PARTITION BY postcode, technology ORDER BY install_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_kw,
               install_month > (as_of - INTERVAL 12 MONTH) AND install_month <= as_of AS provisional
        FROM g, as_of_month)"""

POSTCODE_CAPACITY_SQL = _CAPACITY + "\nSELECT * FROM cap"

CAPACITY_PER_DWELLING_SQL = _CAPACITY + """,
tot AS (SELECT postcode, arg_max(cumulative_kw, install_month) AS solar_kw FROM cap WHERE technology = 'solar' GROUP BY 1),
dw AS (SELECT postcode, sum(dwellings) AS dwellings FROM dwelling_blocks WHERE postcode IS NOT NULL GROUP BY 1)
SELECT tot.postcode, solar_kw, dwellings, CASE WHEN dwellings <> 0 THEN solar_kw / dwellings END AS kw_per_dwelling
FROM tot LEFT JOIN dw USING (postcode)"""

INSTALL_REVISIONS_SQL = """
WITH t AS (
  SELECT technology, install_month, published_on, sum(capacity_kw) AS total_kw
  FROM (SELECT DISTINCT * FROM postcode_installs) GROUP BY ALL)
SELECT b.technology, b.install_month, b.published_on, a.published_on AS previous_published_on, a.total_kw AS previous_kw,
       b.total_kw, CASE WHEN a.total_kw <> 0 THEN b.total_kw / a.total_kw END AS growth,
       datediff('month', b.install_month, a.published_on) AS lag_months
FROM t b JOIN t a ON a.technology = b.technology AND a.install_month = b.install_month AND a.published_on =
  (SELECT max(published_on) FROM t c WHERE c.technology = b.technology AND c.install_month = b.install_month AND c.published_on < b.published_on)"""

BOUNDARY_MISMATCH_SQL = """
WITH a AS (SELECT postcode, geometry FROM postcode_areas WHERE edition = '2016'),
b AS (SELECT postcode, geometry FROM postcode_areas WHERE edition = '2021')
SELECT coalesce(a.postcode, b.postcode) AS postcode,
       CASE WHEN b.postcode IS NULL THEN 'only_2016' WHEN a.postcode IS NULL THEN 'only_2021' ELSE 'changed' END AS status
FROM a FULL OUTER JOIN b ON a.postcode = b.postcode
WHERE a.postcode IS NULL OR b.postcode IS NULL OR a.geometry IS DISTINCT FROM b.geometry"""

STATION_WEATHER_CLEAN_SQL = """
WITH o AS (SELECT * REPLACE (CASE WHEN temperature_c = -9999.0 THEN NULL ELSE temperature_c END AS temperature_c)
           FROM weather_obs),
best AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                      ORDER BY record_source = 'archive' DESC, ingested_at DESC) = 1)
SELECT station_id, observed_at,
       CAST((observed_at AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS DATE) AS market_date,
       CAST(hour((observed_at AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) AS INTEGER) AS market_hour,
       temperature_c, relative_humidity_pct, cloud_cover_pct, shortwave_wm2, record_source, ingested_at
FROM best"""

_POWER_POINTS = _ACCEPTED_POINTS + """,
pp AS (SELECT pts.response_id, r2.requested_at, r2.resolution, metric_pos, result_pos, point_pos,
              p.timestamp AS interval, split_part(rest, '|', 1) AS network_region,
              substr(rest, strpos(rest, '|') + 1) AS fueltech, p.value AS power
       FROM pts JOIN api_responses r2 USING (response_id) WHERE pts.dataset = 'power')"""

RESAMPLE_HOURLY_SQL = _POWER_POINTS + f""",
typed AS (SELECT *, {_INSTANT} AS instant FROM pp WHERE resolution = '5m')
SELECT network_region, fueltech,
       date_trunc('hour', (instant AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) AS hour_start,
       avg(power) AS power_mw, count(*) AS readings
FROM typed WHERE instant IS NOT NULL GROUP BY 1, 2, 3"""

LATEST_RESPONSE_POWER_SQL = _POWER_POINTS + f""",
typed AS (SELECT {_INSTANT} AS interval_start, upper(trim(network_region)) AS network_region,
                 lower(trim(fueltech)) AS fueltech, power, response_id, requested_at, metric_pos, result_pos, point_pos
          FROM pp WHERE resolution = '1h')
SELECT interval_start, network_region, fueltech, (interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS market_time,
       power AS power_mw, response_id, requested_at
FROM typed
WHERE interval_start IS NOT NULL AND coalesce(network_region, '') <> '' AND coalesce(fueltech, '') <> ''
QUALIFY row_number() OVER (PARTITION BY interval_start, network_region, fueltech
                           ORDER BY requested_at DESC, response_id DESC, metric_pos DESC, result_pos DESC,
                                    point_pos DESC) = 1"""

EXPECTATION_REPORT_SQL = f"""
WITH p AS (SELECT {_INSTANT} IS NOT NULL AS interval_parses,
                  coalesce(trim(network_region), '') <> '' AND coalesce(trim(fueltech), '') <> '' AS keys_present,
                  coalesce(regexp_full_match(upper(trim(network_region)), '[A-Z]+[0-9]+'), false) AS region_known,
                  power IS NOT NULL AS power_not_null FROM fueltech_power),
d AS (SELECT {_INSTANT} IS NOT NULL AS interval_parses, coalesce(trim(network_region), '') <> '' AS keys_present,
             coalesce(regexp_full_match(upper(trim(network_region)), '[A-Z]+[0-9]+'), false) AS region_known,
             demand IS NOT NULL AS demand_not_null, coalesce(demand_gross >= demand, false) AS gross_not_below_demand
      FROM region_demand)
SELECT 'fueltech_power' AS table_name, rule, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS violations,
       'warn' AS action
FROM (UNPIVOT p ON interval_parses, keys_present, region_known, power_not_null INTO NAME rule VALUE ok) GROUP BY rule
UNION ALL
SELECT 'region_demand', rule, count(*), count(*) FILTER (WHERE NOT ok), 'warn'
FROM (UNPIVOT d ON interval_parses, keys_present, region_known, demand_not_null, gross_not_below_demand
      INTO NAME rule VALUE ok) GROUP BY rule"""
