"""Reference SQL (DuckDB dialect) for the series jobs in :mod:`gridlake.plans.series`.

Each constant restates what one job returns, written independently of the
Spark code as plain SQL over the stored tables registered as views under
their own names. Tests run both and compare. DuckDB must run with
``TimeZone = 'UTC'``.
"""

# Interval text -> instant, per the cleaning rule (null when bad).
_INSTANT = """CASE WHEN coalesce(regexp_full_match(trim(interval),
      '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})?'), false)
  THEN try_strptime(CASE WHEN regexp_matches(trim(interval), '(Z|[+-]\\d{2}:\\d{2})$')
                         THEN replace(trim(interval), 'Z', '+00:00')
                         ELSE trim(interval) || '+10:00' END, '%Y-%m-%dT%H:%M:%S%z') END"""

_CLEAN_CTES = f"""
cp_raw AS (SELECT *, {_INSTANT} AS interval_start FROM fueltech_power),
clean_power AS (
  SELECT interval_start,
         (interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS market_time,
         CAST((interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS DATE) AS market_date,
         CAST(hour((interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) AS INTEGER) AS market_hour,
         upper(trim(network_region)) AS network_region, lower(trim(fueltech)) AS fueltech,
         power AS power_mw, source_file, line_no, landed_at
  FROM cp_raw
  WHERE interval_start IS NOT NULL AND coalesce(trim(network_region), '') <> ''
    AND coalesce(trim(fueltech), '') <> ''),
cd_raw AS (SELECT *, {_INSTANT} AS interval_start FROM region_demand),
clean_demand AS (
  SELECT interval_start,
         (interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS market_time,
         CAST((interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS DATE) AS market_date,
         CAST(hour((interval_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) AS INTEGER) AS market_hour,
         upper(trim(network_region)) AS network_region,
         demand AS demand_mw, demand_gross AS demand_gross_mw, source_file, line_no, landed_at
  FROM cd_raw
  WHERE interval_start IS NOT NULL AND coalesce(trim(network_region), '') <> ''),
latest_power AS (
  SELECT * FROM clean_power
  QUALIFY row_number() OVER (PARTITION BY interval_start, network_region, fueltech
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
latest_demand AS (
  SELECT * FROM clean_demand
  QUALIFY row_number() OVER (PARTITION BY interval_start, network_region
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
daily_min AS (
  SELECT network_region, market_date, market_hour, demand_mw, demand_gross_mw,
         demand_gross_mw - demand_mw AS suppression_mw,
         CASE WHEN demand_gross_mw <> 0 THEN (demand_gross_mw - demand_mw) / demand_gross_mw END
           AS suppression_share,
         interval_start
  FROM latest_demand
  WHERE market_hour BETWEEN 10 AND 15 AND demand_mw IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY network_region, market_date
                             ORDER BY demand_mw, market_hour) = 1)
"""

WITH_CLEAN = "WITH " + _CLEAN_CTES.strip()

CLEAN_POWER_SQL = WITH_CLEAN + "\nSELECT * FROM clean_power"
CLEAN_DEMAND_SQL = WITH_CLEAN + "\nSELECT * FROM clean_demand"
LATEST_POWER_SQL = WITH_CLEAN + "\nSELECT * FROM latest_power"
LATEST_DEMAND_SQL = WITH_CLEAN + "\nSELECT * FROM latest_demand"

DEMAND_REVISION_HISTORY_SQL = WITH_CLEAN + """,
shown AS (
  SELECT interval_start, network_region, landed_at, demand_mw, demand_gross_mw FROM clean_demand
  QUALIFY row_number() OVER (PARTITION BY interval_start, network_region, landed_at ORDER BY source_file DESC, line_no DESC) = 1),
marked AS (
  SELECT *, row_number() OVER k = 1 OR demand_mw IS DISTINCT FROM lag(demand_mw) OVER k
         OR demand_gross_mw IS DISTINCT FROM lag(demand_gross_mw) OVER k AS starts
  FROM shown WINDOW k AS (PARTITION BY interval_start, network_region ORDER BY landed_at))
SELECT interval_start, network_region, row_number() OVER k AS version, landed_at AS valid_from,
       lead(landed_at) OVER k AS valid_to, demand_mw, demand_gross_mw
FROM marked WHERE starts WINDOW k AS (PARTITION BY interval_start, network_region ORDER BY landed_at)"""

BAD_KEY_ROWS_SQL = WITH_CLEAN + """
SELECT 'fueltech_power' AS table_name,
       CASE WHEN interval_start IS NULL THEN 'bad_interval' ELSE 'bad_key' END AS reason,
       interval, network_region, fueltech, source_file, line_no
FROM cp_raw
WHERE interval_start IS NULL OR coalesce(trim(network_region), '') = '' OR coalesce(trim(fueltech), '') = ''
UNION ALL
SELECT 'region_demand', CASE WHEN interval_start IS NULL THEN 'bad_interval' ELSE 'bad_key' END,
       interval, network_region, NULL, source_file, line_no
FROM cd_raw
WHERE interval_start IS NULL OR coalesce(trim(network_region), '') = ''"""

DAILY_MINIMUM_DEMAND_SQL = WITH_CLEAN + """
SELECT network_region, market_date, market_hour, demand_mw, demand_gross_mw, suppression_mw,
       suppression_share
FROM daily_min"""

MINIMUM_DEMAND_TOP_DAYS_SQL = WITH_CLEAN + """
SELECT * FROM (
  SELECT network_region,
         CAST(row_number() OVER (PARTITION BY network_region ORDER BY demand_mw, market_date) AS INTEGER) AS rank,
         market_date, market_hour, demand_mw, demand_gross_mw, suppression_mw, suppression_share
  FROM daily_min) WHERE rank <= 10"""

RECORD_LOW_DEMAND_SQL = WITH_CLEAN + """
SELECT network_region, market_date, market_hour, demand_mw, previous_record_mw FROM (
  SELECT *, min(demand_mw) OVER (PARTITION BY network_region ORDER BY market_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record_mw
  FROM daily_min)
WHERE previous_record_mw IS NULL OR demand_mw < previous_record_mw"""

SOLAR_SUPPRESSION_SQL = WITH_CLEAN + """
SELECT interval_start, network_region, market_date, market_hour, demand_mw, demand_gross_mw,
       demand_gross_mw - demand_mw AS suppression_mw,
       CASE WHEN demand_gross_mw <> 0 THEN (demand_gross_mw - demand_mw) / demand_gross_mw END
         AS suppression_share
FROM latest_demand"""

GOLD_REGION_DAILY_SQL = WITH_CLEAN + """,
d AS (SELECT network_region, market_date, count(demand_mw) AS demand_hours, min(demand_mw) AS min_demand_mw,
             max(demand_mw) AS max_demand_mw, avg(demand_mw) AS mean_demand_mw,
             max(demand_gross_mw - demand_mw) AS max_suppression_mw
      FROM latest_demand GROUP BY ALL),
r AS (SELECT network_region, market_date, sum(power_mw) AS rooftop_mwh FROM latest_power
      WHERE fueltech = 'solar_rooftop' GROUP BY ALL)
SELECT d.*, r.rooftop_mwh FROM d LEFT JOIN r USING (network_region, market_date)"""

LOW_DEMAND_HOURS_SQL = WITH_CLEAN + """,
t AS (SELECT network_region, 0.6 * avg(demand_mw) AS threshold_mw FROM latest_demand GROUP BY ALL)
SELECT l.network_region, date_trunc('month', market_date)::DATE AS month, count(demand_mw) AS hours,
       count(*) FILTER (WHERE demand_mw < threshold_mw) AS low_hours, any_value(threshold_mw) AS threshold_mw
FROM latest_demand l JOIN t USING (network_region) GROUP BY 1, 2"""

EVENING_RAMP_SQL = WITH_CLEAN + """,
p AS (SELECT network_region, market_date, demand_mw AS evening_peak_mw, market_hour AS peak_hour
      FROM latest_demand WHERE market_hour BETWEEN 16 AND 21 AND demand_mw IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY network_region, market_date
                                 ORDER BY demand_mw DESC, market_hour) = 1)
SELECT m.network_region, m.market_date, m.demand_mw AS min_demand_mw, p.evening_peak_mw, p.peak_hour,
       p.evening_peak_mw - m.demand_mw AS ramp_mw
FROM daily_min m LEFT JOIN p USING (network_region, market_date)"""

POWER_DEMAND_JOIN_SQL = WITH_CLEAN + """,
p AS (SELECT interval_start, network_region,
             sum(power_mw) FILTER (WHERE fueltech = 'solar_rooftop') AS rooftop_mw,
             sum(power_mw) AS generation_mw
      FROM latest_power GROUP BY ALL)
SELECT d.interval_start, d.network_region, market_date, market_hour, demand_mw, demand_gross_mw,
       rooftop_mw, generation_mw
FROM latest_demand d LEFT JOIN p USING (interval_start, network_region)"""

NET_IMPORT_ESTIMATE_SQL = WITH_CLEAN + """,
p AS (SELECT interval_start, network_region,
             sum(power_mw) FILTER (WHERE fueltech <> 'solar_rooftop') AS scheduled_mw
      FROM latest_power GROUP BY ALL)
SELECT d.interval_start, d.network_region, demand_mw, scheduled_mw, demand_mw - scheduled_mw AS net_import_mw
FROM latest_demand d LEFT JOIN p USING (interval_start, network_region)"""

FUELTECH_ROLLUP_SQL = WITH_CLEAN + """
SELECT interval_start, network_region, split_part(fueltech, '_', 1) AS fueltech_group,
       min(market_date) AS market_date, min(market_hour) AS market_hour,
       sum(power_mw) AS power_mw, count(*) AS members
FROM latest_power GROUP BY 1, 2, 3"""

GENERATION_MIX_SQL = WITH_CLEAN + """,
e AS (SELECT network_region, date_trunc('month', market_date)::DATE AS month, fueltech,
             sum(CASE WHEN power_mw IS NOT NULL THEN greatest(power_mw, 0) END) AS energy_mwh
      FROM latest_power GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(energy_mwh) OVER (PARTITION BY network_region, month) <> 0
               THEN energy_mwh / sum(energy_mwh) OVER (PARTITION BY network_region, month) END AS share
FROM e"""

ROOFTOP_SHARE_DAILY_SQL = WITH_CLEAN + """
SELECT *, CASE WHEN generation_mwh <> 0 THEN rooftop_mwh / generation_mwh END AS rooftop_share FROM (
  SELECT network_region, market_date,
         sum(power_mw) FILTER (WHERE fueltech = 'solar_rooftop') AS rooftop_mwh,
         sum(CASE WHEN power_mw IS NOT NULL THEN greatest(power_mw, 0) END) AS generation_mwh
  FROM latest_power GROUP BY 1, 2)"""

MONTHLY_ENERGY_SQL = WITH_CLEAN + """
SELECT network_region, fueltech, date_trunc('month', market_date)::DATE AS month,
       sum(power_mw) AS energy_mwh, count(power_mw) AS hours
FROM latest_power GROUP BY 1, 2, 3"""

ROOFTOP_PEAK_HOUR_SQL = WITH_CLEAN + """,
r AS (SELECT network_region, date_trunc('month', market_date)::DATE AS month, market_hour, market_date, power_mw
      FROM latest_power WHERE fueltech = 'solar_rooftop' AND power_mw IS NOT NULL),
h AS (SELECT network_region, month, market_hour, avg(power_mw) AS mean_mw FROM r GROUP BY 1, 2, 3),
pk AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY network_region, month
                                                  ORDER BY mean_mw DESC, market_hour) = 1),
dd AS (SELECT network_region, month, count(DISTINCT market_date) AS days FROM r GROUP BY 1, 2)
SELECT pk.network_region, pk.month, pk.market_hour AS peak_hour, pk.mean_mw AS peak_mean_mw, dd.days
FROM pk JOIN dd USING (network_region, month)"""

SERIES_INVENTORY_SQL = WITH_CLEAN + """
SELECT network_region, fueltech, min(interval_start) AS first_interval, max(interval_start) AS last_interval,
       count(*) AS hours, count(*) FILTER (WHERE power_mw IS NULL) AS null_hours,
       min(power_mw) AS min_power_mw, max(power_mw) AS max_power_mw
FROM latest_power GROUP BY 1, 2"""

SERIES_GAPS_SQL = WITH_CLEAN + """,
h AS (SELECT network_region, fueltech, epoch_us(interval_start) AS us FROM latest_power
      WHERE epoch_us(interval_start) % 3600000000 = 0),
n AS (SELECT *, lead(us) OVER (PARTITION BY network_region, fueltech ORDER BY us) AS next_us FROM h)
SELECT network_region, fueltech, make_timestamptz(us + 3600000000) AS gap_start,
       make_timestamptz(next_us - 3600000000) AS gap_end,
       CAST((next_us - us) / 3600000000 - 1 AS BIGINT) AS missing_hours
FROM n WHERE next_us - us > 3600000000"""

DUPLICATE_KEY_REPORT_SQL = WITH_CLEAN + """
SELECT *, distinct_values > 1 OR (has_null AND distinct_values = 1) AS conflicting FROM (
  SELECT interval_start, network_region, fueltech, count(*) AS rows, count(DISTINCT source_file) AS files,
         count(DISTINCT power_mw) AS distinct_values, bool_or(power_mw IS NULL) AS has_null
  FROM clean_power GROUP BY 1, 2, 3 HAVING count(*) > 1)"""

REGION_DAY_COMPLETENESS_SQL = WITH_CLEAN + """,
d AS (SELECT network_region, market_date, count(DISTINCT market_hour) AS dh FROM latest_demand GROUP BY 1, 2),
p AS (SELECT network_region, market_date, count(DISTINCT market_hour) AS ph FROM latest_power GROUP BY 1, 2)
SELECT network_region, market_date, CAST(coalesce(dh, 0) AS INTEGER) AS demand_hours,
       CAST(coalesce(ph, 0) AS INTEGER) AS power_hours, coalesce(dh, 0) = 24 AND coalesce(ph, 0) = 24 AS complete
FROM d FULL OUTER JOIN p USING (network_region, market_date)"""

LATE_ARRIVALS_SQL = WITH_CLEAN + """
SELECT *, lag_hours > 168 AS late FROM (
  SELECT source_file, count(*) AS rows, max(landed_at) AS landed_at, max(interval_start) AS latest_interval,
         (epoch_us(max(landed_at)) - epoch_us(max(interval_start))) / 3600000000.0 AS lag_hours
  FROM cp_raw GROUP BY 1)"""

FLATTEN_SERIES_SQL = """
WITH m AS (SELECT response_id, dataset, unnest(data) AS m, generate_subscripts(data, 1) - 1 AS metric_pos
           FROM api_responses),
r AS (SELECT response_id, dataset, m.metric AS metric, metric_pos, unnest(m.results) AS r,
             generate_subscripts(m.results, 1) - 1 AS result_pos FROM m)
SELECT response_id, dataset, metric, CAST(metric_pos AS INTEGER) AS metric_pos, r.name AS result_name,
       CAST(result_pos AS INTEGER) AS result_pos, CAST(point_pos AS INTEGER) AS point_pos,
       p.timestamp AS point_time, p.value AS value
FROM (SELECT *, unnest(r.data) AS p, generate_subscripts(r.data, 1) - 1 AS point_pos FROM r)"""

SERIES_NAME_REJECTS_SQL = """
WITH m AS (SELECT response_id, dataset, unnest(data) AS m, generate_subscripts(data, 1) - 1 AS metric_pos
           FROM api_responses),
r AS (SELECT response_id, dataset, m.metric AS metric, metric_pos, unnest(m.results) AS r,
             generate_subscripts(m.results, 1) - 1 AS result_pos FROM m)
SELECT response_id, dataset, metric, CAST(metric_pos AS INTEGER) AS metric_pos,
       CAST(result_pos AS INTEGER) AS result_pos, r.name AS result_name,
       CAST(coalesce(len(r.data), 0) AS BIGINT) AS points
FROM r
WHERE NOT coalesce(starts_with(r.name, metric || '_') AND (dataset <> 'power' OR contains(r.name, '|')), false)"""

_ACCEPTED_POINTS = """
WITH m AS (SELECT response_id, dataset, unnest(data) AS m, generate_subscripts(data, 1) - 1 AS metric_pos
           FROM api_responses),
r AS (SELECT response_id, dataset, m.metric AS metric, metric_pos, unnest(m.results) AS r,
             generate_subscripts(m.results, 1) - 1 AS result_pos FROM m),
a AS (SELECT * FROM r
      WHERE coalesce(starts_with(r.name, metric || '_') AND (dataset <> 'power' OR contains(r.name, '|')), false)),
pts AS (SELECT response_id, dataset, metric, metric_pos, result_pos, r.name AS result_name,
               substr(r.name, length(metric) + 2) AS rest,
               unnest(r.data) AS p, generate_subscripts(r.data, 1) - 1 AS point_pos FROM a)"""

DECODE_POWER_SQL = _ACCEPTED_POINTS + """
SELECT response_id, p.timestamp AS interval, split_part(rest, '|', 1) AS network_region,
       substr(rest, strpos(rest, '|') + 1) AS fueltech, p.value AS power
FROM pts WHERE dataset = 'power'"""

DECODE_DEMAND_SQL = _ACCEPTED_POINTS + """
SELECT response_id, CAST(metric_pos AS INTEGER) AS metric_pos, CAST(result_pos AS INTEGER) AS result_pos,
       CAST(point_pos AS INTEGER) AS point_pos, p.timestamp AS interval, rest AS network_region, metric,
       p.value AS value
FROM pts WHERE dataset = 'demand'"""

PIVOT_DEMAND_SQL = _ACCEPTED_POINTS + """,
dd AS (SELECT response_id, metric_pos, result_pos, point_pos, p.timestamp AS interval, rest AS network_region,
              metric, p.value AS value FROM pts WHERE dataset = 'demand' AND metric IN ('demand', 'demand_gross'))
SELECT response_id, interval, network_region,
       arg_max_null(value, [metric_pos, result_pos, point_pos]) FILTER (WHERE metric = 'demand') AS demand,
       arg_max_null(value, [metric_pos, result_pos, point_pos]) FILTER (WHERE metric = 'demand_gross') AS demand_gross
FROM dd GROUP BY 1, 2, 3"""

TRAILING_WINDOW_SQL = """
SELECT response_id,
       date_trunc('hour', (requested_at AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) - INTERVAL 7 DAY AS window_start,
       date_trunc('hour', (requested_at AT TIME ZONE 'UTC') + INTERVAL 10 HOUR) AS window_end
FROM api_responses"""

_CHUNKS = """
WITH v AS (SELECT * FROM backfill_requests
           WHERE range_end IS NOT NULL AND max_days IS NOT NULL AND max_days > 0 AND range_start < range_end),
c AS (SELECT request_id, network_code, k,
             range_start + to_days(CAST(k * max_days AS INTEGER)) AS chunk_start,
             least(range_start + to_days(CAST((k + 1) * max_days AS INTEGER)), range_end) AS chunk_end
      FROM v, range(0, 100000) t(k)
      WHERE range_start + to_days(CAST(k * max_days AS INTEGER)) < range_end),
chunks AS (SELECT request_id, network_code, CAST(k + 1 AS INTEGER) AS chunk_index, chunk_start, chunk_end,
                  'power_' || strftime(chunk_start, '%Y%m%d') || '_' || strftime(chunk_end, '%Y%m%d') || '.csv'
                    AS power_file,
                  'demand_' || strftime(chunk_start, '%Y%m%d') || '_' || strftime(chunk_end, '%Y%m%d') || '.csv'
                    AS demand_file
           FROM c)"""

CHUNK_RANGES_SQL = _CHUNKS + """
SELECT request_id, chunk_index, chunk_start, chunk_end, power_file, demand_file FROM chunks"""

PENDING_CHUNKS_SQL = _CHUNKS + """,
m AS (SELECT *,
        EXISTS (SELECT 1 FROM landing_listing l
                WHERE l.path = '/data/landing/backfill/' || lower(network_code) || '/' || power_file) AS power_listed,
        EXISTS (SELECT 1 FROM landing_listing l
                WHERE l.path = '/data/landing/backfill/' || lower(network_code) || '/' || demand_file) AS demand_listed
      FROM chunks)
SELECT request_id, chunk_index, chunk_start, chunk_end, power_listed, demand_listed
FROM m WHERE NOT (power_listed AND demand_listed)"""

RECONCILE_LOAD_SQL = """
WITH listed AS (SELECT path, size_bytes FROM landing_listing WHERE ends_with(path, '.csv')),
st AS (SELECT 'power' AS ds, regexp_replace(source_file, '^file:', '') AS path, count(*) AS loaded_rows,
              count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line FROM fueltech_power GROUP BY 1, 2
       UNION ALL
       SELECT 'demand', regexp_replace(source_file, '^file:', ''), count(*), count(DISTINCT line_no), max(line_no)
       FROM region_demand GROUP BY 1, 2),
paths AS (SELECT path FROM listed UNION SELECT path FROM st),
p AS (SELECT path, CASE WHEN starts_with(split_part(path, '/', -1), 'power_') THEN 'power'
                        WHEN starts_with(split_part(path, '/', -1), 'demand_') THEN 'demand' END AS dataset
      FROM paths),
j AS (SELECT p.path, p.dataset, l.path IS NOT NULL AS listed, l.size_bytes,
             coalesce(st.loaded_rows, 0) AS loaded_rows, coalesce(st.distinct_lines, 0) AS distinct_lines,
             st.max_line
      FROM p LEFT JOIN listed l ON l.path = p.path LEFT JOIN st ON st.path = p.path AND st.ds = p.dataset)
SELECT *, CASE WHEN NOT listed THEN 'not_listed' WHEN loaded_rows = 0 THEN 'not_loaded'
               WHEN loaded_rows > distinct_lines THEN 'duplicate_rows'
               WHEN distinct_lines < max_line - 1 THEN 'missing_rows' ELSE 'ok' END AS status
FROM j"""
