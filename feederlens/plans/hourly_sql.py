"""Reference SQL (DuckDB dialect) for the hourly plans, used by the tests.

Each constant is a full query over views named after the tables. They share
the cleaning, grid and labelling steps as common table expressions.
"""

# Clean readings, hourly means, hour axis, totals and the congestion threshold.
HOURLY_CTES = r"""
WITH norm AS (
  SELECT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter, reading_ts,
         CASE WHEN isnan(kw) THEN NULL ELSE kw END AS kw, quality, received_at
  FROM meter_readings),
clean AS (
  SELECT meter, reading_ts, kw, quality, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY meter, reading_ts
      ORDER BY received_at DESC, (quality = 'A') DESC, kw DESC NULLS LAST) AS rn FROM norm)
  WHERE rn = 1),
means AS (
  SELECT meter, date_trunc('hour', reading_ts) AS hour_ts,
         avg(coalesce(kw, 0.0)) AS value, count(*) AS n_readings
  FROM clean GROUP BY 1, 2),
bounds AS (
  SELECT min(hour_ts) AS lo, max(hour_ts) AS hi,
         date_diff('hour', min(hour_ts), max(hour_ts)) + 1 AS n,
         CAST(floor(0.7::DOUBLE * (date_diff('hour', min(hour_ts), max(hour_ts)) + 1)) AS BIGINT) AS prefix
  FROM means),
hours AS (
  SELECT CAST(date_diff('hour', b.lo, g.hour_ts) AS BIGINT) AS t, g.hour_ts
  FROM bounds b, (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM bounds) g),
meter_list AS (SELECT DISTINCT meter FROM means),
grid AS (
  SELECT m.meter, h.t, h.hour_ts, coalesce(x.value, 0.0) AS value
  FROM meter_list m CROSS JOIN hours h
  LEFT JOIN means x ON x.meter = m.meter AND x.hour_ts = h.hour_ts),
totals AS (
  SELECT h.t, h.hour_ts, coalesce(sum(x.value), 0.0) AS load_total
  FROM hours h LEFT JOIN means x ON x.hour_ts = h.hour_ts GROUP BY 1, 2),
thr AS (
  SELECT quantile_cont(load_total, 0.95) AS threshold
  FROM totals, bounds WHERE t < bounds.prefix),
labels AS (
  SELECT t, hour_ts, load_total, CAST(load_total > threshold AS TINYINT) AS label
  FROM totals, thr)
"""

RESAMPLE_HOURLY_SQL = HOURLY_CTES + "SELECT meter, hour_ts, value, n_readings FROM means"

FILL_HOUR_GAPS_SQL = HOURLY_CTES + "SELECT meter, t, hour_ts, value FROM grid"

HOURLY_TOTAL_LOAD_SQL = HOURLY_CTES + "SELECT t, hour_ts, load_total FROM totals"

CONGESTION_THRESHOLD_SQL = HOURLY_CTES + \
    "SELECT n AS n_hours, prefix AS prefix_hours, threshold FROM bounds, thr"

CONGESTION_HOURS_SQL = HOURLY_CTES + "SELECT t, hour_ts, load_total, label FROM labels"

THRESHOLD_SUMMARY_SQL = HOURLY_CTES + """
, agg AS (SELECT count(*) AS nn, sum(label) AS p FROM labels)
SELECT 95 AS percentile, threshold AS threshold_kw,
       CAST(nn - ceil(0.3::DOUBLE * nn) AS BIGINT) AS n_train_samples,
       CAST(ceil(p * (nn - ceil(0.3::DOUBLE * nn)) / nn - 0.5) AS BIGINT) AS n_congested_train,
       prefix AS threshold_calibration_samples
FROM agg, thr, bounds"""

LOAD_SUMMARY_SQL = HOURLY_CTES + """
SELECT (SELECT min(load_total) FROM labels) AS min_total,
       (SELECT max(load_total) FROM labels) AS max_total,
       (SELECT avg(load_total) FROM labels) AS mean_total,
       (SELECT min(value) FROM grid) AS min_value,
       (SELECT max(value) FROM grid) AS max_value,
       (SELECT avg(label) FROM labels) AS positive_rate,
       (SELECT count(*) FROM meter_list) AS n_meters,
       (SELECT min(hour_ts) FROM hours) AS first_hour,
       (SELECT max(hour_ts) FROM hours) AS last_hour"""

ZERO_LOAD_HOURS_SQL = HOURLY_CTES + """
SELECT t.t, t.hour_ts, (SELECT count(*) FROM means x WHERE x.hour_ts = t.hour_ts) AS n_meters_read
FROM totals t WHERE load_total = 0"""

PEAK_HOURS_TOP_K_SQL = HOURLY_CTES + """
SELECT CAST(row_number() OVER (ORDER BY load_total DESC, t) AS INTEGER) AS rank, t, hour_ts, load_total
FROM totals ORDER BY load_total DESC, t LIMIT 24"""

CONGESTION_EPISODES_SQL = HOURLY_CTES + """
, pos AS (SELECT *, t - row_number() OVER (ORDER BY t) AS run FROM labels WHERE label = 1),
ep AS (SELECT run, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts, count(*) AS n_hours,
              max(load_total) AS peak_total FROM pos GROUP BY run)
SELECT start_ts, end_ts, n_hours, peak_total,
       (SELECT min(p.hour_ts) FROM pos p WHERE p.run = ep.run AND p.load_total = ep.peak_total) AS peak_ts
FROM ep"""

PER_METER_LABELS_SQL = HOURLY_CTES + """
, mt AS (SELECT meter, quantile_cont(value, 0.95) AS threshold FROM grid, bounds
         WHERE t < bounds.prefix GROUP BY meter)
SELECT g.meter, g.t, g.value, mt.threshold, CAST(g.value > mt.threshold AS TINYINT) AS label
FROM grid g JOIN mt USING (meter)"""

PEAK_QUANTILE_LABELS_SQL = HOURLY_CTES + """
, peaks AS (SELECT meter, max(value) AS peak FROM grid, bounds WHERE t < bounds.prefix GROUP BY meter),
pthr AS (SELECT quantile_cont(peak, 0.95) AS threshold FROM peaks)
SELECT g.meter, g.t, g.value, pthr.threshold, CAST(g.value > pthr.threshold AS TINYINT) AS label
FROM grid g, pthr"""

MISSING_REPORT_SQL = HOURLY_CTES + """
SELECT (SELECT count(*) FROM meter_readings) AS raw_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE kw IS NULL) AS null_before,
       (SELECT count(*) FROM meter_list) AS meters,
       (SELECT n FROM bounds) AS hours,
       (SELECT count(*) FROM meter_list) * (SELECT n FROM bounds) AS grid_cells,
       (SELECT count(*) FROM meter_list) * (SELECT n FROM bounds) - (SELECT count(*) FROM means) AS empty_cells"""

METER_COVERAGE_REPORT_SQL = HOURLY_CTES + """
, span AS (SELECT min(reading_ts) AS s, max(reading_ts) AS e FROM clean)
SELECT meter, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, count(*) AS n_readings,
       count(*) FILTER (WHERE kw IS NULL) AS n_null,
       epoch_us(min(reading_ts)) - epoch_us(any_value(s)) > 0.7 * (epoch_us(any_value(e)) - epoch_us(any_value(s))) AS late_start,
       coalesce(count(kw) > 0 AND count(*) FILTER (WHERE kw <> 0) = 0, false) AS all_zero
FROM clean, span GROUP BY meter"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH norm AS (
  SELECT reading_ts, received_at FROM meter_readings)
SELECT CAST(reading_ts AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE received_at >= date_trunc('hour', reading_ts) + INTERVAL 3 HOUR) AS n_late,
       count(*) FILTER (WHERE received_at >= date_trunc('hour', reading_ts) + INTERVAL 3 HOUR) / count(*) AS share_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(reading_ts)) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM norm GROUP BY 1"""
