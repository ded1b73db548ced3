"""Reference SQL (DuckDB dialect) for the ingest and register plans, used by the tests."""

from feederlens.plans.hourly_sql import HOURLY_CTES

CLEAN_READINGS_SQL = HOURLY_CTES + "SELECT meter, reading_ts, kw, quality, received_at FROM clean"

LEGACY_CTES = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM legacy_load_lines),
l2 AS (SELECT * FROM l WHERE text <> ''),
head AS (
  SELECT file_name, generate_subscripts(string_split(text, ';'), 1) - 1 AS pos, unnest(string_split(text, ';')) AS cell
  FROM l2 WHERE line_no = 1),
hm AS (SELECT file_name, pos, upper(regexp_replace(replace(cell, '"', ''), '^\s+|\s+$', '', 'g')) AS meter
       FROM head WHERE pos > 0),
data AS (
  SELECT file_name, line_no, string_split(text, ';') AS cells FROM l2 WHERE line_no > 1),
cells AS (
  SELECT file_name, line_no, CAST(strptime(replace(cells[1], '"', ''), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS reading_ts,
         generate_subscripts(cells, 1) - 1 AS pos, unnest(cells) AS raw
  FROM data),
named AS (
  SELECT c.file_name, c.line_no, hm.meter, c.reading_ts, c.raw,
         regexp_full_match(c.raw, '-?[0-9]+(,[0-9]+)?') AS is_number
  FROM cells c JOIN hm ON hm.file_name = c.file_name AND hm.pos = c.pos WHERE c.pos > 0),
valid AS (
  SELECT file_name, line_no, meter, reading_ts,
         CASE WHEN is_number THEN CAST(replace(raw, ',', '.') AS DOUBLE) END AS kw
  FROM named WHERE raw = '' OR is_number),
legacy AS (
  SELECT file_name, meter, reading_ts, kw FROM (
    SELECT *, row_number() OVER (PARTITION BY meter, reading_ts ORDER BY line_no, file_name) AS rn FROM valid)
  WHERE rn = 1)
"""

INGEST_LEGACY_EXPORTS_SQL = LEGACY_CTES + "SELECT file_name, meter, reading_ts, kw FROM legacy"

def _chain(first: str, *more: str) -> str:
    """Join CTE blocks that each start with WITH into one WITH list."""
    out = first.rstrip()
    for block in more:
        body = block.strip()
        if body.upper().startswith("WITH "):
            body = body[5:]
        out += ",\n" + body
    return out + "\n"


UNIFY_READINGS_SQL = _chain(HOURLY_CTES, LEGACY_CTES) + """
SELECT meter, reading_ts, kw, 'feed' AS source FROM clean
UNION ALL
SELECT meter, reading_ts, kw, 'legacy' FROM legacy
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.meter = legacy.meter AND c.reading_ts = legacy.reading_ts)"""

CURRENT_METER_REGISTER_SQL = r"""
WITH k AS (SELECT *, upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS code FROM meters),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY valid_from DESC, meter_id DESC) AS rn,
             count(*) OVER (PARTITION BY code) AS n_registrations FROM k)
SELECT code AS meter_code, meter_id, feeder_code, client_class, tariff, contracted_kw, commissioned_on,
       decommissioned_on, n_registrations
FROM r WHERE rn = 1"""

ORPHAN_READINGS_SQL = r"""
WITH rc AS (SELECT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter_code, count(*) AS n_rows
            FROM meter_readings GROUP BY 1),
mc AS (SELECT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter_code,
              bool_or(coalesce(legacy_export, false)) AS any_legacy FROM meters GROUP BY 1)
SELECT meter_code, 'unregistered' AS side, n_rows FROM rc WHERE meter_code NOT IN (SELECT meter_code FROM mc)
UNION ALL
SELECT meter_code, 'silent', 0 FROM mc WHERE NOT any_legacy AND meter_code NOT IN (SELECT meter_code FROM rc)"""

STREAM_HOURLY_LOAD_SQL = r"""
WITH norm AS (
  SELECT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter, reading_ts,
         CASE WHEN isnan(kw) THEN NULL ELSE kw END AS kw, quality, received_at
  FROM meter_readings
  WHERE received_at < date_trunc('hour', reading_ts) + INTERVAL 3 HOUR),
clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter, reading_ts
      ORDER BY received_at DESC, (quality = 'A') DESC, kw DESC NULLS LAST) AS rn FROM norm)
  WHERE rn = 1),
per_meter AS (
  SELECT date_trunc('hour', reading_ts) AS hour_ts, meter, avg(coalesce(kw, 0.0)) AS value FROM clean GROUP BY 1, 2)
SELECT hour_ts, sum(value) AS load_total, count(*) AS n_meters FROM per_meter GROUP BY hour_ts"""

FEEDER_CTES = HOURLY_CTES + r"""
, reg AS (
  SELECT meter, feeder_code, valid_from,
         lead(valid_from) OVER (PARTITION BY meter ORDER BY valid_from NULLS FIRST) AS valid_until
  FROM (SELECT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter, feeder_code, valid_from,
               row_number() OVER (PARTITION BY upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')), valid_from
                                  ORDER BY meter_id DESC) AS rn
        FROM meters) WHERE rn = 1),
floads AS (
  SELECT r.feeder_code, g.t, g.hour_ts, sum(g.value) AS load_total, count(*) AS n_meters
  FROM grid g LEFT JOIN reg r ON g.meter = r.meter AND (r.valid_from IS NULL OR g.hour_ts >= r.valid_from)
                              AND (r.valid_until IS NULL OR g.hour_ts < r.valid_until)
  GROUP BY 1, 2, 3)
"""

FEEDER_HOURLY_LOAD_SQL = FEEDER_CTES + "SELECT feeder_code, t, hour_ts, load_total, n_meters FROM floads"

FEEDER_CONGESTION_HOURS_SQL = FEEDER_CTES + """
, fthr AS (SELECT feeder_code, quantile_cont(load_total, 0.95) AS threshold FROM floads, bounds
           WHERE t < bounds.prefix GROUP BY feeder_code)
SELECT f.feeder_code, f.t, f.hour_ts, f.load_total, fthr.threshold,
       CAST(f.load_total > fthr.threshold AS TINYINT) AS label
FROM floads f JOIN fthr ON f.feeder_code IS NOT DISTINCT FROM fthr.feeder_code"""

CONTRACTED_POWER_BREACHES_SQL = HOURLY_CTES + r"""
, m AS (SELECT DISTINCT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter, valid_from, meter_id, contracted_kw FROM meters),
placed AS (
  SELECT x.meter, x.value, m.meter_id, m.contracted_kw,
         row_number() OVER (PARTITION BY x.meter, x.hour_ts ORDER BY m.valid_from DESC, m.meter_id DESC) AS rn
  FROM means x JOIN m ON m.meter = x.meter AND m.valid_from <= CAST(x.hour_ts AS DATE))
SELECT meter_id, meter, contracted_kw, count(*) AS n_hours, max(value) AS peak_kw,
       CASE WHEN contracted_kw IS NOT NULL THEN count(*) FILTER (WHERE value > contracted_kw) END AS n_over
FROM placed WHERE rn = 1 GROUP BY meter_id, meter, contracted_kw"""

METER_HOUR_QUALITY_SQL = r"""
WITH r AS (
  SELECT DISTINCT upper(regexp_replace(meter_code, '^\s+|\s+$', '', 'g')) AS meter, reading_ts,
         CASE WHEN isnan(kw) THEN NULL ELSE kw END AS kw, quality, received_at FROM meter_readings),
e AS (
  SELECT *, EXISTS (SELECT 1 FROM r a WHERE a.quality = 'A' AND a.meter = r.meter AND a.reading_ts = r.reading_ts
                                        AND a.received_at > r.received_at) AS gone
  FROM r WHERE quality = 'E')
SELECT meter, date_trunc('hour', reading_ts) AS hour_ts, count(*) AS n_estimated,
       count(*) FILTER (WHERE gone) AS n_superseded, count(*) FILTER (WHERE gone) / count(*) AS share_superseded
FROM e GROUP BY 1, 2"""

REFRESH_HOURLY_SQL = f"""
WITH before AS (
  {HOURLY_CTES.replace("FROM meter_readings)", "FROM meter_readings WHERE received_at < TIMESTAMP '2025-04-05 00:00:00')")}
  SELECT * FROM labels),
after AS ({HOURLY_CTES} SELECT * FROM labels)
SELECT a.hour_ts, b.load_total AS load_before, b.label AS label_before, a.load_total AS load_after, a.label AS label_after
FROM after a LEFT JOIN before b USING (hour_ts)"""
