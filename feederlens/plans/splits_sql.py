"""Reference SQL (DuckDB dialect) for the split, scaling and window plans, used by the tests.

Split membership within a class is seeded and left open, so only the
deterministic parts (sizes, positions, windows) have reference SQL.
"""

from feederlens.plans.hourly_sql import HOURLY_CTES

# Quota sizes of the stratified split over a sample set named `samples`.
QUOTA_CTES = """
, q AS (SELECT count(*) AS n, coalesce(sum(label), 0) AS p FROM samples),
q1 AS (SELECT n, p, ceil(0.3::DOUBLE * n) AS held, n - ceil(0.3::DOUBLE * n) AS tr FROM q),
q2 AS (SELECT *, ceil(0.5::DOUBLE * held) AS te, held - ceil(0.5::DOUBLE * held) AS va,
              ceil(p * tr / n - 0.5) AS trp FROM q1),
q3 AS (SELECT *, CASE WHEN held = 0 THEN 0 ELSE ceil((p - trp) * va / held - 0.5) END AS vap FROM q2),
dist AS (
  SELECT 'train' AS split, CAST(tr AS BIGINT) AS n, CAST(tr - trp AS BIGINT) AS n_neg, CAST(trp AS BIGINT) AS n_pos FROM q3
  UNION ALL SELECT 'val', CAST(va AS BIGINT), CAST(va - vap AS BIGINT), CAST(vap AS BIGINT) FROM q3
  UNION ALL SELECT 'test', CAST(te AS BIGINT), CAST(te - (p - trp - vap) AS BIGINT), CAST(p - trp - vap AS BIGINT) FROM q3)
"""

CHRONOLOGICAL_SPLIT_SQL = HOURLY_CTES + """
, s AS (SELECT l.*, CAST(floor(0.7::DOUBLE * n) AS BIGINT) AS a, CAST(floor(0.15::DOUBLE * n) AS BIGINT) AS b
        FROM labels l, bounds)
SELECT t, hour_ts, label,
       CASE WHEN t < a THEN 'train' WHEN t < a + b THEN 'val' ELSE 'test' END AS split,
       t - CASE WHEN t < a THEN 0 WHEN t < a + b THEN a ELSE a + b END AS sample_index
FROM s"""

DATE_SPLIT_SQL = HOURLY_CTES + """
SELECT t, hour_ts, label,
       CASE WHEN hour_ts <= TIMESTAMP '2025-03-30 23:00:00' THEN 'train'
            WHEN hour_ts <= TIMESTAMP '2025-04-03 23:00:00' THEN 'val' ELSE 'test' END AS split
FROM labels"""

CLASS_DISTRIBUTION_SQL = HOURLY_CTES + ", samples AS (SELECT * FROM labels)" + QUOTA_CTES + """
SELECT split, n, n_neg, n_pos, CASE WHEN n > 0 THEN n_neg / n END AS share_neg,
       CASE WHEN n > 0 THEN n_pos / n END AS share_pos FROM dist"""

VALIDATE_SPLITS_SQL = HOURLY_CTES + ", samples AS (SELECT * FROM labels)" + QUOTA_CTES + """
, overall AS (SELECT count(*) FILTER (WHERE label NOT IN (0, 1) OR label IS NULL) AS bad,
                     least(count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1)) AS minority
              FROM samples)
SELECT split, n, n_neg, n_pos, n_neg > 0 AND n_pos > 0 AS has_both,
       n_neg > 0 AND n_pos > 0 AND bad = 0 AND minority >= 3 AS ok
FROM dist, overall"""

CLASS_WEIGHTS_SQL = HOURLY_CTES + """
, samples AS (SELECT * FROM labels WHERE t >= 24),
q AS (SELECT count(*) AS n, coalesce(sum(label), 0) AS p FROM samples),
q1 AS (SELECT n - ceil(0.3::DOUBLE * n) AS tr, p, n FROM q),
q2 AS (SELECT tr, ceil(p * tr / n - 0.5) AS pos FROM q1),
c AS (SELECT CAST(0 AS TINYINT) AS class, CAST(tr - pos AS BIGINT) AS n_c, tr, tr - pos AS a, pos AS b FROM q2
      UNION ALL SELECT CAST(1 AS TINYINT), CAST(pos AS BIGINT), tr, tr - pos, pos FROM q2)
SELECT class, n_c, CASE WHEN a = 0 OR b = 0 THEN 1.0 ELSE tr / (2.0 * n_c) END AS weight FROM c"""

STRATIFIED_FOLDS_SQL = HOURLY_CTES + """
, tr AS (SELECT l.t, l.label FROM labels l, bounds WHERE l.t < bounds.prefix),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY t) - 1 AS rk, count(*) OVER (PARTITION BY label) AS nc FROM tr),
f AS (SELECT *, nc // 5 AS base, nc % 5 AS extra FROM r)
SELECT t, label, CAST(CASE WHEN rk < extra * (base + 1) THEN rk // (base + 1)
                      ELSE extra + (rk - extra * (base + 1)) // base END AS INTEGER) AS fold
FROM f"""

FEATURE_VECTORS_SQL = HOURLY_CTES + """
SELECT g.t, l.hour_ts, list(g.value ORDER BY g.meter) AS features, l.label
FROM grid g JOIN labels l USING (t) GROUP BY g.t, l.hour_ts, l.label"""

SLIDING_WINDOWS_SQL = HOURLY_CTES + """
, w AS (SELECT meter, t, CAST(value AS FLOAT) AS y_next,
               list(CAST(value AS FLOAT)) OVER (PARTITION BY meter ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x
        FROM grid)
SELECT w.meter, w.t, w.x, w.y_next, l.label FROM w JOIN labels l USING (t) WHERE w.t >= 24"""

EXPORT_FLAT_WINDOWS_SQL = HOURLY_CTES + """
, cells AS (SELECT meter, t, printf('%.6f', CAST(CAST(value AS FLOAT) AS DOUBLE)) AS s FROM grid),
targets AS (SELECT t AS target FROM hours WHERE t >= 24)
SELECT target AS t, string_agg(s, ',' ORDER BY c.t, c.meter) AS line
FROM targets JOIN cells c ON c.t BETWEEN target - 24 AND target - 1 GROUP BY target"""

MINMAX_SCALED_HOURS_SQL = HOURLY_CTES + """
, sc AS (SELECT meter, min(value) AS lo, max(value) AS hi FROM grid, bounds WHERE t < bounds.prefix GROUP BY meter)
SELECT g.meter, g.t, g.value,
       CASE WHEN hi = lo THEN g.value - lo ELSE (g.value - lo) / (hi - lo) END AS scaled
FROM grid g JOIN sc USING (meter)"""

GRAPH_SAMPLES_SQL = HOURLY_CTES + """
, pre AS (SELECT meter, min(value) AS lo, max(value) AS hi FROM grid, bounds WHERE t < bounds.prefix GROUP BY meter),
nodes AS (SELECT row_number() OVER (ORDER BY meter) - 1 AS node_id, meter FROM pre WHERE lo < hi),
w AS (SELECT meter, t, list(value) OVER (PARTITION BY meter ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS xs
      FROM grid)
SELECT w.t, list(w.xs ORDER BY n.node_id) AS x, any_value(l.label) AS label
FROM w JOIN nodes n USING (meter) JOIN labels l USING (t) WHERE w.t >= 24 GROUP BY w.t"""

ENCODE_METER_ATTRIBUTES_SQL = """
WITH fc AS (SELECT feeder_code, dense_rank() OVER (ORDER BY min(meter_id)) - 1 AS id FROM meters WHERE feeder_code IS NOT NULL GROUP BY feeder_code),
cc AS (SELECT client_class, dense_rank() OVER (ORDER BY min(meter_id)) - 1 AS id FROM meters WHERE client_class IS NOT NULL GROUP BY client_class),
tc AS (SELECT tariff, dense_rank() OVER (ORDER BY min(meter_id)) - 1 AS id FROM meters WHERE tariff IS NOT NULL GROUP BY tariff)
SELECT m.meter_id, CAST(coalesce(fc.id, -1) AS INTEGER) AS feeder_code_id, CAST(coalesce(cc.id, -1) AS INTEGER) AS client_class_id,
       CAST(coalesce(tc.id, -1) AS INTEGER) AS tariff_id,
       CAST(epoch(CAST(commissioned_on AS TIMESTAMP)) AS BIGINT) AS commissioned_s,
       CAST(epoch(CAST(decommissioned_on AS TIMESTAMP)) AS BIGINT) AS decommissioned_s,
       CAST(epoch(CAST(valid_from AS TIMESTAMP)) AS BIGINT) AS valid_from_s
FROM meters m LEFT JOIN fc USING (feeder_code) LEFT JOIN cc USING (client_class) LEFT JOIN tc USING (tariff)"""
