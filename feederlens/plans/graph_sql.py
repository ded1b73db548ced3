"""Reference SQL (DuckDB dialect) for the correlation-graph plans, used by the tests.

Pairs come from a row-level self-join on the hour with DuckDB's ``corr``;
components from a recursive reachability query. Both are fine for the small
test tables and independent of the block kernel and star rounds they check.
"""

from feederlens.plans.hourly_sql import HOURLY_CTES

GRAPH_CTES = HOURLY_CTES + """
, pre AS (SELECT g.meter, g.t, g.value FROM grid g, bounds WHERE g.t < bounds.prefix),
nstat AS (SELECT meter, min(value) AS lo, max(value) AS hi FROM pre GROUP BY meter HAVING min(value) < max(value)),
nodes AS (SELECT CAST(row_number() OVER (ORDER BY meter) - 1 AS INTEGER) AS node_id, meter, lo, hi FROM nstat),
pv AS (SELECT n.node_id, p.t, p.value FROM pre p JOIN nodes n USING (meter)),
pairs AS (
  SELECT a.node_id AS src_id, b.node_id AS dst_id,
         CAST(greatest(-1.0, least(1.0, coalesce(corr(a.value, b.value), 0.0))) AS FLOAT) AS r
  FROM pv a JOIN pv b ON a.t = b.t AND a.node_id < b.node_id GROUP BY 1, 2),
edges AS (SELECT * FROM pairs WHERE r >= CAST(0.85 AS FLOAT)),
ends AS (SELECT src_id AS node_id FROM edges UNION ALL SELECT dst_id FROM edges),
degrees AS (
  SELECT n.node_id, n.meter, CAST(count(e.node_id) AS BIGINT) AS degree
  FROM nodes n LEFT JOIN ends e USING (node_id) GROUP BY 1, 2)
"""

# Reachability needs a recursive CTE, which DuckDB enables for the whole WITH list.
RECURSIVE_GRAPH_CTES = GRAPH_CTES.replace("WITH norm AS", "WITH RECURSIVE norm AS", 1)

COMPONENT_CTES = RECURSIVE_GRAPH_CTES + """
, und AS (SELECT src_id AS a, dst_id AS b FROM edges UNION ALL SELECT dst_id, src_id FROM edges),
reach(node_id, other) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT r.node_id, u.b FROM reach r JOIN und u ON r.other = u.a),
comp AS (SELECT node_id, CAST(min(other) AS INTEGER) AS component FROM reach GROUP BY node_id),
sized AS (SELECT c.*, count(*) OVER (PARTITION BY component) AS size FROM comp c)
"""


def _named(source: str) -> str:
    return f"""
SELECT p.src_id, p.dst_id, a.meter AS src_meter, b.meter AS dst_meter, p.r
FROM {source} p JOIN nodes a ON a.node_id = p.src_id JOIN nodes b ON b.node_id = p.dst_id"""


GRAPH_NODES_SQL = GRAPH_CTES + "SELECT node_id, meter, lo, hi FROM nodes"

PAIRWISE_CORRELATIONS_SQL = GRAPH_CTES + _named("pairs")

CORRELATION_EDGES_SQL = GRAPH_CTES + _named("edges")

CORRELATION_SUMMARY_SQL = GRAPH_CTES + """
SELECT (SELECT count(*) FROM nodes) AS n_nodes,
       least(coalesce((SELECT min(r) FROM pairs), 0.0), 0.0) AS min_r,
       greatest(coalesce((SELECT max(r) FROM pairs), 0.0), 0.0) AS max_r,
       2.0 * coalesce((SELECT sum(CAST(r AS DOUBLE)) FROM pairs), 0.0) / ((SELECT count(*) FROM nodes) ^ 2) AS mean_r"""

EDGE_INDEX_SQL = GRAPH_CTES + "SELECT src_id, dst_id FROM edges UNION ALL SELECT dst_id, src_id FROM edges"

NODE_DEGREES_SQL = GRAPH_CTES + "SELECT node_id, meter, degree FROM degrees"

ISOLATED_NODES_SQL = GRAPH_CTES + "SELECT node_id, meter FROM degrees WHERE degree = 0"

GRAPH_SUMMARY_SQL = GRAPH_CTES + """
, s AS (SELECT (SELECT count(*) FROM nodes)::DOUBLE AS n, (SELECT count(*) FROM edges)::DOUBLE AS e,
               (SELECT count(*) FROM degrees WHERE degree = 0)::DOUBLE AS iso)
SELECT 'seuil_correlation' AS parametre, 0.85 AS valeur
UNION ALL SELECT 'n_noeuds', n FROM s
UNION ALL SELECT 'n_aretes', e FROM s
UNION ALL SELECT 'densite', CASE WHEN n >= 2 THEN round(e / (n * (n - 1) / 2), 4) END FROM s
UNION ALL SELECT 'noeuds_isoles', iso FROM s"""

DEGREE_HISTOGRAM_SQL = GRAPH_CTES + """
, st AS (SELECT min(degree)::DOUBLE AS mn, max(degree)::DOUBLE AS mx, avg(degree) AS mean_degree FROM degrees),
sp AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
              mean_degree FROM st),
b AS (SELECT CAST(least(floor((degree - lo) * 30.0 / (hi - lo)), 29) + 1 AS INTEGER) AS bin, count(*) AS c
      FROM degrees, sp GROUP BY 1),
axis AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT axis.bin, lo + (axis.bin - 1) * (hi - lo) / 30.0 AS lo, lo + axis.bin * (hi - lo) / 30.0 AS hi,
       coalesce(b.c, 0) AS n_nodes, mean_degree
FROM axis LEFT JOIN b USING (bin), sp"""

CORRELATION_QUANTILES_SQL = GRAPH_CTES + """
SELECT quantile_cont(CAST(r AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(r AS DOUBLE), 0.50) AS q50,
       quantile_cont(CAST(r AS DOUBLE), 0.75) AS q75, quantile_cont(CAST(r AS DOUBLE), 0.85) AS q85,
       quantile_cont(CAST(r AS DOUBLE), 0.90) AS q90 FROM pairs"""

THRESHOLD_SWEEP_SQL = GRAPH_CTES + """
, th AS (SELECT round(0.5 + 0.05 * i, 2) AS threshold FROM range(0, 9) t(i)),
pe AS (SELECT th.threshold, p.* FROM th JOIN pairs p ON p.r >= CAST(th.threshold AS FLOAT)),
ce AS (SELECT threshold, count(*) AS n_edges FROM pe GROUP BY threshold),
pend AS (SELECT threshold, src_id AS node_id FROM pe UNION SELECT threshold, dst_id FROM pe),
iso AS (SELECT th.threshold, count(*) AS isolated FROM th, nodes n
        WHERE NOT EXISTS (SELECT 1 FROM pend WHERE pend.threshold = th.threshold AND pend.node_id = n.node_id)
        GROUP BY th.threshold),
n AS (SELECT count(*)::DOUBLE AS n FROM nodes)
SELECT th.threshold, coalesce(ce.n_edges, 0) AS n_edges, coalesce(ce.n_edges, 0) / (n.n * (n.n - 1) / 2) AS density,
       coalesce(iso.isolated, 0) AS isolated
FROM th LEFT JOIN ce USING (threshold) LEFT JOIN iso USING (threshold), n"""

GCN_NORMALIZED_ADJACENCY_SQL = GRAPH_CTES + """
, directed AS (SELECT src_id, dst_id FROM edges UNION ALL SELECT dst_id, src_id FROM edges
               UNION ALL SELECT node_id, node_id FROM nodes)
SELECT d.src_id, d.dst_id, 1.0 / sqrt((a.degree + 1) * (b.degree + 1)) AS weight
FROM directed d JOIN degrees a ON a.node_id = d.src_id JOIN degrees b ON b.node_id = d.dst_id"""

CONNECTED_COMPONENTS_SQL = COMPONENT_CTES + """
SELECT s.node_id, n.meter, s.component, s.size FROM sized s JOIN nodes n USING (node_id)"""

LARGEST_COMPONENT_SQL = COMPONENT_CTES + """
, best AS (SELECT component FROM sized ORDER BY size DESC, component LIMIT 1),
members AS (SELECT node_id FROM sized WHERE component = (SELECT component FROM best)),
inner_ends AS (SELECT src_id AS node_id FROM edges WHERE src_id IN (SELECT node_id FROM members)
               UNION ALL SELECT dst_id FROM edges WHERE dst_id IN (SELECT node_id FROM members))
SELECT m.node_id, n.meter, CAST(count(i.node_id) AS BIGINT) AS degree
FROM members m JOIN nodes n USING (node_id) LEFT JOIN inner_ends i USING (node_id) GROUP BY 1, 2"""

COMPONENTS_BY_THRESHOLD_SQL = RECURSIVE_GRAPH_CTES + """
, th AS (SELECT round(0.5 + 0.05 * i, 2) AS threshold FROM range(0, 9) t(i)),
und AS (SELECT th.threshold, p.src_id AS a, p.dst_id AS b FROM th JOIN pairs p ON p.r >= CAST(th.threshold AS FLOAT)
        UNION ALL SELECT th.threshold, p.dst_id, p.src_id FROM th JOIN pairs p ON p.r >= CAST(th.threshold AS FLOAT)),
reach(threshold, node_id, other) AS (
  SELECT th.threshold, n.node_id, n.node_id FROM th, nodes n
  UNION
  SELECT r.threshold, r.node_id, u.b FROM reach r JOIN und u ON r.threshold = u.threshold AND r.other = u.a),
comp AS (SELECT threshold, node_id, min(other) AS component FROM reach GROUP BY 1, 2),
sizes AS (SELECT threshold, component, count(*) AS size FROM comp GROUP BY 1, 2)
SELECT threshold, count(*) AS n_components, max(size) AS largest FROM sizes GROUP BY threshold"""
