"""Reference SQL (DuckDB dialect) for the prediction-evaluation plans, used by the tests."""

RUNS_CTE = """
WITH runs AS (SELECT DISTINCT * FROM score_runs),
groups AS (SELECT DISTINCT run_id, split FROM runs),
conf AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM runs GROUP BY ALL),
pts AS (
  SELECT run_id, split, prob_congestion AS s,
         count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
  FROM runs WHERE prob_congestion IS NOT NULL GROUP BY ALL),
tot AS (SELECT run_id, split, sum(pos) AS P, sum(neg) AS N FROM pts GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = RUNS_CTE + """
SELECT run_id, split, tn, fp, fn, tp, tn + fp AS support_0, fn + tp AS support_1 FROM conf"""

BINARY_METRICS_SQL = RUNS_CTE + """
, m AS (
  SELECT run_id, split, tn + fp + fn + tp AS n, tn, fp, fn, tp,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM conf)
SELECT run_id, split, n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       recall AS sensitivity, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity
FROM m"""

WEIGHTED_F1_SQL = RUNS_CTE + """
, f AS (
  SELECT run_id, split, tn, fp, fn, tp,
         CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1_0,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1
  FROM conf)
SELECT run_id, split, f1_0, f1_1,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0
            ELSE (f1_0 * (tn + fp) + f1_1 * (fn + tp)) / (tn + fp + fn + tp) END AS weighted_f1
FROM f"""

ROC_CURVE_SQL = RUNS_CTE + """
, cum AS (
  SELECT *, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp FROM pts
  WINDOW w AS (PARTITION BY run_id, split ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
nb AS (
  SELECT *, lag(fp) OVER o AS fpp, lead(fp) OVER o AS fpn, lag(tp) OVER o AS tpp, lead(tp) OVER o AS tpn
  FROM cum WINDOW o AS (PARTITION BY run_id, split ORDER BY s DESC)),
kept AS (
  SELECT * FROM nb
  WHERE NOT (fpp IS NOT NULL AND fpn IS NOT NULL AND fpp - 2 * fp + fpn = 0 AND tpp - 2 * tp + tpn = 0)),
curve AS (
  SELECT run_id, split, CAST(row_number() OVER (PARTITION BY run_id, split ORDER BY s DESC) AS INTEGER) AS point,
         s AS threshold, fp, tp FROM kept
  UNION ALL SELECT run_id, split, 0, NULL, 0, 0 FROM tot)
SELECT c.run_id, c.split, point, threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM curve c JOIN tot USING (run_id, split)"""

ROC_AUC_SQL = RUNS_CTE + """
, pos AS (SELECT run_id, split, prob_congestion AS s FROM runs WHERE y_true = 1 AND prob_congestion IS NOT NULL),
neg AS (SELECT run_id, split, prob_congestion AS s FROM runs WHERE y_true <> 1 AND prob_congestion IS NOT NULL),
wins AS (
  SELECT p.run_id, p.split,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM pos p JOIN neg n USING (run_id, split) GROUP BY ALL)
SELECT g.run_id, g.split, wins.auc AS roc_auc FROM groups g LEFT JOIN wins USING (run_id, split)"""

# The precision-recall points, numbered by ascending score, plus the final point.
PR_POINTS_CTE = RUNS_CTE + """
, cum AS (
  SELECT *, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp FROM pts
  WINDOW w AS (PARTITION BY run_id, split ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
body AS (
  SELECT c.run_id, c.split,
         CAST(row_number() OVER (PARTITION BY c.run_id, c.split ORDER BY s) - 1 AS INTEGER) AS point,
         s AS threshold, tp / (tp + fp) AS precision,
         CASE WHEN t.P > 0 THEN tp / t.P ELSE 1.0 END AS recall
  FROM cum c JOIN tot t USING (run_id, split)),
curve AS (
  SELECT * FROM body
  UNION ALL
  SELECT run_id, split, CAST(count(*) AS INTEGER), NULL, 1.0, 0.0 FROM body GROUP BY ALL)
"""

PR_CURVE_SQL = PR_POINTS_CTE + "SELECT run_id, split, point, threshold, precision, recall FROM curve"

PR_AUC_SQL = PR_POINTS_CTE + """
, seg AS (
  SELECT *, lead(recall) OVER o AS r2, lead(precision) OVER o AS p2
  FROM curve WINDOW o AS (PARTITION BY run_id, split ORDER BY point)),
area AS (SELECT run_id, split, sum(coalesce((recall - r2) * (precision + p2) / 2, 0.0)) AS a FROM seg GROUP BY ALL)
SELECT g.run_id, g.split, CASE WHEN t.P > 0 THEN a END AS pr_auc
FROM groups g LEFT JOIN area USING (run_id, split) LEFT JOIN tot t USING (run_id, split)"""

SCORE_HISTOGRAM_SQL = RUNS_CTE + """
, axis AS (
  SELECT run_id, split, CAST(y AS TINYINT) AS y_true, CAST(b AS INTEGER) AS bin
  FROM groups, range(0, 2) t(y), range(1, 40) u(b)),
cnt AS (
  SELECT run_id, split, y_true, CAST(least(floor(39 * prob_congestion), 38) + 1 AS INTEGER) AS bin, count(*) AS n
  FROM runs WHERE prob_congestion IS NOT NULL GROUP BY ALL)
SELECT a.run_id, a.split, a.y_true, a.bin, coalesce(cnt.n, 0) AS n
FROM axis a LEFT JOIN cnt USING (run_id, split, y_true, bin)"""

PREDICTION_DIAGNOSTICS_SQL = RUNS_CTE + """
, counts AS (
  SELECT run_id, split, count(*) FILTER (WHERE y_true = 0) AS n_true_0, count(*) FILTER (WHERE y_true = 1) AS n_true_1,
         count(*) FILTER (WHERE y_pred = 0) AS n_pred_0, count(*) FILTER (WHERE y_pred = 1) AS n_pred_1
  FROM runs GROUP BY ALL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY sample_index) AS rn FROM runs)
SELECT f.run_id, f.split, sample_index, y_true, y_pred, round(prob_congestion, 6) AS prob,
       n_true_0, n_true_1, n_pred_0, n_pred_1
FROM firsts f JOIN counts USING (run_id, split) WHERE rn <= 10"""

PREDICTIONS_FROM_LOGITS_SQL = RUNS_CTE + """
, p AS (
  SELECT run_id, split, sample_index, y_pred,
         exp(logit_normal) / (exp(logit_normal) + exp(logit_congestion)) AS prob_normal,
         exp(logit_congestion) / (exp(logit_normal) + exp(logit_congestion)) AS prob_congestion
  FROM runs WHERE logit_normal IS NOT NULL AND logit_congestion IS NOT NULL)
SELECT run_id, split, sample_index, prob_normal, prob_congestion,
       CAST(CASE WHEN prob_congestion > prob_normal THEN 1 ELSE 0 END AS TINYINT) AS pred_class,
       (CASE WHEN prob_congestion > prob_normal THEN 1 ELSE 0 END) = y_pred AS matches
FROM p"""

WEIGHTED_CROSS_ENTROPY_SQL = RUNS_CTE + """
, rows AS (SELECT * FROM runs WHERE logit_normal IS NOT NULL AND logit_congestion IS NOT NULL),
w AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE y_true = 0) AS n0, count(*) FILTER (WHERE y_true = 1) AS n1
  FROM runs WHERE split = 'train' GROUP BY run_id),
wt AS (
  SELECT run_id, CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0 ELSE n / (2.0 * n0) END AS w0,
         CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0 ELSE n / (2.0 * n1) END AS w1 FROM w),
per AS (
  SELECT r.run_id, r.split, floor(sample_index / 32) AS batch,
         coalesce(CASE WHEN y_true = 1 THEN w1 ELSE w0 END, 1.0) AS wy,
         ln(exp(logit_normal) + exp(logit_congestion)) - CASE WHEN y_true = 1 THEN logit_congestion ELSE logit_normal END AS nll
  FROM rows r LEFT JOIN wt USING (run_id)),
b AS (SELECT run_id, split, batch, sum(wy * nll) / sum(wy) AS bl FROM per GROUP BY ALL)
SELECT run_id, split, count(*) AS n_batches, avg(bl) AS loss FROM b GROUP BY ALL"""

COMPARE_MODELS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM score_runs WHERE split = 'test'),
conf AS (
  SELECT run_id, any_value(model) AS model,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn, count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM runs GROUP BY run_id),
m AS (
  SELECT run_id, model, CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM conf),
m2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
pos AS (SELECT run_id, prob_congestion AS s FROM runs WHERE y_true = 1 AND prob_congestion IS NOT NULL),
neg AS (SELECT run_id, prob_congestion AS s FROM runs WHERE y_true <> 1 AND prob_congestion IS NOT NULL),
auc AS (
  SELECT p.run_id, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) / count(*) AS roc_auc
  FROM pos p JOIN neg n USING (run_id) GROUP BY ALL),
allm AS (SELECT m2.*, auc.roc_auc FROM m2 LEFT JOIN auc USING (run_id)),
long AS (
  UNPIVOT allm ON accuracy, precision, recall, f1, roc_auc INTO NAME metric VALUE v)
SELECT metric, avg(v) FILTER (WHERE model = 'gbt') AS gbt, avg(v) FILTER (WHERE model = 'gcn') AS gcn,
       avg(v) FILTER (WHERE model = 'gcn') - avg(v) FILTER (WHERE model = 'gbt') AS diff
FROM long GROUP BY metric"""

PREDICTION_REPORT_SQL = RUNS_CTE + """
, m AS (
  SELECT run_id, split, tn + fp + fn + tp AS n, tn, fp, fn, tp,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM conf),
pos AS (SELECT run_id, split, prob_congestion AS s FROM runs WHERE y_true = 1 AND prob_congestion IS NOT NULL),
neg AS (SELECT run_id, split, prob_congestion AS s FROM runs WHERE y_true <> 1 AND prob_congestion IS NOT NULL),
wins AS (
  SELECT p.run_id, p.split,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM pos p JOIN neg n USING (run_id, split) GROUP BY ALL)
SELECT m.run_id, m.split, n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       wins.auc AS roc_auc
FROM m LEFT JOIN wins USING (run_id, split)"""

TUNED_DECISION_THRESHOLD_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_runs),
k AS (SELECT run_id, split, prob_congestion AS s, coalesce(y_true = 1, false) AS y FROM r
      WHERE prob_congestion IS NOT NULL AND NOT isnan(prob_congestion)),
c AS (SELECT DISTINCT run_id, s FROM k WHERE split = 'val'),
f AS (
  SELECT c.run_id, c.s, count(*) FILTER (WHERE k.y) AS p,
         2 * count(*) FILTER (WHERE k.y AND k.s >= c.s) / (count(*) FILTER (WHERE k.s >= c.s) + count(*) FILTER (WHERE k.y)) AS f1
  FROM c JOIN k ON k.run_id = c.run_id AND k.split = 'val' GROUP BY c.run_id, c.s),
best AS (SELECT run_id, s, f1 FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, s DESC) AS rn FROM f WHERE p > 0)
         WHERE rn = 1),
t AS (
  SELECT k.run_id, count(*) FILTER (WHERE y AND k.s >= b.s) AS tp, count(*) FILTER (WHERE k.s >= b.s) AS hits,
         count(*) FILTER (WHERE y) AS p, count(*) FILTER (WHERE y AND k.s > 0.5) AS tp5, count(*) FILTER (WHERE k.s > 0.5) AS hits5
  FROM k LEFT JOIN best b ON b.run_id = k.run_id WHERE k.split = 'test' GROUP BY k.run_id)
SELECT g.run_id, b.s AS threshold, b.f1 AS val_f1,
       CASE WHEN b.s IS NOT NULL AND t.p IS NOT NULL THEN coalesce(tp / nullif(hits, 0), 0) END AS test_precision,
       CASE WHEN b.s IS NOT NULL AND t.p IS NOT NULL THEN coalesce(tp / nullif(p, 0), 0) END AS test_recall,
       CASE WHEN b.s IS NOT NULL AND t.p IS NOT NULL THEN coalesce(2 * tp / nullif(hits + p, 0), 0) END AS test_f1,
       CASE WHEN t.p IS NOT NULL THEN coalesce(2 * tp5 / nullif(hits5 + p, 0), 0) END AS test_f1_half
FROM (SELECT DISTINCT run_id FROM k) g LEFT JOIN best b USING (run_id) LEFT JOIN t USING (run_id)"""

SPLIT_LEAKAGE_SQL = """
WITH s AS (SELECT run_id, split, sample_index, min(sample_ts) AS ts FROM score_runs WHERE model = 'gcn' GROUP BY ALL),
tr AS (SELECT DISTINCT run_id, ts FROM s WHERE split = 'train'),
h AS (
  SELECT s.*, EXISTS (SELECT 1 FROM tr WHERE tr.run_id = s.run_id AND tr.ts > s.ts - INTERVAL 24 HOUR
                                         AND tr.ts < s.ts + INTERVAL 24 HOUR) AS near
  FROM s WHERE split IN ('val', 'test'))
SELECT h.run_id, h.split, count(*) AS n, count(*) FILTER (WHERE near) AS n_overlap, count(*) FILTER (WHERE near) / count(*) AS share_overlap,
       min(h.ts) > any_value(l.last) AS after_train
FROM h LEFT JOIN (SELECT run_id, max(ts) AS last FROM tr GROUP BY run_id) l USING (run_id) GROUP BY h.run_id, h.split"""
