"""Reference SQL (DuckDB dialect) for the run-history plans, used by the tests."""

LEARNING_CURVES_SQL = """
SELECT run_id, e.epoch AS epoch, e.train.loss AS train_loss, e.val.loss AS val_loss,
       e.train.f1 AS train_f1, e.val.f1 AS val_f1
FROM (SELECT run_id, unnest(epochs) AS e FROM training_runs)"""

BEST_EPOCH_SQL = """
WITH e AS (SELECT run_id, unnest(epochs) AS e FROM training_runs),
best AS (SELECT run_id, max(e.val.f1) AS best_val_f1 FROM e GROUP BY run_id),
first AS (
  SELECT e.run_id, min(e.e.epoch) AS best_epoch FROM e JOIN best b ON e.run_id = b.run_id AND e.e.val.f1 = b.best_val_f1
  GROUP BY e.run_id)
SELECT r.run_id, CAST(len(r.epochs) AS INTEGER) AS n_epochs, CAST(f.best_epoch AS INTEGER) AS best_epoch, b.best_val_f1
FROM training_runs r LEFT JOIN best b USING (run_id) LEFT JOIN first f USING (run_id)"""

TUNING_LEADERBOARD_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY test_metrics.f1 DESC NULLS LAST,
         test_metrics.recall DESC NULLS LAST, train_metrics.f1 DESC NULLS LAST, trial) AS rk
  FROM tuning_trials WHERE model = 'gcn')
SELECT study, CAST(rk AS INTEGER) AS rank, trial_id, trial, params.hidden_channels AS hidden_channels,
       params.num_layers AS num_layers, params.dropout AS dropout, test_metrics.f1 AS test_f1,
       test_metrics.recall AS test_recall, train_metrics.f1 AS train_f1
FROM r WHERE rk <= 10"""

BEST_TRIAL_SQL = """
WITH s AS (
  SELECT *, CASE WHEN model = 'gbt' THEN (cv_f1 + val_f1) / 2 WHEN model = 'gcn' THEN test_metrics.f1 END AS score
  FROM tuning_trials),
r AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY score DESC, trial) AS rk FROM s WHERE score IS NOT NULL)
SELECT study, model, trial_id, trial, score FROM r WHERE rk = 1"""
