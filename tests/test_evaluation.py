import pytest

from feederlens.plans import evaluation as EV
from feederlens.plans import evaluation_sql as EQ
from feederlens.plans import logs as LO
from feederlens.plans import logs_sql as LQ
from tests.oracle import assert_matches

CASES = [
    (EV.confusion_matrix, EQ.CONFUSION_MATRIX_SQL, ["run_id", "split"]),
    (EV.binary_metrics, EQ.BINARY_METRICS_SQL, ["run_id", "split"]),
    (EV.weighted_f1, EQ.WEIGHTED_F1_SQL, ["run_id", "split"]),
    (EV.roc_curve, EQ.ROC_CURVE_SQL, ["run_id", "split", "point"]),
    (EV.roc_auc, EQ.ROC_AUC_SQL, ["run_id", "split"]),
    (EV.pr_curve, EQ.PR_CURVE_SQL, ["run_id", "split", "point"]),
    (EV.pr_auc, EQ.PR_AUC_SQL, ["run_id", "split"]),
    (EV.score_histogram, EQ.SCORE_HISTOGRAM_SQL, ["run_id", "split", "y_true", "bin"]),
    (EV.prediction_diagnostics, EQ.PREDICTION_DIAGNOSTICS_SQL, ["run_id", "split", "sample_index"]),
    (EV.predictions_from_logits, EQ.PREDICTIONS_FROM_LOGITS_SQL, ["run_id", "split", "sample_index"]),
    (EV.weighted_cross_entropy, EQ.WEIGHTED_CROSS_ENTROPY_SQL, ["run_id", "split"]),
    (EV.compare_models, EQ.COMPARE_MODELS_SQL, ["metric"]),
    (LO.learning_curves, LQ.LEARNING_CURVES_SQL, ["run_id", "epoch"]),
    (LO.best_epoch, LQ.BEST_EPOCH_SQL, ["run_id"]),
    (LO.tuning_leaderboard, LQ.TUNING_LEADERBOARD_SQL, ["study", "rank"]),
    (LO.best_trial, LQ.BEST_TRIAL_SQL, ["study"]),
]


@pytest.mark.parametrize("plan,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_evaluation_plan_matches_oracle(spark, request, which, plan, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches(plan(spark, base), base, sql, keys)
