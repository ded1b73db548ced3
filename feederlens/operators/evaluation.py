"""Evaluation of stored predictions: confusion matrices, metrics and curves.

Every function takes a prediction table with ``y_true``, ``y_pred`` and, where
needed, a score column, plus the grouping columns (for example run and
split). Curves are built from one row per group and distinct score (a
partial aggregate, so tied scores collapse before any window), then running
sums over buckets of scores, so that one large run is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlens.functions import EPOCH_NTZ, safe_div
from feederlens.functions.ranking import running_sums

SCORE = "prob_congestion"
SCORE_BUCKETS = 1024


def confusion(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """tn, fp, fn, tp and supports per group; empty cells are 0."""
    yt, yp = F.col("y_true"), F.col("y_pred")
    out = df.groupBy(*group).agg(
        F.count_if((yt == 0) & (yp == 0)).alias("tn"),
        F.count_if((yt == 0) & (yp == 1)).alias("fp"),
        F.count_if((yt == 1) & (yp == 0)).alias("fn"),
        F.count_if((yt == 1) & (yp == 1)).alias("tp"))
    return out.withColumn("support_0", F.col("tn") + F.col("fp")).withColumn("support_1", F.col("fn") + F.col("tp"))


def metrics_from_confusion(conf: DataFrame, group: Sequence[str]) -> DataFrame:
    """n, accuracy, precision, recall, f1, sensitivity, specificity; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    f1 = safe_div(2 * precision * recall, precision + recall)
    return conf.select(*group, n.alias("n"), safe_div(tp + tn, n).alias("accuracy"),
                       precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                       recall.alias("sensitivity"), safe_div(tn, tn + fp).alias("specificity"))


def weighted_f1(conf: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class F1 and their support-weighted mean."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    f1_1 = safe_div(2 * tp, 2 * tp + fp + fn)
    f1_0 = safe_div(2 * tn, 2 * tn + fn + fp)
    n = tn + fp + fn + tp
    w = safe_div(f1_0 * (tn + fp) + f1_1 * (fn + tp), n)
    return conf.select(*group, f1_0.alias("f1_0"), f1_1.alias("f1_1"), w.alias("weighted_f1"))


def score_points(df: DataFrame, group: Sequence[str], score: str = SCORE) -> DataFrame:
    """One row per group and distinct score ``s``, from the top.

    ``pos`` and ``neg`` have that score, ``tp`` and ``fp`` that or a higher one, and
    ``place`` numbers the scores from 1; ``*_total`` hold for the whole group.
    """
    pts = (df.where(F.col(score).isNotNull())
             .groupBy(*group, F.col(score).alias("s"))
             .agg(F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") != 1).alias("neg")))
    return _from_the_top(pts.withColumn("one", F.lit(1)), group, {"tp": "pos", "fp": "neg", "place": "one"}).drop("one")


def _from_the_top(points: DataFrame, group: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Running sums by falling score; probabilities spread over ``SCORE_BUCKETS`` tasks' worth of buckets."""
    bucket = -F.floor(F.greatest(F.least("s", F.lit(1.0)), F.lit(0.0)) * SCORE_BUCKETS)
    return running_sums(points, group, bucket, F.desc("s"), sums)


def roc_curve(df: DataFrame, group: Sequence[str], score: str = SCORE,
              drop_intermediate: bool = True) -> DataFrame:
    """Points 0.. of the ROC curve per group, starting at (0, 0) with a null threshold."""
    g = list(group)
    kept = pts = score_points(df, g, score)
    if drop_intermediate:
        # A point lies on the line between its neighbours if the next score holds as many of each class.
        follow = pts.select(*(F.col(c).alias(f"_{c}") for c in g), (F.col("place") - 1).alias("_place"), F.struct("pos", "neg").alias("_next"))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*g, "place"]))
        straight = (F.col("place") > 1) & F.struct("pos", "neg").eqNullSafe(F.col("_next"))
        kept = pts.join(follow, same, "left").where(~straight).select(*pts.columns)
    kept = _from_the_top(kept.withColumn("one", F.lit(1)), g, {"point": "one"})
    first = pts.where("place = 1").select(
        *g, F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("s"),
        F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"), "tp_total", "fp_total")
    points = first.unionByName(kept.select(first.columns))
    return points.select(*g, F.col("point").cast("int").alias("point"), F.col("s").alias("threshold"),
                         F.when(F.col("fp_total") > 0, F.col("fp") / F.col("fp_total")).alias("fpr"),
                         F.when(F.col("tp_total") > 0, F.col("tp") / F.col("tp_total")).alias("tpr"))


def _grouped(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """The frame and group keys, with a constant key added when there is none."""
    if group:
        return df, list(group), False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def roc_auc(df: DataFrame, group: Sequence[str], score: str = SCORE) -> DataFrame:
    """Probability a positive outscores a negative, ties counting half; null for one class."""
    df, g, added = _grouped(df, group)
    lower = F.col("fp_total") - F.col("fp")
    agg = score_points(df, g, score).groupBy(*g).agg(
        F.sum(F.col("pos") * (lower + 0.5 * F.col("neg"))).alias("wins"),
        F.first("tp_total").alias("P"), F.first("fp_total").alias("N"))
    groups = df.select(*g).distinct()
    out = groups.join(agg, g, "left")
    out = out.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("wins") / (F.col("P") * F.col("N"))).alias("roc_auc"))
    return out.drop("_all") if added else out


def pr_curve(df: DataFrame, group: Sequence[str], score: str = SCORE) -> DataFrame:
    """A point per distinct score (ascending), then recall 0 and precision 1."""
    g = list(group)
    pts = score_points(df, g, score)
    body = pts.select(*g, (F.col("place_total") - F.col("place")).cast("int").alias("point"), F.col("s").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("tp_total") > 0, F.col("tp") / F.col("tp_total")).otherwise(F.lit(1.0)).alias("recall"))
    last = pts.where("place = 1").select(
        *g, F.col("place_total").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return body.unionByName(last)


def pr_auc(df: DataFrame, group: Sequence[str], score: str = SCORE) -> DataFrame:
    """Trapezoid area under the precision-recall curve; null when a group has no positive."""
    df, g, added = _grouped(df, group)
    above, scored = F.col("tp") - F.col("pos"), F.col("tp") + F.col("fp")
    # Precision at the next higher score; 1 above the highest.
    higher = F.when(F.col("place") > 1, above / F.greatest(scored - F.col("pos") - F.col("neg"), F.lit(1))).otherwise(1.0)
    area = score_points(df, g, score).groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("tp") / scored + higher) / 2).alias("area"), F.first("tp_total").alias("P"))
    out = df.select(*g).distinct().join(area, g, "left").select(*g, F.when(F.col("P") > 0, F.col("area") / F.col("P")).alias("pr_auc"))
    return out.drop("_all") if added else out


def score_histogram(df: DataFrame, group: Sequence[str], score: str = SCORE, bins: int = 39) -> DataFrame:
    """Counts per group, true class and equal bin on [0, 1]; empty bins kept as 0."""
    g = list(group)
    b = (F.least(F.floor(F.col(score) * F.lit(float(bins))), F.lit(bins - 1)) + 1).cast("int")
    counts = (df.where(F.col(score).isNotNull())
                .groupBy(*g, F.col("y_true").cast("tinyint").alias("y_true"), b.alias("bin"))
                .agg(F.count(F.lit(1)).alias("n")))
    axis = (df.select(*g).distinct()
              .select(*g, F.explode(F.array(F.lit(0).cast("tinyint"), F.lit(1).cast("tinyint"))).alias("y_true"))
              .select(*g, "y_true", F.explode(F.sequence(F.lit(1), F.lit(int(bins)))).alias("bin")))
    out = axis.join(counts, [*g, "y_true", "bin"], "left")
    return out.select(*g, "y_true", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def prediction_diagnostics(df: DataFrame, group: Sequence[str], k: int = 10,
                           score: str = SCORE, index_col: str = "sample_index") -> DataFrame:
    """Class counts per group and the k lowest-index samples with scores to 6 places.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a large group never moves whole.
    """
    g = list(group)
    counts = df.groupBy(*g).agg(
        F.count_if(F.col("y_true") == 0).alias("n_true_0"), F.count_if(F.col("y_true") == 1).alias("n_true_1"),
        F.count_if(F.col("y_pred") == 0).alias("n_pred_0"), F.count_if(F.col("y_pred") == 1).alias("n_pred_1"))
    w = Window.partitionBy(*g).orderBy(index_col)
    first = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(k))
    out = first.join(counts, g, "inner")
    return out.select(*g, index_col, "y_true", "y_pred", F.round(F.col(score), 6).alias("prob"),
                      "n_true_0", "n_true_1", "n_pred_0", "n_pred_1")


def softmax2(l0: Column, l1: Column) -> tuple[Column, Column]:
    """Two-class softmax, shifted by the larger logit for stability."""
    m = F.greatest(l0, l1)
    e0, e1 = F.exp(l0 - m), F.exp(l1 - m)
    return e0 / (e0 + e1), e1 / (e0 + e1)


def predictions_from_logits(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Probabilities and class recomputed from logits; a tie gives class 0."""
    g = list(group)
    rows = df.where(F.col("logit_normal").isNotNull() & F.col("logit_congestion").isNotNull())
    p0, p1 = softmax2(F.col("logit_normal"), F.col("logit_congestion"))
    out = rows.select(*g, "sample_index", "y_pred", p0.alias("prob_normal"), p1.alias("prob_congestion"))
    pred = F.when(F.col("prob_congestion") > F.col("prob_normal"), 1).otherwise(0).cast("tinyint")
    return out.select(*g, "sample_index", "prob_normal", "prob_congestion", pred.alias("pred_class"),
                      (pred == F.col("y_pred")).alias("matches"))


def class_weight_table(train: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Per run: w0, w1 = n / (2 n_c) over its train rows; both 1 when a class is absent."""
    agg = train.groupBy(*run_cols).agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("y_true") == 0).alias("n0"),
                                       F.count_if(F.col("y_true") == 1).alias("n1"))
    absent = (F.col("n0") == 0) | (F.col("n1") == 0)
    return agg.select(*run_cols,
                      F.when(absent, 1.0).otherwise(F.col("n") / (2.0 * F.col("n0"))).alias("w0"),
                      F.when(absent, 1.0).otherwise(F.col("n") / (2.0 * F.col("n1"))).alias("w1"))


def weighted_cross_entropy(df: DataFrame, run_cols: Sequence[str], group: Sequence[str],
                           batch_size: int = 32) -> DataFrame:
    """Class-weighted cross-entropy of logits, averaged over batches of ``batch_size``.

    Class weights come from all train rows of a run, with logits or without.
    """
    rows = df.where(F.col("logit_normal").isNotNull() & F.col("logit_congestion").isNotNull())
    weights = class_weight_table(df.where(F.col("split") == "train"), run_cols)
    l0, l1 = F.col("logit_normal"), F.col("logit_congestion")
    m = F.greatest(l0, l1)
    lse = m + F.log(F.exp(l0 - m) + F.exp(l1 - m))
    nll = lse - F.when(F.col("y_true") == 1, l1).otherwise(l0)
    w = F.when(F.col("y_true") == 1, F.col("w1")).otherwise(F.col("w0"))
    j = rows.join(weights, list(run_cols), "left").withColumn("w", F.coalesce(w, F.lit(1.0)))
    batch = F.floor(F.col("sample_index") / F.lit(int(batch_size)))
    per_batch = j.groupBy(*group, batch.alias("batch")).agg(
        (F.sum(F.col("w") * nll) / F.sum("w")).alias("bl"))
    return per_batch.groupBy(*group).agg(F.count(F.lit(1)).alias("n_batches"), F.avg("bl").alias("loss"))


def compare_models(df: DataFrame, run_cols: Sequence[str] = ("run_id", "model")) -> DataFrame:
    """Mean test metrics per model (nulls ignored), side by side, with gcn - gbt."""
    g = list(run_cols)
    test = df.where(F.col("split") == "test")
    m = metrics_from_confusion(confusion(test, g), g).join(roc_auc(test, g), g, "left")
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    long = m.select("model", F.explode(F.array(*[
        F.struct(F.lit(nm).alias("metric"), F.lit(i).alias("ord"), F.col(nm).cast("double").alias("v"))
        for i, nm in enumerate(names)])).alias("x")).select("model", "x.*")
    wide = long.groupBy("metric", "ord").agg(
        F.avg(F.when(F.col("model") == "gbt", F.col("v"))).alias("gbt"),
        F.avg(F.when(F.col("model") == "gcn", F.col("v"))).alias("gcn"))
    return wide.select("metric", "gbt", "gcn", (F.col("gcn") - F.col("gbt")).alias("diff"))


def _cut_off_scores(hit: Column, positive: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1 of the prediction ``hit`` as aggregates; 0 where nothing can be counted."""
    tp, fp, fn = F.count_if(hit & positive), F.count_if(hit & ~positive), F.count_if(~hit & positive)
    return safe_div(tp, tp + fp), safe_div(tp, tp + fn), safe_div(2 * tp, 2 * tp + fp + fn)


def tuned_thresholds(df: DataFrame, score: str = SCORE) -> DataFrame:
    """Per run: the score cut-off with the best F1 on val, and how it does on test beside a cut-off of 0.5.

    Every score of val is a candidate, and the higher one wins a tie. Without a
    positive in val there is no cut-off; without test rows the test columns are null.
    """
    positive = F.coalesce(F.col("y_true") == 1, F.lit(False))
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score)).select("run_id", "split", F.col(score).alias("s"), positive.alias("y"))
    points = score_points(rows.where("split = 'val'").withColumn("y_true", F.col("y").cast("int")), ["run_id"], "s")
    points = points.withColumn("f1", 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("tp_total")))
    best = points.where("tp_total > 0").groupBy("run_id").agg(F.max(F.struct("f1", "s")).alias("b"))
    best = best.select("run_id", F.col("b.s").alias("threshold"), F.col("b.f1").alias("val_f1"))
    tuned = _cut_off_scores(F.col("s") >= F.col("threshold"), F.col("y"))
    test = (rows.where("split = 'test'").join(best.select("run_id", "threshold"), "run_id", "left").groupBy("run_id", "threshold")
                .agg(*(c.alias(n) for c, n in zip(tuned, ("p", "r", "f"), strict=True)),
                     _cut_off_scores(F.col("s") > 0.5, F.col("y"))[2].alias("test_f1_half")))
    known = lambda c: F.when(F.col("threshold").isNotNull(), F.col(c))
    return (rows.select("run_id").distinct().join(best, "run_id", "left").join(test.drop("threshold"), "run_id", "left")
                .select("run_id", "threshold", "val_f1", known("p").alias("test_precision"), known("r").alias("test_recall"),
                        known("f").alias("test_f1"), "test_f1_half"))


def split_leakage(df: DataFrame, hours: int = 24) -> DataFrame:
    """Per network run and held-out split: samples whose window of ``hours`` hours overlaps one of train.

    Time is cut into spans as long as a window. Two samples of one span always
    overlap, and of the spans beside it only the nearest train sample matters,
    so train shrinks to a first and last instant per span before the join.
    """
    width = int(hours) * 3_600_000_000
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("sample_ts"))
    samples = (df.where("model = 'gcn'").groupBy("run_id", "split", "sample_index").agg(F.min(at).alias("at"))
                 .withColumn("span", F.floor(F.col("at") / width)))
    train = samples.where("split = 'train'")
    spans = train.where("at is not null").groupBy("run_id", "span").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    near = (spans.select("run_id", "lo", "hi", "span", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"))
                 .groupBy("run_id", (F.col("span") + F.col("step")).alias("span"))
                 .agg(F.max(F.when(F.col("step") == 1, F.col("hi"))).alias("before"), F.count_if(F.col("step") == 0).alias("same"),
                      F.min(F.when(F.col("step") == -1, F.col("lo"))).alias("after")))
    overlaps = (F.col("same") > 0) | (F.col("at") - F.col("before") < width) | (F.col("after") - F.col("at") < width)
    held = samples.where("split in ('val', 'test')").join(near, ["run_id", "span"], "left").groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(overlaps).alias("n_overlap"), F.min("at").alias("first"))
    last = train.groupBy("run_id").agg(F.max("at").alias("last"))
    return held.join(last, "run_id", "left").select(
        "run_id", "split", "n", "n_overlap", (F.col("n_overlap") / F.col("n")).alias("share_overlap"),
        (F.col("first") > F.col("last")).alias("after_train"))
