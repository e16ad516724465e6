"""Model evaluation: confusion counts, per-class report, ROC, regression
errors, and reproducible train/test splits and folds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.ranking import with_group_position, with_row_number, with_running_sum
from lodestar.operators.sampling import hash_order


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: list = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) over all class pairs, zeros included,
    with the overall accuracy on every row."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
               .agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual bigint, predicted bigint")
    acc = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]
    return (grid.join(counts, ["actual", "predicted"], "left")
                .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                        F.lit(acc).cast("double").alias("accuracy")))


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def classification_report(df: DataFrame, label: str, prediction: str, classes: list = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and
    weighted averages; a zero denominator gives 0."""
    rows = df.groupBy(F.col(label).alias("a"), F.col(prediction).alias("p")).count().collect()
    cm = {(r["a"], r["p"]): r["count"] for r in rows}
    total = sum(cm.values())
    out, stats = [], []
    for c in classes:
        tp = cm.get((c, c), 0)
        pred_c = sum(v for (a, p), v in cm.items() if p == c)
        act_c = sum(v for (a, p), v in cm.items() if a == c)
        prec, rec = _div(tp, pred_c), _div(tp, act_c)
        f1 = _div(2 * prec * rec, prec + rec)
        stats.append((prec, rec, f1, act_c))
        out.append((str(c), prec, rec, f1, act_c))
    acc = _div(sum(cm.get((c, c), 0) for c in classes), total)
    out.append(("accuracy", None, None, acc, total))
    k = len(classes)
    out.append(("macro avg", sum(s[0] for s in stats) / k, sum(s[1] for s in stats) / k,
                sum(s[2] for s in stats) / k, total))
    out.append(("weighted avg", *[_div(sum(s[i] * s[3] for s in stats), total) for i in range(3)], total))
    return df.sparkSession.createDataFrame(
        out, "label string, precision double, recall double, f1 double, support bigint")


def auc_by(df: DataFrame, label: str, score: str, by: list[str] = ()) -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative)
    pairs where the positive scores higher, ties counting one half.

    Counts per distinct score and a running count of negatives below each
    score give the answer without forming pairs or a global window.
    """
    by = list(by)
    per = df.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    run = with_running_sum(per, [F.col(c) for c in by] + [F.col("_s")], "_neg", "_neg_below", inclusive=False)
    if by:
        starts = with_running_sum(per.groupBy(*by).agg(F.sum("_neg").alias("_gneg")),
                                  [F.col(c) for c in by], "_gneg", "_gstart", inclusive=False)
        run = run.join(starts.select(*by, "_gstart"), by)
        below = F.col("_neg_below") - F.col("_gstart")
    else:
        below = F.col("_neg_below")
    agg = run.groupBy(*by).agg(
        F.sum(F.col("_pos") * (below + 0.5 * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, highest first, after a
    start row at +infinity."""
    totals = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    p, n = totals["p"], totals["n"]
    per = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    run = with_running_sum(per, [-F.col("threshold")], "_pos", "_tp")
    run = with_running_sum(run, [-F.col("threshold")], "_neg", "_fp")
    curve = run.select("threshold",
                       (F.col("_fp") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("fpr"),
                       (F.col("_tp") / F.lit(float(p)) if p else F.lit(None).cast("double")).alias("tpr"))
    start = df.sparkSession.createDataFrame([(math.inf, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(curve)


def regression_metrics(df: DataFrame, actual: str, prediction: str, by: list[str] = ()) -> DataFrame:
    """MSE, RMSE, MAE and R squared over rows with both values."""
    d = df.filter(F.col(actual).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(actual) - F.col(prediction)
    agg = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                             F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
                             F.var_pop(actual).alias("_var"), F.min(actual).alias("_lo"),
                             F.max(actual).alias("_hi"))
    r2 = F.when(F.col("_lo") < F.col("_hi"), 1 - F.col("_sse") / (F.col("_var") * F.col("n")))
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def holdout_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 17) -> DataFrame:
    """Adds ``split`` ('test' for exactly ceil(test_size * n) rows, else
    'train'); the choice depends only on the seed and the key."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    ranked = with_row_number(df, [hash_order(key, seed), F.col(key)], "_h_rank")
    return ranked.withColumn("split", F.when(F.col("_h_rank") <= n_test, "test").otherwise("train")) \
                 .drop("_h_rank")


def fold_of(position: Column, size: Column, k: int) -> Column:
    """Fold (1..k) of a 1-based position in contiguous blocks; the first
    ``size mod k`` blocks have one row more."""
    q = F.floor(size / k)
    r = size - q * k
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
            .otherwise(r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def assign_folds(df: DataFrame, key: str, k: int = 5, stratify_by: str | None = None) -> DataFrame:
    """Contiguous folds in ``key`` order, per class when stratified."""
    group = [stratify_by] if stratify_by else []
    if not group:
        df = df.withColumn("_all", F.lit(0))
        group = ["_all"]
    pos = with_group_position(df, group, [F.col(key)], "_pos", "_size")
    out = pos.withColumn("fold", fold_of(F.col("_pos"), F.col("_size"), k)).drop("_pos", "_size")
    return out.drop("_all") if "_all" in out.columns else out
