"""Diabetes screening jobs: logistic models, clustering and principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import cluster as cl
from lodestar.operators import encode as en
from lodestar.operators import evaluate as ev
from lodestar.operators import models as mo
from lodestar.operators import outliers as ou
from lodestar.operators.logistic import fit_logistic
from lodestar.plans.profiling import PATIENT_FEATURES
from lodestar.session import checkpoint_dir
from lodestar.sources import read_table

KEY, TARGET = "patient_id", "outcome"


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Coefficients of L2-regularised (C = 1) logistic regression of outcome
    on the raw measurements."""
    model = fit_logistic(patients(spark, data_dir), PATIENT_FEATURES, TARGET, c)
    rows = [("intercept", model.intercept)] + [(f, float(w)) for f, w in zip(PATIENT_FEATURES, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _prepared(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Cap at the 5th/95th percentile fences and robust-scale, both fitted on ``train``."""
    bounds = ou.fences(train, PATIENT_FEATURES, 0.05, 0.95)
    capped_train = ou.cap_columns(train, bounds)
    scaler = en.RobustScaler.fit(capped_train, PATIENT_FEATURES)
    return scaler.transform(ou.cap_columns(rows, bounds))


def _scores(pred: DataFrame, by: list[str] = ()) -> DataFrame:
    by = list(by)
    agg = pred.groupBy(*by).agg(
        F.avg((F.col("prediction") == F.col(TARGET)).cast("double")).alias("accuracy"),
        F.count_if((F.col("prediction") == 1) & (F.col(TARGET) == 1)).alias("tp"),
        F.count_if(F.col("prediction") == 1).alias("pp"), F.count_if(F.col(TARGET) == 1).alias("ap"))
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(0.0)
    rec = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    auc = ev.auc_by(pred, TARGET, "probability", by)
    out = agg.select(*by, "accuracy", prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))
    return _attach(out, auc, by)


def _attach(out: DataFrame, auc: DataFrame, by: list[str]) -> DataFrame:
    if by:
        return out.join(auc.select(*by, "auc"), by)
    value = auc.first()["auc"]
    return out.withColumn("auc", F.lit(value).cast("double"))


def diabetes_prediction(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC of capped, robust-scaled
    logistic regression: in sample, on a 20% holdout and by 5-fold CV."""
    df = patients(spark, data_dir)
    checkpoint_dir(spark)
    rows = []
    full = _prepared(df, df)
    m = fit_logistic(full, PATIENT_FEATURES, TARGET)
    r = _scores(m.transform(full)).first()
    rows.append(("in_sample", r))
    split = ev.holdout_split(df, KEY, 0.2, seed).checkpoint(eager=True)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    m = fit_logistic(_prepared(train, train), PATIENT_FEATURES, TARGET)
    rows.append(("holdout", _scores(m.transform(_prepared(train, test))).first()))
    folds = ev.assign_folds(df, KEY, 5, TARGET).checkpoint(eager=True)

    def fold(i: int):
        def run():
            tr, te = folds.filter(F.col("fold") != i), folds.filter(F.col("fold") == i)
            model = fit_logistic(_prepared(tr, tr), PATIENT_FEATURES, TARGET)
            return _scores(model.transform(_prepared(tr, te))).first()
        return run
    per_fold = mo.in_parallel([fold(i) for i in range(1, 6)])
    mean = {k: sum(f[k] for f in per_fold) / len(per_fold) for k in ("accuracy", "precision", "recall", "f1", "auc")}
    rows.append(("cv5", mean))
    return spark.createDataFrame(
        [(name, float(v["accuracy"]), float(v["precision"]), float(v["recall"]), float(v["f1"]), float(v["auc"]))
         for name, v in rows],
        "evaluation string, accuracy double, precision double, recall double, f1 double, auc double")


def min_max_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    df = patients(spark, data_dir)
    scaled = en.MinMaxScaler.fit(df, PATIENT_FEATURES).transform(df)
    checkpoint_dir(spark)
    return scaled.checkpoint(eager=True)


def kmeans_cluster(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stable k-means partition of min-max scaled patients, clusters
    numbered by their centres, with the total inertia on every row."""
    scaled = min_max_patients(spark, data_dir)
    centres, inertia = cl.kmeans(scaled, PATIENT_FEATURES, k)
    return cl.assign(scaled, PATIENT_FEATURES, centres).select(
        KEY, "cluster", F.lit(inertia).alias("inertia"))


def kmeans_elbow(spark: SparkSession, data_dir: str, k_max: int = 29, knee_from: int = 2,
                 knee_to: int = 19) -> DataFrame:
    """Inertia for k = 1..k_max and the Kneedle elbow over [knee_from, knee_to]."""
    scaled = min_max_patients(spark, data_dir)
    fits = cl.kmeans_each(scaled, PATIENT_FEATURES, list(range(2, k_max + 1)))
    inertia = {1: cl.total_sum_of_squares(scaled, PATIENT_FEATURES)}
    centres = {}
    for k, (c, i) in zip(range(2, k_max + 1), fits):
        inertia[k], centres[k] = i, c
    # A fit with more clusters must not be worse than one with fewer: when a
    # random start lands badly, restart from the smaller solution plus one centre.
    for k in range(2, k_max + 1):
        if inertia[k] > inertia[k - 1] and k - 1 in centres:
            far = scaled.withColumn("_d", cl.nearest_centre(PATIENT_FEATURES, centres[k - 1])["d2"]) \
                        .orderBy(F.col("_d").desc(), KEY).select(*PATIENT_FEATURES).first()
            start = np.vstack([centres[k - 1], [far[f] for f in PATIENT_FEATURES]])
            c, i = cl.lloyd(scaled, PATIENT_FEATURES, start)
            if i <= inertia[k - 1] + 1e-12:
                inertia[k], centres[k] = i, cl.canonical_order(c)
    ks = list(range(knee_from, knee_to + 1))
    knee = cl.kneedle(ks, [inertia[k] for k in ks])
    rows = [(k, float(inertia[k]), knee is not None and k == int(knee)) for k in range(1, k_max + 1)]
    return spark.createDataFrame(rows, "k int, inertia double, elbow boolean")


def standardized_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    df = patients(spark, data_dir)
    return en.StandardScaler.fit(df, PATIENT_FEATURES).transform(df)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance ratio of each principal component and its running total."""
    vals, _ = cl.pca(standardized_patients(spark, data_dir), PATIENT_FEATURES)
    total = vals.sum()
    ratios = vals / total if total > 0 else vals
    cum = np.cumsum(ratios)
    return spark.createDataFrame([(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cum))],
                                 "component int, explained_ratio double, cumulative double")


def pca_project(spark: SparkSession, data_dir: str, components: int = 2) -> DataFrame:
    """Scores on the first two principal components beside the outcome."""
    std = standardized_patients(spark, data_dir)
    _, vecs = cl.pca(std, PATIENT_FEATURES)
    return std.withColumns(cl.scores(PATIENT_FEATURES, vecs, components)).select(
        KEY, TARGET, *[f"pc{k + 1}" for k in range(components)])
