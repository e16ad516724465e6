"""Nearest-neighbour jobs and their evaluation: patient classification,
market-week sales regression, folds and holdouts, cross-validation, grid
search, local outlier factor and neighbour imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import encode as en
from lodestar.operators import evaluate as ev
from lodestar.operators.neighbours import nearest_neighbours
from lodestar.plans.profiling import PATIENT_FEATURES
from lodestar.session import checkpoint
from lodestar.sources import read_table

SPEND = ["tv", "radio", "newspaper"]


def standardized_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return en.StandardScaler.fit(df, PATIENT_FEATURES).transform(df)


def vote(neighbours: DataFrame) -> DataFrame:
    """Share of class-1 neighbours and the majority prediction per query."""
    agg = neighbours.groupBy("qid").agg(F.avg(F.col("outcome").cast("double")).alias("probability"))
    return agg.withColumn("prediction", (F.col("probability") > 0.5).cast("long"))


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each patient's outcome voted by its k nearest patients (itself included)."""
    df = standardized_patients(spark, data_dir)
    nb = nearest_neighbours(df, df, "patient_id", PATIENT_FEATURES, k, payload=("outcome",))
    votes = vote(nb).withColumnRenamed("qid", "patient_id")
    return df.select("patient_id", "outcome").join(votes, "patient_id") \
             .select("patient_id", "outcome", "prediction", "probability")


def knn_regress(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sales of each market-week predicted as the mean of its k nearest
    other market-weeks in unscaled spend."""
    df = read_table(spark, data_dir, "ad_spend")
    nb = nearest_neighbours(df, df, "market_id", SPEND, k, exclude_self=True, payload=("sales",))
    pred = nb.groupBy(F.col("qid").alias("market_id")).agg(F.avg("sales").alias("prediction"))
    return df.select("market_id", "sales").join(pred, "market_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted outcome of the neighbour classifier."""
    return ev.confusion_matrix(knn_classify(spark, data_dir), "outcome", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the neighbour classifier."""
    return ev.classification_report(knn_classify(spark, data_dir), "outcome", "prediction")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the neighbour classifier's probabilities."""
    return ev.auc_by(knn_classify(spark, data_dir), "outcome", "probability")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the neighbour classifier's probabilities."""
    return ev.roc_curve(knn_classify(spark, data_dir), "outcome", "probability")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the neighbour sales regression."""
    return ev.regression_metrics(knn_regress(spark, data_dir), "sales", "prediction")


def split_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 17) -> DataFrame:
    """Seeded exact-size train/test split of the passengers."""
    df = read_table(spark, data_dir, "passengers").select("passenger_id")
    return ev.holdout_split(df, "passenger_id", test_size, seed)


def split_folds(spark: SparkSession, data_dir: str, k: int = 5, stratify_by: str | None = "outcome") -> DataFrame:
    """Contiguous cross-validation folds of the patients, stratified by outcome."""
    df = read_table(spark, data_dir, "patients")
    return ev.assign_folds(df, "patient_id", k, stratify_by).select("patient_id", "fold")


def fold_neighbours(spark: SparkSession, data_dir: str, k: int, folds: int = 5) -> DataFrame:
    """For every patient, its ``k`` nearest patients from the other folds."""
    df = ev.assign_folds(standardized_patients(spark, data_dir), "patient_id", folds, "outcome")
    nb = nearest_neighbours(df, df, "patient_id", PATIENT_FEATURES, k, apart="fold", payload=("outcome",))
    truth = df.select(F.col("patient_id").alias("qid"), "fold", F.col("outcome").alias("actual"))
    return nb.join(truth, "qid")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, folds: int = 5) -> DataFrame:
    """Mean over five stratified folds of accuracy, F1 (class 1) and AUC of
    the neighbour classifier."""
    nb = fold_neighbours(spark, data_dir, k, folds)
    per_row = nb.groupBy("qid", "fold", "actual").agg(F.avg(F.col("outcome").cast("double")).alias("p"))
    per_row = per_row.withColumn("pred", (F.col("p") > 0.5).cast("long"))
    per_fold = per_row.groupBy("fold").agg(
        F.avg((F.col("pred") == F.col("actual")).cast("double")).alias("accuracy"),
        F.count_if((F.col("pred") == 1) & (F.col("actual") == 1)).alias("tp"),
        F.count_if(F.col("pred") == 1).alias("pp"), F.count_if(F.col("actual") == 1).alias("ap"))
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(0.0)
    rec = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    per_fold = per_fold.select("fold", "accuracy", f1.alias("f1"))
    aucs = ev.auc_by(per_row.withColumnRenamed("actual", "label"), "label", "p", by=["fold"])
    joined = per_fold.join(aucs.select("fold", F.coalesce("auc", F.lit(0.0)).alias("auc")), "fold")
    means = joined.agg(F.avg("accuracy").alias("accuracy"), F.avg("f1").alias("f1"), F.avg("auc").alias("auc"))
    return means.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "f1", "auc")]))
        .alias("r")).select("r.*")


def grid_search(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 49, folds: int = 5) -> DataFrame:
    """Five-fold accuracy of the neighbour classifier for every k in
    [k_min, k_max] from one neighbour table at the largest k."""
    nb = fold_neighbours(spark, data_dir, k_max, folds)
    # Each query holds at most k_max ranked neighbours, so this window is small.
    w = Window.partitionBy("qid").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = nb.withColumn("_pos", F.sum("outcome").over(w)).filter(F.col("rank") >= k_min)
    pred = (F.col("_pos") * 2 > F.col("rank")).cast("long")
    per_fold = cum.groupBy(F.col("rank").alias("k"), "fold").agg(
        F.avg((pred == F.col("actual")).cast("double")).alias("acc"))
    per_k = checkpoint(per_fold.groupBy("k").agg(F.avg("acc").alias("mean_accuracy")))
    best = per_k.orderBy(F.col("mean_accuracy").desc(), F.col("k")).first()
    return per_k.select(F.col("k").cast("int").alias("k"), "mean_accuracy",
                        (F.col("k") == F.lit(best["k"] if best else -1)).alias("best"))


def local_outlier_factor(spark: SparkSession, data_dir: str, k: int = 20, flag_rank: int = 4) -> DataFrame:
    """Local outlier factor of every patient over its k nearest other
    patients (unscaled); rows scoring below the ``flag_rank``-th lowest
    score are flagged."""
    df = read_table(spark, data_dir, "patients")
    nb = nearest_neighbours(df, df, "patient_id", PATIENT_FEATURES, k, exclude_self=True)
    kdist = nb.filter(F.col("rank") == k).select(F.col("qid").alias("rid"), F.col("dist").alias("_kdist"))
    reach = nb.join(kdist, "rid").withColumn("_reach", F.greatest("_kdist", "dist"))
    lrd = reach.groupBy("qid").agg((1.0 / (F.avg("_reach") + 1e-10)).alias("_lrd"))
    nb_lrd = nb.join(lrd.select(F.col("qid").alias("rid"), F.col("_lrd").alias("_nlrd")), "rid")
    mean_nb = nb_lrd.groupBy("qid").agg(F.avg("_nlrd").alias("_mean_nlrd"))
    lof = mean_nb.join(lrd, "qid").select(F.col("qid").alias("patient_id"),
                                          (F.col("_mean_nlrd") / F.col("_lrd")).alias("lof"))
    lof = lof.withColumn("score", -F.col("lof")).checkpoint(eager=True)
    lowest = lof.orderBy("score").limit(flag_rank).agg(F.max("score")).first()[0]
    cut = F.lit(lowest) if lowest is not None else F.lit(None).cast("double")
    return lof.withColumn("outlier", F.coalesce(F.col("score") < cut, F.lit(False)))


def impute_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Missing passenger ages and ports filled from the ``k`` nearest passengers
    that have one: the mean age, and the most frequent port (ties to the first in
    the alphabet). Distances are taken on min-max scaled, dummy-encoded class,
    family counts, fare and sex, for ages also the port."""
    df = read_table(spark, data_dir, "passengers")
    encoder = en.OneHotEncoder.fit(df, ["sex", "embarked"], drop_first=True)
    numbers = ["pclass", "sib_sp", "parch", "fare"]
    enc = encoder.transform(df.select("passenger_id", "age", F.col("embarked").alias("port"), *numbers, "sex", "embarked"))
    feats = numbers + encoder.output_columns()
    enc = en.MinMaxScaler.fit(enc, feats).transform(enc)
    out = df.select("passenger_id", "age", "embarked")
    for column, source, used, value in (
            ("age", "age", feats, F.avg("age")),
            ("embarked", "port", [f for f in feats if not f.startswith("embarked_")], F.mode("port", deterministic=True))):
        nb = nearest_neighbours(enc.filter(F.col(source).isNull()), enc.filter(F.col(source).isNotNull()),
                                "passenger_id", used, k, payload=(source,))
        fills = nb.groupBy(F.col("qid").alias("passenger_id")).agg(value.alias("_fill"))
        out = out.join(fills, "passenger_id", "left") \
                 .withColumn(f"{column}_imputed", F.col(column).isNull() & F.col("_fill").isNotNull()) \
                 .withColumn(column, F.coalesce(column, "_fill")).drop("_fill")
    return out


# DuckDB statements of the results they can state.
SPLIT_FOLDS_SQL = """
WITH p AS (SELECT patient_id, row_number() OVER (PARTITION BY outcome ORDER BY patient_id) AS i,
                  count(*) OVER (PARTITION BY outcome) AS n FROM patients),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM p)
SELECT patient_id, CAST(CASE WHEN i <= r * (q + 1) THEN (i - 1) // (q + 1) + 1
                             ELSE r + (i - r * (q + 1) - 1) // q + 1 END AS INTEGER) AS fold FROM q
"""

SPLIT_HOLDOUT_SQL = """
SELECT passenger_id, CASE WHEN row_number() OVER (ORDER BY md5('17:' || CAST(passenger_id AS VARCHAR)), passenger_id)
  <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split FROM passengers
"""

_STD_SQL = "SELECT patient_id, outcome, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in PATIENT_FEATURES) \
    + " FROM patients"

KNN_CLASSIFY_SQL = f"""
WITH s AS ({_STD_SQL}),
d AS (SELECT a.patient_id AS qid, b.patient_id AS rid, b.outcome,
        row_number() OVER (PARTITION BY a.patient_id ORDER BY """ + " + ".join(
    f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in PATIENT_FEATURES) + """, b.patient_id) AS rk
      FROM s a, s b),
v AS (SELECT qid, avg(outcome) AS probability FROM d WHERE rk <= 5 GROUP BY qid)
SELECT p.patient_id, p.outcome, CAST(v.probability > 0.5 AS BIGINT) AS prediction, v.probability
FROM patients p JOIN v ON v.qid = p.patient_id
"""

CONFUSION_MATRIX_SQL = f"""
WITH k AS ({KNN_CLASSIFY_SQL}),
g AS (SELECT a AS actual, b AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b))
SELECT g.actual, g.predicted, count(k.patient_id) AS count,
       (SELECT avg((outcome = prediction)::DOUBLE) FROM k) AS accuracy
FROM g LEFT JOIN k ON k.outcome = g.actual AND k.prediction = g.predicted
GROUP BY g.actual, g.predicted
"""

ROC_AUC_SQL = f"""
WITH k AS ({KNN_CLASSIFY_SQL})
SELECT count(*) FILTER (WHERE outcome = 1) AS positives, count(*) FILTER (WHERE outcome = 0) AS negatives,
  (SELECT sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0 END)
   FROM k a, k b WHERE a.outcome = 1 AND b.outcome = 0)
  / (count(*) FILTER (WHERE outcome = 1) * count(*) FILTER (WHERE outcome = 0)) AS auc
FROM k
"""

KNN_REGRESS_SQL = """
WITH d AS (SELECT a.market_id AS qid, b.sales,
             row_number() OVER (PARTITION BY a.market_id ORDER BY (a.tv - b.tv) * (a.tv - b.tv)
               + (a.radio - b.radio) * (a.radio - b.radio) + (a.newspaper - b.newspaper) * (a.newspaper - b.newspaper),
               b.market_id) AS rk
           FROM ad_spend a, ad_spend b WHERE a.market_id <> b.market_id)
SELECT s.market_id, s.sales, avg(d.sales) AS prediction
FROM ad_spend s JOIN d ON d.qid = s.market_id WHERE d.rk <= 5 GROUP BY s.market_id, s.sales
"""

REGRESSION_METRICS_SQL = f"""
WITH k AS ({KNN_REGRESS_SQL})
SELECT count(*) AS n, avg((sales - prediction) ^ 2) AS mse, sqrt(avg((sales - prediction) ^ 2)) AS rmse,
       avg(abs(sales - prediction)) AS mae,
       CASE WHEN min(sales) < max(sales) THEN 1 - sum((sales - prediction) ^ 2) / (var_pop(sales) * count(*)) END AS r2
FROM k
"""
