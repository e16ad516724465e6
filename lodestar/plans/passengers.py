"""Survival modelling jobs on the passenger manifest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.quantiles import column_percentiles
from lodestar.operators import encode as en
from lodestar.operators import evaluate as ev
from lodestar.operators import features as fe
from lodestar.operators import models as mo
from lodestar.operators import outliers as ou
from lodestar.operators.missing import group_statistic, mode_values
from lodestar.session import checkpoint
from lodestar.sources import read_table

KEY, TARGET = "passenger_id", "survived"
SEED = 46
NUMERIC = ["age", "fare", "pclass", "sib_sp", "parch", "name_count", "name_word_count", "name_dr",
           "family_size", "age_pclass", "cabin_bool"]
CATEGORICAL = ["sex", "embarked", "title", "is_alone", "age_cat", "sex_cat"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def derived(df: DataFrame) -> DataFrame:
    """Name features, cabin and alone flags (no statistics needed)."""
    return fe.passenger_flags(fe.with_name_features(df))


class PassengerFeatures:
    """Feature steps fitted on training rows and applied to any rows: age
    filled by title median, port by mode, outliers capped, rare levels
    merged, two-valued text label-encoded, other categories one-hot encoded,
    numbers standardized."""

    def fit(self, train: DataFrame) -> "PassengerFeatures":
        base = derived(train)
        self.age_by_title = checkpoint(group_statistic(base, "age", "title", "median").select("title", "_fill"))
        self.age_median = column_percentiles(base, ["age"], [0.5])["age"][0]
        self.port = mode_values(base, ["embarked"])["embarked"]
        filled = self._fill(base)
        self.fences = ou.fences(filled, ["age", "fare"], 0.25, 0.75)
        banded = fe.passenger_bands(ou.cap_columns(filled, self.fences))
        self.rare = en.RareEncoder.fit(banded, CATEGORICAL, 0.01)
        merged = self.rare.transform(banded)
        self.two = en.two_valued_text_columns(merged, CATEGORICAL)
        self.labels = en.LabelEncoder.fit(merged, self.two)
        self.onehot = en.OneHotEncoder.fit(merged, [c for c in CATEGORICAL if c not in self.two])
        coded = self.onehot.transform(self.labels.transform(merged))
        self.scaler = en.StandardScaler.fit(coded, NUMERIC)
        self.features = NUMERIC + self.two + self.onehot.output_columns()
        return self

    def _fill(self, df: DataFrame) -> DataFrame:
        return df.join(self.age_by_title, "title", "left").withColumns({
            "age": F.coalesce(F.col("age"), F.col("_fill").cast("double"), F.lit(self.age_median).cast("double")),
            "embarked": F.coalesce(F.col("embarked"), F.lit(self.port)),
        }).drop("_fill")

    def transform(self, df: DataFrame) -> DataFrame:
        out = fe.passenger_bands(ou.cap_columns(self._fill(derived(df)), self.fences))
        out = self.onehot.transform(self.labels.transform(self.rare.transform(out)))
        out = self.scaler.transform(out)
        return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features})


def prepare_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw passenger table as a model-ready table (steps fitted on all rows)."""
    df = passengers(spark, data_dir)
    steps = PassengerFeatures().fit(df)
    return steps.transform(df).select(KEY, TARGET, *steps.features)


def _forest(label: str = TARGET) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, numTrees=100, featureSubsetStrategy="sqrt", seed=SEED)


def survival_model(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 17):
    """(model, features, scored holdout) of the engineered survival forest."""
    split = ev.holdout_split(passengers(spark, data_dir), KEY, test_size, seed)
    split = checkpoint(split)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    steps = PassengerFeatures().fit(train)
    model = mo.fit(_forest(), steps.transform(train), steps.features)
    scored = mo.probability_of_one(model.transform(steps.transform(test)))
    return model, steps.features, scored


def survival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predicted for a seeded 30% holdout by a forest trained on the rest."""
    _, _, scored = survival_model(spark, data_dir)
    return scored.select(KEY, TARGET, F.col("prediction").cast("long").alias("prediction"), "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the survival forest's features, ranked."""
    model, feats, _ = survival_model(spark, data_dir)
    rows = mo.importances(model, feats)
    df = spark.createDataFrame(rows, "feature string, importance double")
    # One row per feature: ranking this small table in one task is fine.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


BASELINE_FEATURES = ["pclass", "age", "sib_sp", "parch", "fare", "sex_male", "embarked_Q", "embarked_S"]


def forest_baseline(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 17) -> DataFrame:
    """Survival forest on raw columns (complete rows only), scored on a
    seeded 30% holdout: the baseline for the engineered model."""
    df = passengers(spark, data_dir).dropna()
    df = df.withColumns({"sex_male": (F.col("sex") == "male").cast("double"),
                         "embarked_Q": (F.col("embarked") == "Q").cast("double"),
                         "embarked_S": (F.col("embarked") == "S").cast("double")})
    split = ev.holdout_split(df, KEY, test_size, seed)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    model = mo.fit(_forest(), train, BASELINE_FEATURES)
    scored = mo.probability_of_one(model.transform(test))
    return scored.select(KEY, TARGET, (F.col("probability") > 0.5).cast("long").alias("prediction"),
                         "probability")
