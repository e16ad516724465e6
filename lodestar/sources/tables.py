"""Readers for the analytics tables, each with a declared schema.

Reading with a declared schema (instead of inferring one) keeps the plan
stable when a file is missing a column or a new file arrives with a wider
type; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("invoice", S), ("stock_code", S), ("description", S), ("quantity", L),
        ("invoice_date", TS), ("price", D), ("customer_id", L), ("country", S),
        ("loaded_at", TS)),
    "app_purchases": _schema(
        ("purchase_id", L), ("price", L), ("source", S), ("sex", S), ("country", S),
        ("age", L), ("purchased_at", TS)),
    "product_reviews": _schema(
        ("review_id", L), ("asin", S), ("reviewer_id", S), ("reviewer_name", S),
        ("helpful", S), ("review_text", S), ("overall", D), ("summary", S),
        ("review_time", S), ("unix_review_time", L), ("day_diff", L),
        ("helpful_yes", L), ("total_vote", L)),
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "movie_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS)),
    "restaurant_bills": _schema(
        ("bill_id", L), ("total_bill", D), ("tip", D), ("sex", S), ("smoker", S),
        ("day", S), ("time", S), ("size", L)),
    "course_reviews": _schema(
        ("review_id", L), ("course", S), ("rating", D), ("progress", D),
        ("timestamp", S), ("questions_asked", L), ("questions_answered", L)),
    "experiment_events": _schema(
        ("event_id", L), ("experiment", S), ("arm", S), ("user_id", L), ("occurred_at", TS), ("value", D)),
    "passengers": _schema(
        ("passenger_id", L), ("survived", L), ("pclass", L), ("name", S), ("sex", S),
        ("age", D), ("sib_sp", L), ("parch", L), ("ticket", S), ("fare", D),
        ("cabin", S), ("embarked", S)),
    "home_sales": _schema(
        ("id", L), ("ms_sub_class", L), ("ms_zoning", S), ("lot_frontage", D),
        ("lot_area", L), ("street", S), ("alley", S), ("lot_shape", S),
        ("neighborhood", S), ("bldg_type", S), ("house_style", S), ("overall_qual", L),
        ("overall_cond", L), ("year_built", L), ("year_remod_add", L),
        ("mas_vnr_type", S), ("mas_vnr_area", D), ("exter_qual", S), ("bsmt_qual", S),
        ("total_bsmt_sf", D), ("gr_liv_area", L), ("full_bath", L),
        ("bedroom_abv_gr", L), ("kitchen_qual", S), ("tot_rms_abv_grd", L),
        ("fireplaces", L), ("fireplace_qu", S), ("garage_type", S),
        ("garage_yr_blt", D), ("garage_cars", D), ("garage_area", D), ("pool_qc", S),
        ("fence", S), ("misc_feature", S), ("mo_sold", L), ("yr_sold", L),
        ("sale_condition", S), ("sale_price", D)),
    "patients": _schema(
        ("patient_id", L), ("pregnancies", L), ("glucose", L), ("blood_pressure", L),
        ("skin_thickness", L), ("insulin", L), ("bmi", D),
        ("diabetes_pedigree_function", D), ("age", L), ("outcome", L)),
    "ad_spend": _schema(
        ("market_id", L), ("week_start", TS), ("tv", D), ("radio", D),
        ("newspaper", D), ("sales", D)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` (``<data_dir>/<name>.parquet``).

    Known tables are read with their declared schema; others fall back to the
    Parquet footer schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
