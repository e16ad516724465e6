"""Each job that has a SQL statement of its result must return the same rows
as DuckDB running that statement over the same Parquet tables (sf0.01)."""

from __future__ import annotations

import pytest

from lodestar.plans import (advertising, cleaning, customers, experiments, features, lifetime, movies,
                            neighbours, personas, profiling, reviews)
from tests.conftest import duckdb_views
from tests.helpers import assert_same_rows



def order_value_of_given_model(spark, data_dir):
    return lifetime.expected_order_value(spark, data_dir, p=3.0, q=4.0, v=20.0)


CASES = [
    (customers.rfm_segmentation, customers.RFM_SEGMENTS_SQL),
    (customers.segment_profile, customers.SEGMENT_PROFILE_SQL),
    (customers.transactions_clean, customers.TRANSACTIONS_CLEAN_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (features.home_quality_total, features.HOME_QUALITY_TOTAL_SQL),
    (lifetime.lifetime_summary, lifetime.LIFETIME_SUMMARY_SQL),
    (order_value_of_given_model, lifetime.EXPECTED_ORDER_VALUE_SQL),
    (personas.persona_segmentation, personas.PERSONA_SEGMENTS_SQL),
    (personas.persona_lookup, personas.PERSONA_LOOKUP_SQL),
    (personas.persona_price_pivot, personas.PERSONA_PRICE_PIVOT_SQL),
    (personas.bin_edges, personas.AGE_BANDS_SQL),
    (personas.bin_equal_width, personas.PRICE_BANDS_SQL),
    (reviews.review_scores, reviews.REVIEW_SCORES_SQL),
    (reviews.review_ranking, reviews.REVIEW_RANKING_SQL),
    (reviews.product_ranking, reviews.PRODUCT_RANKING_SQL),
    (reviews.rating_time_weighted, reviews.RATING_TIME_WEIGHTED_SQL),
    (movies.rating_matrix, movies.RATING_MATRIX_SQL),
    (movies.item_search, movies.ITEM_SEARCH_SQL),
    (movies.item_based_recommendation, movies.ITEM_BASED_SQL),
    (movies.similar_users, movies.SIMILAR_USERS_SQL),
    (movies.user_based_recommendation, movies.USER_BASED_SQL),
    (movies.sample_rows, movies.SAMPLE_ROWS_SQL),
    (profiling.profile_table, profiling.PROFILE_TABLE_SQL),
    (profiling.column_roles, profiling.COLUMN_ROLES_SQL),
    (profiling.category_summary, profiling.CATEGORY_SUMMARY_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.target_by_category, profiling.TARGET_BY_CATEGORY_SQL),
    (profiling.rare_report, profiling.RARE_REPORT_SQL),
    (profiling.variation_ranking, profiling.VARIATION_RANKING_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.correlated_columns, profiling.CORRELATED_COLUMNS_SQL),
    (profiling.target_correlations, profiling.TARGET_CORRELATIONS_SQL),
    (profiling.numeric_by_target, profiling.NUMERIC_BY_TARGET_SQL),
    (profiling.histogram, profiling.HISTOGRAM_SQL),
    (profiling.box_summary, profiling.BOX_SUMMARY_SQL),
    (cleaning.missing_report, cleaning.MISSING_REPORT_SQL),
    (cleaning.missing_patterns, cleaning.MISSING_PATTERNS_SQL),
    (cleaning.missing_vs_target, cleaning.MISSING_VS_TARGET_SQL),
    (cleaning.outlier_bounds, cleaning.OUTLIER_BOUNDS_SQL),
    (cleaning.outlier_rows, cleaning.OUTLIER_ROWS_SQL),
    (cleaning.outlier_remove, cleaning.OUTLIER_REMOVE_SQL),
    (cleaning.outlier_cap, cleaning.OUTLIER_CAP_SQL),
    (cleaning.impute_constant, cleaning.IMPUTE_CONSTANT_SQL),
    (cleaning.impute_by_group, cleaning.IMPUTE_BY_GROUP_SQL),
    (experiments.pair_correlation, experiments.PAIR_CORRELATION_SQL),
    (features.encode_label, features.ENCODE_LABEL_SQL),
    (features.encode_one_hot, features.ENCODE_ONE_HOT_SQL),
    (features.bin_quantile, features.BIN_QUANTILE_SQL),
    (features.feature_text, features.FEATURE_TEXT_SQL),
    (features.feature_bands, features.FEATURE_BANDS_SQL),
    (features.home_interactions, features.HOME_INTERACTIONS_SQL),
    (features.course_date_features, features.COURSE_DATE_FEATURES_SQL),
    (features.scale_min_max, features.SCALE_MIN_MAX_SQL),
    (features.scale_standard, features.SCALE_STANDARD_SQL),
    (features.scale_robust, features.SCALE_ROBUST_SQL),
    (neighbours.knn_classify, neighbours.KNN_CLASSIFY_SQL),
    (neighbours.knn_regress, neighbours.KNN_REGRESS_SQL),
    (neighbours.confusion_matrix, neighbours.CONFUSION_MATRIX_SQL),
    (neighbours.roc_auc, neighbours.ROC_AUC_SQL),
    (neighbours.regression_metrics, neighbours.REGRESSION_METRICS_SQL),
    (neighbours.split_folds, neighbours.SPLIT_FOLDS_SQL),
    (neighbours.split_holdout, neighbours.SPLIT_HOLDOUT_SQL),
    (advertising.linear_simple, advertising.LINEAR_SIMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    expected = duckdb_views(sf001).execute(sql).df()
    assert_same_rows(got, expected)
