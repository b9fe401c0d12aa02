"""Each query against independent SQL (DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from reviewlens.plans import classifier as C
from reviewlens.plans import decision_support as D
from reviewlens.plans import reviews as R

TPCH = list(D.TPCH_TABLES)
REVIEWS = ["review_train", "review_test", "stopword_sets"]

CASES = {
    "pricing_summary": (D.pricing_summary_job, D.PRICING_SUMMARY_SQL, TPCH, True),
    "local_supplier_volume": (D.local_supplier_volume_job, D.LOCAL_SUPPLIER_VOLUME_SQL, TPCH, True),
    "local_supplier_volume_all": (D.local_supplier_volume_all_job, D.LOCAL_SUPPLIER_VOLUME_ALL_SQL, TPCH, True),
    "large_orders": (D.large_orders_job, D.LARGE_ORDERS_SQL, TPCH, False),
    "large_volume_customers": (D.large_volume_customers_job, D.LARGE_VOLUME_CUSTOMERS_SQL, TPCH, True),
    "review_token_rows": (R.review_token_rows_job, R.REVIEW_TOKEN_ROWS_SQL, REVIEWS, False),
    "review_bag_of_words": (R.review_bag_of_words_job, R.REVIEW_BAG_OF_WORDS_SQL, REVIEWS, False),
    "review_test_bag_of_words": (R.review_test_bag_of_words_job, R.REVIEW_TEST_BAG_OF_WORDS_SQL, REVIEWS, False),
    "top_words_per_class": (R.top_words_per_class_job, R.TOP_WORDS_PER_CLASS_SQL, REVIEWS, False),
    "review_file_validate": (R.review_file_validate_job, R.REVIEW_FILE_VALIDATE_SQL, REVIEWS, False),
    "nb_word_class_counts": (C.nb_word_class_counts_job, C.NB_WORD_CLASS_COUNTS_SQL, REVIEWS, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    job, sql, tables, ordered = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql, tables)
    assert_same(got, want, ordered=ordered)


def test_per_business_accuracy_adds_up_to_the_overall(spark, sf001):
    overall = C.nb_b_evaluate_job(spark, sf001).first()
    per = C.nb_b_accuracy_by_business_job(spark, sf001).collect()
    assert sum(r.total_reviews for r in per) == overall.total_reviews
    correct = sum(r.total_reviews * r.accuracy_percentage / 100 for r in per)
    assert 100 * correct / overall.total_reviews == pytest.approx(overall.accuracy_percentage)
