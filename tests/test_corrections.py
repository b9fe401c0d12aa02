"""Exact ties, strict feed values, repeated nations and missing table versions."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.operators import naive_bayes as nb
from reviewlens.plans import decision_support as ds
from reviewlens.sources import feed


def test_equal_products_of_different_factors_tie(spark):
    rows = [
        ("train", 0, "aa bb bb bb bb bb"),
        ("train", 4, "aa aa bb bb bb cc"),
        ("test", 4, "aa bb"),
    ]
    tagged = spark.createDataFrame([(m, c, t.split()) for m, c, t in rows], "data_mode string, label int, words array<string>")
    assert [r["predicted_score"] for r in nb.fit_predict(tagged, nb.PRESET_B, (0, 4)).collect()] == [0]


def test_feed_takes_whole_values_only(spark):
    # Feed records made up for the test, some deliberately malformed.
    payloads = {
        1: '{"review_id":"a","label":3,"posted_at":"2025-01-01T12:30:00Z"}',
        2: '{"review_id":"a"} trailing',
        3: '{"review_id":"a"}{"review_id":"b"}',
        4: '{"review_id":"a"},{"review_id":"b"}',
        5: '{"review_id":"a","posted_at":"12:30:00"}',
        6: '{"review_id":"a","posted_at":"2025"}',
        7: '{"review_id":"a","label":"3\\n"}',
        8: "",
        9: None,
        10: "{}",
    }
    schema = "feed_seq long, data string, received_at timestamp, source string"
    df = spark.createDataFrame([(k, v, dt.datetime(2025, 1, 1), "s") for k, v in payloads.items()], schema)
    got = {r["feed_seq"]: (r["label"], r["posted_at"] is not None) for r in feed.parse_feed(df).collect()}
    assert got == {1: (3, True), 5: (None, False), 6: (None, False), 7: (None, False), 10: (None, False)}


def test_repeated_nation_counts_each_combination_once(spark):
    day = dt.datetime(1994, 5, 1)
    revenue = ds.local_supplier_volume(
        customer=spark.createDataFrame([(1, 7)], "c_custkey long, c_nationkey long"),
        orders=spark.createDataFrame([(1, 1, day)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz"),
        lineitem=spark.createDataFrame(
            [(1, 1, 100.0, 0.0)], "l_orderkey long, l_suppkey long, l_extendedprice double, l_discount double"
        ),
        supplier=spark.createDataFrame([(1, 7)], "s_suppkey long, s_nationkey long"),
        nation=spark.createDataFrame([(7, "JAPAN", 2)] * 2, "n_nationkey long, n_name string, n_regionkey long"),
        region=spark.createDataFrame([(2, "ASIA")], "r_regionkey long, r_name string"),
    )
    assert [r["revenue"] for r in revenue.collect()] == [200.0]
