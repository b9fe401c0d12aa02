"""Decision-support queries on small hand-built tables: NULL groups, the inclusive cutoff,
NULL and unmatched keys, repeated lines and the top-k cut."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.plans import decision_support as D

D0 = dt.datetime(1998, 9, 2)


@pytest.fixture(scope="module")
def lineitem(spark):
    rows = [
        # orderkey, suppkey, qty, price, disc, tax, flag, status, shipdate
        (1, 1, 10.0, 100.0, 0.1, 0.0, "A", "F", D0),  # on the cutoff day: kept
        (1, 1, 10.0, 100.0, 0.1, 0.0, "A", "F", D0),  # a repeated line counts twice
        (2, 2, 200.0, 50.0, 0.0, 0.1, "N", "O", D0 + dt.timedelta(days=1)),  # after the cutoff
        (2, 2, 250.0, 60.0, 0.0, 0.0, None, "O", dt.datetime(1995, 1, 1)),  # NULL flag is a group
        (3, 1, None, 70.0, 0.05, 0.0, "R", "F", dt.datetime(1996, 3, 1)),  # NULL quantity skipped
        (4, 3, 301.0, 10.0, 0.0, 0.0, "R", "F", None),  # NULL ship date excluded from Q1
        (5, 9, 150.0, 10.0, 0.0, 0.0, "R", "F", dt.datetime(1996, 1, 1)),
        (5, 9, 160.0, 10.0, 0.0, 0.0, "R", "F", dt.datetime(1996, 1, 2)),
    ]
    schema = (
        "l_orderkey long, l_suppkey long, l_quantity double, l_extendedprice double, l_discount double, "
        "l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_pricing_summary_groups_and_cutoff(lineitem):
    got = [tuple(r) for r in D.pricing_summary(lineitem).collect()]
    assert [(r[0], r[1], r[-1]) for r in got] == [(None, "O", 1), ("A", "F", 2), ("R", "F", 3)]
    a = got[1]
    assert a[2:6] == pytest.approx((20.0, 200.0, 180.0, 180.0))
    r = got[2]
    assert r[2] == 310.0 and r[6] == pytest.approx(155.0)  # the NULL quantity is skipped in sum and mean


def test_large_orders_threshold_is_strict(lineitem):
    got = sorted(tuple(r) for r in D.large_orders(lineitem).collect())
    assert got == [(2, 450.0), (4, 301.0), (5, 310.0)]


def test_large_volume_customers_top_k(spark, lineitem):
    orders = spark.createDataFrame(
        [(2, 10, 500.0, dt.datetime(1996, 1, 1)), (4, 11, 900.0, dt.datetime(1997, 1, 1)), (5, 99, 900.0, dt.datetime(1995, 1, 1))],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz",
    )
    customer = spark.createDataFrame([(10, "c10", 1), (11, "c11", 2)], "c_custkey long, c_name string, c_nationkey int")
    got = [tuple(r) for r in D.large_volume_customers(customer, orders, lineitem, k=2).collect()]
    # order 5 has no customer; the rest in price order
    assert got == [("c11", 11, 4, dt.datetime(1997, 1, 1), 900.0, 301.0), ("c10", 10, 2, dt.datetime(1996, 1, 1), 500.0, 450.0)]
    assert len(D.large_volume_customers(customer, orders, lineitem, k=1).collect()) == 1


def test_local_supplier_volume_needs_the_same_nation(spark, lineitem):
    orders = spark.createDataFrame(
        [(1, 10, dt.datetime(1994, 6, 1)), (3, 11, dt.datetime(1994, 12, 31)), (5, 10, dt.datetime(1995, 1, 1))],
        "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz",
    )
    customer = spark.createDataFrame([(10, "c10", 1), (11, "c11", 2)], "c_custkey long, c_name string, c_nationkey int")
    supplier = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "s_suppkey long, s_nationkey int")
    nation = spark.createDataFrame([(1, "N1", 7), (2, "N2", 7)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(7, "ASIA"), (8, "asia")], "r_regionkey int, r_name string")
    got = [tuple(r) for r in D.local_supplier_volume(customer, orders, lineitem, supplier, nation, region).collect()]
    # order 1: customer nation 1, supplier 1 in nation 1 (two repeated lines); order 3: customer
    # nation 2 but supplier 1 is in nation 1, so it does not count; order 5 is outside the year
    assert got == [("N1", pytest.approx(180.0))]
    everything = D.local_supplier_volume_all(customer, orders, lineitem, supplier, nation, region).collect()
    assert sorted((r.r_name, r.order_year, r.n_name) for r in everything) == [("ASIA", 1994, "N1")]
