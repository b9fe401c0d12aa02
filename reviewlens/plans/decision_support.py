"""Decision-support queries over the TPC-H tables: pricing summary (Q1), same-nation
supplier revenue (Q5, one region-year and all of them) and large orders (Q18).

Each query is a declarative DataFrame plan; Catalyst pushes the date and name filters
into the Parquet scans and prunes every column the query does not read. Only ``nation``
and ``region`` are broadcast: they have a fixed size (25 and 5 rows) at every scale, so
their size bound holds no matter how large the fact tables grow. Joins between the growing
tables are left to sort-merge / AQE, which switches to a broadcast at run time when a
filtered side turns out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.tables import load_table


def _day_start(df: DataFrame, column: str, day: dt.date) -> Column:
    """A literal for midnight of ``day`` typed like ``df[column]``, so the comparison is
    pushed into the Parquet scan instead of casting every row."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.lit(day)
    text = day.isoformat() + " 00:00:00"
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(F.lit(text))
    return F.to_timestamp(F.lit(text))


def _add_years(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:  # 29 February
        return day.replace(year=day.year + years, day=28)


def disc_price() -> Column:
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


# ---------------------------------------------------------------------------------------
# Q1: pricing summary
# ---------------------------------------------------------------------------------------


def pricing_summary(lineitem: DataFrame, as_of: str = "1998-12-01", days: int = 90) -> DataFrame:
    """Quantities, prices, discounts and line counts per return flag and line status, for
    lines shipped on or before ``as_of - days`` (the date of ``l_shipdate``)."""
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    next_day = cutoff + dt.timedelta(days=1)
    kept = lineitem.where(F.col("l_shipdate") < _day_start(lineitem, "l_shipdate", next_day))
    return (
        kept.groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("sum_base_price"),
            F.sum(disc_price()).alias("sum_disc_price"),
            F.sum(disc_price() * (1 + F.col("l_tax"))).alias("sum_charge"),
            F.avg("l_quantity").alias("avg_qty"),
            F.avg("l_extendedprice").alias("avg_price"),
            F.avg("l_discount").alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy(F.asc_nulls_first("l_returnflag"), F.asc_nulls_first("l_linestatus"))
    )


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       sum(l_quantity) AS sum_qty,
       sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty,
       avg(l_extendedprice) AS avg_price,
       avg(l_discount) AS avg_disc,
       count(*) AS count_order
FROM lineitem
WHERE CAST(l_shipdate AS DATE) <= DATE '1998-12-01' - INTERVAL 90 DAY
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST
"""


# ---------------------------------------------------------------------------------------
# Q5: same-nation supplier revenue
# ---------------------------------------------------------------------------------------


def _region_nations(nation: DataFrame, region: DataFrame, region_name: str | None) -> DataFrame:
    """(n_nationkey, n_name, r_name) for the nations of one region, or of all regions.
    Both inputs have a fixed size, so the result is broadcast wherever it is joined."""
    regions = region.select("r_regionkey", "r_name")
    if region_name is not None:
        regions = regions.where(F.col("r_name") == region_name)
    return nation.select("n_nationkey", "n_name", "n_regionkey").join(
        F.broadcast(regions), F.col("n_regionkey") == F.col("r_regionkey")
    ).select("n_nationkey", "n_name", "r_name")


def _same_nation_lines(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    supplier: DataFrame,
    nations: DataFrame,
) -> DataFrame:
    """Lines whose order's customer and whose supplier share a nation of ``nations``.

    Customers and suppliers are first narrowed to the chosen nations through a broadcast of
    the (fixed-size) nation list; the line-supplier join then matches on the supplier key
    and the nation key together, which enforces the shared nation without a later filter.
    """
    nb = F.broadcast(nations)
    cust = customer.select("c_custkey", "c_nationkey").join(
        nb, F.col("c_nationkey") == F.col("n_nationkey")
    )
    supp = supplier.select("s_suppkey", "s_nationkey").join(
        F.broadcast(nations.select("n_nationkey")), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    ).select("s_suppkey", "s_nationkey")
    order_cust = orders.join(cust, F.col("o_custkey") == F.col("c_custkey"))
    lines = lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount").join(
        order_cust, F.col("l_orderkey") == F.col("o_orderkey")
    )
    return lines.join(
        supp,
        (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey")),
    )


def local_supplier_volume(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    region_name: str = "ASIA",
    start: str = "1994-01-01",
) -> DataFrame:
    """Discounted revenue per nation of one region for the order year starting ``start``,
    counting only lines whose customer and supplier share the nation; highest first."""
    first = dt.date.fromisoformat(start)
    year_orders = orders.select("o_orderkey", "o_custkey", "o_orderdate").where(
        (F.col("o_orderdate") >= _day_start(orders, "o_orderdate", first))
        & (F.col("o_orderdate") < _day_start(orders, "o_orderdate", _add_years(first, 1)))
    ).select("o_orderkey", "o_custkey")
    nations = _region_nations(nation, region, region_name)
    lines = _same_nation_lines(customer, year_orders, lineitem, supplier, nations)
    return (
        lines.groupBy("n_name")
        .agg(F.sum(disc_price()).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("n_name"))
    )


LOCAL_SUPPLIER_VOLUME_SQL = """
SELECT n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM customer, orders, lineitem, supplier, nation, region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey
  AND r_name = 'ASIA'
  AND o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1994-01-01' + INTERVAL 1 YEAR
GROUP BY n_name
ORDER BY revenue DESC, n_name
"""


def local_supplier_volume_all(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Same-nation discounted revenue for every region, order year and nation in one pass
    over the line items (one shuffle per join, one aggregation)."""
    dated = orders.where(F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year")
    )
    nations = _region_nations(nation, region, None)
    lines = _same_nation_lines(customer, dated, lineitem, supplier, nations)
    return (
        lines.groupBy("r_name", "order_year", "n_name")
        .agg(F.sum(disc_price()).alias("revenue"))
        .orderBy("r_name", "order_year", F.desc("revenue"), "n_name")
    )


LOCAL_SUPPLIER_VOLUME_ALL_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, n_name,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM customer, orders, lineitem, supplier, nation, region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey
  AND o_orderdate IS NOT NULL
GROUP BY r_name, order_year, n_name
ORDER BY r_name, order_year, revenue DESC, n_name
"""


# ---------------------------------------------------------------------------------------
# Q18: large orders
# ---------------------------------------------------------------------------------------


def large_orders(lineitem: DataFrame, threshold: float = 300) -> DataFrame:
    """Orders whose lines' total quantity is strictly above ``threshold``, from the line
    items alone: one aggregation, partially combined before its shuffle."""
    return (
        lineitem.where(F.col("l_orderkey").isNotNull())
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("sum_qty"))
        .where(F.col("sum_qty") > threshold)
    )


LARGE_ORDERS_SQL = """
SELECT l_orderkey, sum(l_quantity) AS sum_qty
FROM lineitem
WHERE l_orderkey IS NOT NULL
GROUP BY l_orderkey
HAVING sum(l_quantity) > 300
"""


def large_volume_customers(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    threshold: float = 300,
    k: int = 100,
) -> DataFrame:
    """The ``k`` most expensive orders whose total line quantity exceeds ``threshold``,
    with their customer and quantity.

    The per-order quantity is aggregated once and reused as the output sum, so the line
    items are scanned and shuffled a single time. The top-k runs as a bounded partial sort
    per partition (TakeOrderedAndProject), not a global sort; ``o_orderkey`` makes the
    order total so repeated runs return the same rows.
    """
    big = large_orders(lineitem, threshold)
    candidates = (
        big.join(
            orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
            F.col("l_orderkey") == F.col("o_orderkey"),
        )
        .join(customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
    )
    return (
        candidates.select(
            "c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice", "sum_qty"
        )
        .orderBy(F.desc("o_totalprice"), F.asc("o_orderdate"), F.asc("o_orderkey"))
        .limit(k)
    )


LARGE_VOLUME_CUSTOMERS_SQL = """
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum(l_quantity) AS sum_qty
FROM customer, orders, lineitem
WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem GROUP BY l_orderkey HAVING sum(l_quantity) > 300)
  AND c_custkey = o_custkey AND o_orderkey = l_orderkey
GROUP BY c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice
ORDER BY o_totalprice DESC, o_orderdate, o_orderkey
LIMIT 100
"""


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------

TPCH_TABLES = ("customer", "orders", "lineitem", "supplier", "nation", "region")


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in TPCH_TABLES}


def pricing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing_summary(load_table(spark, data_dir, "lineitem"))


def local_supplier_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_supplier_volume(**_tables(spark, data_dir))


def local_supplier_volume_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_supplier_volume_all(**_tables(spark, data_dir))


def large_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_orders(load_table(spark, data_dir, "lineitem"))


def large_volume_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return large_volume_customers(t["customer"], t["orders"], t["lineitem"])
