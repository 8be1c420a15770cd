"""Order metrics and consistency checks between orders and line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from keyloom.functions.numbers import to_amount, safe_divide
from keyloom.operators.joins import lookup_join
from keyloom.operators.relationships import filter_without_match
from keyloom.sources import read_tables


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no line items."""
    orders, lineitem = read_tables(spark, data_dir, "orders", "lineitem")
    return filter_without_match(orders, lineitem, {"o_orderkey": "l_orderkey"}).select(
        "o_orderkey",
        "o_custkey",
        "o_orderstatus",
        to_amount("o_totalprice").alias("order_total"),
    )


def lines_above_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose price exceeds the recorded order total, with the excess amount."""
    orders, lineitem = read_tables(spark, data_dir, "orders", "lineitem")
    line_prices = lineitem.select(
        "l_orderkey", "l_linenumber", to_amount("l_extendedprice").alias("line_price")
    )
    order_totals = orders.select(
        "o_orderkey", to_amount("o_totalprice").alias("order_total")
    )
    return (
        lookup_join(line_prices, order_totals, {"l_orderkey": "o_orderkey"})
        .filter("line_price > order_total")
        .withColumn("excess", expr("line_price - order_total"))
    )


def repeat_buyer_mean_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "BUILDING",
    min_orders: int = 2
) -> DataFrame:
    """Return the mean order value of each customer in a market segment with at least ``min_orders`` orders."""
    customer, orders = read_tables(spark, data_dir, "customer", "orders")
    order_stats = (
        orders.select(
            col("o_custkey").alias("c_custkey"),
            to_amount("o_totalprice").alias("value"),
        )
        .groupBy("c_custkey")
        .agg(
            count("*").alias("n_orders"),
            safe_divide(F.sum("value"), count("value")).alias("mean_order"),
        )
        .filter(col("n_orders") >= min_orders)
    )
    return (
        customer.filter(col("c_mktsegment") == segment)
        .select("c_custkey", "c_name")
        .join(order_stats, "c_custkey")
    )
