"""Queries over purchases joined to their customer and supplier dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keyloom.functions.numbers import to_amount
from keyloom.operators.joins import lookup_join
from keyloom.operators.pairs import cross_join
from keyloom.sources import read_table, read_tables


def purchase_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its customer, product, supplier, nation and region names, and its net amount.

    Purchases with an unmatched join key are dropped. The net amount is the exact price after the discount.
    """
    purchases = _read_purchases(
        spark, data_dir, _read_suppliers_with_location(spark, data_dir)
    )
    net_amount = to_amount("l_extendedprice") * (1 - to_amount("l_discount"))
    return lookup_join(
        purchases, read_table(spark, data_dir, "part"), {"l_partkey": "p_partkey"}
    ).select(
        "l_orderkey",
        "l_linenumber",
        "c_name",
        "p_name",
        "s_name",
        "n_name",
        "r_name",
        net_amount.cast("decimal(38,4)").alias("net_amount"),
    )


def parts_bought_locally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's purchases where the customer and supplier are in the same nation."""
    purchases = _read_purchases(
        spark, data_dir, read_table(spark, data_dir, "supplier")
    )
    local_purchases = purchases.filter(
        "c_nationkey = s_nationkey AND l_partkey IS NOT NULL"
    )
    return local_purchases.groupBy("l_partkey").agg(count("*").alias("local_purchases"))


def discounts_by_region_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount range per supplier region and customer segment, including combinations with no purchases."""
    region, customer = read_tables(spark, data_dir, "region", "customer")
    group_keys = ["r_regionkey", "c_mktsegment"]
    discount_stats = (
        _read_purchases(spark, data_dir, _read_suppliers_with_location(spark, data_dir))
        .withColumn("discount", to_amount("l_discount"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_purchases"),
            F.min("discount").alias("min_discount"),
            F.max("discount").alias("max_discount"),
        )
    )
    all_combinations = cross_join(
        customer.select("c_mktsegment").dropna().distinct(),
        region.select("r_regionkey"),
    )
    return all_combinations.join(discount_stats, group_keys, "left").fillna(
        0, "n_purchases"
    )


def _read_suppliers_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-join suppliers to nation and region so that purchases need one join instead of three."""
    supplier, nation, region = read_tables(
        spark, data_dir, "supplier", "nation", "region"
    )
    locations = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    return lookup_join(supplier, locations, {"s_nationkey": "n_nationkey"})


def _read_purchases(
    spark: SparkSession, data_dir: str, suppliers: DataFrame
) -> DataFrame:
    lineitem, orders, customer = read_tables(
        spark, data_dir, "lineitem", "orders", "customer"
    )
    orders_with_customer = lookup_join(orders, customer, {"o_custkey": "c_custkey"})
    lines_with_customer = lookup_join(
        lineitem, orders_with_customer, {"l_orderkey": "o_orderkey"}
    )
    return lookup_join(lines_with_customer, suppliers, {"l_suppkey": "s_suppkey"})
