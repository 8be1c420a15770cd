"""Product catalogue and pricing queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from keyloom.functions.logic import matching_labels
from keyloom.functions.numbers import to_amount
from keyloom.operators.groups import is_max, is_min
from keyloom.operators.joins import lookup_join
from keyloom.operators.relationships import keys_matching_only, find_peers
from keyloom.sources import read_table, read_tables


def cheapest_and_dearest_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with the minimum or maximum list price."""
    products = _read_product_prices(spark, data_dir)
    extreme_labels = matching_labels(
        {"cheapest": is_min(products, "price"), "dearest": is_max(products, "price")}
    )
    return products.withColumn("extremes", extreme_labels).select(
        explode("extremes").alias("extreme"), *products.columns
    )


def cheapest_open_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-priced open line items with a positive quantity and a matching supplier, including ties."""
    lineitem, supplier = read_tables(spark, data_dir, "lineitem", "supplier")
    available_lines = lineitem.filter(
        (col("l_linestatus") == "O") & (to_amount("l_quantity") > 0)
    )
    offers = available_lines.select(
        "l_orderkey",
        "l_partkey",
        "l_suppkey",
        to_amount("l_extendedprice").alias("price"),
    )
    suppliers = supplier.selectExpr("s_suppkey AS l_suppkey", "s_name")
    min_price_per_supplier = (
        offers.groupBy("l_suppkey")
        .agg(F.min("price").alias("price"))
        .join(suppliers, "l_suppkey")
    )
    return lookup_join(
        offers.filter(is_min(min_price_per_supplier, "price")), suppliers, "l_suppkey"
    )


def expected_revenue_by_product(
    spark: SparkSession, data_dir: str, *, min_units: int = 200, max_units: int = 5_000
) -> DataFrame:
    """Return the expected revenue (list price times units) of each product whose total units are in the given range."""
    stock = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_partkey").alias("p_partkey"))
        .agg(F.sum(to_amount("l_quantity")).alias("units"))
        .filter(col("units").between(min_units, max_units))
    )
    return (
        _read_product_prices(spark, data_dir)
        .join(stock, "p_partkey")
        .withColumn("revenue", expr("price * units"))
    )


def models_never_of_type(
    spark: SparkSession, data_dir: str, *, product_type: str = "STANDARD"
) -> DataFrame:
    """Return the (brand, product name) pairs that are never offered in the given type."""
    part = read_table(spark, data_dir, "part").filter(
        "p_brand IS NOT NULL AND p_name IS NOT NULL"
    )
    return keys_matching_only(
        part, ["p_brand", "p_name"], col("p_type") != product_type
    )


def products_sharing_a_variant(
    spark: SparkSession, data_dir: str, *, product: str = "blue ring"
) -> DataFrame:
    """Return the product names that share a (type, size) pair with ``product``, including ``product`` itself."""
    return find_peers(
        read_table(spark, data_dir, "part"),
        "p_name",
        ["p_type", "p_size"],
        product,
        keep_anchor=True,
    )


def _read_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part").select(
        "p_partkey", "p_name", to_amount("p_retailprice").alias("price")
    )
