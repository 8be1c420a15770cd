"""Non-equi joins between suppliers and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from keyloom.functions.numbers import to_amount
from keyloom.operators.joins import aggregate_less_than_join
from keyloom.operators.pairs import cross_join
from keyloom.sources import read_tables


def dealer_foreign_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supplier with a non-null nation key, return every other nation and its customer count."""
    supplier, nation, customer = read_tables(
        spark, data_dir, "supplier", "nation", "customer"
    )
    customer_counts = customer.groupBy(col("c_nationkey").alias("n_nationkey")).agg(
        count("*").alias("n_customers")
    )
    markets = (
        nation.select("n_nationkey")
        .join(customer_counts, "n_nationkey", "left")
        .fillna(0, "n_customers")
    )
    suppliers = supplier.select("s_suppkey", "s_nationkey")
    return (
        cross_join(suppliers, markets)
        .filter("n_nationkey <> s_nationkey")
        .drop("s_nationkey")
    )


def poorer_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, return the number of suppliers with a lower balance and the highest of those balances.

    Customers with no such supplier or with a null balance are excluded.
    """
    customer, supplier = read_tables(spark, data_dir, "customer", "supplier")
    customer_balances = customer.select(
        "c_custkey", to_amount("c_acctbal").alias("balance")
    )
    supplier_balances = supplier.select(to_amount("s_acctbal").alias("balance"))
    return aggregate_less_than_join(
        customer_balances, supplier_balances, "balance"
    ).selectExpr("c_custkey", "n_lower AS n_poorer", "nearest_lower AS nearest_balance")
