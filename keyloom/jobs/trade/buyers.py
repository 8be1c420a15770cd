"""Customer rankings and filters based on purchase history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from keyloom.operators.bloom import bloom_semi_join
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import (
    POSITION,
    ascending,
    descending,
    top_k,
    top_k_with_ties,
)
from keyloom.operators.relationships import (
    keys_matching_all,
    filter_with_match,
    keys_matching_only,
)
from keyloom.plans.lineage import Snapshot
from keyloom.sources import read_table, read_tables


def top_buyers_view(
    spark: SparkSession, data_dir: str, *, k: int = 2, view: str = "top_buyers"
) -> DataFrame:
    """Register the top ``k`` customers by purchase count as a temp view, and return their purchases.

    Only purchases with a non-null part key count towards the ranking, and ties go to the lower customer key.
    The view has ``c_custkey``, ``c_name`` and ``n_purchases``, and stays in the session for other queries.
    """
    orders, lineitem = read_tables(spark, data_dir, "orders", "lineitem")
    order_customers = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey AS c_custkey"
    )
    line_counts = lineitem.groupBy("l_orderkey").agg(count("l_partkey").alias("n"))
    purchase_counts = (
        line_counts.join(order_customers, "l_orderkey")
        .groupBy("c_custkey")
        .agg(F.sum("n").alias("n_purchases"))
    )
    top_customers = top_k(
        _join_customer_names(spark, data_dir, purchase_counts),
        descending("n_purchases") + ascending("c_custkey"),
        k,
    )
    top_customers.drop(POSITION).createOrReplaceTempView(view)

    # Materialize these orders so their size is known. If small, they are broadcast to avoid another shuffle.
    top_customer_orders = Snapshot(
        lookup_join(order_customers, spark.table(view), "c_custkey")
    )
    return lookup_join(lineitem, top_customer_orders.rows, "l_orderkey").select(
        "c_custkey", "c_name", "l_orderkey", "l_partkey", "l_suppkey", "l_returnflag"
    )


def top_buyers_with_ties(
    spark: SparkSession, data_dir: str, *, k: int = 2
) -> DataFrame:
    """Return the top ``k`` customers by order count, including ties."""
    orders = read_table(spark, data_dir, "orders")
    order_counts = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("n_orders")
    )
    return top_k_with_ties(
        _join_customer_names(spark, data_dir, order_counts),
        descending("n_orders"),
        k,
        "buyer_rank",
    )


def buyers_at_stocking_dealers(
    spark: SparkSession,
    data_dir: str,
    *,
    nation_name: str = "NATION_3",
    product: str = "blue ring",
    product_type: str = "STANDARD",
) -> DataFrame:
    """Return customers who bought anything from a supplier in the nation that stocks the given product and type."""
    customer, orders, lineitem, part = read_tables(
        spark, data_dir, "customer", "orders", "lineitem", "part"
    )
    matching_parts = part.filter(
        (col("p_name") == product) & (col("p_type") == product_type)
    )
    matching_stock = lookup_join(
        lineitem, matching_parts, {"l_partkey": "p_partkey"}, "left_semi"
    )
    suppliers = filter_with_match(
        _get_suppliers_in_nation(spark, data_dir, nation_name),
        matching_stock,
        {"s_suppkey": "l_suppkey"},
    )
    supplier_sales = bloom_semi_join(lineitem, suppliers, {"l_suppkey": "s_suppkey"})
    supplier_orders = filter_with_match(
        orders, supplier_sales, {"o_orderkey": "l_orderkey"}
    )
    return filter_with_match(
        customer, supplier_orders, {"c_custkey": "o_custkey"}
    ).select("c_custkey", "c_name")


def products_bought_in_nation(
    spark: SparkSession,
    data_dir: str,
    *,
    nation_name: str = "NATION_3",
    segment: str = "BUILDING",
) -> DataFrame:
    """Return the products bought by customers in the given nation and market segment.

    At scale, the matching orders are too large to broadcast but still a small fraction of all orders. Orders and
    line items are then prefiltered with a Bloom filter before they are shuffled.
    """
    nation, customer, orders, lineitem, part = read_tables(
        spark, data_dir, "nation", "customer", "orders", "lineitem", "part"
    )
    target_nation = nation.filter(col("n_name") == nation_name)
    segment_customers = customer.filter(col("c_mktsegment") == segment)
    matching_customers = lookup_join(
        segment_customers, target_nation, {"c_nationkey": "n_nationkey"}, "left_semi"
    )
    matching_orders = bloom_semi_join(
        orders, matching_customers, {"o_custkey": "c_custkey"}
    )
    matching_lines = bloom_semi_join(
        lineitem, matching_orders, {"l_orderkey": "o_orderkey"}
    )
    return filter_with_match(part, matching_lines, {"p_partkey": "l_partkey"}).select(
        "p_partkey", "p_name"
    )


def buyers_of_every_colour(
    spark: SparkSession, data_dir: str, *, colours: Sequence[str] = ("blue", "red")
) -> DataFrame:
    """Return customers who bought a product in every given colour. The colour is the first word of ``p_name``."""
    part = read_table(spark, data_dir, "part").select(
        "p_partkey", substring_index("p_name", " ", 1).alias("colour")
    )
    matching_parts = part.filter(col("colour").isin(*colours))
    sales = lookup_join(
        read_table(spark, data_dir, "lineitem"),
        matching_parts,
        {"l_partkey": "p_partkey"},
    )
    purchases = _join_buyer_key(sales, read_table(spark, data_dir, "orders"))
    return _join_customer_names(
        spark,
        data_dir,
        keys_matching_all(
            purchases, "c_custkey", *(col("colour") == colour for colour in colours)
        ),
    )


def buyers_without_returns_in_nation(
    spark: SparkSession, data_dir: str, *, nation_name: str = "NATION_3"
) -> DataFrame:
    """Return customers who bought from suppliers in the given nation and never returned an item to any of them."""
    lineitem, orders = read_tables(spark, data_dir, "lineitem", "orders")
    sales = lookup_join(
        lineitem,
        _get_suppliers_in_nation(spark, data_dir, nation_name),
        {"l_suppkey": "s_suppkey"},
        "left_semi",
    )
    customers_without_returns = keys_matching_only(
        _join_buyer_key(sales, orders), "c_custkey", col("l_returnflag") != "R"
    )
    return _join_customer_names(spark, data_dir, customers_without_returns)


def single_dealer_buyers(
    spark: SparkSession, data_dir: str, *, priority: str = "1-URGENT"
) -> DataFrame:
    """Return customers whose orders of the given priority all use a single supplier, with that supplier's key."""
    lineitem, orders = read_tables(spark, data_dir, "lineitem", "orders")
    supplier_key_ranges = (
        _join_buyer_key(lineitem, orders.filter(col("o_orderpriority") == priority))
        .groupBy("c_custkey")
        .agg(F.min("l_suppkey").alias("s_suppkey"), F.max("l_suppkey").alias("highest"))
    )
    return _join_customer_names(
        spark,
        data_dir,
        supplier_key_ranges.filter("s_suppkey = highest").drop("highest"),
    )


def _join_buyer_key(sales: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(
        sales,
        orders.selectExpr("o_orderkey", "o_custkey AS c_custkey"),
        {"l_orderkey": "o_orderkey"},
    )


def _join_customer_names(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> DataFrame:
    return (
        read_table(spark, data_dir, "customer")
        .select("c_custkey", "c_name")
        .join(df, "c_custkey")
    )


def _get_suppliers_in_nation(
    spark: SparkSession, data_dir: str, nation_name: str
) -> DataFrame:
    supplier, nation = read_tables(spark, data_dir, "supplier", "nation")
    target_nation = nation.filter(col("n_name") == nation_name)
    return lookup_join(
        supplier, target_nation, {"s_nationkey": "n_nationkey"}, "left_semi"
    )
