"""Supplier stock aggregations and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from keyloom.functions.numbers import to_amount
from keyloom.functions.text import format_template
from keyloom.operators.groups import group_means, is_above_average, is_max
from keyloom.operators.joins import lookup_join
from keyloom.operators.relationships import filter_with_match
from keyloom.operators.reports import publish_report
from keyloom.plans.lineage import Snapshot
from keyloom.sources import read_table, read_tables
from keyloom.sources.warehouse import Warehouse


def dealers_above_average_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers whose total units are above the average across suppliers.

    The average covers every supplier key with a non-null quantity, including keys missing from ``supplier``.
    """
    totals = _sum_units_per_supplier(spark, data_dir)
    return _join_supplier_details(
        spark, data_dir, totals.filter(is_above_average(totals, "total_units"))
    )


def best_average_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all suppliers tied for the highest mean units per stock row."""
    means = group_means(_read_stock(spark, data_dir), "l_suppkey", "units")
    top_suppliers = means.filter(is_max(means, "exact_mean")).selectExpr(
        "l_suppkey", "mean AS mean_units"
    )
    return _join_supplier_details(spark, data_dir, top_suppliers)


def dealers_in_stock_range(
    spark: SparkSession,
    data_dir: str,
    *,
    min_units: int = 100,
    max_units: int = 15_000,
    above_mean: int = 10,
) -> DataFrame:
    """Return suppliers with total units in the given range and mean units per stock row above ``above_mean``."""
    means = group_means(_read_stock(spark, data_dir), "l_suppkey", "units")
    total = col("total")
    matching_suppliers = means.filter(
        total.between(min_units, max_units) & (total > above_mean * col("count"))
    )
    return _join_supplier_details(
        spark,
        data_dir,
        matching_suppliers.selectExpr(
            "l_suppkey", "total AS total_units", "mean AS mean_units"
        ),
    )


def dealer_presence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region with suppliers, return the supplier count, the number of nations they span and total units."""
    supplier, nation, region = read_tables(
        spark, data_dir, "supplier", "nation", "region"
    )
    nation_totals = (
        supplier.join(
            _sum_units_per_supplier(spark, data_dir),
            col("s_suppkey") == col("l_suppkey"),
            "left",
        )
        .groupBy(col("s_nationkey").alias("n_nationkey"))
        .agg(count("*").alias("n_dealers"), F.sum("total_units").alias("total_units"))
    )
    return (
        nation_totals.join(nation, "n_nationkey")
        .join(region, col("n_regionkey") == col("r_regionkey"))
        .groupBy("r_regionkey", "r_name")
        .agg(
            F.sum("n_dealers").alias("n_dealers"),
            count("*").alias("n_nations"),
            F.sum("total_units").alias("total_units"),
        )
    )


def buyers_from_best_stocked_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers of any supplier in ``supplier`` tied for the most units, with that total as ``top_stock``."""
    customer, orders, lineitem = read_tables(
        spark, data_dir, "customer", "orders", "lineitem"
    )
    totals = _join_supplier_details(
        spark, data_dir, _sum_units_per_supplier(spark, data_dir)
    ).select("s_suppkey", "total_units")

    # Materialize the top suppliers so their size is known. If small, they are broadcast to avoid a shuffle.
    top_suppliers = Snapshot(
        totals.filter(is_max(totals, "total_units")), top_stock=F.max("total_units")
    )
    top_supplier_sales = lookup_join(
        lineitem, top_suppliers.rows, {"l_suppkey": "s_suppkey"}, "left_semi"
    )
    matching_customers = filter_with_match(
        customer,
        filter_with_match(orders, top_supplier_sales, {"o_orderkey": "l_orderkey"}),
        {"c_custkey": "o_custkey"},
    )
    top_stock = lit(top_suppliers.measures["top_stock"]).cast(
        totals.schema["total_units"].dataType
    )
    return matching_customers.select(
        "c_custkey", "c_name", "c_mktsegment", top_stock.alias("top_stock")
    )


def dealer_stock_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish ``stock_report``: one line of text per supplier with its total units, blank if null."""
    report_lines = _sum_units_per_supplier(spark, data_dir).withColumn(
        "line", format_template("pcifc= {l_suppkey} total = {total_units}")
    )
    return publish_report(
        Warehouse(spark, output_dir), "stock_report", report_lines, ["l_suppkey"]
    )


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    lineitem = read_table(spark, data_dir, "lineitem")
    return lineitem.filter("l_suppkey IS NOT NULL").select(
        "l_suppkey", to_amount("l_quantity").alias("units")
    )


def _sum_units_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_stock(spark, data_dir)
        .groupBy("l_suppkey")
        .agg(F.sum("units").alias("total_units"))
    )


def _join_supplier_details(
    spark: SparkSession, data_dir: str, metrics: DataFrame
) -> DataFrame:
    suppliers = read_table(spark, data_dir, "supplier").select(
        "s_suppkey", "s_name", "s_nationkey"
    )
    return suppliers.join(
        metrics.withColumnRenamed("l_suppkey", "s_suppkey"), "s_suppkey"
    )
