"""Load the trade tables with enforced schemas and key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyloom.integrity.loading import summarize_load, reload_tables
from keyloom.integrity.rules import DataModel, ForeignKey, PrimaryKey, Table
from keyloom.sources import read_table
from keyloom.sources.warehouse import Warehouse

_source_primary_key = partial(PrimaryKey, "pk", unique_at_source=True)

TRADE_MODEL = DataModel(
    Table(
        "region", "r_regionkey int, r_name string", [_source_primary_key("r_regionkey")]
    ),
    Table(
        "nation",
        "n_nationkey int, n_name string, n_regionkey int",
        [
            _source_primary_key("n_nationkey"),
            ForeignKey("fk_region", {"n_regionkey": "r_regionkey"}, "region"),
        ],
    ),
    Table(
        "customer",
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal decimal(18,2), c_mktsegment string",
        [
            _source_primary_key("c_custkey"),
            ForeignKey("fk_nation", {"c_nationkey": "n_nationkey"}, "nation"),
        ],
    ),
    Table(
        "supplier",
        "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal decimal(18,2)",
        [
            _source_primary_key("s_suppkey"),
            ForeignKey("fk_nation", {"s_nationkey": "n_nationkey"}, "nation"),
        ],
    ),
    Table(
        "part",
        """p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice decimal(18,2)""",
        [_source_primary_key("p_partkey")],
    ),
    Table(
        "orders",
        """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(18,2),
        o_orderdate date, o_orderpriority string""",
        [
            _source_primary_key("o_orderkey"),
            ForeignKey("fk_customer", {"o_custkey": "c_custkey"}, "customer"),
        ],
    ),
    Table(
        "lineitem",
        """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity decimal(18,2),
        l_extendedprice decimal(18,2), l_discount decimal(18,2), l_tax decimal(18,2), l_returnflag string,
        l_linestatus string, l_shipdate date""",
        [
            PrimaryKey("pk", ["l_orderkey", "l_linenumber"]),
            ForeignKey("fk_order", {"l_orderkey": "o_orderkey"}, "orders"),
            ForeignKey("fk_part", {"l_partkey": "p_partkey"}, "part"),
            ForeignKey("fk_supplier", {"l_suppkey": "s_suppkey"}, "supplier"),
        ],
    ),
)


def load_trade_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reload the seven trade tables with decimal and date types and enforced key constraints, and return row counts."""
    inputs = {
        table.name: read_table(spark, data_dir, table.name) for table in TRADE_MODEL
    }
    with Warehouse(spark, output_dir).transaction() as transaction:
        reload_tables(transaction, TRADE_MODEL, inputs)
    return summarize_load(transaction, TRADE_MODEL)
