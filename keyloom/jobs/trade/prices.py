"""Update a product's price in one city.

City cardinality is too high for one partition per city, so ``price_list`` is partitioned by a hash bucket column,
``city_group``. Updates also filter on that column, so Spark reads and rewrites only the matching partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from keyloom.operators.mutations import update_table
from keyloom.sources import read_table
from keyloom.sources.warehouse import Warehouse

PRICE_LIST_TABLE = "price_list"
CITY_GROUP_COLUMN = "city_group"
NUM_CITY_GROUPS = 16


def update_price_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = "Puerto Velisa",
    product: str = "Zapatos",
    price: int = 10,
    city_groups: int = NUM_CITY_GROUPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Set a product's price for one city in ``price_list``, and return the table with updated rows flagged.

    Names must match exactly, and updates accumulate across calls. In every row, ``returned_price`` holds the
    highest price that was overwritten, or null if there was none.
    """
    old_rows, updated_table = _set_price(
        Warehouse(spark, output_dir), data_dir, city, product, price, city_groups
    )
    return updated_table.drop(CITY_GROUP_COLUMN).withColumn(
        "returned_price", old_rows.agg(F.max("precio")).scalar()
    )


def update_listed_price(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = "Puerto Velisa",
    product: str = "Zapatos",
    price: int = 60,
    city_groups: int = NUM_CITY_GROUPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Set a price like :func:`update_price_by_city`, but return only the matched rows with their old and new prices."""
    old_rows, _ = _set_price(
        Warehouse(spark, output_dir), data_dir, city, product, price, city_groups
    )
    return old_rows.selectExpr(
        "entry_id", "dealer_id", "precio AS previous_price"
    ).withColumn("price", lit(price))


def _set_price(
    warehouse: Warehouse,
    data_dir: str,
    city: str,
    product: str,
    price: int,
    num_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Commit the update, and return the matched rows before it and the full table after it."""
    if price < 0:
        raise ValueError(f"a price cannot be {price}")

    def hash_bucket(city_col: Column) -> Column:
        return pmod(xxhash64(city_col), lit(num_buckets))

    partitioning_marker = f"stored in {num_buckets} groups of cities"
    with warehouse.transaction() as transaction:
        if not transaction.has_mark(PRICE_LIST_TABLE, partitioning_marker):
            price_list = transaction.read_or(
                PRICE_LIST_TABLE,
                read_table(warehouse.spark, data_dir, PRICE_LIST_TABLE),
            )
            bucketed = price_list.withColumn(
                CITY_GROUP_COLUMN, hash_bucket(col("ciudad"))
            )
            transaction.drop(PRICE_LIST_TABLE)
            transaction.replace(
                PRICE_LIST_TABLE,
                transaction.stage_partitioned(bucketed, CITY_GROUP_COLUMN),
            )
            transaction.mark(PRICE_LIST_TABLE, partitioning_marker)

    city_condition = (col(CITY_GROUP_COLUMN) == hash_bucket(lit(city))) & (
        col("ciudad") == city
    )
    update_condition = city_condition & (col("producto") == product)
    with warehouse.transaction() as transaction:
        old_rows = transaction.read(PRICE_LIST_TABLE).filter(update_condition)
        return old_rows, update_table(
            transaction, PRICE_LIST_TABLE, update_condition, {"precio": lit(price)}
        )
