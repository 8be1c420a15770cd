"""Jobs that update and query stations by their producers and the grids they head."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keyloom.functions.lists import explode_structs
from keyloom.functions.logic import is_true
from keyloom.integrity.rules import Check, DataModel, NotNull, Table
from keyloom.integrity.updating import Update, violates_any, update_if_valid
from keyloom.jobs.grid.network import has_producer_with_waste_above, add_transfer_roles
from keyloom.operators.joins import flag_matches, union_all
from keyloom.operators.mutations import apply_migration_once, update_where
from keyloom.operators.relationships import (
    filter_with_match,
    filter_without_match,
    keys_matching_only,
)
from keyloom.sources import read_table, read_tables
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.warehouse import Warehouse

MAX_TRANSFORMERS = 999
TRANSFORMER_RULES = (
    NotNull("nn_transformers", "transformadores"),
    Check("ck_transformers", f"transformadores BETWEEN 0 AND {MAX_TRANSFORMERS}"),
)
BOUNDED_STATIONS = "bounded_estacion"


def add_station_transformers(
    spark: SparkSession,
    data_dir: str,
    *,
    extra: int = 10,
    above_waste: int = 30_000,
    change_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add transformers to every station supplied by a high-waste plant and publish ``estacion``.

    The update is idempotent until ``estacion`` is reloaded. To apply it again, pass a new ``change_name``.
    Bounds are not validated; use :func:`validated_station_update` for that.
    """
    warehouse = Warehouse(spark, output_dir)
    assignments = {"transformadores": col("transformadores").cast("bigint") + extra}
    updated = apply_migration_once(
        warehouse,
        "estacion",
        read_table(spark, data_dir, "estacion"),
        lambda stations: update_where(
            _add_supplied_flag(warehouse, stations, above_waste),
            col("supplied"),
            assignments,
        ),
        change_name or f"{extra} more transformers above {above_waste} of waste",
    )
    return _add_supplied_flag(warehouse, updated, above_waste).selectExpr(
        "enombre", "transformadores", "supplied AS chosen"
    )


def validated_station_update(
    spark: SparkSession,
    data_dir: str,
    *,
    extra: int = 10,
    above_waste: int = 30_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Add transformers to stations supplied by a high-waste plant, subject to the declared constraints.

    ``bounded_estacion`` is initialised with the valid stations. The first update targets every supplied station and
    the second only those that would stay within the limit. Each update is atomic and is attempted only once across
    reruns. The result has the proposed count and the resulting stored count for each update and station.
    """
    warehouse = Warehouse(spark, output_dir)
    transformer_count = col("transformadores")
    with warehouse.transaction() as transaction:
        if BOUNDED_STATIONS not in transaction:
            valid_stations = read_table(spark, data_dir, "estacion").filter(
                ~violates_any(TRANSFORMER_RULES)
            )
            transaction.replace(BOUNDED_STATIONS, valid_stations)

    def try_update(update_no: int, condition: Column) -> DataFrame:
        update_name = f"station_update_{update_no}_by_{extra}_above_{above_waste}"
        model = DataModel(
            Table(BOUNDED_STATIONS, SCHEMAS["estacion"], TRANSFORMER_RULES)
        )
        update = Update(
            update_name,
            BOUNDED_STATIONS,
            condition,
            {"transformadores": transformer_count + extra},
        )
        return update_if_valid(warehouse, model, update).selectExpr(
            f"{update_no} AS update_no",
            "enombre",
            "proposed.transformadores AS proposed",
            "size(broken_rules) > 0 AS breaks_rule",
            "is_committed",
            "transformadores",
        )

    is_supplied = has_producer_with_waste_above(above_waste)
    return union_all(
        [
            try_update(1, is_supplied),
            try_update(
                2, is_supplied & (transformer_count <= MAX_TRANSFORMERS - extra)
            ),
        ]
    )


def stations_heading_relay_grids(
    spark: SparkSession, data_dir: str, *, initial: str = "M"
) -> DataFrame:
    """Return stations whose name starts with ``initial`` and that head a grid that both sends and receives energy."""
    stations, grids, transfers = read_tables(
        spark, data_dir, "estacion", "red_distribucion", "envia_energia"
    )
    relay_grids = add_transfer_roles(grids, transfers).filter("sends AND receives")
    return _filter_head_stations(
        stations.filter(col("enombre").startswith(initial)), relay_grids
    )


def stations_serving_only_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a substation where institutional consumption exceeds household consumption in every zone.

    A zone with null consumption does not disqualify its substation.
    """
    stations, grids = read_tables(spark, data_dir, "estacion", "red_distribucion")
    zones = _get_supplied_zones(grids, "consinstituciones", "consparticulares")
    is_institutional = expr("consinstituciones > consparticulares")
    return _filter_head_stations(
        stations,
        keys_matching_only(
            zones, ["enombre", "numred", "nsubestacion"], is_institutional
        ),
    )


def stations_without_household_substations(
    spark: SparkSession, data_dir: str, *, above_transformers: int = 800
) -> DataFrame:
    """Return large stations that head a grid where no substation supplies more to households than to businesses.

    Grids without substations also qualify.
    """
    stations, grids = read_tables(spark, data_dir, "estacion", "red_distribucion")
    household_substations = (
        _get_supplied_zones(grids, "consparticulares", "consempresas")
        .groupBy("numred", "nsubestacion")
        .agg((F.sum("consparticulares") > F.sum("consempresas")).alias("is_heavy"))
        .filter("is_heavy")
    )
    large_stations = stations.filter(col("transformadores") > above_transformers)
    return _filter_head_stations(
        large_stations, filter_without_match(grids, household_substations, "numred")
    )


def _get_supplied_zones(grids: DataFrame, *metric_columns: str) -> DataFrame:
    zones = grids.select(
        "numred",
        "enombre",
        explode_structs("distribuye", "nsubestacion", *metric_columns),
    )
    return zones.filter("nsubestacion IS NOT NULL")


def _filter_head_stations(stations: DataFrame, grids: DataFrame) -> DataFrame:
    return filter_with_match(
        stations.select("enombre", "transformadores"), grids, "enombre"
    )


def _add_supplied_flag(
    warehouse: Warehouse, stations: DataFrame, above_waste: int
) -> DataFrame:
    """Add the ``supplied`` flag. Deliveries are nested in the source, but the grid load moves them to ``entrega``."""
    if "entregas" in stations.columns:
        return stations.withColumn(
            "supplied", is_true(has_producer_with_waste_above(above_waste))
        )
    deliveries = warehouse.read("entrega").filter(col("residuos") > above_waste)
    return flag_matches(
        stations, deliveries.select("enombre").distinct(), "enombre", "supplied"
    )
