"""Graph queries on energy transfers, with grids as nodes and transfers as edges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    expr,
    lit,
    when,
)

from keyloom.functions.lists import explode_structs
from keyloom.operators.graph import (
    connected_components,
    with_edge_roles,
    hops_from,
    join_edge_endpoints,
)
from keyloom.operators.groups import is_min
from keyloom.operators.joins import lookup_join
from keyloom.operators.ranking import POSITION, ascending, descending, page_with_ties
from keyloom.sources import read_table, read_tables


def grid_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grid by its energy transfers as send-only, receive-only, both or neither."""
    sends = col("sends")
    receives = col("receives")
    role = (
        when(sends & receives, "both")
        .when(sends, "send_only")
        .when(receives, "receive_only")
    )
    grids_df = add_transfer_roles(
        *read_tables(spark, data_dir, "red_distribucion", "envia_energia")
    )
    return grids_df.select("numred", role.otherwise("neither").alias("grid_role"))


def grid_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's total sent volume, received volume and net import. All recorded transfers are included."""
    grids_df, transfers_df = read_tables(
        spark, data_dir, "red_distribucion", "envia_energia"
    )
    sent_df = transfers_df.groupBy(col("numred_envia").alias("numred")).agg(
        F.sum("volumen").alias("sent")
    )
    received_df = transfers_df.groupBy(col("numred_recibe").alias("numred")).agg(
        F.sum("volumen").alias("received")
    )
    flows_df = (
        grids_df.select("numred")
        .join(sent_df, "numred", "left")
        .join(received_df, "numred", "left")
    )
    return flows_df.fillna(0, ["sent", "received"]).withColumn(
        "net_import", expr("received - sent")
    )


def transfers_to_smaller_station(
    spark: SparkSession, data_dir: str, *, above_volume: int = 16_000
) -> DataFrame:
    """Return transfers exceeding ``above_volume`` where the sender's station has more transformers than the receiver's."""
    transfers_df, grids_df, stations_df = read_tables(
        spark, data_dir, "envia_energia", "red_distribucion", "estacion"
    )
    nodes_df = lookup_join(grids_df, stations_df, "enombre").selectExpr(
        "numred AS node", "transformadores"
    )
    return (
        join_edge_endpoints(
            _transfers_to_edges(transfers_df).filter(col("volumen") > above_volume),
            nodes_df,
        )
        .filter("src_transformadores > dst_transformadores")
        .selectExpr("src AS numred_envia", "dst AS numred_recibe", "volumen")
    )


def transfer_page_with_ties(
    spark: SparkSession, data_dir: str, *, offset: int = 1, size: int = 2
) -> DataFrame:
    """Return a page of transfers ordered by descending volume, including all ties with the page's last row."""
    transfers_df = read_table(spark, data_dir, "envia_energia")
    page_df = page_with_ties(
        transfers_df,
        descending("volumen"),
        offset,
        size,
        ascending("numred_envia", "numred_recibe"),
    )
    return page_df.select(POSITION, *transfers_df.columns)


def lines_feeding_least_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's lines for each transfer to a grid whose station has the lowest total supply from producers.

    Stations with no non-null delivery amount are excluded. All stations tied for the minimum are included.
    """
    stations_df, grids_df, transfers_df = read_tables(
        spark, data_dir, "estacion", "red_distribucion", "envia_energia"
    )
    amounts = array_compact("entregas.cantidad")
    total_supply = aggregate(
        amounts, lit(0).cast("bigint"), lambda total, amount: total + amount
    )
    supply_df = stations_df.filter(F.size(amounts) > 0).select(
        "enombre", total_supply.alias("supply")
    )
    min_supply_grids_df = lookup_join(
        grids_df, supply_df.filter(is_min(supply_df, "supply")), "enombre", "left_semi"
    )
    inbound_transfers_df = lookup_join(
        transfers_df, min_supply_grids_df, {"numred_recibe": "numred"}, "left_semi"
    )
    senders_df = lookup_join(
        inbound_transfers_df.selectExpr("numred_envia AS numred"), grids_df, "numred"
    )
    return senders_df.select("numred", explode_structs("lineas", "nlinea", "longitud"))


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's connected component (island) in the undirected transfer graph, labelled by its lowest grid ID."""
    grids_df, transfers_df = read_tables(
        spark, data_dir, "red_distribucion", "envia_energia"
    )
    components_df = connected_components(
        grids_df.selectExpr("numred AS node"), _transfers_to_edges(transfers_df)
    )
    return components_df.selectExpr(
        "node AS numred", "component AS island_id", "size AS island_size"
    )


def grid_hops_from_high_waste(
    spark: SparkSession, data_dir: str, *, above_waste: int = 25_000
) -> DataFrame:
    """Return the shortest path length, in transfers, from a high-waste plant to each grid.

    The distance is 0 if such a plant supplies the grid's own station, and null if the grid is unreachable.
    """
    stations_df, grids_df, transfers_df = read_tables(
        spark, data_dir, "estacion", "red_distribucion", "envia_energia"
    )
    source_grids_df = lookup_join(
        grids_df,
        stations_df.filter(has_producer_with_waste_above(above_waste)),
        "enombre",
        "left_semi",
    )
    edges_df = lookup_join(
        _transfers_to_edges(transfers_df), grids_df, {"dst": "numred"}, "left_semi"
    )
    hops_df = hops_from(source_grids_df.selectExpr("numred AS node"), edges_df)
    return grids_df.select("numred").join(
        hops_df.withColumnRenamed("node", "numred"), "numred", "left"
    )


def add_transfer_roles(grids_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Add ``sends`` and ``receives`` flags to each grid, regardless of transfer volume or the other endpoint."""
    return with_edge_roles(grids_df, _transfers_to_edges(transfers_df), "numred")


def has_producer_with_waste_above(threshold: int) -> Column:
    """Return a condition that is true for stations with a nuclear producer whose waste exceeds ``threshold``."""
    return array_max("entregas.residuos") > threshold


def _transfers_to_edges(transfers_df: DataFrame) -> DataFrame:
    return transfers_df.withColumnsRenamed(
        {"numred_envia": "src", "numred_recibe": "dst"}
    )
