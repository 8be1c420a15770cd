"""Queries on energy market participants: producers, grid-owning companies and consuming provinces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, size

from keyloom.functions.lists import explode_structs
from keyloom.jobs.grid.network import add_transfer_roles
from keyloom.operators.joins import flag_matches
from keyloom.operators.ranking import ascending, descending, with_position
from keyloom.operators.relationships import filter_with_match, keys_matching_except
from keyloom.sources import read_table, read_tables


def companies_with_send_only_grids(
    spark: SparkSession, data_dir: str, *, initial: str = "C"
) -> DataFrame:
    """Return companies whose name starts with ``initial`` and that own part of a send-only grid."""
    return (
        add_transfer_roles(
            *read_tables(spark, data_dir, "red_distribucion", "envia_energia")
        )
        .filter("sends AND NOT receives")
        .select(explode_structs("pertenece", "cnombre"))
        .filter(col("cnombre").startswith(initial))
        .distinct()
    )


def shares_in_isolated_grids(
    spark: SparkSession,
    data_dir: str,
    *,
    above_capital: int = 50,
    above_shares: int = 25_000,
) -> DataFrame:
    """Return companies whose capital and total shares in grids with no transfers exceed the given thresholds."""
    return (
        add_transfer_roles(
            *read_tables(spark, data_dir, "red_distribucion", "envia_energia")
        )
        .filter("NOT sends AND NOT receives")
        .select(explode_structs("pertenece", "cnombre", "capitalsocial", "numacciones"))
        .filter(isnotnull("cnombre") & (col("capitalsocial") > above_capital))
        .groupBy("cnombre", "capitalsocial")
        .agg(F.sum("numacciones").alias("total_shares"))
        .filter(col("total_shares") > above_shares)
    )


def nuclear_producers_of_long_grids(
    spark: SparkSession,
    data_dir: str,
    *,
    initial: str = "C",
    above_transformers: int = 300,
    min_length: int = 125_000,
) -> DataFrame:
    """Return nuclear producers whose name starts with ``initial`` and that supply a large station heading a long grid.

    The grid must have at least one line. Producers are ranked by the maximum waste in those deliveries, descending.
    """
    stations_df, grids_df = read_tables(spark, data_dir, "estacion", "red_distribucion")
    long_grids_df = grids_df.filter(
        (col("longitudmaxima") >= min_length) & (size("lineas.nlinea") > 0)
    )
    producers_df = (
        filter_with_match(
            stations_df.filter(col("transformadores") > above_transformers),
            long_grids_df,
            "enombre",
        )
        .select(explode_structs("entregas", "pnombre", "numreactores", "residuos"))
        .filter(isnotnull("residuos") & col("pnombre").startswith(initial))
        .groupBy("pnombre")
        .agg(
            F.max("numreactores").alias("numreactores"),
            F.max("residuos").alias("waste"),
        )
    )
    return with_position(producers_df, descending("waste") + ascending("pnombre")).drop(
        "waste"
    )


def producers_only_to_gridless_stations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return nuclear producers that only supply stations with no grid."""
    stations_df, grids_df = read_tables(spark, data_dir, "estacion", "red_distribucion")
    deliveries_df = (
        flag_matches(
            stations_df, grids_df.select("enombre").distinct(), "enombre", "heads_grid"
        )
        .select("heads_grid", explode_structs("entregas", "pnombre", "residuos"))
        .filter("pnombre IS NOT NULL")
    )
    return keys_matching_except(
        deliveries_df, "pnombre", isnotnull("residuos"), col("heads_grid")
    )


def business_heavy_provinces(
    spark: SparkSession, data_dir: str, *, above_mean: int = 20_000
) -> DataFrame:
    """Return provinces with multiple zones where business consumption exceeds institutional consumption.

    At least one of those zones must have a mean consumption greater than ``above_mean``. Provinces are ranked by name,
    descending. A zone supplied by multiple grids is counted once.
    """
    provinces_df = (
        read_table(spark, data_dir, "red_distribucion")
        .select(
            explode_structs(
                "distribuye",
                "provincia",
                "zcodigo",
                "consumomedio",
                "consempresas",
                "consinstituciones",
            )
        )
        .filter(
            "provincia IS NOT NULL AND zcodigo IS NOT NULL AND consempresas > consinstituciones"
        )
        .groupBy("provincia")
        .agg(
            count_distinct("zcodigo").alias("n_zones"),
            F.max("consumomedio").alias("highest_mean"),
        )
        .filter((col("n_zones") > 1) & (col("highest_mean") > above_mean))
    )
    return with_position(provinces_df.select("provincia"), descending("provincia"))
