"""Loading of the nested power-grid export into flat tables with key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from keyloom.integrity.loading import summarize_load, reload_tables
from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Table,
)
from keyloom.jobs.grid.stations import TRANSFORMER_RULES
from keyloom.sources import read_tables
from keyloom.sources.warehouse import Warehouse

_STATION_FK = ForeignKey("fk_station", "enombre", "estacion")
_GRID_FK = ForeignKey("fk_grid", "numred", "red_distribucion")

GRID_MODEL = DataModel(
    Table(
        "estacion",
        "enombre string, transformadores int",
        [
            PrimaryKey("pk", "enombre", unique_at_source=True),
            Check("ck_name_length", "length(enombre) <= 15"),
            *TRANSFORMER_RULES,
        ],
    ),
    Table(
        "entrega",
        "enombre string, pnombre string, cantidad int, fecha date, numreactores int, residuos int",
        [
            PrimaryKey("pk", ["enombre", "pnombre"]),
            NotNull("nn_amount_and_date", ["cantidad", "fecha"]),
            Check("ck_amount", "cantidad >= 0"),
            _STATION_FK,
        ],
    ),
    Table(
        "red_distribucion",
        "numred bigint, enombre string, longitudmaxima decimal(10,2)",
        [
            PrimaryKey("pk", "numred", unique_at_source=True),
            NotNull("nn_station", "enombre"),
            Check("ck_length", "longitudmaxima >= 0"),
            _STATION_FK,
        ],
    ),
    Table(
        "envia_energia",
        "numred_envia bigint, numred_recibe bigint, volumen int",
        [
            PrimaryKey("pk", ["numred_envia", "numred_recibe"]),
            NotNull("nn_volume", "volumen"),
            Check("ck_volume", "volumen >= 0"),
            ForeignKey("fk_sender", {"numred_envia": "numred"}, "red_distribucion"),
            ForeignKey("fk_receiver", {"numred_recibe": "numred"}, "red_distribucion"),
        ],
    ),
    Table(
        "linea",
        "numred bigint, nlinea int, longitud decimal(10,2)",
        [
            PrimaryKey("pk", ["numred", "nlinea"]),
            NotNull("nn_length", "longitud"),
            Check("ck_length", "longitud >= 0"),
            _GRID_FK,
        ],
    ),
    Table(
        "pertenece",
        "numred bigint, cnombre string, capitalsocial int, numacciones int",
        [
            PrimaryKey("pk", ["numred", "cnombre"]),
            Check("ck_shares", "numacciones >= 0"),
            _GRID_FK,
        ],
    ),
    Table(
        "distribuye",
        """numred bigint, nsubestacion string, zcodigo string, provincia string, consumomedio decimal(9,2),
        consinstituciones decimal(9,2), consparticulares decimal(9,2), consempresas decimal(9,2)""",
        [PrimaryKey("pk", ["nsubestacion", "zcodigo"]), _GRID_FK],
    ),
)


def load_grid_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reload the export into seven flat tables, one row per array element, and return loaded and rejected row counts."""
    stations_df, grids_df, transfers_df = read_tables(
        spark, data_dir, "estacion", "red_distribucion", "envia_energia"
    )
    inputs = {
        "estacion": stations_df.drop("entregas"),
        "entrega": stations_df.select("enombre", inline("entregas")),
        "red_distribucion": grids_df.drop("lineas", "pertenece", "distribuye"),
        "linea": grids_df.select("numred", inline("lineas")),
        "pertenece": grids_df.select("numred", inline("pertenece")),
        "distribuye": grids_df.select("numred", inline("distribuye")),
        "envia_energia": transfers_df,
    }
    with Warehouse(spark, output_dir).transaction() as transaction:
        reload_tables(transaction, GRID_MODEL, inputs)
    return summarize_load(transaction, GRID_MODEL)
