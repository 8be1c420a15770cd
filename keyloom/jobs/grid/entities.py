"""Normalisation of the producers, companies, provinces, zones and substations nested in the power-grid export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.functions.lists import explode_structs
from keyloom.integrity.normalising import extract_entity
from keyloom.integrity.rules import Check, NotNull, PrimaryKey, Table
from keyloom.operators.joins import union_all_labelled
from keyloom.sources import read_table
from keyloom.sources.warehouse import Warehouse

_CONSUMPTION_COLUMNS = (
    "consumomedio",
    "consinstituciones",
    "consparticulares",
    "consempresas",
)

PRODUCERS = Table("productor", "pnombre string", [PrimaryKey("pk", "pnombre")])
NUCLEAR_PLANTS = Table(
    "nuclear",
    "pnombre string, numreactores int, residuos int",
    [
        PrimaryKey("pk", "pnombre"),
        NotNull("nn_figures", ["numreactores", "residuos"]),
        Check("ck_figures", "least(numreactores, residuos) >= 0"),
    ],
)
COMPANIES = Table(
    "compania",
    "cnombre string, capitalsocial int",
    [PrimaryKey("pk", "cnombre"), Check("ck_capital", "capitalsocial >= 0")],
)
PROVINCES = Table("provincia", "provincia string", [PrimaryKey("pk", "provincia")])
ZONES = Table(
    "zona",
    ", ".join(
        [
            "zcodigo string",
            "provincia string",
            *(f"{name} decimal(9,2)" for name in _CONSUMPTION_COLUMNS),
        ]
    ),
    [
        PrimaryKey("pk", "zcodigo"),
        NotNull("nn_attributes", ["provincia", *_CONSUMPTION_COLUMNS]),
        Check("ck_consumption", f"least({', '.join(_CONSUMPTION_COLUMNS)}) >= 0"),
    ],
)
SUBSTATIONS = Table(
    "subestacion",
    "nsubestacion string, numred bigint",
    [PrimaryKey("pk", "nsubestacion"), NotNull("nn_grid", "numred")],
)

# (entity table, source table, array column, filter on the exploded rows)
_ENTITY_SOURCES = [
    (PRODUCERS, "estacion", "entregas", "true"),
    (NUCLEAR_PLANTS, "estacion", "entregas", "residuos IS NOT NULL"),
    (COMPANIES, "red_distribucion", "pertenece", "true"),
    (PROVINCES, "red_distribucion", "distribuye", "true"),
    (ZONES, "red_distribucion", "distribuye", "true"),
    (SUBSTATIONS, "red_distribucion", "distribuye", "true"),
]


def normalise_grid_entities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one table per entity type in the export's array columns and return the load status of each key.

    An entity is loaded if all its records are consistent and valid. Otherwise all its versions are quarantined. The
    six tables and their quarantine tables are replaced in a single commit.
    """
    status_by_table = {}
    with Warehouse(spark, output_dir).transaction() as transaction:
        for table, source_table, array_column, condition in _ENTITY_SOURCES:
            source_df, columns = (
                read_table(spark, data_dir, source_table),
                StructType.fromDDL(table.columns).names,
            )
            top_level_columns, nested_columns = (
                [
                    name
                    for name in columns
                    if (name in source_df.columns) == is_top_level
                ]
                for is_top_level in (True, False)
            )
            status_df = extract_entity(
                transaction,
                table,
                source_df.select(
                    *top_level_columns, explode_structs(array_column, *nested_columns)
                ).filter(condition),
            )
            status_by_table[table.name] = status_df.withColumnRenamed(
                *table.primary_key(), "row_key"
            )
    return union_all_labelled("table_name", status_by_table)
