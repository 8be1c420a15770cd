"""Test catalog tables: bucketing, column defaults, persistence across sessions, and data file retention."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from keyloom.errors import KeyloomError, UnknownTable
from keyloom.integrity.loading import insert_rows
from keyloom.integrity.rules import DataModel, Table
from keyloom.jobs.university.named_tables import (
    ENROLMENTS,
    STUDENTS,
    create_named_tables,
)
from keyloom.sources import read_table
from keyloom.sources.catalog import Buckets, Catalog
from tests.comparing import as_dict, as_multiset, executed_plan, values

NOTES = Table("test_notes", "id bigint, note string", defaults={"note": "'it\\'s new'"})


@pytest.fixture
def catalog(spark, frame, tmp_path):
    notes_catalog = Catalog(spark, str(tmp_path / "odd name"))
    notes_catalog.reload(
        DataModel(NOTES),
        {NOTES.name: frame("id int, note string", [(1, "a"), (2, None)])},
    )
    yield notes_catalog
    spark.sql(f"DROP TABLE IF EXISTS {NOTES.name}")


def read_data_files(catalog: Catalog) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(catalog.folder.root).rglob("*.parquet")
    }


def test_bucketed_enrolments_and_students_join_without_a_shuffle(
    spark, awkward_dir, output_dir, as_if_large
):
    mean_grades = create_named_tables(
        spark, awkward_dir, n_buckets=4, output_dir=output_dir
    )
    for df in (
        mean_grades,
        spark.sql(f"SELECT * FROM {ENROLMENTS} JOIN {STUDENTS} USING (student_id)"),
    ):
        plan = executed_plan(df)
        assert "Exchange" not in plan and "Bucketed: true" in plan
    assert len(read_data_files(Catalog(spark, output_dir))) == 8
    for name, source in ((STUDENTS, "student"), (ENROLMENTS, "takes")):
        source_df = read_table(spark, awkward_dir, source)
        assert spark.table(name).dtypes == source_df.dtypes and as_multiset(
            spark.table(name)
        ) == as_multiset(source_df)


def test_add_column_rewrites_no_files_and_default_persists_across_sessions(
    spark, frame, catalog
):
    files = read_data_files(catalog)
    catalog.add_column(NOTES.name, "n", "bigint", default="7")
    assert read_data_files(catalog) == files != {}
    catalog.insert(NOTES.name, frame("n int, id int", [(None, 3), (5, 4)]))

    spark.sql(f"DROP TABLE {NOTES.name}")
    Catalog(spark, catalog.folder.root).attach()
    spark.sql(f"INSERT INTO {NOTES.name} (id, note) VALUES (5, 'plain SQL')")
    expected = {
        1: ("a", 7),
        2: (None, 7),
        3: ("it's new", None),
        4: ("it's new", 5),
        5: ("plain SQL", 7),
    }
    assert (
        as_dict(spark.table(NOTES.name)) == expected
        and read_data_files(catalog).items() > files.items()
    )
    assert values(spark.table(NOTES.name).filter("n = 7")) == [1, 2, 5]


def test_reload_keeps_old_files_and_failed_reload_changes_nothing(
    spark, frame, catalog
):
    files = read_data_files(catalog)
    table_names = values(spark.sql("SHOW TABLES").select("tableName"))
    failing_df = (
        frame("id int", [3]).repartition(2).filter(raise_error("on purpose").isNull())
    )
    with pytest.raises(Exception, match="on purpose"):
        catalog.reload(DataModel(NOTES), {NOTES.name: failing_df})
    assert (
        values(spark.table(NOTES.name)) == [1, 2]
        and values(spark.sql("SHOW TABLES").select("tableName")) == table_names
    )

    catalog.reload(
        DataModel(NOTES),
        {NOTES.name: spark.table(NOTES.name).selectExpr("id + 1 AS id")},
    )
    assert as_dict(spark.table(NOTES.name)) == {2: "it's new", 3: "it's new"}
    assert read_data_files(catalog).items() > files.items()


def test_catalog_does_not_modify_tables_it_does_not_own(spark, frame, catalog):
    frame("id int", [9]).createTempView("someone_elses")
    with pytest.raises(KeyloomError, match="drop it yourself"):
        catalog.reload(
            DataModel(Table("someone_elses", "id int")),
            {"someone_elses": frame("id int", [])},
        )
    with pytest.raises(UnknownTable):
        catalog.insert("someone_elses", frame("id int", [1]))
    assert values(spark.table("someone_elses")) == [9] and spark.catalog.dropTempView(
        "someone_elses"
    )


def test_insert_rows_applies_column_defaults(frame, warehouse):
    with warehouse.transaction() as transaction:
        insert_rows(transaction, NOTES, frame("id int", [1]))
        insert_rows(transaction, NOTES, frame("note string, id int", [(None, 2)]))
    assert as_dict(warehouse.read(NOTES.name)) == {1: "it's new", 2: None}


def test_bucket_count_scales_with_table_size_within_spark_limit():
    assert [
        Buckets.for_size("id", size).count for size in (0, 10 << 30, 100 << 40)
    ] == [8, 128, 65_536]
