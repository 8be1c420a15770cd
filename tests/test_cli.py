"""Test the command-line interface."""

import pytest

from keyloom.cli import main
from keyloom.jobs import find_jobs
from tests.comparing import values


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "lowest_average_students(year)" in listing and len(
        listing.splitlines()
    ) == 2 * len(find_jobs())


def test_run_applies_settings_and_saves_full_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "page")
    assert (
        main(
            [
                "run",
                "enrolment_pages",
                "--data",
                awkward_dir,
                "--set",
                "pages=[(5, 30)]",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path)) == list(range(6, 36))


def test_published_tables_can_be_listed_and_queried(
    spark, awkward_dir, output_dir, capsys
):
    path_args = ["--data", awkward_dir, "--warehouse", output_dir]
    assert (
        main(
            ["run", "delete_failed_enrolments", *path_args, "--set", "before_year=2030"]
        )
        == 0
    )
    capsys.readouterr()

    query = """
        SELECT concat('failures: ', count(*)) FROM takes JOIN student USING (student_id)
        WHERE grade < 5 AND sec_year < 2030
    """
    assert main(["sql", query, *path_args]) == 0
    assert main(["tables", "--warehouse", output_dir]) == 0
    stdout = capsys.readouterr().out
    assert "failures: 0" in stdout and "version 2\ntakes(student_id, " in stdout


def test_rejected_change_exits_with_status_one(spark, awkward_dir, output_dir, capsys):
    path_args = ["--data", awkward_dir, "--warehouse", output_dir]
    assert (
        main(["run", "admit_participations", *path_args, "--set", "strict=True"]) == 1
    )
    assert "ChangeRefused: -20001" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["no_such_job"], "there is no job"),
        (["grid_roles", "--set", "year=1"], "has no setting year"),
        (["single_row_lookups", "--set", "strict=no"], "needs a value like False"),
        (["load_grid_schema"], "needs --warehouse"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err
