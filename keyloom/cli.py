"""The command line: list or run the jobs, and list or query the tables."""

import argparse
import ast
import inspect
import sys
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from keyloom.errors import KeyloomError
from keyloom.jobs import Job, find_jobs
from keyloom.plans.lineage import snapshot_scope
from keyloom.session import build_session
from keyloom.sources import register_tables
from keyloom.sources.catalog import Catalog
from keyloom.sources.warehouse import Warehouse


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a command and return its exit status. ``jobs`` defaults to the built-in jobs."""
    parser = _build_parser()
    parser.set_defaults(jobs=jobs or find_jobs())
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except KeyloomError as error:
        print(f"keyloom: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    common_options.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result as Parquet to this new folder",
    )
    common_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many rows",
    )

    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="describe the jobs and their settings"
    ).set_defaults(command=_list_jobs)

    run_parser = commands.add_parser("run", parents=[common_options], help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the source tables"
    )
    run_parser.add_argument(
        "--warehouse", metavar="DIR", help="where the job publishes its tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    run_parser.set_defaults(command=_run_job)

    sql_parser = commands.add_parser(
        "sql", parents=[common_options], help="run a Spark SQL query"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--data", metavar="DIR", help="folder of the source tables")
    sql_parser.add_argument(
        "--warehouse",
        metavar="DIR",
        help="published tables, which hide sources of the same name",
    )
    sql_parser.set_defaults(command=_run_sql)

    tables_parser = commands.add_parser(
        "tables",
        parents=[spark_options],
        help="show the published tables and their folders",
    )
    tables_parser.add_argument("--warehouse", required=True, metavar="DIR")
    tables_parser.set_defaults(command=_list_tables)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    with suppress(BrokenPipeError):
        for name, job in arguments.jobs.items():
            print(
                f"{name}({', '.join(_get_default_settings(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
            )


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs.get(arguments.job)
    if job is None:
        raise argparse.ArgumentTypeError(
            f"there is no job {arguments.job}; see 'keyloom list'"
        )
    settings = dict(_parse_setting(job, assignment) for assignment in arguments.set)
    if "output_dir" in _get_default_settings(job):
        if not arguments.warehouse:
            raise argparse.ArgumentTypeError(
                f"{arguments.job} publishes tables, so it needs --warehouse"
            )
        settings["output_dir"] = arguments.warehouse
    with snapshot_scope():
        _output_result(
            job(build_session(arguments.master), arguments.data, **settings), arguments
        )


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    if arguments.data:
        register_tables(spark, arguments.data)
    if arguments.warehouse:
        Catalog(spark, arguments.warehouse).attach()
        version = Warehouse(spark, arguments.warehouse).version()
        for name in version.table_names():
            version.read(name).createOrReplaceTempView(f"`{name}`")
    _output_result(spark.sql(arguments.query), arguments)


def _list_tables(arguments: argparse.Namespace) -> None:
    version = Warehouse(build_session(arguments.master), arguments.warehouse).version()
    print(f"version {version.number}")
    for name in version.table_names():
        print(
            f"{name}({', '.join(version.files(name).schema.names)})",
            *version.paths(name),
            sep="\n    ",
        )
    for name, definition in (
        Catalog(version.spark, arguments.warehouse).definitions().items()
    ):
        print(name, *definition.split())


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _get_default_settings(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _parse_setting(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as a Python literal unless the setting's default is a string.

    A value that is not a valid literal is kept as a string if the default is ``None``, and rejected otherwise.
    """
    name, _, value = assignment.partition("=")
    defaults = _get_default_settings(job)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"{job.__name__} has no setting {name}")
    if isinstance(defaults[name], str):
        return name, value
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        if defaults[name] is None:
            return name, value
        raise argparse.ArgumentTypeError(
            f"{name} needs a value like {defaults[name]!r}"
        ) from None
