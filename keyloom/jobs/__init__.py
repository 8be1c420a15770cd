"""Built-in jobs, organised into one package per domain.

A job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. Its settings are keyword
arguments, and jobs that publish tables take the warehouse directory as ``output_dir``. If a job's output with
default settings can be expressed in plain SQL, the equivalent DuckDB query is stored in its package's ``sql``
directory, and the tests compare the job's output against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package and module order."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    functions = (
        member
        for member in vars(module).values()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    )
    return {function.__name__: function for function in functions if _is_job(function)}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the SQL query that produces the same rows as the job, or None if there is none."""
    package = inspect.getmodule(job).__package__
    sql_path = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        sql_path.read_text(encoding="utf-8")
        if sql_path and sql_path.is_file()
        else None
    )


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
