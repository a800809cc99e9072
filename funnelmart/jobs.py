"""Discover runnable jobs and load the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from funnelmart import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in ``plans`` and ``streaming`` that take ``(spark, input_dir)``."""
    modules = (
        importlib.import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        if not module.name.rpartition(".")[2].startswith("_")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def load_expected_sql(name: str) -> str | None:
    """Load the DuckDB SQL for a job's expected result, or return None if there is none.

    The query reads the raw tables and assumes the default settings. An ``{{other}}`` placeholder
    expands to the query in ``other.sql``.
    """
    for package in _JOB_PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_expected_sql(match[1])})",
                template,
            )
    return None
