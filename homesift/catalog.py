"""Discover runnable jobs and load their reference SQL definitions."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("homesift.plans", "homesift.streaming")


def jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the packages' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's result from the input tables under the default rules.

    Definitions favour obvious correctness over speed, and the tests compare each job against its
    definition. Sampling, estimation and model jobs return None, since they have no single correct result.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0] or __package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``homes`` and ``cleaned``, to a DuckDB query."""
    ctes = (resources.files("homesift") / "terms.sql").read_text("utf-8")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"
