"""What the library offers, by name: ready-made queries, the jobs behind them, and their SQL definitions."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "analytics", "graph", "streaming", "approx", "models")
QUERY_PACKAGES = (*JOB_PACKAGES, "sources")

# The parameter names under which a job takes the network's tables.
TABLE_PARAMETERS = {
    "profiles",
    "friendships",
    "friendship_times",
    "access_log",
    "access_lines",
}

# Jobs that share their name with no ready-made query.
EXTRA_JOBS = {
    "current_profiles",
    "read_shelf",
    "save_daily_visitors",
    "save_friend_counts",
    "saved_counts",
    "score_pages",
    "stored_profile_history",
    "train_lost_interest",
    "write_person_summary",
    "write_risk_list",
    "write_sorted_counts",
}


def _get_public_functions(module_name: str) -> dict[str, Callable]:
    return {
        name: function
        for name, function in vars(import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
    }


def queries() -> dict[str, Query]:
    """The ready-made queries: functions of a session and a dataset folder."""
    modules = [f"kithlens.{package}.queries" for package in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in _get_public_functions(module).items()
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """The functions that take the network's tables or files, and parameters. A whole job hides its analysis."""
    wanted = queries().keys() | EXTRA_JOBS
    found: dict[str, Callable[..., DataFrame]] = {}
    for package in (import_module(f"kithlens.{name}") for name in JOB_PACKAGES):
        modules = [
            module.name
            for module in pkgutil.iter_modules(package.__path__)
            if module.name != "queries"
        ]
        for module in modules:
            for name, function in _get_public_functions(
                f"{package.__name__}.{module}"
            ).items():
                parameters = inspect.signature(function).parameters.values()
                if (
                    name in wanted
                    and {p.name for p in parameters if p.annotation is DataFrame}
                    <= TABLE_PARAMETERS
                ):
                    found.setdefault(name, function)
    return found


def sql_definitions() -> dict[str, str]:
    """Plain DuckDB SQL that states what a query returns, for the queries that SQL can state."""
    folders = [
        resources.files(f"kithlens.{package}") / "sql" for package in QUERY_PACKAGES
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
    }
