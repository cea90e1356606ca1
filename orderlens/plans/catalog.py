"""Look up the predefined queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "cleaning",
    "prices",
    "anomalies",
    "forecasts",
    "reports",
    "updates",
    "streams",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str:
    """Load the DuckDB SQL in ``<name>.sql``, recursively expanding each ``${other}`` to the definition it names."""
    for topic in TOPICS:
        sql_file = resources.files(f"{__package__}.{topic}") / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", sql
            )
    raise KeyError(f"There is no SQL definition named {name}.")
