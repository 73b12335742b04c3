"""Look up and run the predefined queries by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricemill.plans import (
    analytics,
    backups,
    drills,
    estimates,
    ingest,
    layers,
    loads,
    marts,
    quality,
    reports,
    revisions,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    layers,
    marts,
    reports,
    steps,
    quality,
    loads,
    backups,
    drills,
    revisions,
    streams,
    analytics,
    estimates,
)

# String parsers, keyed by the type of the parameter's default value.
_PARSERS = {
    bool: lambda text: text.lower() == "true",
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(";")),
}


def all_queries() -> dict[str, Query]:
    """Return every public function in ``plans`` that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, parameters: Mapping[str, str]
) -> DataFrame:
    """Parse string parameters and run the named query. List values are semicolon-separated."""
    query = all_queries()[name]
    defaults = {
        parameter.name: parameter.default
        for parameter in inspect.signature(query).parameters.values()
    }
    parsed = {
        key: _PARSERS.get(type(defaults.get(key)), str)(text)
        for key, text in parameters.items()
    }
    return query(spark, data_dir, **parsed)
