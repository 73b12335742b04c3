"""Validation, type normalization and filters for the published panel."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampType,
)

from pricemill.conventions import (
    HEADLINE_DIVISION,
    NATIONAL,
    OBSERVATION_KEY,
    PANEL_COLUMNS,
)
from pricemill.functions.dates import parse_iso_date, to_utc_date
from pricemill.functions.numeric import nan_to_null
from pricemill.operators.joins import join_lookup


def require_columns(
    df: DataFrame, required: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if a ``required`` column is missing (case-sensitive)."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: nan_to_null(col(f"`{name}`")) for name in float_columns}
    )


def normalize_panel(df: DataFrame) -> DataFrame:
    """Cast ``date`` to date and ``index`` to double, and replace NaN with null.

    Accepts dates, timestamps (converted to their UTC date) and strings. Malformed strings fail the first job
    that reads them, and numeric dates raise ``ValueError``. All rows and any extra columns are preserved.
    """
    match require_columns(df).schema["date"].dataType:
        case StringType():
            parsed_date = parse_iso_date(col("date"), strict=True)
        case TimestampType():
            parsed_date = to_utc_date(col("date"))
        case NumericType():
            raise ValueError(
                "Column date holds numbers; it must be a date, a timestamp or text"
            )
        case _:
            parsed_date = col("date").cast("date")
    return replace_nan_with_null(
        df.withColumns({"date": parsed_date, "index": col("index").cast("double")})
    )


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, adding each one's mapping key as a leading ``label_col`` column."""
    labelled_dfs = (
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_non_null_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null state, date and division."""
    return df.filter(all_not_null(OBSERVATION_KEY))


def filter_headline_rows(df: DataFrame, headline: str = HEADLINE_DIVISION) -> DataFrame:
    """Keep rows for the headline (all-items) index."""
    return df.filter(col("division") == headline)


def filter_component_rows(
    df: DataFrame, headline: str = HEADLINE_DIVISION
) -> DataFrame:
    """Keep rows for non-headline divisions. Rows with a null division are neither headline nor component."""
    return df.filter(col("division") != headline)


def filter_national_rows(df: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Keep national-level rows."""
    return df.filter(col("state") == national)


def filter_state_rows(df: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Keep state-level rows, excluding national rows and null states."""
    return df.filter(col("state") != national)


def filter_by_states(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Keep rows whose state appears in the ``state`` column of ``states_df``."""
    return join_lookup(df, states_df.select("state"), ["state"], "left_semi")


def latest_date(df: DataFrame, column: str = "date") -> Column:
    """Return the maximum date as a scalar subquery, which Spark evaluates once and pushes down to scans."""
    return df.select(F.max(column)).scalar()


def filter_latest_rows(df: DataFrame, latest: Column | None = None) -> DataFrame:
    """Keep rows at the table's maximum date. States with no data for that date are omitted.

    Pass ``latest`` if the date is already known to avoid an extra scan.
    """
    return df.filter(col("date") == (latest_date(df) if latest is None else latest))


def pivot_divisions(
    df: DataFrame, keys: Sequence[str], division_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per ``keys``, with the maximum ``index_value`` of each division as a column.

    ``division_columns`` maps output names to division codes. Groups with none of these divisions are retained.
    """
    aggregates = [
        F.max(when(col("division") == code, col("index_value"))).alias(name)
        for name, code in division_columns.items()
    ]
    return df.groupBy(*keys).agg(*aggregates)
