"""Clustered file layout and lookups that use it for data skipping by date, state or division.

Within each file, rows are sorted by year, then by the table's series columns and then by date. Every row group and
page thus covers a narrow range and can be pruned using Parquet's min/max statistics. This needs no shuffle and no
extra column, so any filter on these columns benefits, including in SQL.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lpad, substring, unhex

from pricemill.tables import SERIES_COLUMNS

# Small pages let a lookup by state skip most of each division, even when a row group holds several.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def create_clustered_writer(
    table: str, rows: DataFrame, is_clustered: bool = False
) -> DataFrameWriter:
    """Return a clustered writer if ``table`` has clustering columns and ``rows`` has them all, else a plain writer.

    Set ``is_clustered`` to skip the sort when the rows were read from files that are already clustered.
    """
    series_columns = SERIES_COLUMNS.get(table)
    if series_columns is None or not {*series_columns, "date"} <= set(rows.columns):
        return rows.write
    sorted_df = rows if is_clustered else _sort_for_clustering(rows, series_columns)
    return sorted_df.write.options(**_PARQUET_OPTIONS)


def _sort_for_clustering(rows: DataFrame, series_columns: Sequence[str]) -> DataFrame:
    return (
        rows.withColumn("_lead", _build_sort_prefix(series_columns))
        .sortWithinPartitions("_lead", *series_columns, "date")
        .drop("_lead")
    )


def _build_sort_prefix(series_columns: Sequence[str]) -> Column:
    """Pack the year and the start of the series key into 8 bytes. Sorting is fast if the first column rarely ties."""
    year = unhex(lpad(F.hex(F.year("date")), 4, "0"))
    return substring(
        concat(year, concat_ws("\0", *series_columns).cast("binary")), 1, 8
    )


def lookup(
    rows: DataFrame,
    period: tuple[date, date] | None = None,
    state: str | None = None,
    division: str | None = None,
) -> DataFrame:
    """Filter a stored table by all given criteria. Both bounds of ``period`` are inclusive."""
    if period is not None:
        rows = rows.filter(col("date").between(*period))
    if state is not None:
        rows = rows.filter(col("state") == state)
    if division is not None:
        rows = rows.filter(col("division") == division)
    return rows
