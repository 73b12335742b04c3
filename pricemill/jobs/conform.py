"""Write copies of warehouse tables that conform to their declared schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, lit

from pricemill.jobs.transform import replace_tables
from pricemill.operators.constraints import conform_to_schema
from pricemill.operators.marts import with_first_duplicate_flag
from pricemill.session import run_concurrently
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import (
    CATEGORY_MART,
    TABLE_DEFINITIONS,
    MARTS,
    STATE_MART,
    get_short_name,
)


def write_conformed(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the schema of ``table``, write them to ``<table>_conformed`` and return that table.

    Invalid rows are written to ``<table>_rejected`` with a rejection reason. Inflation marts are deduplicated by
    key, keeping the row with the highest index and breaking ties by the first row in its series.
    """
    if table == STATE_MART:
        dedup_order = [desc("index_value"), desc("leads")]
        valid_df, rejected_df = conform_to_schema(
            with_first_duplicate_flag(rows, "leads"),
            TABLE_DEFINITIONS[table],
            dedup_order,
        )
        rejected_df = rejected_df.drop("leads")
    else:
        dedup_order = (
            [desc("avg_index"), asc("category_name")] if table == CATEGORY_MART else []
        )
        valid_df, rejected_df = conform_to_schema(
            rows, TABLE_DEFINITIONS[table], dedup_order
        )
    if table in MARTS:
        rejected_df = rejected_df.withColumn("mart", lit(get_short_name(table)))
    replace_tables(
        warehouse,
        {
            f"{table}_conformed": lambda: valid_df,
            f"{table}_rejected": lambda: rejected_df,
        },
    )
    return warehouse.read(f"{table}_conformed")


def conform_tables(
    warehouse: Warehouse, tables: Sequence[str] = MARTS
) -> dict[str, DataFrame]:
    """Conform the given tables concurrently and return their conformed copies."""
    tasks = [
        partial(write_conformed, warehouse, table, warehouse.read(table))
        for table in tables
    ]
    return dict(zip(tables, run_concurrently(warehouse.spark, tasks), strict=True))
