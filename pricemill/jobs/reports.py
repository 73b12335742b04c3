"""Build and write warehouse reports. Each builder maps report names to DataFrames, with the primary report first."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricemill.conventions import NATIONAL
from pricemill.jobs.transform import read_raw_panel
from pricemill.operators import mart_reports, raw_reports
from pricemill.operators.load_log import get_recent_loads
from pricemill.operators.panel import (
    filter_headline_rows,
    latest_date,
    filter_national_rows,
)
from pricemill.operators.quality import summarize_dataset
from pricemill.session import checkpoint, run_concurrently, create_local_df
from pricemill.sources.files import save_parquet
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import (
    CATEGORY_MART,
    COMPARISON_MART,
    LOAD_LOG,
    RAW_CATEGORIES,
    STATE_MART,
)

logger = logging.getLogger(__name__)


def build_raw_layer_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build reports on the raw panel's size, coverage, latest index levels, codes and recent loads."""
    panel_df = read_raw_panel(warehouse)
    table_rows = [(table,) for table in warehouse.tables("raw")]
    return {
        "summary": summarize_dataset(panel_df),
        "tables": create_local_df(warehouse.spark, table_rows, "table_name string"),
        "latest_index_by_state": raw_reports.latest_index_by_state(panel_df),
        "distinct_divisions": raw_reports.distinct_divisions(panel_df),
        "category_definitions": raw_reports.category_definitions(
            warehouse.read(RAW_CATEGORIES)
        ),
        "recent_loads": get_recent_loads(warehouse.read(LOAD_LOG)),
    }


def build_mart_layer_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the four standard mart reports, looking up each mart's latest date only once."""
    state_df = warehouse.read(STATE_MART)
    category_df = warehouse.read(CATEGORY_MART)
    state_date, category_date = (
        warehouse.summary(table).latest_date for table in (STATE_MART, CATEGORY_MART)
    )
    return {
        "latest_inflation_by_state": mart_reports.latest_inflation_by_state(
            state_df, state_date
        ),
        "latest_inflation_by_category": mart_reports.latest_inflation_by_category(
            category_df, category_date
        ),
        "state_rankings": mart_reports.state_rankings(warehouse.read(COMPARISON_MART)),
        "top_inflation_states": mart_reports.top_inflation_states(
            state_df, latest=state_date
        ),
    }


def build_headline_reports(
    panel_df: DataFrame, national: str = NATIONAL
) -> dict[str, DataFrame]:
    """Build a panel's headline figures and the data for the national trend and state charts."""
    # All three reports need only the latest date and the national series, so filter once and checkpoint the result.
    filtered_df = checkpoint(
        panel_df.filter(
            (col("date") == latest_date(panel_df)) | (col("state") == national)
        )
    )
    if filter_national_rows(filter_headline_rows(filtered_df), national).isEmpty():
        logger.warning(
            "The national index is not available: no headline row has the state %r",
            national,
        )
    return {
        "headline_figures": raw_reports.compute_headline_figures(filtered_df, national),
        "national_trend": raw_reports.get_national_trend(filtered_df, national),
        "latest_state_levels": raw_reports.get_latest_state_levels(
            filtered_df, national=national
        ),
    }


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each report to a new Parquet directory ``<output_dir>/<name>``; read back and return the primary one."""
    primary_name, primary_df = next(iter(reports.items()))
    spark = primary_df.sparkSession
    write_tasks = [
        partial(save_parquet, df, f"{output_dir}/{name}")
        for name, df in reports.items()
    ]
    for name, summary in zip(
        reports, run_concurrently(spark, write_tasks), strict=True
    ):
        logger.info("Delivered %d rows to %s/%s", summary.row_count, output_dir, name)
    return spark.read.schema(primary_df.schema).parquet(f"{output_dir}/{primary_name}")
