"""Intermediate results of the marts and reports, exposed for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import NATIONAL
from pricemill.operators import marts, panel, raw_reports
from pricemill.operators.staging import stage_panel, rename_to_staged_columns
from pricemill.sources.published import Source


def filter_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline (all-items) rows, the input to the state mart."""
    return panel.filter_headline_rows(Source(spark, data_dir).panel())


def filter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component (non-headline) rows, the input to the category mart."""
    return panel.filter_component_rows(Source(spark, data_dir).panel())


def filter_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the latest date, the input to the comparison mart."""
    return panel.filter_latest_rows(Source(spark, data_dir).panel())


def filter_national(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the national rows, the baseline for state comparisons."""
    return panel.filter_national_rows(Source(spark, data_dir).panel(), national)


def stage_cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with category labels, as it would be written to staging."""
    source = Source(spark, data_dir)
    return stage_panel(source.panel(), source.categories())


def category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean index across states per date and division, before percent changes are computed."""
    return marts.compute_category_average(stage_cpi_monthly(spark, data_dir))


def pivot_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each state's latest headline, food, housing and transport indices into columns, before ranking."""
    return marts.get_latest_levels(
        rename_to_staged_columns(Source(spark, data_dir).panel())
    )


def attach_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the state's region to each panel row."""
    source = Source(spark, data_dir)
    return marts.attach_region(source.panel(), source.states())


def price_gap(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the dashboard's price gap metrics with the count and mean of the underlying index values."""
    return raw_reports.compute_latest_price_gap(
        Source(spark, data_dir).panel(), national
    )


def national_latest(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the latest value of the national headline index."""
    return raw_reports.get_national_latest(Source(spark, data_dir).panel(), national)
