"""Data quality checks on the source panel, the staging tables and the marts."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import NATIONAL
from pricemill.jobs.conform import write_conformed
from pricemill.jobs.transform import report_quality_checks
from pricemill.operators import constraints, quality, series
from pricemill.operators.cells import aggregate_monthly_cells
from pricemill.operators.comparisons import check_hierarchy
from pricemill.operators.panel import union_with_label
from pricemill.operators.staging import stage_categories, stage_panel
from pricemill.plans.marts import CORE_MARTS
from pricemill.session import materialize
from pricemill.sources.published import PANEL_TABLES, Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import (
    TABLE_DEFINITIONS,
    STAGED_CATEGORIES,
    STAGED_PANEL,
    get_short_name,
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row count, date range and exact distinct counts of states and divisions."""
    return quality.summarize_dataset(Source(spark, data_dir).panel())


def approx_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and low-cost approximate distinct counts of states and series per granularity and year."""
    source = Source(spark, data_dir)
    return union_with_label(
        {name: quality.estimate_coverage(source.panel(name)) for name in PANEL_TABLES},
        "granularity",
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the panel."""
    return quality.profile_nulls(Source(spark, data_dir).panel())


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and staged row counts and count staged nulls, warning if either check fails."""
    source = Source(spark, data_dir)
    panel_df = source.panel()
    return report_quality_checks(
        quality.check_staging(panel_df, stage_panel(panel_df, source.categories()))
    )


def _count_violations(tables: dict[str, DataFrame]) -> DataFrame:
    violation_counts = {
        get_short_name(table): constraints.count_constraint_violations(
            df, TABLE_DEFINITIONS[table]
        )
        for table, df in tables.items()
    }
    return union_with_label(violation_counts, "table_name")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each key, not-null, length and precision constraint of the staging tables."""
    source = Source(spark, data_dir)
    categories_df = source.categories()
    staged_df = stage_panel(source.panel(), categories_df)
    return _count_violations(
        {STAGED_PANEL: staged_df, STAGED_CATEGORIES: stage_categories(categories_df)}
    )


def mart_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each declared constraint of the three core marts."""
    source = Source(spark, data_dir)
    return _count_violations(
        {
            table: materialize(build_mart(source))
            for table, build_mart in CORE_MARTS.items()
        }
    )


def conform_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged panel with its declared schema, quarantining rows that do not conform."""
    source = Source(spark, data_dir)
    staged_df = stage_panel(source.panel(), source.categories())
    return write_conformed(Warehouse.scratch(spark), STAGED_PANEL, staged_df)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the panel, distinguishing exact duplicates from conflicting values."""
    return quality.find_duplicate_keys(Source(spark, data_dir).panel())


def unmatched_keys(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Find states and divisions missing from their dimension tables and suggest likely matches."""
    source = Source(spark, data_dir)
    return quality.find_unmatched_keys(
        source.panel(), source.states(), source.categories(), national
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing months within each (state, division) time series."""
    return series.find_series_gaps(
        aggregate_monthly_cells(Source(spark, data_dir).panel())
    )


def check_inflation_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per state, the state mart's lags that reference the wrong month because of gaps or duplicates."""
    return quality.count_lag_errors(Source(spark, data_dir).panel())


def state_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months by which each state's headline index lags the latest month."""
    source = Source(spark, data_dir)
    return quality.compute_state_freshness(source.panel(), source.states())


def index_outliers(
    spark: SparkSession, data_dir: str, limit: float = series.OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Find month-over-month changes that are outliers relative to their own series' history."""
    return series.find_index_outliers(
        aggregate_monthly_cells(Source(spark, data_dir).panel()), limit
    )


def hierarchy_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each two- and three-digit index lies within the range of its reported subcategories."""
    source = Source(spark, data_dir)
    panels = {digits: source.panel(f"{digits}d") for digits in (2, 3, 4)}
    return union_with_label(
        {
            digits: check_hierarchy(panels[digits], panels[digits + 1])
            for digits in (2, 3)
        },
        "digits",
    )
