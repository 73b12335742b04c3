"""Staging layer transformations: standardize the category lookup's column names and label the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pricemill.conventions import DIVISION_DIGITS, FALLBACK_LABEL, OBSERVATION_KEY
from pricemill.operators.joins import join_lookup

# Maps each category level (number of digits) to the lookup column that holds its code.
_CODE_COLUMNS = {2: "division", 3: "group_code", 4: "class_code"}


def filter_division_entries(categories: DataFrame) -> DataFrame:
    """Return the division-level rows of the category lookup, including duplicates."""
    return categories.filter(col("digits") == DIVISION_DIGITS)


def stage_categories(categories: DataFrame) -> DataFrame:
    """Return the division-level categories with the warehouse column names."""
    return filter_division_entries(categories).select(
        "division",
        col("desc_en").alias("category_name_en"),
        col("desc_bm").alias("category_name_bm"),
        col("digits").cast("bigint").alias("category_level"),
    )


def rename_to_staged_columns(panel: DataFrame) -> DataFrame:
    """Return the panel with the staging column names, for marts that need no category label."""
    return panel.select(*OBSERVATION_KEY, col("index").alias("index_value"))


def with_labels(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ``category_name`` of each row's division without dropping any rows.

    A division without a name is labelled ``Overall``. A duplicate division in the category lookup
    duplicates the matching rows, which ``quality.check_staging`` detects.
    """
    labels = (
        filter_division_entries(categories)
        .filter(col("division").isNotNull())
        .select("division", "desc_en")
    )
    category_name = coalesce("desc_en", lit(FALLBACK_LABEL))
    return (
        join_lookup(df, labels, ["division"])
        .withColumn("category_name", category_name)
        .drop("desc_en")
    )


def stage_panel(panel: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the panel with the staging column names and a category label on every row."""
    return with_labels(rename_to_staged_columns(panel), categories).select(
        *OBSERVATION_KEY, "category_name", "index_value"
    )


def get_category_names(
    categories: DataFrame, digits: int = DIVISION_DIGITS
) -> DataFrame:
    """Return one ``category_name`` per ``code`` at the given category level, so joins on it never fan out."""
    code = col(_CODE_COLUMNS[digits])
    entries = categories.filter((col("digits") == digits) & code.isNotNull())
    return entries.groupBy(code.alias("code")).agg(
        F.min("desc_en").alias("category_name")
    )
