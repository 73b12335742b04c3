"""Transformations for the release feed: new or revised figures published between full snapshots.

A *figure* is a row keyed by state, date and division, with these additional columns:

``index_value``                   the current value
``release_id``, ``published_at``  the source release; null if the value still comes from the base panel
``first_published_at``            when the key was first released
``in_panel``                      whether the key exists in the base panel

``deduplicate_figures`` keeps one figure per key regardless of input order or duplicates. Merges are
therefore idempotent, and late-arriving releases need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from pricemill.conventions import OBSERVATION_KEY, SERIES_KEY
from pricemill.functions.dates import parse_iso_date
from pricemill.functions.numeric import nan_to_null
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.operators.panel import all_not_null, filter_non_null_keys
from pricemill.operators.spreading import repartition_by_size

_LATEST_RELEASE_EXPR = "max(struct(published_at, release_id, index_value))"

# Output column -> SQL aggregate that computes it for a key's latest figure.
LATEST_FIGURE_AGGREGATES = {
    **{
        name: f"{_LATEST_RELEASE_EXPR}.{name}"
        for name in ("index_value", "release_id", "published_at")
    },
    "first_published_at": "min(first_published_at)",
    "in_panel": "bool_or(in_panel)",
}


def parse_release_dates(releases: DataFrame, strict: bool = False) -> DataFrame:
    """Return each release's raw and parsed date. With ``strict``, a malformed date raises an error."""
    parsed_date = parse_iso_date(col("date"), strict)
    is_malformed = col("date").isNotNull() & parsed_date.isNull()
    return releases.select(
        "release_id",
        col("date").alias("date_text"),
        parsed_date.alias("date"),
        is_malformed.alias("malformed"),
    )


def get_invalid_key_reason(parsed_date: Column) -> Column:
    """Return the reason a row's key is invalid, or null if it is valid."""
    return (
        when(isnull("state"), "no_state")
        .when(isnull("division"), "no_division")
        .when(parsed_date.isNull(), "bad_date")
    )


def normalize_releases(releases: DataFrame) -> DataFrame:
    """Parse ``date`` (null if malformed) and rename ``index`` to ``index_value``, replacing NaN with null."""
    typed_df = releases.withColumns(
        {"date": parse_iso_date(col("date")), "index": nan_to_null(col("index"))}
    )
    return typed_df.withColumnRenamed("index", "index_value")


def filter_valid_releases(releases: DataFrame) -> DataFrame:
    """Return normalized releases with a complete key. A null index is valid and withdraws the figure."""
    return filter_non_null_keys(normalize_releases(releases))


def filter_invalid_releases(releases: DataFrame) -> DataFrame:
    """Return releases with an invalid key as received, with an added ``reason`` column."""
    validated_df = releases.withColumn(
        "reason", get_invalid_key_reason(parse_iso_date(col("date")))
    )
    return validated_df.filter(col("reason").isNotNull())


def find_invalid_panel_rows(panel: DataFrame) -> DataFrame:
    """Return panel rows with an incomplete key, which no release can match, with a ``reason`` column.

    Predicate pushdown skips row groups that have no null keys.
    """
    return panel.filter(~all_not_null(OBSERVATION_KEY)).withColumn(
        "reason", get_invalid_key_reason(col("date"))
    )


def panel_to_figures(panel: DataFrame) -> DataFrame:
    """Build the initial figures from the panel, keeping the maximum index per key."""
    partitioned_df = repartition_by_size(filter_non_null_keys(panel), SERIES_KEY)
    observations_df = partitioned_df.groupBy(*OBSERVATION_KEY).agg(
        F.max("index").alias("index_value")
    )
    null_timestamp = lit(None).cast("timestamp_ntz")
    return observations_df.withColumns(
        {
            "release_id": lit(None).cast("bigint"),
            "published_at": null_timestamp,
            "first_published_at": null_timestamp,
            "in_panel": lit(True),
        }
    )


def releases_to_figures(releases: DataFrame) -> DataFrame:
    """Convert releases to figures, keeping the latest valid release per key."""
    lineage_columns = {
        "first_published_at": col("published_at"),
        "in_panel": lit(False),
    }
    return deduplicate_figures(
        filter_valid_releases(releases).withColumns(lineage_columns)
    )


def deduplicate_figures(figures: DataFrame) -> DataFrame:
    """Keep the latest figure per key by ``published_at``, then ``release_id``. Releases override panel values."""
    return figures.groupBy(*OBSERVATION_KEY).agg(
        *(expr(sql).alias(name) for name, sql in LATEST_FIGURE_AGGREGATES.items())
    )


def replace_base_panel(figures: DataFrame, panel: DataFrame) -> DataFrame:
    """Upsert the figures that came from releases into a new base panel."""
    released_df = figures.filter(isnotnull("release_id")).withColumn(
        "in_panel", lit(False)
    )
    return deduplicate_figures(panel_to_figures(panel).unionByName(released_df))


def figures_to_panel(figures: DataFrame) -> DataFrame:
    """Project figures to the published panel schema."""
    return figures.select(*OBSERVATION_KEY, col("index_value").alias("index"))


def with_merge_action(figures: DataFrame) -> DataFrame:
    """Label each figure with its merge action: ``kept``, ``updated`` or ``inserted``."""
    action = (
        when(isnull("release_id"), "kept")
        .when(col("in_panel"), "updated")
        .otherwise("inserted")
    )
    return figures.select(
        *OBSERVATION_KEY, "index_value", "release_id", action.alias("action")
    )


def build_release_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with each version valid until the next is published.

    For the same key and publication time, the highest ID wins. Unchanged values do not create a new version.
    """

    def assign_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_df = ordering.lag(
            df, {"last_id": ("release_id", 1), "last_value": ("index_value", 1)}
        )
        changed_df = lagged_df.filter(
            isnull("last_id") | ~equal_null("last_value", "index_value")
        )
        intervals_df = ordering.lag(changed_df, {"valid_to": ("valid_from", -1)})
        return ordering.running_total(intervals_df, "version", lit(1))

    deduplicated_df = (
        filter_valid_releases(releases)
        .groupBy(*OBSERVATION_KEY, col("published_at").alias("valid_from"))
        .agg(
            F.max("release_id").alias("release_id"),
            max_by("index_value", "release_id").alias("index_value"),
        )
    )
    versions_df = apply_in_group_order(
        deduplicated_df, OBSERVATION_KEY, [col("valid_from")], assign_versions
    )
    return versions_df.select(
        *OBSERVATION_KEY,
        col("version").cast("int"),
        "release_id",
        "index_value",
        "valid_from",
        "valid_to",
    )


def get_versions_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each figure that was valid at the ``as_of`` timestamp."""
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & not_expired)
