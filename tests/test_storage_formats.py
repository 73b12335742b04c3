"""Tests for declared table schemas, clustered layouts and relational database copies."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricemill.jobs.conform import write_conformed
from pricemill.operators.constraints import count_constraint_violations
from pricemill.operators.panel import filter_headline_rows, filter_latest_rows
from pricemill.plans import quality, quality_sql
from pricemill.session import create_local_df
from pricemill.sources.clustered import lookup
from pricemill.tables import (
    CATEGORY_MART,
    TABLE_DEFINITIONS,
    STAGED_PANEL,
    STATE_MART,
    STATES,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.made_up import month

STAGED_SCHEMA = (
    "state string, date date, division string, category_name string, index_value double"
)


def test_every_row_is_conformed_or_rejected_with_reason(spark, warehouse):
    valid_row = ("A", month(0), "01", "Bread", 1.00005)
    rejected_rows = [
        (*valid_row, "repeated_key"),
        ("A", month(0), "01", "Food", 1.00014, "repeated_key"),
        ("A", month(0), "01", "Apples", 1.0, "repeated_key"),
        ("A", month(0), "01", "Food", 999999.99995, "index_range"),
        ("A", month(0), "01", "Food", -math.inf, "index_range"),
        ("A", month(0), "01", "Food", None, "null_index"),
        ("A", None, "01", "Food", 1.0, "null_date"),
        ("A" * 101, month(0), "01", "Food", 1.0, "long_state"),
    ]
    input_df = create_local_df(
        spark, [valid_row, *(row[:-1] for row in rejected_rows)], STAGED_SCHEMA
    )
    conformed_df = write_conformed(warehouse, STAGED_PANEL, input_df)
    assert_rows(
        conformed_df.drop("id", "created_at"), [(*valid_row[:-1], Decimal("1.0001"))]
    )
    assert_rows(warehouse.read(f"{STAGED_PANEL}_rejected"), rejected_rows)


@pytest.mark.parametrize(
    "hot_rows", ["20000", "20"], ids=["whole keys", "hot keys in pieces"]
)
def test_conformed_panel_has_unique_ids_and_single_created_at(
    spark, configure, awkward_dir, hot_rows
):
    configure({"spark.pricemill.hotGroupRows": hot_rows})
    conformed_df = quality.conform_declared_schema(spark, awkward_dir)
    assert conformed_df.dtypes == [
        (field.name, field.type) for field in TABLE_DEFINITIONS[STAGED_PANEL].fields
    ]
    assert_matches_sql(
        conformed_df.drop("id", "created_at"), awkward_dir, quality_sql.CONFORMED_PANEL
    )
    assert_rows(
        conformed_df.selectExpr(
            "count(*) - count(DISTINCT id)", "count(DISTINCT created_at)"
        ),
        [(0, 1)],
    )


def test_secondary_unique_constraint_is_checked(spark):
    states_df = create_local_df(
        spark,
        [("1", "A", None), ("2", "A", "x" * 51)],
        TABLE_DEFINITIONS[STATES].schema,
    )
    violations_df = count_constraint_violations(
        states_df, TABLE_DEFINITIONS[STATES]
    ).filter("violations > 0")
    assert_rows(violations_df, [("long_region", 1), ("repeated_state_name", 1)])


def count_scanned_rows(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_clustered_table_lookups_use_data_skipping(spark, warehouse):
    staged_df = spark.range(240_000).selectExpr(
        "concat('State ', id % 1000) AS state",
        "add_months(DATE '2022-01-01', int(id / 1000) % 48) AS date",
        "elt(int(id / 48000) + 1, '01', '1', '02', 'overall', NULL) AS division",
        "'Label' AS category_name",
        "double(id) AS index_value",
    )
    stored_df = warehouse.store(STAGED_PANEL, staged_df)
    assert stored_df.columns == staged_df.columns
    assert stored_df.count() == 240_000
    assert stored_df.exceptAll(staged_df).isEmpty()
    lookup_cases = [
        (lookup(stored_df, period=(date(2023, 2, 1), date(2023, 3, 1))), 10_000),
        (lookup(stored_df, state="State 500"), 240),
        (lookup(stored_df, division="01"), 48_000),
        (filter_headline_rows(stored_df), 48_000),
        (
            filter_latest_rows(stored_df, warehouse.summary(STAGED_PANEL).latest_date),
            5000,
        ),
    ]
    for result_df, expected_count in lookup_cases:
        assert len(collect_rows(result_df)) == expected_count
        assert expected_count <= count_scanned_rows(result_df) <= 80_000


@pytest.mark.parametrize(
    ("table", "series"), [(STATE_MART, "state"), (CATEGORY_MART, "division")]
)
def test_mart_latest_date_and_series_lookups_use_data_skipping(
    spark, warehouse, table, series
):
    column_exprs = (
        f"string(id % 2500) AS {series}",
        "add_months(DATE '2022-01-01', int(id / 2500)) AS date",
    )
    stored_df = warehouse.store(
        table,
        spark.range(120_000)
        .orderBy(F.hash("id"))
        .coalesce(2)
        .selectExpr(*column_exprs),
    )
    latest_df = filter_latest_rows(stored_df, warehouse.summary(table).latest_date)
    series_df = lookup(stored_df, **{series: "7"})
    for result_df, expected_count in ((latest_df, 2500), (series_df, 48)):
        assert len(collect_rows(result_df)) == expected_count
        assert count_scanned_rows(result_df) <= 40_000


DATABASE_EDGE_CASE_ROWS = [
    ("trailing  ", month(0), 0.1 + 0.2),
    ("trailing  ", month(0), 0.1 + 0.2),
    ("Élm's \U0001d419" * 9000, month(30), math.inf),
    ("", date(1582, 10, 10), -math.inf),
    (None, None, None),
]
